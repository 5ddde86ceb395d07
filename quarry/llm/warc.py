"""Write web pages as WARC archives and read archives back.

Pages become HTTP responses in chunked transfer framing. A response longer than
a segment is split over continuation records; reading groups these by the
origin's record id, orders them by segment number, checks the total length and
undoes the framing. A page whose payload was seen before is a revisit record
without payload. Spark writes and reads the files, so they may lie in any store it
reaches; compressed ones are read as a stream, whatever their size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import materialize, scratch_path

CHUNK = 8192               # bytes in a chunk of the transfer framing
SEGMENT = 32768            # bytes of a response that one record holds
RECORDS_PER_FILE = 4000
BATCH_BYTES = 1 << 24      # bytes of records that reading hands on at a time
REVISIT_FROM = 1000        # payload bytes from which an equal payload is not stored again

RECORD = ("page_id long, url string, record_type string, refers_to long, digest string, bytes long, "
          "origin string, segment int, total long, block binary")
PAGE = "page_id long, url string, record_type string, refers_to long, digest string, bytes long, payload binary"


def pieces(data: bytes, size: int) -> list[bytes]:
    """Cut UTF-8 text into pieces of at most ``size`` bytes, never inside a character."""
    parts, at = [], 0
    while len(data) - at > size:
        end = at + size
        while data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[at:end])
        at = end
    return [*parts, data[at:]]


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    framed = [b"%x\r\n%b\r\n" % (len(part), part) for part in pieces(payload, CHUNK) if part]
    return b"".join([*framed, b"0\r\n\r\n"])


def http_payload(message: bytes) -> bytes:
    """The payload of an HTTP response, without its headers and any chunked framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            raise ValueError("chunked payload ends early")
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if len(body) < at:
            raise ValueError("chunked payload ends early")
        parts.append(body[end + 2:at - 2])


def record(fields: dict[str, object], block: bytes) -> str:
    """One record, without the last line break; fields that are None are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n{block.decode()}\r\n"


def target_uri(url: str | None) -> str | None:
    """``url`` with spaces and control characters escaped, so that it fits in a header."""
    return None if url is None else re.sub(r"[\x00-\x20\x7f]", "%20", url)


def page_records(page_id, url, html, digest, refers_to, refers_url, date: str) -> Iterator[str]:
    """The records of one page; ``refers_to`` makes it a revisit of that page, found at ``refers_url``."""
    payload, name = (html or "").encode(), f"<urn:uuid:{uuid.uuid4()}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date,
              "WARC-Target-URI": target_uri(url),
              "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id,
              "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "Refers-To-Page": refers_to,
                   "WARC-Refers-To-Target-URI": target_uri(refers_url), "WARC-Refers-To-Date": date,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(fields, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    message = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = pieces(message, SEGMENT)
    if len(parts) == 1:
        yield record(fields, message)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": n,
                "WARC-Segment-Total-Length": len(message) if n == len(parts) else None}
        yield record(more, part)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files below ``path``.

    Of pages with an equal payload of at least ``REVISIT_FROM`` bytes, that with
    the largest id is stored and the others revisit it. A null html is an empty
    payload; a null id or url leaves its field out, and pages without an id are
    always stored. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    # Only payloads that repeat, without their text.
    stored = materialize(
        pages.where(F.octet_length("html") >= REVISIT_FROM).groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads")
    revisits = F.col("stored.page_id") != F.col("page_id")
    planned = pages.join(stored, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(revisits, F.col("stored.page_id")).alias("refers_to"),
        F.when(revisits, F.col("stored.url")).alias("refers_url"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(i, 500).columns))
                yield pa.RecordBatch.from_pydict({"value": [r for row in rows for r in page_records(*row, date)]},
                                                 schema=pa.schema([("value", pa.string())]))

    (planned.mapInArrow(work, "value string").write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, in lower case, and block of every record in the lines of WARC files.

    Lines are what lies between two ``\\r\\n``. A block is followed by a line
    break, so it always ends where a line ends.
    """
    for line in lines:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields: dict[str, str] = {}
        while (line := next(lines, b"")).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        left, parts = int(fields["content-length"]) + 2, []
        while left > 0 and (line := next(lines, None)) is not None:
            parts.append(line)
            left -= len(line) + 2
        if left:
            raise ValueError("a WARC record ends early or late")
        yield fields, b"\r\n".join(parts)


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: the lines of all WARC files below ``path``, those of a file in order in one task.

    Spark never cuts a gzipped file, so its lines stream through the task. It
    would cut a plain one, which therefore comes as one value.
    """
    packed = spark.read.option("lineSep", "\r\n").option("pathGlobFilter", "*.gz").text(path)
    plain = spark.read.format("binaryFile").option("pathGlobFilter", "*[!z]").load(path)
    return packed.select(F.col("value").cast("binary")).union(plain.select("content"))


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Responses, revisits and continuations of all WARC files below ``path``."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(),
             pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for value in batch["value"] for line in value.as_py().split(b"\r\n"))
        some: list[tuple] = []
        held = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for f, block in parse_records(lines):
            kind = f.get("warc-type")
            if kind not in ("response", "revisit", "continuation"):
                continue
            length = re.search(rb"(?im)^content-length:\s*(\d+)", block) if kind == "revisit" else None
            some.append((_number(f.get("page-id")), f.get("warc-target-uri"), kind, _number(f.get("refers-to-page")),
                         f.get("warc-payload-digest", "").removeprefix("sha1:"), int(length[1]) if length else None,
                         f.get("warc-segment-origin-id", f.get("warc-record-id")), _number(f.get("warc-segment-number")),
                         _number(f.get("warc-segment-total-length")), block))
            held += len(block)
            if held >= BATCH_BYTES or len(some) == 1000:
                yield batch_of(some)
                some, held = [], 0
        if some:
            yield batch_of(some)

    return archive_lines(spark, path).mapInArrow(work, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all WARC files below ``path``, one row each, with their ``payload``.

    Segments are put together; one that is missing fails the read, as does a
    total length that differs. Revisits have a null payload, the digest and
    length of the page that they repeat, and its id in ``refers_to``.
    """
    kept = ["page_id", "url", "record_type", "refers_to", "digest", "bytes"]
    records = materialize(read_records(spark, path), "records")  # so that each archive is unpacked once
    whole = records.where("segment is null").select(*kept, F.array("block").alias("blocks"), "total")
    # One group is one page, however many pages there are.
    first = F.min(F.when(F.col("segment") == 1, F.struct(*kept)))
    joined = (records.where("segment is not null").groupBy("origin")
              .agg(first.alias("page"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
                   F.max("total").alias("total"))
              .withColumn("complete", F.transform("parts", lambda p: p["segment"])
                          == F.sequence(F.lit(1), F.size("parts")))
              .select("page.*", F.when(F.col("complete"), F.transform("parts", lambda p: p["block"])).alias("blocks"),
                      F.coalesce("total", F.lit(-1)).alias("total")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, parts, total in zip(batch["record_type"].to_pylist(), batch["blocks"], batch["total"].to_pylist()):
                message = b"".join(parts.as_py() or [])
                if total is not None and len(message) != total:
                    raise ValueError(f"segments of a record hold {len(message)} bytes instead of {total}")
                payloads.append(None if kind == "revisit" else http_payload(message))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(payloads, pa.binary())],
                                             names=[*kept, "payload"])

    return whole.unionByName(joined).mapInArrow(work, PAGE)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page was stored."""
    path = scratch_path(spark, "warc")
    write_archives(tables.read(spark, tables_dir, "pages"), path)
    payload = F.col("payload")
    return read_archives(spark, path).select(
        "page_id", F.coalesce(F.octet_length(payload).cast("long"), F.col("bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1(payload), F.col("digest")).alias("payload_digest"), "record_type", "refers_to")
