"""Group documents of equal text by naming their blocks.

Each text, ASCII-lower-cased, is cut into blocks of fixed size. All blocks are
sorted and numbered, equal blocks alike; then the numbers of adjacent blocks
are paired and numbered again, until one number is left per document. Two
documents get the same number only if their whole texts are equal: no hash is
trusted. The sort splits a block that occurs very often over several tasks,
because ties are ordered by document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tables
from quarry.session import materialize

BLOCK = 16384  # bytes


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, id, text) to one row per block, the id and digest on the first."""
    for batch in batches:
        texts = pc.fill_null(pc.ascii_lower(batch["text"]), "")
        out: dict[str, list] = {k: [] for k in ("row", "id", "hash", "sha256", "at", "blocks", "value")}
        for row, doc, mark, text in zip(*(batch[c].to_pylist() for c in ("row", "id", "hash")), texts):
            data = memoryview(text.as_buffer())
            n = max(1, -(-len(data) // BLOCK))
            digest = hashlib.sha256(data).hexdigest()
            for at in range(n):
                for k, v in zip(out, (row, doc, mark, digest, at, n, bytes(data[at * BLOCK:(at + 1) * BLOCK]))):
                    out[k].append(v)
                doc = mark = digest = None
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("row", pa.int64()), ("id", batch.schema.field("id").type), ("hash", pa.int64()),
            ("sha256", pa.string()), ("at", pa.int64()), ("blocks", pa.int64()), ("value", pa.binary())]))


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct values of a sorted partition; a last row tells its ends."""
    part, rank, first, last = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        n, value = batch.num_rows, batch["value"]
        if not n:
            continue
        new = np.ones(n, dtype=np.int64)
        new[1:] = pc.not_equal(value[1:], value[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or value[0].as_py() != last
        first = value[0].as_py() if first is None else first
        ranks, last = rank + np.cumsum(new), value[n - 1].as_py()
        rank = int(ranks[-1])
        none = pa.nulls(n, pa.binary())
        rest = [c for c in batch.schema.names if c != "value"]
        yield pa.RecordBatch.from_arrays(
            [batch[c] for c in rest] + [pa.array(np.full(n, part)), pa.array(ranks), none, none],
            names=[*rest, "part", "rank", "first", "last"])
    if first is not None:
        rest = [f for f in batch.schema if f.name != "value"]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, f.type) for f in rest]
            + [pa.array([part], pa.int64()), pa.array([rank], pa.int64()),
               pa.array([first], pa.binary()), pa.array([last], pa.binary())],
            names=[*(f.name for f in rest), "part", "rank", "first", "last"])


def name_values(blocks: DataFrame) -> DataFrame:
    """Replace the binary ``value`` by an integer ``name``, equal for equal values only.

    Sorts the values over all tasks, by hash and then by content, and counts the
    distinct ones. A value that runs over the end of a partition keeps its number
    in the next one. Range boundaries hold hashes, not texts, so the sample
    behind them stays small.
    """
    hashed = F.xxhash64("value")
    ranked = (blocks.repartitionByRange(hashed, "row", "at")
              .sortWithinPartitions(hashed, "value", "row", "at"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema if f.name != "value"]
    ranked = materialize(ranked.mapInArrow(
        _rank, ", ".join([*kept, "part long", "rank long", "first binary", "last binary"])), "named-blocks")
    # One row per partition of the sort, not per block.
    order = Window.orderBy("part")
    ends = ranked.where("first is not null").select(
        "part", (F.col("rank") + 1).alias("distinct"),
        F.coalesce(F.col("first") == F.lag("last").over(order), F.lit(False)).cast("long").alias("goes_on"))
    offsets = ends.select("part", (F.sum(F.col("distinct") - F.col("goes_on")).over(order)
                                   - F.col("distinct")).alias("offset"))
    return (ranked.where("first is null").join(F.broadcast(offsets), "part")
            .withColumn("name", F.col("rank") + F.col("offset"))
            .drop("part", "rank", "first", "last", "offset"))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``text_sha256``, ``keep_id``, ``group_size``, ``kept``, ``text_hash``.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. The row with the largest id of a group is ``kept``, and of rows that
    repeat that id exactly one. Null ids come last; other columns are not read.
    ``text_hash`` is xxhash64 of the text as it was, to find the row again.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    first = name_values(rows.mapInArrow(
        _cut, f"row long, id {kind}, hash long, sha256 string, at long, blocks long, value binary"))
    most = first.agg(F.max("blocks")).first()[0] or 1
    heads = first.where("at = 0")
    named = [heads.where("blocks = 1").select("row", "id", "hash", "sha256", F.lit(0).alias("level"), "name")]
    level, longer = 0, first.where("blocks > 1").select("row", "at", "blocks", "name")
    while most > 1:
        level, most = level + 1, -(-most // 2)
        side = [F.max(F.when(F.col("at") % 2 == k, F.col("name"))).cast("string") for k in (0, 1)]
        pairs = (longer.groupBy("row", F.floor(F.col("at") / 2).alias("half"),
                                F.ceil(F.col("blocks") / 2).alias("blocks"))
                 .agg(F.concat_ws(" ", *side).cast("binary").alias("value"))
                 .withColumnRenamed("half", "at"))
        longer = name_values(pairs)
        named.append(longer.where("blocks = 1").join(heads.select("row", "id", "hash", "sha256"), "row")
                     .select("row", "id", "hash", "sha256", F.lit(level).alias("level"), "name"))
        longer = longer.where("blocks > 1")
    every = named[0]
    for more in named[1:]:
        every = every.unionByName(more)
    # Written, so that Spark can split the join where one group holds many rows.
    groups = materialize(every.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1"), "copy-groups")
    return every.join(groups, ["level", "name"], "left").select(
        F.col("id").alias(id_col), F.col("sha256").alias("text_sha256"),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("hash").alias("text_hash"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    found = equal_texts(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
