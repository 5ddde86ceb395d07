"""Join documents whose sets of five-word runs overlap, by a MinHash LSH forest.

Every document has a label in each of several trees: a row of MinHash symbols.
Sorted, the labels of a tree are a prefix trie, and documents below one node
share a prefix. Documents are first compared where they share whole labels. Then
the prefixes become shorter, one symbol at a time, for every document that may
still lack more of its links than the target recall allows: a document with many
links found stops early, one with few goes on until even a pair exactly at the
threshold would have been found. Only documents that share a prefix are compared,
each pair once, by the exact Jaccard similarity of their whole texts. A tile of
comparisons returns a count and a root per document, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat_text, links, tables
from quarry.session import materialize

RUN = 5                # words in a run
TREES = 20
SYMBOLS = 7            # MinHash symbols in a label
BITS = 9               # of a symbol, so that a label is one number
RECALL = 0.999         # of the links of a document
BLOCK = 512            # documents below one node compared in a tile
BLOCK_BYTES = 1 << 25  # and their text together, unless one is longer
STRIPE = 1 << 14       # distinct runs of a tile multiplied at a time
FOUND = links.FOUND + ", missed double"


def hit_rate(similarity: np.ndarray | float, length: int) -> np.ndarray | float:
    """How likely a pair of this similarity shares a prefix of this length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def prefix_lengths(threshold: float) -> list[int]:
    """Lengths to try, longest first, down to that at which pairs at the threshold reach the target recall."""
    enough = next((k for k in range(SYMBOLS, 1, -1) if hit_rate(threshold, k) >= RECALL), 1)
    return list(range(SYMBOLS, enough - 1, -1))


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN`` lower-cased words, and each text's offsets into them.

    A text of fewer words has one run, of all its words; one without words has none.
    """
    data = flat_text.LOWER[data]
    start, end, at = flat_text.word_spans(data, offsets)
    words = np.append(flat_text.span_hashes(data, start, end), np.zeros(RUN, np.uint64))
    count = np.diff(at)
    behind = np.repeat(at[1:], count)
    runs = np.zeros(len(start), np.uint64)
    place = np.arange(len(start))
    for k in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(place + k < behind, words[k:k + len(start)], 0)
    whole = (place + RUN <= behind) | (place == np.repeat(at[:-1], count))
    return flat_text.mix(runs[whole]), np.append(0, np.cumsum(whole))[at]


def tree_labels(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One label per text and tree; all texts must have runs."""
    rng = np.random.default_rng(5)
    low = (runs >> np.uint64(32)).astype(np.uint32)
    labels = np.zeros((len(at) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for _ in range(SYMBOLS):
            factor, shift = rng.integers(0, 1 << 32, 2, dtype=np.uint32)
            least = np.minimum.reduceat(low * (factor | np.uint32(1)) + shift, at[:-1])
            labels[:, tree] = labels[:, tree] << np.uint64(BITS) | flat_text.mix(least.astype(np.uint64)) >> np.uint64(64 - BITS)
    return labels.view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """``row``, ``id``, ``print`` with the hash of all runs in ``same`` and ``same2``, and the ``labels``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in flat_text.chunks(batch["text"]):
                runs, at = word_runs(data, offsets)
                some = np.flatnonzero(np.diff(at))
                same = np.full((end - first, 2), None, object)
                labels: list = [None] * (end - first)
                if len(some):
                    begins = at[:-1][some]
                    for k, spread in enumerate((runs, flat_text.mix(runs + np.uint64(1)))):
                        same[some, k] = np.add.reduceat(spread, begins).view(np.int64)
                    for i, own in zip(some.tolist(), tree_labels(runs, np.append(begins, len(runs)))):
                        labels[i] = own
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["id"], part["print"], pa.array(np.diff(offsets)), pa.array(same[:, 0], pa.int64()),
                     pa.array(same[:, 1], pa.int64()), pa.array(labels, pa.list_(pa.int64()))],
                    names=["row", "id", "print", "bytes", "same", "same2", "labels"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(work, f"row long, id {kind}, print long, bytes long, same long, same2 long, labels array<long>")


def jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of each pair of sets of runs."""
    sets = left + right
    value, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # Runs that only one set holds are in no intersection.
    shared = np.bincount(number, minlength=len(value)) > 1
    number, owner = (np.cumsum(shared) - 1)[number[keep := shared[number]]], owner[keep]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    both = np.zeros((len(left), len(right)))
    for first in range(0, int(shared.sum()), STRIPE):
        a, b = np.searchsorted(number, [first, first + STRIPE])
        holds = np.zeros((len(sets), min(STRIPE, int(shared.sum()) - first)), np.float32)
        holds[owner[a:b], number[a:b] - first] = 1
        both += holds[:len(left)] @ holds[len(left):].T
    size = np.array([len(s) for s in sets])
    return both / np.maximum(size[:len(left), None] + size[len(left):] - both, 1)


def first_meeting(a: np.ndarray, b: np.ndarray, tree: int, length: int) -> np.ndarray:
    """Pairs of rows of labels that meet at this node first.

    Those met before share a longer prefix somewhere, or one of this length in
    an earlier tree.
    """
    new = np.ones((len(a), len(b)), bool)
    for k in range(TREES):
        size = length if k < tree else length + 1
        if size <= SYMBOLS:
            shift = BITS * (SYMBOLS - size)
            new &= (a[:, k, None] >> shift) != (b[:, k] >> shift)
    return new


def compare_texts(threshold: float, length: int):
    """A tile's work: compare documents below each of its nodes by their whole texts."""
    def compare(tile: pa.Table) -> pa.Table:
        row, first, place = np.unique(tile["row"].to_numpy(), return_index=True, return_inverse=True)
        texts = tile["text"].take(pa.array(first)).combine_chunks()
        sets: list[np.ndarray] = []
        for _, _, data, offsets in flat_text.chunks(texts):
            runs, at = word_runs(data, offsets)
            sets += [np.unique(runs[a:b]) for a, b in zip(at[:-1], at[1:])]
        labels = tile["labels"].combine_chunks().flatten().to_numpy().reshape(-1, TREES)
        tree, prefix, copies, block, low, high, open_ = (
            tile[c].to_numpy() for c in ("tree", "prefix", "copies", "block", "low", "high", "open"))
        order = np.lexsort((row[place], prefix, tree))
        parts, missed = [], [np.zeros(0)]
        for members in np.split(order, np.flatnonzero(np.diff(prefix[order]) | np.diff(tree[order])) + 1):
            members = members[np.append(True, np.diff(place[members]) > 0)]  # a repeated row counts once
            same = low[members[0]] == high[members[0]]
            a = members if same else members[block[members] == low[members[0]]]
            b = members if same else members[block[members] != low[members[0]]]
            new = first_meeting(labels[a], labels[b], tree[members[0]], length) & (open_[a][:, None] | open_[b])
            if same:
                np.fill_diagonal(new, False)
            i, j = np.flatnonzero(new.any(axis=1)), np.flatnonzero(new.any(axis=0))
            if not len(i):
                continue
            alike = np.zeros(new.shape)
            alike[np.ix_(i, j)] = jaccard([sets[k] for k in place[a[i]]], [sets[k] for k in place[b[j]]])
            linked = new & (alike >= threshold)
            unseen = np.where(linked, 1 / hit_rate(np.maximum(alike, threshold), length) - 1, 0)
            some = linked.any(axis=1), linked.any(axis=0)
            parts.append(links.tile_links(linked, row[place[a]], row[place[b]], copies[a], copies[b], same))
            missed.append((unseen @ copies[b])[some[0]])
            if not same:
                missed.append((copies[a] @ unseen)[some[1]])
        return links.found_table(parts).append_column("missed", pa.array(np.concatenate(missed)))
    return compare


def compare_nodes(documents: DataFrame, texts: DataFrame, threshold: float, length: int) -> DataFrame:
    """Links between documents that meet first at a prefix of this length.

    ``documents`` has ``row``, ``copies``, ``bytes``, ``labels`` and ``open``,
    which one of two documents must be to be compared.
    """
    def prefix(label: Column, size: int) -> Column:
        return F.shiftright(label, BITS * (SYMBOLS - size))

    below = documents.select("row", "bytes", "labels", "open", F.posexplode("labels").alias("tree", "label"))
    below = below.withColumn("prefix", prefix(F.col("label"), length))
    # What the smallest and the largest label share, all labels between them share.
    ends = [f(F.col("labels")[k]).alias(f"{name}{k}") for k in range(TREES) for name, f in (("least", F.min), ("most", F.max))]
    nodes = below.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.max("open").alias("some_open"), *ends).where("n > 1 and some_open")
    shared = lambda k, size: prefix(F.col(f"least{k}"), size) == prefix(F.col(f"most{k}"), size)
    met = [shared(k, length) & (F.col("tree") > k) for k in range(TREES)]
    if length < SYMBOLS:
        met += [shared(k, length + 1) for k in range(TREES)]
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int")
    nodes = materialize(nodes.where(~reduce(Column.__or__, met)).select("tree", "prefix", "n", "bytes", blocks.alias("blocks")), "crowded-nodes")
    small = nodes.where("blocks = 1").agg(F.sum("n"), F.sum("bytes")).first()
    tasks = 1 + max((small[0] or 0) // BLOCK, (small[1] or 0) // BLOCK_BYTES)
    members = materialize(below.select("row", "open", "tree", "prefix").join(nodes.drop("n", "bytes"), ["tree", "prefix"]), "node-members")
    # Small nodes share a task; a large one has a task for every two of its blocks.
    # Whole texts meet their nodes by a shuffle at every size, so disk use follows the input.
    tiles = (texts.join(members.hint("shuffle_hash"), "row")
             .withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("tree", "prefix"), F.lit(tasks)))
                         .otherwise(-1 - F.shiftright(F.xxhash64("tree", "prefix"), 1).bitwiseAND((1 << 62) - 1))))
    return materialize(
        tiles.select("task", "low", "high", "tree", "prefix", "row", "copies", "block", "open", "labels", "text")
        .groupBy("task", "low", "high").applyInArrow(compare_texts(threshold, length), FOUND), "found-links")


def join_near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_links``, ``component_id`` and ``kept``.

    Documents link when the Jaccard similarity of their sets of five-word runs
    is at least ``threshold``; ``n_links`` counts the other documents linked
    directly. Texts without words, null and empty ones too, link with nothing.
    Rows that repeat an id are documents of their own. ``kept`` marks one row of
    each component, that with the smallest id, and ``text_hash`` is xxhash64 of
    the text, to find the row again. Other columns are not read.
    """
    text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    signed = materialize(sign(text), "labels")
    # Documents with the same runs are compared once, by the first of them.
    equal = ["same", "same2"]
    firsts = materialize(signed.where("same is not null").groupBy(*equal).agg(
        F.min(F.struct("row", "id", "print", "bytes", "labels")).alias("first"), F.count("*").alias("copies"))
        .select(*equal, "first.*", "copies"), "distinct-documents")
    lengths = prefix_lengths(threshold)
    # Only documents that share one of the shortest prefixes can meet at all.
    below = firsts.select("row", F.posexplode("labels").alias("tree", "label")).select(
        "row", "tree", F.shiftright("label", BITS * (SYMBOLS - lengths[-1])).alias("prefix"))
    crowded = materialize(below.groupBy("tree", "prefix").count().where("count > 1").drop("count"), "shared-prefixes")
    meeting = materialize(below.join(crowded, ["tree", "prefix"]).select("row").distinct()
                          .join(firsts.drop(*equal), "row"), "meeting-documents")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    texts = materialize(texts.join(
        meeting.hint("shuffle_hash"), meeting["id"].eqNullSafe(texts["id"]) & (meeting["print"] == texts["print"]))
        .select("row", "copies", "labels", "text"), "meeting-texts")
    documents = meeting.select("row", "bytes", "labels", F.lit(True).alias("open"))
    found = compare_nodes(documents, texts, threshold, lengths[0])
    for before, length in zip(lengths, lengths[1:]):
        # Links still missing: as many as those found stand for, and one at the threshold.
        missing = F.sum("missed") + 1 - hit_rate(threshold, before)
        closed = found.groupBy("row").agg((F.sum("links") >= RECALL * (F.sum("links") + missing)).alias("closed")).where("closed")
        documents = materialize(meeting.select("row", "bytes", "labels").join(closed, "row", "left")
                                .select("row", "bytes", "labels", F.col("closed").isNull().alias("open")), "open-documents")
        found = found.unionByName(compare_nodes(documents, texts, threshold, length))
    found = found.drop("missed")
    # Equal documents link to each other and share the links of their first.
    first_of = firsts.select(*equal, F.col("row").alias("first"), "copies")
    every = materialize(signed.select("row", "id", "print", *equal).join(first_of, equal, "left"), "documents-with-first")
    least = every.where("first is not null").groupBy(F.col("first").alias("row")).agg(
        F.min("id").alias("id"), F.min(F.struct("id", "row"))["row"].alias("least_row"), F.first("copies").alias("copies"))
    linked = materialize(links.classes(least, found), "linked-documents")
    stays = linked.groupBy("component_id").agg(F.min(F.struct("id", "least_row"))["least_row"].alias("stays"))
    linked = materialize(linked.join(stays, "component_id").select(
        F.col("row").alias("first"), "n_links", "component_id", "stays"), "kept-documents")
    return every.join(linked, "first", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("stays") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("print").alias("text_hash"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word runs."""
    return join_near_copies(tables.read(spark, tables_dir, "documents")).drop("text_hash")
