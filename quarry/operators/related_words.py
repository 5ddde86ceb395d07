"""Words that are used alike, judged by the words next to them.

A word is described by its neighbours, each weighted by how much more often it
stands there than chance would have it. Two words are compared by the cosine of
these weights. Common words are dealt into blocks of bounded size, and two
blocks meet in one task, so that neither pairs of words nor a frequent
neighbour's words are ever listed as rows. Neighbours of many words are
multiplied as matrices; for the others, which are nearly all, only the words
that have them are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import adjacent_pair_structs, if_pairable
from quarry.operators import word_pairs as wp
from quarry.session import materialize

MIN_NEIGHBOURS = 200
DEFAULT_K = 10
BLOCK_WORDS = 8192      # common words in a block, at most about
SMALL_BLOCK = 1024      # fewer words are not split, unless for BLOCK_WORDS
LEAST_BLOCKS = 8        # for enough tasks, if blocks stay above SMALL_BLOCK
STRIP = 512             # words of a block compared with another block at a time
CONTEXTS_AT_ONCE = 512  # neighbours turned into matrix rows together
CROWDED = 0.01          # share of two blocks' pairs from which a neighbour is worth a matrix row
DIGITS = 10 ** 6        # similarities are rounded to 1 / DIGITS


def neighbour_counts(docs: DataFrame) -> DataFrame:
    """word, context, n: how often ``context`` stands right before or after ``word``.

    A word next to itself counts twice, once from either side.
    """
    pairs = adjacent_pair_structs(if_pairable(F.col("tokens")))
    turned = F.transform(pairs, lambda p: F.struct(p["word_b"].alias("word_a"), p["word_a"].alias("word_b")))
    return (wp.line_tokens(docs).select(F.inline(F.concat(pairs, turned)).alias("word", "context"))
            .groupBy("word", "context").agg(F.count("*").alias("n")))


def context_weights(docs: DataFrame, min_neighbours: int = MIN_NEIGHBOURS) -> DataFrame:
    """word, context, weight of every common word: positive pointwise mutual information."""
    counts = materialize(neighbour_counts(docs), "neighbour-counts")
    sums = materialize(counts.groupBy("word").agg(F.sum("n").alias("f")), "neighbour-sums")
    total = sums.agg(F.sum("f")).first()[0] or 0
    expected = F.col("f").cast("double") * F.col("context_f")
    return (counts.join(sums.where(F.col("f") >= min_neighbours), "word")
            .join(sums.select(F.col("word").alias("context"), F.col("f").alias("context_f")), "context")
            .select("word", "context", F.log(F.col("n") * F.lit(float(total)) / expected).alias("weight"))
            .where("weight > 0"))


class Side:
    """A block's words by neighbour: ``at`` and ``weight`` of neighbour i lie from ``first[i]`` on."""

    def __init__(self, at: pa.ChunkedArray, weight: pa.ChunkedArray):
        at, weight = at.combine_chunks(), weight.combine_chunks()
        self.n = at.value_lengths().to_numpy().astype(np.int64)
        self.first = np.cumsum(self.n) - self.n
        self.at, self.weight = at.flatten().to_numpy().astype(np.int64), weight.flatten().to_numpy()

    def places(self, contexts: np.ndarray) -> np.ndarray:
        """Where the words of these neighbours lie, one neighbour after the other."""
        n = self.n[contexts]
        return np.repeat(self.first[contexts] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def as_matrix(self, contexts: np.ndarray, width: int) -> np.ndarray:
        """One row per neighbour."""
        out, places = np.zeros((len(contexts), width)), self.places(contexts)
        out[np.repeat(np.arange(len(contexts)), self.n[contexts]), self.at[places]] = self.weight[places]
        return out


def similarities(one: Side, other: Side, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The similarity of each word of one block to each of another: first word and matrix, strip by strip."""
    crowded = one.n * other.n > CROWDED * width * width
    many = np.flatnonzero(crowded)
    context = np.repeat(np.arange(len(one.n)), one.n)
    rare = np.flatnonzero(~crowded[context])
    rare = rare[np.argsort(one.at[rare], kind="stable")]
    context, weight = context[rare], one.weight[rare]
    ends = np.searchsorted(one.at[rare], np.arange(width + 1))
    for start in range(0, width, STRIP):
        alike = np.zeros((min(STRIP, width - start), width))
        for k in range(0, len(many), CONTEXTS_AT_ONCE):
            some = many[k:k + CONTEXTS_AT_ONCE]
            alike += one.as_matrix(some, width)[:, start:start + STRIP].T @ other.as_matrix(some, width)
        for i, row in enumerate(alike, start):
            own = slice(ends[i], ends[i + 1])
            places = other.places(context[own])
            row += np.bincount(other.at[places], other.weight[places] * np.repeat(weight[own], other.n[context[own]]),
                               minlength=width)
        yield start, alike


def largest(keys: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest numbers of each row, in no order."""
    return np.partition(keys, -k, axis=1)[:, -k:] if keys.shape[1] > k else keys


def related_words(docs: DataFrame, min_neighbours: int = MIN_NEIGHBOURS, k: int = DEFAULT_K,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, position, related, similarity: the ``k`` common words used most like each common word.

    Common words have ``min_neighbours`` neighbours or more, over all places.
    Only similarities above 0 are listed, ties in the order of ``related``.
    """
    weights = materialize(context_weights(docs, min_neighbours), "context-weights")
    words = materialize(weights.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")), "common-words")
    n_words = words.count()
    blocks = max(1, math.ceil(n_words / block_words), min(LEAST_BLOCKS, n_words // SMALL_BLOCK))
    words = materialize(
        words.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
        .withColumn("at", F.row_number().over(Window.partitionBy("block").orderBy("word")) - 1), "word-blocks")
    width = (words.agg(F.max("at")).first()[0] or 0) + 1

    def ranked(alike: np.ndarray, first: int) -> np.ndarray:
        """Numbers that order each row by similarity and then by word, the closest word having the largest."""
        return (np.rint(alike * DIGITS).astype(np.int64) * width
                + (width - 1 - first - np.arange(alike.shape[1])))

    def listed(keys: np.ndarray, first: int, block: int, other: int) -> pa.RecordBatch:
        at, place = np.nonzero(keys >= width)
        found = keys[at, place]
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(at), block), pa.int32()), "at": pa.array(at + first, pa.int32()),
            "other": pa.array(np.full(len(at), other), pa.int32()),
            "other_at": pa.array(width - 1 - found % width, pa.int32()), "similarity": found // width / DIGITS})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = pa.Table.from_batches(batches)
        block, other = met["block"][0].as_py(), met["other"][0].as_py()
        sides = Side(met["at"], met["weight"]), Side(met["other_at"], met["other_weight"])
        turned = np.zeros((width, 0), np.int64)
        for start, alike in similarities(*sides, width):
            if block == other:
                np.fill_diagonal(alike[:, start:], 0)
            else:
                turned = largest(np.hstack([turned, ranked(alike.T, start)]), k)
            yield listed(largest(ranked(alike, 0), k), start, block, other)
        yield listed(turned, 0, other, block)

    item = F.struct("at", (F.col("weight") / F.col("norm")).alias("weight"))
    # One row per neighbour and block: at most a block's words in a list.
    sides = materialize(weights.join(words, "word").groupBy("context", "block")
                        .agg(F.collect_list(item).alias("items"))
                        .select("context", "block", "items.at", "items.weight"), "block-contexts")
    others = sides.toDF("context", "other", "other_at", "other_weight")
    near = (sides.join(others, "context").where("block <= other").drop("context").groupBy("block", "other")
            .applyInArrow(compare, "block int, at int, other int, other_at int, similarity double"))
    names = words.select("block", "at", "word")
    best = Window.partitionBy("word").orderBy(F.desc("similarity"), "related")
    return (near.join(names, ["block", "at"])
            .join(names.toDF("other", "other_at", "related"), ["other", "other_at"])
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("word", "position", "related", "similarity"))


RELATED_WORDS_SQL = f"""WITH pairs AS ({wp.PAIR_COUNTS_SQL}),
counts AS (
  SELECT word, context, sum(n) AS n
  FROM (SELECT word_a AS word, word_b AS context, pair_count AS n FROM pairs
        UNION ALL SELECT word_b, word_a, pair_count FROM pairs) GROUP BY word, context),
sums AS (SELECT word, sum(n) AS f FROM counts GROUP BY word),
weights AS (
  SELECT c.word, context, ln(n::DOUBLE * (SELECT sum(f) FROM sums) / (a.f::DOUBLE * b.f)) AS weight
  FROM counts c JOIN sums a ON a.word = c.word JOIN sums b ON b.word = context WHERE a.f >= 200),
units AS (
  SELECT word, context, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY word)) AS weight
  FROM weights WHERE weight > 0),
alike AS (
  SELECT a.word, b.word AS related, round(sum(a.weight * b.weight), 6) AS similarity
  FROM units a JOIN units b ON a.context = b.context AND a.word <> b.word GROUP BY ALL)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY similarity DESC, related) AS INT) AS position,
       related, similarity
FROM alike WHERE similarity > 0
QUALIFY row_number() OVER (PARTITION BY word ORDER BY similarity DESC, related) <= 10"""
