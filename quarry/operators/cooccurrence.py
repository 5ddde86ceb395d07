"""Document co-occurrence: how many documents hold both of two different words.

The words of a document are its distinct tokens over all its lines (single
token lines included). For an ordered pair (a, b), a != b, ``pair_count`` is
the number of documents holding both; ``a_total(a)`` is the sum, over the
documents holding a, of their distinct word count minus one, so
``rel_freq = pair_count / a_total`` sums to 1 over a's partners.

Exact counting without per-document pair rows
---------------------------------------------
Only pairs seen in at least ``min_docs`` documents are returned, and a pair
can reach that only if both words do, so only *frequent* words (n_docs >=
min_docs) take part. Their number F is bounded by the data's shape, not its
size: F * min_docs <= sum of distinct words per document, so with the default
min_docs = 10% of the documents, F is at most ten times the mean document
vocabulary. That bound is what makes the frequent-word index safe to broadcast.

The counts are the matrix product C = A^T A of the document-by-frequent-word
incidence matrix A. Each document becomes one row of its sorted frequent-word
indices. When the frequent vocabulary is small enough, every task multiplies
its own documents' dense 0/1 rows with numpy (BLAS) into one accumulator.
Otherwise words are cut into index blocks of ``block_size``; each document
sends one row per pair of blocks it touches, salted by a hash of the document
id so no block pair lands in one task, and each (block pair, salt) group is
multiplied the same way. Either way the only rows that leave a task are its
non-zero partial counts, and a grouped sum over (i, j) adds them up with
partial aggregation.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import clean_line, split_lines, tokenize
from quarry.session import materialize
from quarry.sources.tables import spread

DEFAULT_DOC_SHARE = 0.1
DEFAULT_BLOCK_SIZE = 512
DEFAULT_K = 100
DEFAULT_ERROR = 0.1


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id, word: the distinct tokens of each document over all its lines.

    ``doc_id`` is unique, so repeats are removed within each row.
    """
    tokens = F.flatten(F.transform(split_lines(F.col("text")), lambda line: tokenize(clean_line(line))))
    return spread(docs).select("doc_id", F.explode(F.array_distinct(tokens)).alias("word"))


def shared_document_words(docs: DataFrame) -> DataFrame:
    """``document_words`` written once as a table in the work folder.

    Co-occurrence queries read the (document, word) table three or four
    times (threshold, frequent words, incidence rows, marginals); writing it
    once keeps the corpus from being re-tokenized for each.
    """
    return materialize(document_words(docs), "document-words")


def word_document_counts(docs: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """word, n_docs, a_total: documents holding the word and their co-occurrence total.

    ``words`` may pass a precomputed ``document_words`` table.
    """
    dw = words if words is not None else document_words(docs)
    sizes = dw.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n_words"))
    return (dw.join(sizes, "doc_id")
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.sum(F.col("_n_words") - 1).alias("a_total")))


def min_docs_from_words(words: DataFrame, share: float = DEFAULT_DOC_SHARE) -> int:
    """ceil(share x documents holding a token), from a ``document_words`` table."""
    n = words.select("doc_id").distinct().count()
    return int(math.ceil(Fraction(str(share)) * n))


def default_min_docs(docs: DataFrame, share: float = DEFAULT_DOC_SHARE) -> int:
    """ceil(share x documents with at least one token), as a plain integer."""
    return min_docs_from_words(document_words(docs), share)


def _frequent_word_index(dw: DataFrame, min_docs: int) -> DataFrame:
    """word, idx (0-based, in word order) for words found in >= min_docs documents."""
    frequent = (dw.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_docs).select("word"))
    return frequent.select(
        "word", (F.row_number().over(Window.orderBy("word")) - 1).cast("int").alias("idx"))


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


def _block_products(block_size: int):
    """Per-task kernel: sums A_i^T A_j over rows sorted by (bi, bj, salt)."""

    def run(batches):
        import numpy as np
        import pandas as pd

        state = {"key": None, "acc": None}

        def flush():
            if state["acc"] is None:
                return None
            bi, bj, _ = state["key"]
            acc = state["acc"]
            if bi == bj:
                acc = np.triu(acc, 1)
            r, c = np.nonzero(acc)
            state["acc"] = None
            if len(r) == 0:
                return None
            return pd.DataFrame({"i": (r + bi * block_size).astype("int32"),
                                 "j": (c + bj * block_size).astype("int32"),
                                 "n": acc[r, c].astype("int64")})

        def incidence(lists, base):
            lens = np.fromiter((len(x) for x in lists), dtype=np.int64, count=len(lists))
            m = np.zeros((len(lists), block_size), dtype=np.float32)
            if lens.sum():
                rows = np.repeat(np.arange(len(lists)), lens)
                cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in lists]) - base
                m[rows, cols] = 1.0
            return m

        for pdf in batches:
            for key, g in pdf.groupby(["bi", "bj", "salt"], sort=False):
                key = tuple(int(x) for x in key)
                if key != state["key"]:
                    out = flush()
                    if out is not None:
                        yield out
                    state["key"] = key
                    state["acc"] = np.zeros((block_size, block_size), dtype=np.float64)
                bi, bj, _ = key
                a = incidence(list(g["ia"]), bi * block_size)
                b = a if bi == bj else incidence(list(g["ib"]), bj * block_size)
                state["acc"] += (a.T @ b).astype(np.float64)
        out = flush()
        if out is not None:
            yield out

    return run


def document_pair_counts(docs: DataFrame, min_docs: int | None = None,
                         block_size: int = DEFAULT_BLOCK_SIZE,
                         salts: int | None = None,
                         words: DataFrame | None = None) -> DataFrame:
    """word_a, word_b, pair_count for ordered pairs of different words in >= min_docs documents.

    ``words`` may pass a precomputed ``document_words`` table. Each document
    becomes one row of its sorted frequent-word indices (one grouping by
    document), which is split into salted pairs of vocabulary blocks.
    """
    spark = docs.sparkSession
    dw = words if words is not None else shared_document_words(docs)
    if min_docs is None:
        min_docs = min_docs_from_words(dw)
    min_docs = max(int(min_docs), 1)
    if salts is None:
        salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = materialize(_frequent_word_index(dw, min_docs), "frequent-words")
    # The index is as large as min_docs lets it be, so Spark checks its size before broadcasting.
    per_doc = (dw.join(index, "word")
               .groupBy("doc_id").agg(F.array_sort(F.collect_list("idx")).alias("idxs")))
    blocks = F.array_distinct(F.transform("idxs", lambda i: (i / block_size).cast("int")))

    def in_block(b):
        return F.filter(F.col("idxs"), lambda i: (i / block_size).cast("int") == b)

    pairs_of_blocks = F.flatten(F.transform(
        blocks, lambda x: F.transform(
            F.filter(blocks, lambda y: y >= x),
            lambda y: F.struct(x.alias("bi"), y.alias("bj"),
                               in_block(x).alias("ia"), in_block(y).alias("ib")))))
    rows = (per_doc.select(
                F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
                F.inline(pairs_of_blocks))
            .repartition(salts, "bi", "bj", "salt")
            .sortWithinPartitions("bi", "bj", "salt"))
    partial = rows.select("bi", "bj", "salt", "ia", "ib").mapInPandas(
        _block_products(block_size), _PARTIAL_SCHEMA)
    counts = (partial.groupBy("i", "j").agg(F.sum("n").alias("pair_count"))
              .where(F.col("pair_count") >= min_docs))
    ia = index.select(F.col("idx").alias("i"), F.col("word").alias("wi"))
    ja = index.select(F.col("idx").alias("j"), F.col("word").alias("wj"))
    named = counts.join(ia, "i").join(ja, "j")
    forward = named.select(F.col("wi").alias("word_a"), F.col("wj").alias("word_b"), "pair_count")
    backward = named.select(F.col("wj").alias("word_a"), F.col("wi").alias("word_b"), "pair_count")
    return forward.unionByName(backward)


def top_document_pairs(docs: DataFrame, min_docs: int | None = None,
                       k: int = DEFAULT_K) -> DataFrame:
    """word_a, word_b, pair_count, a_total, rel_freq: the k pairs with the largest rel_freq."""
    dw = shared_document_words(docs)
    if min_docs is None:
        min_docs = min_docs_from_words(dw)
    pairs = document_pair_counts(docs, min_docs, words=dw)
    totals = word_document_counts(docs, words=dw).select(F.col("word").alias("word_a"),
                                                         "a_total")
    return (pairs.join(totals, "word_a")
            .select("word_a", "word_b", "pair_count", "a_total",
                    (F.col("pair_count") / F.col("a_total")).alias("rel_freq"))
            .orderBy(F.col("rel_freq").desc(), F.col("word_a"), F.col("word_b"))
            .limit(k))


_DOC_WORDS_SQL = r"""lines AS (
  SELECT doc_id, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line
  FROM corpus_docs WHERE text IS NOT NULL),
toks AS (
  SELECT doc_id, unnest(list_filter(string_split(
           regexp_replace(lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                          '[^a-z _+]', '', 'g'), ' '), lambda x: length(x) >= 2)) AS word
  FROM lines),
dw AS (SELECT DISTINCT doc_id, word FROM toks),
sizes AS (SELECT doc_id, count(*) AS n_words FROM dw GROUP BY doc_id),
wdc AS (SELECT word, CAST(count(*) AS BIGINT) AS n_docs,
               CAST(sum(n_words - 1) AS BIGINT) AS a_total
        FROM dw JOIN sizes USING (doc_id) GROUP BY word),
md AS (SELECT CAST(ceil(0.1 * count(*)) AS BIGINT) AS min_docs FROM sizes),
fw AS (SELECT dw.* FROM dw JOIN wdc USING (word) WHERE wdc.n_docs >= (SELECT min_docs FROM md)),
dpc AS (SELECT x.word AS word_a, y.word AS word_b, CAST(count(*) AS BIGINT) AS pair_count
        FROM fw x JOIN fw y ON x.doc_id = y.doc_id AND x.word <> y.word
        GROUP BY x.word, y.word
        HAVING count(*) >= (SELECT min_docs FROM md))"""

WORD_DOCUMENT_COUNTS_SQL = f"WITH {_DOC_WORDS_SQL} SELECT word, n_docs, a_total FROM wdc"

DOCUMENT_PAIR_COUNTS_SQL = f"WITH {_DOC_WORDS_SQL} SELECT word_a, word_b, pair_count FROM dpc"

TOP_DOCUMENT_PAIRS_SQL = f"""WITH {_DOC_WORDS_SQL}
SELECT d.word_a, d.word_b, d.pair_count, w.a_total, d.pair_count / w.a_total AS rel_freq
FROM dpc d JOIN wdc w ON w.word = d.word_a
ORDER BY rel_freq DESC, d.word_a, d.word_b LIMIT 100"""


def approx_document_pair_counts(docs: DataFrame, min_docs: int | None = None,
                                error: float = DEFAULT_ERROR) -> DataFrame:
    """word_a, word_b, est_docs for ordered pairs of words estimated to share ``min_docs`` documents.

    Pairs are counted in a random share of the documents, drawn by a hash of
    their ids. The share is so large that ``error``, relative to the true count,
    is at least six standard deviations for every pair in 0.8 x ``min_docs``
    documents or more. The pairs to count thus depend on ``error`` and on how
    frequent a pair must be, not on the size of the corpus; a corpus too small
    to draw from is counted whole. The default ``min_docs`` counts all documents.
    """
    if min_docs is None:
        min_docs = default_min_docs(docs)
    min_docs = max(int(min_docs), 1)
    share = min(1.0, (6 / error) ** 2 / (0.8 * min_docs))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))
    counts = document_pair_counts(docs.where(drawn), math.ceil(share * min_docs))
    return counts.select("word_a", "word_b", (F.col("pair_count") / share).alias("est_docs"))


def document_keywords(docs: DataFrame, min_docs: int = 5, k: int = 10) -> DataFrame:
    """doc_id, position, word, tf, df, score: the k words that set each document apart.

    The score is a word's occurrences in the document times the logarithm of how
    rare it is among the documents that hold any word. Only words found in at
    least ``min_docs`` documents are listed.
    """
    tokens = F.flatten(F.transform(split_lines(F.col("text")), lambda line: tokenize(clean_line(line))))
    counts = materialize(spread(docs).select("doc_id", F.explode(tokens).alias("word"))
                         .groupBy("doc_id", "word").agg(F.count("*").alias("tf")), "document-word-counts")
    total = counts.select("doc_id").distinct().count()
    held = counts.groupBy("word").agg(F.count("*").alias("df")).where(F.col("df") >= min_docs)
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return (counts.join(held, "word")
            .withColumn("score", F.round(F.col("tf") * F.log(F.lit(total) / F.col("df")), 6)).where("score > 0")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("doc_id", "position", "word", "tf", "df", "score"))


DOCUMENT_KEYWORDS_SQL = f"""WITH {_DOC_WORDS_SQL}, tfs AS (
  SELECT doc_id, word, CAST(count(*) AS BIGINT) AS tf FROM toks GROUP BY doc_id, word),
scored AS (
  SELECT doc_id, word, tf, n_docs AS df, round(tf * ln((SELECT count(*) FROM sizes) / n_docs), 6) AS score
  FROM tfs JOIN wdc USING (word) WHERE n_docs >= 5)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INT) AS position,
       word, tf, df, score
FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) <= 10"""
