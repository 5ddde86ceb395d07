"""Document co-occurrence against DuckDB SQL and a brute-force count."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import cooccurrence as ops
from quarry.plans import text as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.document_keywords, ops.DOCUMENT_KEYWORDS_SQL),
    (plans.word_document_counts, ops.WORD_DOCUMENT_COUNTS_SQL),
    (plans.document_pair_counts, ops.DOCUMENT_PAIR_COUNTS_SQL),
    (plans.top_document_pairs, ops.TOP_DOCUMENT_PAIRS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_small_blocks_match_brute_force(spark):
    docs = [
        (1, "alpha beta gamma\nbeta delta"),
        (2, "alpha beta"),
        (3, "gamma delta alpha-beta"),
        (4, None),
        (5, ""),
        (6, "beta gamma delta epsilon zeta eta"),
        (7, "beta"),
    ]
    schema = T.StructType([T.StructField("doc_id", T.LongType()),
                           T.StructField("text", T.StringType())])
    df = spark.createDataFrame(docs, schema)
    expected = Counter()
    for _, text in docs:
        if text is None:
            continue
        words = {w for line in text.splitlines() for w in
                 "".join(ch for ch in line.strip().lower() if ch in "abcdefghijklmnopqrstuvwxyz _+")
                 .split(" ") if len(w) >= 2}
        for a, b in itertools.permutations(sorted(words), 2):
            expected[(a, b)] += 1
    for block in (2, 3, 512):
        got = {(r["word_a"], r["word_b"]): r["pair_count"]
               for r in ops.document_pair_counts(df, min_docs=1, block_size=block,
                                                 salts=3).collect()}
        assert got == dict(expected), block


def test_approx_document_pairs_bounds(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/corpus_docs.parquet")
    md = ops.default_min_docs(docs)
    exact = {(r["word_a"], r["word_b"]): r["pair_count"]
             for r in ops.document_pair_counts(docs, min_docs=max(int(0.8 * md), 1)).collect()}
    got = {(r["word_a"], r["word_b"]): r["est_docs"]
           for r in ops.approx_document_pair_counts(docs).collect()}
    for pair, est in got.items():
        assert got[(pair[1], pair[0])] == est
        assert pair in exact and abs(est - exact[pair]) <= 0.1 * exact[pair]
    for pair, c in exact.items():
        if c >= 1.2 * md:
            assert pair in got


def test_sampled_document_pairs_keep_their_bounds(spark):
    # Made-up documents: the k-th word is in k fifths of them, drawn apart from the other words.
    names = ["ab", "cd", "ef", "gh", "ij"]
    docs = spark.range(60000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(
        F.when(F.xxhash64("id", F.lit(k)) % 10 < 2 * k, name) for k, name in enumerate(names, 1))).alias("text"))
    exact = {(r["word_a"], r["word_b"]): r["pair_count"]
             for r in ops.document_pair_counts(docs, min_docs=1).collect()}
    got = {(r["word_a"], r["word_b"]): r["est_docs"]
           for r in ops.approx_document_pair_counts(docs, min_docs=30000, error=0.1).collect()}
    assert {p for p, n in exact.items() if n >= 36000} <= set(got) <= {p for p, n in exact.items() if n >= 24000}
    assert got and all(abs(n - exact[p]) <= 0.1 * exact[p] and got[p[::-1]] == n for p, n in got.items())
    assert any(n != exact[p] for p, n in got.items())


def test_block_size_does_not_change_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/corpus_docs.parquet")
    whole = ops.document_pair_counts(docs, min_docs=20)
    blocked = ops.document_pair_counts(docs, min_docs=20, block_size=64)
    assert whole.count() == blocked.count() > 0
    assert whole.exceptAll(blocked).count() == 0
