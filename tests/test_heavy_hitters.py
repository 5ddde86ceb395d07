"""Approximate top pairs: the stated error bounds against exact counts."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import types as T

from quarry.operators import heavy_hitters as hh
from quarry.operators import word_pairs as wp
from quarry.sources.tables import read_corpus


def _check_bounds(docs, n, epsilon):
    exact = {(r["word_a"], r["word_b"]): r["pair_count"]
             for r in wp.pair_counts(docs).collect()}
    total = sum(exact.values())
    e = float(Fraction(epsilon) * total)
    counts = sorted(exact.values(), reverse=True)
    t = counts[min(n, len(counts)) - 1]
    got = {(r["word_a"], r["word_b"]): r["est_count"]
           for r in hh.approx_top_pairs_by_count(docs, n, epsilon).collect()}
    assert len(got) <= n
    for pair, est in got.items():
        assert est == int(est)
        assert exact[pair] <= est <= exact[pair] + e, (pair, exact[pair], est, e)
        assert exact[pair] >= t - 2 * e
    for pair, c in exact.items():
        if c >= t + 2 * e:
            assert pair in got, (pair, c)
    if e < 1:
        assert all(got[p] == exact[p] for p in got)
    return e


@pytest.mark.parametrize("epsilon", ["0.0001", "0.001", "0.01"])
def test_bounds_on_corpus(spark, sf001, epsilon):
    _check_bounds(read_corpus(spark, sf001), 1000, epsilon)


def test_bounds_on_odd_rows(spark, odd):
    _check_bounds(read_corpus(spark, odd), 50, "0.001")


def test_small_corpus_is_exact(spark):
    # Made-up lines for the test.
    docs = spark.createDataFrame(
        [(1, "new york new york\nthe cat the cat the"), (2, "new york"), (3, None), (4, "a")],
        T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]))
    got = {(r["word_a"], r["word_b"]): r["est_count"]
           for r in hh.approx_top_pairs_by_count(docs, 3).collect()}
    assert got == {("new", "york"): 3.0, ("the", "cat"): 2.0, ("cat", "the"): 2.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    import os
    docs = read_corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    totals = wp.corpus_token_totals(docs).first()
    words = wp.approx_distinct_words(docs).first()["est_distinct_words"]
    pairs = wp.approx_distinct_pairs(docs).first()["est_distinct_pairs"]
    assert abs(words - totals["n_distinct_words"]) <= 0.05 * totals["n_distinct_words"]
    assert abs(pairs - totals["n_distinct_pairs"]) <= 0.05 * totals["n_distinct_pairs"]
