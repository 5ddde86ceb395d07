"""Word-pair queries against DuckDB SQL, plus hand-worked lines."""

from __future__ import annotations

import pytest

from quarry.operators import word_pairs as ops
from quarry.operators import word_pairs as wp
from quarry.plans import text as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.normalized_lines, ops.NORMALIZED_LINES_SQL),
    (plans.tokenized_lines, ops.TOKENIZED_LINES_SQL),
    (plans.word_occurrences, ops.WORD_OCCURRENCES_SQL),
    (plans.adjacent_pairs, ops.ADJACENT_PAIRS_SQL),
    (plans.word_counts, ops.WORD_COUNTS_SQL),
    (plans.pair_counts, ops.PAIR_COUNTS_SQL),
    (plans.scored_word_pairs, ops.SCORED_WORD_PAIRS_SQL),
    (plans.top_pairs_by_count, ops.TOP_PAIRS_BY_COUNT_SQL),
    (plans.top_word_pairs, ops.TOP_WORD_PAIRS_SQL),
    (plans.pair_relative_frequency, ops.PAIR_RELATIVE_FREQUENCY_SQL),
    (plans.top_conditional_pairs, ops.TOP_CONDITIONAL_PAIRS_SQL),
    (plans.corpus_token_totals, ops.CORPUS_TOKEN_TOTALS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_cleaning_matches_unicode_lowercasing(spark):
    # Made-up lines covering letters whose lower-case forms are unusual.
    lines = ["New York, a new-york NEW york!", "c++ image_width\tpx 42", "new café",
             "İstanbul Kelvin ÉCOLE STRASSE ẞ Ⅰ ＡBC",
             "  \t trimmed \x01", "ǅemal ǈjubljana ﬁne"]
    df = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    got = [r["clean"] for r in wp.normalized_lines(df).orderBy("line_no").collect()]
    allowed = set("abcdefghijklmnopqrstuvwxyz _+")
    expected = ["".join(ch for ch in line.strip("".join(map(chr, range(33)))).lower()
                        if ch in allowed) for line in lines]
    assert got == expected


def _worked_docs(spark):
    # Made-up lines: punctuation, a hyphen, a single-token line, a tab, digits,
    # an accented letter and an empty line.
    text = "\n".join(["New York, a new-york NEW york!", "new", "c++ image_width\tpx 42",
                      "new café", ""])
    return spark.createDataFrame([(1, text)], "doc_id long, text string")


def test_hand_worked_pairs(spark):
    docs = _worked_docs(spark)
    scored = {(r.word_a, r.word_b): (r.pair_count, r.word_count, r.score)
              for r in wp.scored_word_pairs(docs).collect()}
    assert scored == {("new", "york"): (2, 3, 2.0), ("york", "newyork"): (1, 2, 1.0),
                      ("new", "caf"): (1, 3, 0.5), ("c++", "image_widthpx"): (1, 1, 0.0),
                      ("newyork", "new"): (1, 1, 0.0)}
    rel = {(r.word_a, r.word_b): r.rel_freq for r in wp.pair_relative_frequency(docs).collect()}
    assert rel == pytest.approx({("new", "york"): 2 / 3, ("york", "newyork"): 1.0,
                                 ("new", "caf"): 1 / 3, ("c++", "image_widthpx"): 1.0,
                                 ("newyork", "new"): 1.0})
    top = [(r.word_a, r.word_b) for r in wp.top_word_pairs(docs, candidates=2).collect()]
    assert top == [("new", "york"), ("c++", "image_widthpx")]
