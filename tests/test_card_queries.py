"""Card completeness queries against DuckDB SQL, plus hand-worked decks."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from quarry.operators import completeness as ops
from quarry.plans import cards as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.missing_cards_report, ops.MISSING_CARDS_REPORT_SQL),
    (plans.suit_holdings, ops.SUIT_HOLDINGS_SQL),
    (plans.expected_cards, ops.EXPECTED_CARDS_SQL),
    (plans.missing_card_rows, ops.MISSING_CARD_ROWS_SQL),
    (plans.missing_ranks, ops.MISSING_RANKS_SQL),
    (plans.suit_checksum, ops.SUIT_CHECKSUM_SQL),
    (plans.checksum_disagreements, ops.CHECKSUM_DISAGREEMENTS_SQL),
    (plans.deck_completeness_summary, ops.DECK_COMPLETENESS_SUMMARY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


SCHEMA = T.StructType([T.StructField("deck_id", T.LongType()),
                       T.StructField("suit", T.StringType()),
                       T.StructField("card_rank", T.IntegerType())])


def _cards(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_single_deck_golden(spark):
    # A full deck less clubs 7, 8, 10, 11 and hearts 2, 6.
    gone = {("CLUBS", 7), ("CLUBS", 8), ("CLUBS", 10), ("CLUBS", 11), ("HEARTS", 2), ("HEARTS", 6)}
    rows = [(1, s, r) for s in ops.STANDARD_SUITS for r in range(1, 14) if (s, r) not in gone]
    out = {r["suit"]: r["missing"] for r in ops.missing_cards_report(_cards(spark, rows)).collect()}
    assert out == {"CLUBS": "7  8  10  11 ", "DIAMONDS": ops.NOTHING_MISSING,
                   "HEARTS": "2  6 ", "SPADES": ops.NOTHING_MISSING}


def test_unknown_suit_and_absent_suits(spark):
    rows = [(7, "hearts", 5)]
    out = {r["suit"]: r["n_missing"] for r in ops.missing_ranks(_cards(spark, rows)).collect()}
    assert out == {"CLUBS": 13, "DIAMONDS": 13, "HEARTS": 13, "SPADES": 13, "hearts": 12}


def test_checksum_hides_gap(spark):
    rows = [(3, "CLUBS", r) for r in range(2, 14)] + [(3, "CLUBS", 13)]
    check = {r["suit"]: (r["rank_sum"], r["checksum_complete"])
             for r in ops.suit_checksum(_cards(spark, rows)).collect()}
    assert check["CLUBS"] == (103, True)
    dis = ops.checksum_disagreements(_cards(spark, rows)).collect()
    assert [(r["suit"], r["n_missing"]) for r in dis] == [("CLUBS", 1)]


def test_empty_input_gives_no_rows(spark):
    assert ops.missing_cards_report(_cards(spark, [])).count() == 0


def test_held_and_missing_partition_expected(spark, sf001):
    exp = plans.expected_cards(spark, sf001)
    missing = plans.missing_card_rows(spark, sf001)
    cards = spark.read.parquet(f"{sf001}/deck_cards.parquet")
    held = cards.select("deck_id", "suit", "card_rank").distinct().join(
        exp, ["deck_id", "suit", "card_rank"], "left_semi")
    assert held.count() + missing.count() == exp.count()
    assert missing.join(held, ["deck_id", "suit", "card_rank"], "left_semi").count() == 0
