"""Physical plan shape: the properties the operators are designed around."""

from __future__ import annotations

import pytest

from quarry.operators import flights as fl
from quarry.plans import cards, flights, raw, text
from quarry.sources.tables import read_ontime


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]

QUERIES = [flights.flight_report, flights.progressive_on_time, flights.carrier_on_time_extremes,
           flights.airport_taxi_split, flights.ontime_duplicates, cards.missing_cards_report,
           cards.deck_completeness_summary, raw.load_flight_lines, raw.flight_line_quality,
           text.pair_relative_frequency, text.top_conditional_pairs, text.word_counts]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_row_python(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, (node, plan)


def test_flight_report_scans_the_flights_once(spark, sf0001):
    flights_df = read_ontime(spark, sf0001)
    totals = fl.flight_totals(flights_df)
    plan = plan_of(totals)
    assert plan.count("FileScan parquet") == 1, plan
    assert "ReadSchema: struct<unique_carrier:string,arr_delay:int,origin:string,dest:string," \
        "taxi_in:int,taxi_out:int" in plan, plan
    for unused in ("tail_num", "dep_time", "distance", "carrier_delay"):
        assert unused not in plan
    report = fl.flight_report(flights_df)
    assert "ontime.parquet" not in plan_of(report)


def test_filter_reaches_the_scan(spark, sf0001):
    df = fl.carrier_on_time(read_ontime(spark, sf0001).where("year = 2001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2001)" in plan, plan
    assert "ReadSchema: struct<year:int,unique_carrier:string,arr_delay:int>" in plan, plan


def test_top_k_is_take_ordered(spark, sf0001):
    df = text.top_conditional_pairs(spark, sf0001)
    assert "TakeOrderedAndProject" in plan_of(df)


def test_extremes_limit_rows_before_the_final_sort(spark, sf0001):
    df = flights.carrier_on_time_extremes(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject(limit=3" in plan, plan


def test_per_year_extremes_limit_rows_per_partition(spark, sf0001):
    df = flights.yearly_on_time_extremes(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_top_word_pairs_reads_the_written_pair_table_only(spark, sf0001):
    df = text.top_word_pairs(spark, sf0001)
    plan = plan_of(df)
    assert "corpus_docs.parquet" not in plan, plan
    assert "pair-tail-counts" in plan, plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, plan


@pytest.mark.parametrize("query", [cards.missing_cards_report, cards.suit_checksum, cards.checksum_disagreements,
                                   flights.carrier_cumulative_totals, flights.airport_cumulative_totals],
                         ids=lambda q: q.__name__)
def test_groups_that_are_filled_up_need_one_scan(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan, plan
