"""Raw-line parsing against DuckDB SQL, plus hand-made edge lines."""

from __future__ import annotations

import pytest

from quarry.plans import raw as plans
from quarry.sources import raw_lines as rl
from quarry.sources.tables import DECK_LINES_SCHEMA, ONTIME_LINES_SCHEMA
from tests.oracle import assert_matches_sql

CASES = [
    (plans.load_flight_lines, rl.LOAD_FLIGHT_LINES_SQL),
    (plans.flight_line_rejects, rl.FLIGHT_LINE_REJECTS_SQL),
    (plans.flight_line_quality, rl.FLIGHT_LINE_QUALITY_SQL),
    (plans.load_deck_lines, rl.LOAD_DECK_LINES_SQL),
    (plans.deck_line_rejects, rl.DECK_LINE_REJECTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
          "FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,"
          "Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,"
          "WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay")


def _flight(carrier="AA", delay="5", code="", year="2004"):
    return ",".join([year, "1", "2", "5", "1200", "1200", "1300", "1300", carrier, "10", "na",
                     "60", "60", "50", delay, "0", "JFK", "LAX", "100", "4", "20", "0", code,
                     "0", "NA", "NA", "NA", "NA", "NA"])


def _lines(spark, rows):
    return spark.createDataFrame(
        [("f.csv", i + 1, r, None) for i, r in enumerate(rows)], ONTIME_LINES_SCHEMA)


def test_flight_line_edges(spark):
    rows = [HEADER + "\r", _flight() + "\r", "", "\r", HEADER.lower(), _flight(carrier="NA"),
            _flight(delay="12.0"), _flight(delay=""), _flight(delay="2147483648"),
            _flight(delay="-2147483648"), _flight(delay="nA"), "2004,1,2", _flight(code="NA"),
            _flight(delay=" 7"), _flight(delay="+7")]
    lines = _lines(spark, rows)
    good = {r["line_no"]: r for r in rl.parse_flight_lines(lines).collect()}
    assert sorted(good) == [2, 6, 10, 11, 13]
    assert good[2]["arr_delay"] == 5 and good[2]["cancellation_code"] == ""
    assert good[2]["tail_num"] is None
    assert good[6]["unique_carrier"] == "NA"
    assert good[10]["arr_delay"] == -2147483648
    assert good[11]["arr_delay"] is None
    assert good[13]["cancellation_code"] is None
    bad = {r["line_no"]: r["reason"] for r in rl.flight_line_rejects(lines).collect()}
    assert bad == {7: "bad_integer", 8: "bad_integer", 9: "bad_integer", 12: "field_count",
                   14: "bad_integer", 15: "bad_integer"}
    q = rl.flight_line_quality(lines).collect()[0]
    assert (q["n_lines"], q["n_blank"], q["n_header"], q["n_rows"], q["n_rejected"]) == \
        (15, 2, 2, 5, 6)


def test_strict_mode_fails_on_bad_line(spark):
    lines = _lines(spark, [_flight(), _flight(delay="5.0")])
    with pytest.raises(Exception, match=r"bad flight line f\.csv:2 \(bad_integer\)"):
        rl.parse_flight_lines(lines, mode="strict").collect()
    assert rl.parse_flight_lines(lines, mode="drop").count() == 1


def test_deck_line_edges(spark):
    rows = ["HEARTS\t7", "HEARTS\t7\r", "CLUBS 7", "SPADES\tQ", "SPADES\t7.0", "SPADES\t",
            "SPADES\t 7", "", "\r", "hearts\t5\textra", "JOKER\t-1"]
    lines = spark.createDataFrame([("d.txt", i + 1, r) for i, r in enumerate(rows)],
                                  DECK_LINES_SCHEMA)
    good = [(r["line_no"], r["suit"], r["card_rank"])
            for r in rl.parse_deck_lines(lines).orderBy("line_no").collect()]
    assert good == [(1, "HEARTS", 7), (2, "HEARTS", 7), (10, "hearts", 5), (11, "JOKER", -1)]
    bad = {r["line_no"]: r["reason"] for r in rl.deck_line_rejects(lines).collect()}
    assert bad == {3: "field_count", 4: "bad_rank", 5: "bad_rank", 6: "bad_rank", 7: "bad_rank"}
    # Tasks run in parallel, so the failing line is whichever bad one a task
    # meets first; it must be one of them.
    with pytest.raises(Exception, match=r"bad card line d\.txt:[34567] "):
        rl.parse_deck_lines(lines, mode="strict").collect()
