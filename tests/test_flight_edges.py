"""Hand-worked flights: scores, tie orders, pooled taxi, empty codes, cumulative ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import flights as fl
from quarry.sources import raw_lines
from quarry.sources.tables import ONTIME_LINES_SCHEMA

# Made-up flights: year, carrier, arr_delay, origin, dest, taxi_in, taxi_out,
# cancelled, cancellation_code ('NA' is missing, '' an empty code).
ROWS = [
    ("2003", "AA", "5", "JFK", "LAX", "4", "20", "0", ""),
    ("2003", "AA", "6", "LAX", "JFK", "10", "8", "0", ""),
    ("2003", "PI", "30", "JFK", "ORD", "NA", "99", "0", ""),
    ("2004", "ML (1)", "-3", "ORD", "ORD", "0", "12", "0", ""),
    ("2004", "WN", "0", "BFF", "CYS", "1", "1", "0", ""),
    ("2004", "AA", "NA", "JFK", "LAX", "NA", "NA", "1", "B"),
    ("2004", "WN", "NA", "JFK", "LAX", "NA", "NA", "1", "A"),
    ("2004", "WN", "na", "JFK", "LAX", "NA", "NA", "1", "NA"),
    ("2004", "ZZ", "NA", "JFK", "LAX", "NA", "NA", "1", ""),
]


def _line(year, carrier, delay, origin, dest, taxi_in, taxi_out, cancelled, code):
    fields = [year, "1", "1", "1", "NA", "NA", "NA", "NA", carrier, "1", "NA", "NA", "NA",
              "NA", delay, "NA", origin, dest, "NA", taxi_in, taxi_out, cancelled, code, "0",
              "NA", "NA", "NA", "NA", "NA"]
    return ",".join(fields)


@pytest.fixture()
def flights(spark):
    lines = [(f"{r[0]}.csv", i + 1, _line(*r), None) for i, r in enumerate(ROWS)]
    return raw_lines.parse_flight_lines(spark.createDataFrame(lines, ONTIME_LINES_SCHEMA))


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_scores_and_rates(flights):
    scores = _by(fl.carrier_on_time(flights), "carrier", "on_time_score")
    assert scores == pytest.approx({"AA": 2 / 3, "PI": 0.5, "ML (1)": 1.0, "WN": 1.0})
    rates = _by(fl.carrier_on_time_rate(flights), "carrier", "on_time_rate")
    assert rates == pytest.approx({"AA": 0.5, "PI": 0.0, "ML (1)": 1.0, "WN": 1.0})


def _sides(df, key):
    rows = sorted(df.collect(), key=lambda r: (r["side"], r["position"]))
    return ([r[key] for r in rows if r["side"] == "highest"],
            [r[key] for r in rows if r["side"] == "lowest"])


def test_carrier_extremes_tie_orders(flights):
    assert _sides(fl.carrier_on_time_extremes(flights), "carrier") == \
        (["ML (1)", "WN", "AA"], ["PI", "AA", "WN"])


def test_pooled_taxi_and_extremes(flights):
    avg = _by(fl.airport_avg_taxi(flights), "airport", "avg_taxi")
    assert avg == pytest.approx({"JFK": 15.0, "LAX": 6.0, "ORD": 6.0, "BFF": 1.0, "CYS": 1.0})
    assert _sides(fl.airport_taxi_extremes(flights), "airport") == \
        (["JFK", "LAX", "ORD"], ["CYS", "BFF", "ORD"])


def test_empty_code_wins_the_tie(flights):
    top = fl.top_cancellation_reason(flights).collect()
    assert [(r["cancellation_code"], r["label"], r["n_cancelled"]) for r in top] == \
        [("", " : No Common Reason", 1)]
    without_zz = flights.where(F.col("unique_carrier") != "ZZ")
    assert fl.top_cancellation_reason(without_zz).first()["label"] == "A : Carrier"


def test_cumulative_ranges(flights):
    prog = fl.progressive_on_time(flights)
    through_2003 = prog.where("through_year = 2003")
    assert _sides(through_2003, "carrier") == (["AA", "PI"], ["PI", "AA"])
    lowest_2004 = prog.where("through_year = 2004 AND side = 'lowest' AND position = 1")
    assert lowest_2004.first()["carrier"] == "PI"
    cancel = fl.progressive_cancellation(flights)
    assert cancel.where("through_year = 2003").count() == 0
    assert cancel.where("through_year = 2004").first()["cancellation_code"] == ""
