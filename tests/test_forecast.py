"""Late-arrival forecast: better than a constant guess, and defined for odd flights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.forecast import late_arrival_forecast
from quarry.sources.tables import read_ontime

COLUMNS = ("year int, month int, day_of_month int, unique_carrier string, flight_num int, "
           "origin string, dest string, dep_delay int, arr_delay int")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_beats_the_late_share_of_earlier_years(spark, request, tables):
    flights = read_ontime(spark, request.getfixturevalue(tables)).where(
        "dep_delay is not null and arr_delay is not null")
    scored = late_arrival_forecast(flights).cache()
    newest = scored.first()["year"]
    assert scored.count() == flights.where(F.col("year") == newest).count() >= 400
    late = (F.col("arr_delay") > 5).cast("double")
    share = flights.where(F.col("year") < newest).agg(F.avg(late)).first()[0]
    ours, constant = scored.agg(F.avg((late - F.col("late_probability")) ** 2),
                                F.avg((late - share) ** 2)).first()
    assert ours <= 0.8 * constant


def test_new_and_missing_carriers_keep_their_rows(spark):
    past = [(2000, 1, 1, "AA", 1, "A", "B", 0, delay) for delay in (0, 0, 0, 9)]
    new = [(2001, 1, 1, carrier, None, None, "B", delay, 0)
           for carrier in ("AA", "ZZ", None) for delay in (0, 0, 500)]
    out = late_arrival_forecast(spark.createDataFrame(past + new, COLUMNS)).collect()
    assert len(out) == 9 and all(r.late_probability == 0.25 for r in out)
    assert late_arrival_forecast(spark.createDataFrame(past, COLUMNS)).count() == 0
    assert late_arrival_forecast(spark.createDataFrame([], COLUMNS)).count() == 0
