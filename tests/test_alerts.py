"""Punctuality alerts: the same however the records are cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from quarry.sources.tables import ONTIME_SCHEMA
from quarry.streaming import alerts
from tests.oracle import assert_matches_sql


def flights(seed: int) -> list[dict]:
    """Made-up records of three carriers with a gap and a late month, in order of arrival."""
    rng = random.Random(seed)
    rows = []
    for _ in range(1500):
        day = rng.choice([*range(0, 140), *range(230, 330)])
        carrier = rng.choice(["AA", "AA", "ZZ", None])
        date = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        late = rng.random() < (0.6 if 60 <= day < 90 or day > 290 else 0.2)
        # Whole days, so that many records arrive at once and some exactly when their day closes.
        rows.append(dict(year=date.year, month=date.month, day_of_month=date.day, unique_carrier=carrier,
                         arr_delay=rng.choice([None, *[30 if late else 5] * 9]),
                         loaded_at=date + dt.timedelta(days=rng.choice([1, 20, 59, 60, 61]))))
    rows.append(dict(rows[0], month=2, day_of_month=30))
    return sorted(rows, key=lambda r: r["loaded_at"])


@pytest.mark.parametrize("cuts", [[], [700], [1, 2, 400, 401, 900, 1300]])
def test_batches_do_not_matter(spark, scratch, cuts):
    rows = [tuple(r.get(name) for name in ONTIME_SCHEMA.names) for r in flights(5)]
    spark.createDataFrame(rows, ONTIME_SCHEMA).write.parquet(os.path.join(scratch, "whole"))
    landing = os.path.join(scratch, "landing")
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[start:end], ONTIME_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = alerts.run_punctuality_alerts(spark.readStream.schema(ONTIME_SCHEMA).parquet(landing),
                                              os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    assert found.count() >= 4
    whole = f"(SELECT * FROM read_parquet('{scratch}/whole/*.parquet'))"
    assert_matches_sql(found, alerts.PUNCTUALITY_ALERTS_SQL.replace("FROM ontime", f"FROM {whole}"), scratch)


def test_a_rise_of_exactly_a_tenth_is_no_alert():
    days, n = np.array([0, 30]), np.array([10, 10])
    assert alerts.judge(days, n, np.array([2, 3]), 0, 80) == []
    assert alerts.judge(days, n, np.array([2, 4]), 0, 80) == [(30, 0.4, 0.2)]
    assert alerts.judge(days, n, np.array([2, 4]), 31, 80) == []
