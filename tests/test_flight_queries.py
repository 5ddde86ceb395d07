"""Flight queries against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from quarry.operators import delays, knock_on
from quarry.operators import flights as ops
from quarry.plans import flights as plans
from tests.oracle import assert_matches_sql

CASES = [
    (plans.carrier_on_time, ops.CARRIER_ON_TIME_SQL),
    (plans.carrier_on_time_rate, ops.CARRIER_ON_TIME_RATE_SQL),
    (plans.carrier_on_time_extremes, ops.CARRIER_ON_TIME_EXTREMES_SQL),
    (plans.carrier_on_time_rate_extremes, ops.CARRIER_ON_TIME_RATE_EXTREMES_SQL),
    (plans.carrier_on_time_by_year, ops.CARRIER_ON_TIME_BY_YEAR_SQL),
    (plans.yearly_on_time_extremes, ops.YEARLY_ON_TIME_EXTREMES_SQL),
    (plans.taxi_movements, ops.TAXI_MOVEMENTS_SQL),
    (plans.airport_avg_taxi, ops.AIRPORT_AVG_TAXI_SQL),
    (plans.airport_taxi_extremes, ops.AIRPORT_TAXI_EXTREMES_SQL),
    (plans.airport_taxi_split, ops.AIRPORT_TAXI_SPLIT_SQL),
    (plans.airport_taxi_by_year, ops.AIRPORT_TAXI_BY_YEAR_SQL),
    (plans.cancellation_counts, ops.CANCELLATION_COUNTS_SQL),
    (plans.top_cancellation_reason, ops.TOP_CANCELLATION_REASON_SQL),
    (plans.cancellation_counts_by_year, ops.CANCELLATION_COUNTS_BY_YEAR_SQL),
    (plans.flight_report, ops.FLIGHT_REPORT_SQL),
    (plans.progressive_on_time, ops.PROGRESSIVE_ON_TIME_SQL),
    (plans.progressive_taxi, ops.PROGRESSIVE_TAXI_SQL),
    (plans.progressive_cancellation, ops.PROGRESSIVE_CANCELLATION_SQL),
    (plans.carrier_cumulative_totals, ops.CARRIER_CUMULATIVE_TOTALS_SQL),
    (plans.airport_cumulative_totals, ops.AIRPORT_CUMULATIVE_TOTALS_SQL),
    (plans.ontime_duplicates, ops.ONTIME_DUPLICATES_SQL),
    (plans.carrier_delay_causes, delays.CARRIER_DELAY_CAUSES_SQL),
    (plans.route_on_time_ranking, delays.ROUTE_ON_TIME_RANKING_SQL),
    (plans.best_time_to_fly, delays.BEST_TIME_TO_FLY_SQL),
    (plans.delay_propagation, knock_on.DELAY_PROPAGATION_SQL),
    (plans.missed_connections, knock_on.MISSED_CONNECTIONS_SQL),
    (plans.runway_congestion, knock_on.RUNWAY_CONGESTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)
