"""Flight queries over a folder of tables: each reads ``ontime`` and returns a lazy DataFrame.

Each function takes ``(spark, tables_dir)``; the scan is pruned to the columns
the operator touches, so a carrier query reads two of the table's 31 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import breaks, delays, forecast, itineraries, knock_on
from quarry.operators import flights as ops
from quarry.sources.tables import FLIGHT_COLUMNS, read_ontime


def carrier_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_on_time(read_ontime(spark, tables_dir))


def carrier_on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_on_time_rate(read_ontime(spark, tables_dir))


def carrier_on_time_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_on_time_extremes(read_ontime(spark, tables_dir))


def carrier_on_time_rate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_on_time_rate_extremes(read_ontime(spark, tables_dir))


def carrier_on_time_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_on_time_by_year(read_ontime(spark, tables_dir))


def yearly_on_time_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.yearly_on_time_extremes(read_ontime(spark, tables_dir))


def taxi_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.taxi_movements(read_ontime(spark, tables_dir))


def airport_avg_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.airport_avg_taxi(read_ontime(spark, tables_dir))


def airport_taxi_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.airport_taxi_extremes(read_ontime(spark, tables_dir))


def airport_taxi_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.airport_taxi_split(read_ontime(spark, tables_dir))


def airport_taxi_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.airport_taxi_by_year(read_ontime(spark, tables_dir))


def cancellation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancellation_counts(read_ontime(spark, tables_dir))


def top_cancellation_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_cancellation_reason(read_ontime(spark, tables_dir))


def cancellation_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancellation_counts_by_year(read_ontime(spark, tables_dir))


def flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flight_report(read_ontime(spark, tables_dir))


def progressive_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.progressive_on_time(read_ontime(spark, tables_dir))


def progressive_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.progressive_taxi(read_ontime(spark, tables_dir))


def progressive_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.progressive_cancellation(read_ontime(spark, tables_dir))


def carrier_cumulative_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_cumulative_totals(read_ontime(spark, tables_dir))


def airport_cumulative_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.airport_cumulative_totals(read_ontime(spark, tables_dir))


def ontime_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ontime_duplicates(read_ontime(spark, tables_dir), FLIGHT_COLUMNS)


def carrier_delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.carrier_delay_causes(read_ontime(spark, tables_dir))


def route_on_time_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.route_on_time_ranking(read_ontime(spark, tables_dir))


def best_time_to_fly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delays.best_time_to_fly(read_ontime(spark, tables_dir))


def late_arrival_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.late_arrival_forecast(read_ontime(spark, tables_dir))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knock_on.delay_propagation(read_ontime(spark, tables_dir), FLIGHT_COLUMNS)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knock_on.missed_connections(read_ontime(spark, tables_dir), FLIGHT_COLUMNS)


def runway_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knock_on.runway_congestion(read_ontime(spark, tables_dir), FLIGHT_COLUMNS)


def punctuality_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.punctuality_breaks(read_ontime(spark, tables_dir))


def fastest_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.fastest_itineraries(read_ontime(spark, tables_dir))
