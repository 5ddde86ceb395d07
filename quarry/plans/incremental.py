"""Incremental loads over a folder of tables, each run into a fresh table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import percentiles
from quarry.session import scratch_path
from quarry.sources import incremental as inc
from quarry.sources.tables import read_ontime, read_ontime_lines


def append_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file, then run again: the rerun must add nothing."""
    root = scratch_path(spark, "flight-table")
    lines = read_ontime_lines(spark, tables_dir)
    inc.append_new_files(spark, lines, root)
    inc.append_new_files(spark, lines, root)
    return inc.read_flight_table(spark, root)


def yearly_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every year once, newest first, then rerun the newest year.

    The table is first dealt into one folder a year, so that each run reads the
    flights of its own year only.
    """
    root, deliveries = scratch_path(spark, "yearly-totals"), scratch_path(spark, "flights-by-year")
    needed = read_ontime(spark, tables_dir).select("unique_carrier", "arr_delay", "cancelled", "year")
    needed.write.partitionBy("year").parquet(deliveries)
    flights = spark.read.schema(needed.schema).parquet(deliveries)
    years = [r["year"] for r in flights.select("year").distinct()
             .where(F.col("year").isNotNull()).orderBy(F.col("year").desc()).collect()]
    for year in years:
        inc.upsert_year_totals(spark, flights, year, root)
    if years:
        inc.upsert_year_totals(spark, flights, years[0], root)
    return inc.read_year_totals(spark, root)


def delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise all months but the newest, add the newest by itself, and answer from the summaries."""
    root = scratch_path(spark, "delay-counts")
    flights = read_ontime(spark, tables_dir)
    month = F.struct("year", "month")
    newest = flights.agg(F.max(month).alias("m")).first()["m"]
    if newest is None:
        return percentiles.delay_percentiles(percentiles.delay_counts(flights))
    is_newest = (F.col("year") == newest["year"]) & (F.col("month") == newest["month"])
    inc.add_delay_counts(spark, flights.where(~is_newest), root)
    inc.add_delay_counts(spark, flights.where(is_newest), root)
    return percentiles.delay_percentiles(inc.read_delay_counts(spark, root))
