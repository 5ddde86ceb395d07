"""Arrival-delay percentiles from counts of every delay, which add up over months.

Delays are whole minutes, so the number of flights with each delay is an exact
summary of any group of flights. It is never larger than the flights
themselves, and summaries of several months or carriers combine by adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELAY_COUNTS = "flight_month string, level string, name string, dest string, arr_delay int, n long"


def delay_counts(flights: DataFrame) -> DataFrame:
    """Flights with each arrival delay, per flight month and carrier, and per flight month and route.

    Flights without an arrival delay are left out, and those without an origin
    or destination only for routes. Columns as in ``DELAY_COUNTS``.
    """
    def group(level, name, dest):
        return F.struct(F.lit(level).alias("level"), name.alias("name"), dest.alias("dest"))

    carrier = group("carrier", F.col("unique_carrier"), F.lit(""))
    route = group("route", F.col("origin"), F.col("dest"))
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    return (flights.where(F.col("arr_delay").isNotNull())
            .select(F.format_string("%04d-%02d", "year", "month").alias("flight_month"), "arr_delay",
                    F.explode(F.when(known, F.array(carrier, route)).otherwise(F.array(carrier))).alias("_group"))
            .select("flight_month", "_group.*", "arr_delay")
            .groupBy("flight_month", "level", "name", "dest", "arr_delay").agg(F.count("*").alias("n")))


def delay_percentiles(counts: DataFrame) -> DataFrame:
    """level, name, dest, n_flights, p50, p90, p99 per carrier, route and month.

    A percentile is the smallest delay that at least this share of the group's
    flights don't exceed.
    """
    months = counts.where(F.col("level") == "carrier").select(
        F.lit("month").alias("level"), F.col("flight_month").alias("name"), "dest", "arr_delay", "n")
    key = ["level", "name", "dest"]
    # At most one row for each delay in minutes, however many flights a group has.
    totals = (counts.drop("flight_month").unionByName(months)
              .groupBy(*key, "arr_delay").agg(F.sum("n").alias("n")))
    group = Window.partitionBy(*key)
    ranked = (totals.withColumn("upto", F.sum("n").over(group.orderBy("arr_delay")))
              .withColumn("total", F.sum("n").over(group)))

    def percentile(thousandths: int):
        return F.min(F.when(F.col("upto") * 1000 >= F.col("total") * thousandths, F.col("arr_delay")))

    return ranked.groupBy(*key).agg(
        F.sum("n").alias("n_flights"), percentile(500).alias("p50"), percentile(900).alias("p90"),
        percentile(990).alias("p99"))


DELAY_PERCENTILES_SQL = """
WITH groups AS (
  SELECT 'carrier' AS level, unique_carrier AS name, '' AS dest, arr_delay FROM ontime
  UNION ALL SELECT 'route', origin, dest, arr_delay FROM ontime WHERE origin IS NOT NULL AND dest IS NOT NULL
  UNION ALL SELECT 'month', printf('%04d-%02d', year, month), '', arr_delay FROM ontime),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY level, name, dest ORDER BY arr_delay) AS r,
         count(*) OVER (PARTITION BY level, name, dest) AS n
  FROM groups WHERE arr_delay IS NOT NULL)
SELECT level, name, dest, count(*) AS n_flights, min(arr_delay) FILTER (WHERE r * 1000 >= n * 500) AS p50,
       min(arr_delay) FILTER (WHERE r * 1000 >= n * 900) AS p90,
       min(arr_delay) FILTER (WHERE r * 1000 >= n * 990) AS p99
FROM ranked GROUP BY level, name, dest"""
