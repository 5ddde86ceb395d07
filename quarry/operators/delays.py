"""Causes of delay, and punctuality by route and by time of travel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.flights import DEFAULT_THRESHOLD, on_time_score, valid_arrivals

CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def carrier_delay_causes(flights: DataFrame) -> DataFrame:
    """Per year and carrier, flights with a recorded cause and the minutes of each cause."""
    recorded = reduce(lambda a, b: a | b, [F.col(f"{c}_delay").isNotNull() for c in CAUSES])
    minutes = [F.coalesce(F.sum(f"{c}_delay"), F.lit(0)).alias(f"{c}_minutes") for c in CAUSES]
    return (flights.where(recorded).groupBy("year", F.col("unique_carrier").alias("carrier"))
            .agg(F.count("*").alias("n_flights"), *minutes))


CARRIER_DELAY_CAUSES_SQL = """
SELECT year, unique_carrier AS carrier, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(coalesce(sum(carrier_delay), 0) AS BIGINT) AS carrier_minutes,
       CAST(coalesce(sum(weather_delay), 0) AS BIGINT) AS weather_minutes,
       CAST(coalesce(sum(nas_delay), 0) AS BIGINT) AS nas_minutes,
       CAST(coalesce(sum(security_delay), 0) AS BIGINT) AS security_minutes,
       CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) AS late_aircraft_minutes
FROM ontime
WHERE coalesce(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay) IS NOT NULL
GROUP BY year, unique_carrier
"""


def _punctuality(threshold: int) -> list:
    return [F.count("*").alias("n_flights"),
            F.count_if(F.col("arr_delay") > threshold).alias("n_delayed")]


def route_on_time_ranking(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The carriers of every route, the most punctual first.

    The ranking sorts one row per carrier of a route, however busy the route is.
    """
    route = Window.partitionBy("origin", "dest").orderBy(F.col("on_time_score").desc(), "carrier")
    return (valid_arrivals(flights).where("origin is not null and dest is not null")
            .groupBy("origin", "dest", F.col("unique_carrier").alias("carrier")).agg(*_punctuality(threshold))
            .withColumn("on_time_score", on_time_score(F.col("n_flights"), F.col("n_delayed")))
            .select("origin", "dest", "carrier", F.row_number().over(route).alias("position"),
                    "n_flights", "n_delayed", "on_time_score"))


ROUTE_ON_TIME_RANKING_SQL = """
WITH totals AS (
  SELECT origin, dest, unique_carrier AS carrier, CAST(count(*) AS BIGINT) AS n_flights,
         CAST(count(*) FILTER (WHERE arr_delay > 5) AS BIGINT) AS n_delayed
  FROM ontime WHERE arr_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY ALL)
SELECT origin, dest, carrier,
       CAST(row_number() OVER (PARTITION BY origin, dest
            ORDER BY n_flights / (n_flights + n_delayed) DESC, carrier) AS INT) AS position,
       n_flights, n_delayed, n_flights / (n_flights + n_delayed) AS on_time_score
FROM totals
"""


def best_time_to_fly(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Punctuality by scheduled hour of departure, by day of the week and by month.

    Flights are first summed per combination of the three, so that each is read
    once and the three groupings share one small table.
    """
    hour = (F.floor(F.col("crs_dep_time") / 100) % 24).cast("int")
    sums = (valid_arrivals(flights).groupBy(hour.alias("hour"), "day_of_week", "month")
            .agg(*_punctuality(threshold), F.sum("arr_delay").alias("minutes")))
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                              for d in ("hour", "day_of_week", "month")]))
    n, late = F.sum("n_flights"), F.sum("n_delayed")
    return (sums.select("n_flights", "n_delayed", "minutes", each).where("value is not null")
            .groupBy("dimension", "value")
            .agg(n.alias("n_flights"), late.alias("n_delayed"), on_time_score(n, late).alias("on_time_score"),
                 (F.sum("minutes") / n).alias("avg_arr_delay")))


BEST_TIME_TO_FLY_SQL = """
WITH counted AS (
  SELECT arr_delay, unnest([
    {'dimension': 'hour', 'value': CAST((crs_dep_time // 100) % 24 AS INT)},
    {'dimension': 'day_of_week', 'value': day_of_week},
    {'dimension': 'month', 'value': month}]) AS d
  FROM ontime WHERE arr_delay IS NOT NULL)
SELECT d.dimension AS dimension, d.value AS value, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE arr_delay > 5) AS BIGINT) AS n_delayed,
       count(*) / (count(*) + count(*) FILTER (WHERE arr_delay > 5)) AS on_time_score,
       avg(arr_delay) AS avg_arr_delay
FROM counted WHERE d.value IS NOT NULL GROUP BY ALL
"""
