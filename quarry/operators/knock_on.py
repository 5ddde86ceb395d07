"""How flights affect each other: lateness passed on, missed connections and queues for take-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.flights import DEFAULT_THRESHOLD

DAY = 1440                  # minutes
SHORTEST_CHANGE = 30        # minutes a passenger needs between two flights
LONGEST_CHANGE = 180


def day_start(year: str = "year", month: str = "month", day: str = "day_of_month") -> Column:
    """Minutes from 1970 to 0:00 of a flight's date; null if there is no such day."""
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
    return F.unix_date(date).cast("long") * DAY


def clock_minutes(hhmm: str) -> Column:
    """Minutes since 0:00 of a time like 1345."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def delay_propagation(flights: DataFrame, flight_columns: list[str],
                      threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per airport, the chains of late flights that start there and what they pass on.

    A late flight continues a chain if the same aircraft just arrived late at its
    origin; else it starts one. Repeated deliveries of a flight count once, and
    only a ``tail_num`` with a digit above 0 names an aircraft.
    """
    day = ["tail_num", "year", "month", "day_of_month"]
    # Dealt by aircraft and day first, so that removing copies and the windows need no other shuffle.
    counted = (flights.where(F.col("tail_num").rlike("[1-9]"))
               .where("origin is not null and dest is not null and crs_dep_time is not null and arr_delay is not null")
               .select(*flight_columns).repartition(*day).distinct())
    order = Window.partitionBy(*day).orderBy("crs_dep_time", *flight_columns)
    late = F.col("arr_delay") > threshold
    goes_on = F.lag(late).over(order) & (F.lag("dest").over(order) == F.col("origin"))
    chained = (counted.withColumn("starts", late & ~F.coalesce(goes_on, F.lit(False)))
               .withColumn("chain", F.count_if("starts").over(order)).where(late))
    chains = chained.groupBy(*day, "chain").agg(
        F.max(F.when(F.col("starts"), F.col("origin"))).alias("airport"), F.count("*").alias("n"),
        F.sum(F.when(~F.col("starts"), F.col("arr_delay")).otherwise(0)).alias("minutes"))
    return chains.groupBy("airport").agg(
        F.count("*").alias("n_chains"), F.sum(F.col("n") - 1).alias("n_passed_on"),
        F.sum("minutes").alias("passed_on_minutes"), F.max("n").alias("longest_chain"))


_FLIGHTS_SQL = "flights AS (SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM ontime)"

DELAY_PROPAGATION_SQL = f"""
WITH {_FLIGHTS_SQL}, counted AS (
  SELECT *, row_number() OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY crs_dep_time,
    year NULLS FIRST, month NULLS FIRST, day_of_month NULLS FIRST, day_of_week NULLS FIRST, dep_time NULLS FIRST,
    crs_dep_time NULLS FIRST, arr_time NULLS FIRST, crs_arr_time NULLS FIRST, unique_carrier NULLS FIRST,
    flight_num NULLS FIRST, tail_num NULLS FIRST, actual_elapsed_time NULLS FIRST, crs_elapsed_time NULLS FIRST,
    air_time NULLS FIRST, arr_delay NULLS FIRST, dep_delay NULLS FIRST, origin NULLS FIRST, dest NULLS FIRST,
    distance NULLS FIRST, taxi_in NULLS FIRST, taxi_out NULLS FIRST, cancelled NULLS FIRST,
    cancellation_code NULLS FIRST, diverted NULLS FIRST, carrier_delay NULLS FIRST, weather_delay NULLS FIRST,
    nas_delay NULLS FIRST, security_delay NULLS FIRST, late_aircraft_delay NULLS FIRST) AS nth
  FROM flights
  WHERE regexp_matches(tail_num, '[1-9]') AND origin IS NOT NULL AND dest IS NOT NULL
    AND crs_dep_time IS NOT NULL AND arr_delay IS NOT NULL),
late AS (
  SELECT a.*, b.tail_num IS NULL AS starts
  FROM counted a LEFT JOIN counted b
    ON a.tail_num = b.tail_num AND a.year = b.year AND a.month = b.month AND a.day_of_month = b.day_of_month
    AND a.nth = b.nth + 1 AND b.arr_delay > 5 AND b.dest = a.origin
  WHERE a.arr_delay > 5),
chained AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY tail_num, year, month, day_of_month ORDER BY nth) AS chain
  FROM late),
chains AS (
  SELECT first(origin ORDER BY nth) AS airport, count(*) AS n,
         coalesce(sum(arr_delay) FILTER (WHERE NOT starts), 0) AS minutes
  FROM chained GROUP BY tail_num, year, month, day_of_month, chain)
SELECT airport, CAST(count(*) AS BIGINT) AS n_chains, CAST(sum(n - 1) AS BIGINT) AS n_passed_on,
       CAST(sum(minutes) AS BIGINT) AS passed_on_minutes, CAST(max(n) AS BIGINT) AS longest_chain
FROM chains GROUP BY airport
"""


def missed_connections(flights: DataFrame, flight_columns: list[str]) -> DataFrame:
    """Per airport and carrier, the changes of plane that the timetable offers and those that failed.

    A change is from an arrival to a departure of the same carrier, scheduled
    ``SHORTEST_CHANGE`` to ``LONGEST_CHANGE`` minutes later. It fails if the
    departure is cancelled or leaves less than ``SHORTEST_CHANGE`` minutes after
    the actual arrival. Arrivals meet departures by airport, carrier and stretch
    of time, so that a hub is spread over as many tasks as it has hours.
    """
    leaves = day_start() + clock_minutes("crs_dep_time")
    timed = flights.select(*flight_columns).distinct().withColumn("leaves", leaves).where("leaves is not null")
    # The scheduled clock time nearest to departure plus scheduled duration.
    due = F.col("leaves") + F.col("crs_elapsed_time")
    off = F.pmod(clock_minutes("crs_arr_time") - due + DAY // 2, F.lit(DAY)) - DAY // 2
    arrivals = (timed.select(F.col("dest").alias("airport"), F.col("unique_carrier").alias("carrier"),
                             (due + off).alias("arrives"), "arr_delay")
                .where("airport is not null and arrives is not null and arr_delay is not null")
                .withColumn("stretch", F.explode(F.sequence(
                    F.floor((F.col("arrives") + SHORTEST_CHANGE) / LONGEST_CHANGE),
                    F.floor((F.col("arrives") + LONGEST_CHANGE) / LONGEST_CHANGE)))))
    departures = timed.where("origin is not null and (cancelled = 1 or dep_delay is not null)").select(
        F.col("origin").alias("airport"), F.col("unique_carrier").alias("carrier"), "leaves",
        F.when(F.col("cancelled") == 1, None).otherwise(F.col("dep_delay")).alias("dep_delay"),
        F.floor(F.col("leaves") / LONGEST_CHANGE).alias("stretch"))
    pause = F.col("leaves") - F.col("arrives")
    missed = F.coalesce(pause + F.col("dep_delay") - F.col("arr_delay") < SHORTEST_CHANGE, F.lit(True))
    return (arrivals.join(departures, ["airport", "carrier", "stretch"])
            .where(pause.between(SHORTEST_CHANGE, LONGEST_CHANGE)).groupBy("airport", "carrier")
            .agg(F.count("*").alias("n_connections"), F.count_if(missed).alias("n_missed"))
            .withColumn("missed_share", F.col("n_missed") / F.col("n_connections")))


_TIMED_SQL = f"""{_FLIGHTS_SQL}, timed AS (
  SELECT *, date_diff('day', DATE '1970-01-01', try_cast(concat_ws('-', year, month, day_of_month) AS DATE)) * 1440
         + (crs_dep_time // 100) * 60 + crs_dep_time % 100 AS leaves
  FROM flights)"""

MISSED_CONNECTIONS_SQL = f"""
WITH {_TIMED_SQL}, arrivals AS (
  SELECT dest AS airport, unique_carrier AS carrier, arr_delay, leaves + crs_elapsed_time AS due,
         ((crs_arr_time // 100) * 60 + crs_arr_time % 100) % 1440 AS clock
  FROM timed),
landings AS (
  SELECT airport, carrier, arr_delay, arrives FROM (
    SELECT *, unnest([due // 1440 - 1, due // 1440, due // 1440 + 1]) * 1440 + clock AS arrives FROM arrivals)
  WHERE airport IS NOT NULL AND arr_delay IS NOT NULL AND arrives - due >= -720 AND arrives - due < 720),
departures AS (
  SELECT origin AS airport, unique_carrier AS carrier, leaves, dep_delay, cancelled FROM timed
  WHERE leaves IS NOT NULL AND (cancelled = 1 OR dep_delay IS NOT NULL))
SELECT a.airport, a.carrier, CAST(count(*) AS BIGINT) AS n_connections,
       CAST(count(*) FILTER (WHERE d.cancelled = 1 OR d.leaves + d.dep_delay < a.arrives + a.arr_delay + 30) AS BIGINT)
         AS n_missed,
       count(*) FILTER (WHERE d.cancelled = 1 OR d.leaves + d.dep_delay < a.arrives + a.arr_delay + 30) / count(*)
         AS missed_share
FROM landings a JOIN departures d
  ON a.airport = d.airport AND a.carrier = d.carrier AND d.leaves BETWEEN a.arrives + 30 AND a.arrives + 180
GROUP BY a.airport, a.carrier
"""


def runway_congestion(flights: DataFrame, flight_columns: list[str]) -> DataFrame:
    """Per airport, the mean taxi time of departures by how many planes were taxiing ahead of them.

    A plane taxis from the minute it leaves the gate for ``taxi_out`` minutes.
    Per airport and day, planes that leave and planes that take off are summed
    by minute; a plane still taxiing at midnight counts in both days.
    """
    gate = day_start() + clock_minutes("crs_dep_time") + F.col("dep_delay")
    taxiing = (flights.select(*flight_columns).distinct()
               .select(F.col("origin").alias("airport"), gate.alias("start"), "taxi_out")
               .where("airport is not null and start is not null and taxi_out is not null"))
    end = F.col("start") + F.greatest("taxi_out", F.lit(0))
    day = lambda minute: F.floor(minute / DAY)
    # Each plane is one event where it leaves the gate and one where it takes off, in every day it is seen.
    none = F.lit(0).cast("long")
    seen = taxiing.select("airport", "start", "taxi_out", end.alias("end"),
                          F.explode(F.sequence(day(F.col("start")), day(end))).alias("day"))
    events = seen.select("airport", "day", F.inline(F.array(
        F.struct(F.col("start").alias("minute"), (F.col("taxi_out") > 0).cast("long").alias("out"), none.alias("off"),
                 (day(F.col("start")) == F.col("day")).cast("long").alias("n"), F.col("taxi_out").cast("long").alias("taxi")),
        F.struct(F.col("end").alias("minute"), none.alias("out"), (F.col("taxi_out") > 0).cast("long").alias("off"),
                 none.alias("n"), none.alias("taxi")))))
    minutes = events.groupBy("airport", "day", "minute").agg(
        F.sum("out").alias("out"), F.sum("off").alias("off"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("taxi")).alias("taxi"))
    so_far = Window.partitionBy("airport", "day").orderBy("minute")
    ahead = F.sum(F.col("out") - F.col("off")).over(so_far) - F.col("out")
    return (minutes.withColumn("n_ahead", ahead).where("n > 0").groupBy("airport", "n_ahead")
            .agg(F.sum("n").alias("n_departures"), (F.sum("taxi") / F.sum("n")).alias("avg_taxi_out")))


RUNWAY_CONGESTION_SQL = f"""
WITH {_TIMED_SQL}, taxiing AS (
  SELECT origin AS airport, leaves + dep_delay AS start, taxi_out, row_number() OVER () AS id
  FROM timed WHERE origin IS NOT NULL AND leaves + dep_delay IS NOT NULL AND taxi_out IS NOT NULL),
counted AS (
  SELECT a.id, a.airport, a.taxi_out, count(b.id) AS n_ahead
  FROM taxiing a LEFT JOIN taxiing b
    ON a.airport = b.airport AND b.start < a.start AND b.start + b.taxi_out > a.start
  GROUP BY ALL)
SELECT airport, n_ahead, CAST(count(*) AS BIGINT) AS n_departures, avg(taxi_out) AS avg_taxi_out
FROM counted GROUP BY airport, n_ahead
"""
