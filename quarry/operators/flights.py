"""Flight performance operators over typed on-time rows.

Input columns follow the public on-time layout (``year``, ``unique_carrier``,
``arr_delay``, ``origin``, ``dest``, ``taxi_in``, ``taxi_out``, ``cancelled``,
``cancellation_code`` ...). Metrics:

* on-time score per carrier = N / (N + D), for N flights with a known arrival
  delay of which D arrived more than ``threshold`` minutes late. It lies
  between 0.5 and 1 and ranks carriers exactly as the plain on-time rate
  (N - D) / N = 2 - 1 / score does; both are offered.
* pooled average taxi time per airport: every flight with origin, dest,
  taxi-in and taxi-out all known gives its taxi-out to the origin and its
  taxi-in to the destination, and both kinds of movement share one mean.
* cancellations per code: cancelled = 1 and a known code; the empty code ''
  is a code of its own, distinct from a missing one.

Every aggregate is a plain grouped sum, so Spark combines partial sums on each
partition before the shuffle; a carrier or airport holding a large share of
all rows costs one partial row per partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import HIGHEST, cumulative_totals, extremes, most_common, year_span
from quarry.session import materialize

DEFAULT_THRESHOLD = 5
DEFAULT_K = 3

# Cancellation codes of the public on-time data and the reason each stands for.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}
OTHER_REASON = "No Common Reason"

ON_TIME = "on_time"
TAXI = "taxi"
CANCELLATION = "cancellation"


# --------------------------------------------------------------------------
# Scalar building blocks
# --------------------------------------------------------------------------

def cancellation_label(code: Column) -> Column:
    """``<code> : <reason>``, case-sensitive; unknown and empty codes are 'No Common Reason'."""
    reason = F.lit(OTHER_REASON)
    for c, r in reversed(list(CANCELLATION_REASONS.items())):
        reason = F.when(code == F.lit(c), F.lit(r)).otherwise(reason)
    return F.concat(code, F.lit(" : "), reason)


def has_taxi_data() -> Column:
    return (F.col("origin").isNotNull() & F.col("dest").isNotNull()
            & F.col("taxi_in").isNotNull() & F.col("taxi_out").isNotNull())


def is_coded_cancellation() -> Column:
    return (F.col("cancelled") == 1) & F.col("cancellation_code").isNotNull()


def valid_arrivals(flights: DataFrame) -> DataFrame:
    """Rows with a known arrival delay."""
    return flights.where(F.col("arr_delay").isNotNull())


def flag_delayed(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Adds ``is_delayed``: arrival strictly more than ``threshold`` minutes late."""
    return flights.withColumn("is_delayed", F.col("arr_delay") > F.lit(threshold))


def valid_taxi_rows(flights: DataFrame) -> DataFrame:
    """Rows with all four of origin, dest, taxi_in and taxi_out."""
    return flights.where(has_taxi_data())


def coded_cancellations(flights: DataFrame) -> DataFrame:
    """Cancelled rows whose code is known ('' included)."""
    return flights.where(is_coded_cancellation())


# --------------------------------------------------------------------------
# Carrier punctuality
# --------------------------------------------------------------------------

def _carrier_partials(flights: DataFrame, threshold: int, by: list[str]) -> DataFrame:
    return (valid_arrivals(flights)
            .groupBy(*by, F.col("unique_carrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col("arr_delay") > F.lit(threshold)).alias("n_delayed")))


def on_time_score(n: Column, d: Column) -> Column:
    return n / (n + d)


def carrier_on_time(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """carrier, n_flights, n_delayed, on_time_score = N / (N + D)."""
    return (_carrier_partials(flights, threshold, [])
            .withColumn("on_time_score", on_time_score(F.col("n_flights"), F.col("n_delayed"))))


CARRIER_ON_TIME_SQL = """
SELECT unique_carrier AS carrier,
       CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE arr_delay > 5) AS BIGINT) AS n_delayed,
       count(*) / (count(*) + count(*) FILTER (WHERE arr_delay > 5)) AS on_time_score
FROM ontime WHERE arr_delay IS NOT NULL
GROUP BY unique_carrier
"""


def carrier_on_time_rate(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """carrier, n_flights, n_on_time, on_time_rate = (N - D) / N."""
    return (_carrier_partials(flights, threshold, [])
            .select("carrier", "n_flights",
                    (F.col("n_flights") - F.col("n_delayed")).alias("n_on_time"))
            .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_flights")))


CARRIER_ON_TIME_RATE_SQL = """
SELECT unique_carrier AS carrier,
       CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE arr_delay <= 5) AS BIGINT) AS n_on_time,
       count(*) FILTER (WHERE arr_delay <= 5) / count(*) AS on_time_rate
FROM ontime WHERE arr_delay IS NOT NULL
GROUP BY unique_carrier
"""


def carrier_on_time_extremes(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                             k: int = DEFAULT_K) -> DataFrame:
    """side, position, carrier, on_time_score: the k best and k worst carriers."""
    return extremes(carrier_on_time(flights, threshold), "carrier", "on_time_score", k)


def _extremes_sql(source: str, key: str, metric: str, k: int = 3, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}side, CAST(position AS INT) AS position, {key}, {metric} FROM (
  SELECT {sel}'highest' AS side,
         row_number() OVER ({part}ORDER BY {metric} DESC, {key} ASC) AS position, {key}, {metric}
  FROM {source}
  UNION ALL
  SELECT {sel}'lowest' AS side,
         row_number() OVER ({part}ORDER BY {metric} ASC, {key} DESC) AS position, {key}, {metric}
  FROM {source}) r
WHERE position <= {k}
"""


CARRIER_ON_TIME_EXTREMES_SQL = (
    f"WITH s AS ({CARRIER_ON_TIME_SQL})"
    + _extremes_sql("s", "carrier", "on_time_score"))


def carrier_on_time_rate_extremes(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                                  k: int = DEFAULT_K) -> DataFrame:
    """side, position, carrier, on_time_rate: most and least likely to be on schedule."""
    return extremes(carrier_on_time_rate(flights, threshold), "carrier", "on_time_rate", k)


CARRIER_ON_TIME_RATE_EXTREMES_SQL = (
    f"WITH s AS ({CARRIER_ON_TIME_RATE_SQL})"
    + _extremes_sql("s", "carrier", "on_time_rate"))


def carrier_on_time_by_year(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """year, carrier, n_flights, n_delayed, on_time_score, on_time_rate, years independent."""
    return (_carrier_partials(flights, threshold, ["year"])
            .withColumn("on_time_score", on_time_score(F.col("n_flights"), F.col("n_delayed")))
            .withColumn("on_time_rate",
                        (F.col("n_flights") - F.col("n_delayed")) / F.col("n_flights")))


CARRIER_ON_TIME_BY_YEAR_SQL = """
SELECT year, unique_carrier AS carrier,
       CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE arr_delay > 5) AS BIGINT) AS n_delayed,
       count(*) / (count(*) + count(*) FILTER (WHERE arr_delay > 5)) AS on_time_score,
       (count(*) - count(*) FILTER (WHERE arr_delay > 5)) / count(*) AS on_time_rate
FROM ontime WHERE arr_delay IS NOT NULL
GROUP BY year, unique_carrier
"""


def yearly_on_time_extremes(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                            k: int = DEFAULT_K) -> DataFrame:
    """year, side, position, carrier, on_time_score ranked within each single year."""
    yearly = carrier_on_time_by_year(flights, threshold)
    return extremes(yearly, "carrier", "on_time_score", k, by=["year"])


YEARLY_ON_TIME_EXTREMES_SQL = (
    f"WITH s AS ({CARRIER_ON_TIME_BY_YEAR_SQL})"
    + _extremes_sql("s", "carrier", "on_time_score", 3, "year"))


# --------------------------------------------------------------------------
# Airport taxi times
# --------------------------------------------------------------------------

def taxi_movements(flights: DataFrame) -> DataFrame:
    """year, airport, direction ('out' | 'in'), minutes: two movements per complete row.

    One ``inline`` generator over the scan, so the table is read once.
    """
    return valid_taxi_rows(flights).select(
        "year",
        F.inline(F.array(
            F.struct(F.col("origin").alias("airport"), F.lit("out").alias("direction"),
                     F.col("taxi_out").alias("minutes")),
            F.struct(F.col("dest").alias("airport"), F.lit("in").alias("direction"),
                     F.col("taxi_in").alias("minutes")))))


TAXI_MOVEMENTS_SQL = """
SELECT year, origin AS airport, 'out' AS direction, taxi_out AS minutes FROM ontime
WHERE origin IS NOT NULL AND dest IS NOT NULL AND taxi_in IS NOT NULL AND taxi_out IS NOT NULL
UNION ALL
SELECT year, dest AS airport, 'in' AS direction, taxi_in AS minutes FROM ontime
WHERE origin IS NOT NULL AND dest IS NOT NULL AND taxi_in IS NOT NULL AND taxi_out IS NOT NULL
"""


def _airport_partials(flights: DataFrame, by: list[str]) -> DataFrame:
    return (taxi_movements(flights)
            .groupBy(*by, "airport")
            .agg(F.count(F.lit(1)).alias("n_movements"),
                 F.sum(F.col("minutes").cast("long")).alias("total_minutes")))


def airport_avg_taxi(flights: DataFrame) -> DataFrame:
    """airport, n_movements, total_minutes, avg_taxi pooled over both directions."""
    return (_airport_partials(flights, [])
            .withColumn("avg_taxi", F.col("total_minutes") / F.col("n_movements")))


AIRPORT_AVG_TAXI_SQL = f"""
SELECT airport, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(sum(minutes) AS BIGINT) AS total_minutes,
       sum(minutes) / count(*) AS avg_taxi
FROM ({TAXI_MOVEMENTS_SQL}) m GROUP BY airport
"""


def airport_taxi_extremes(flights: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """side, position, airport, avg_taxi: longest and shortest pooled taxi times."""
    return extremes(airport_avg_taxi(flights), "airport", "avg_taxi", k)


AIRPORT_TAXI_EXTREMES_SQL = (
    f"WITH s AS ({AIRPORT_AVG_TAXI_SQL})" + _extremes_sql("s", "airport", "avg_taxi"))


def airport_taxi_split(flights: DataFrame) -> DataFrame:
    """airport, n_out, avg_taxi_out, n_in, avg_taxi_in, avg_taxi (pooled)."""
    m = taxi_movements(flights)
    is_out = F.col("direction") == "out"
    agg = m.groupBy("airport").agg(
        F.count_if(is_out).alias("n_out"),
        F.sum(F.when(is_out, F.col("minutes").cast("long"))).alias("_out_min"),
        F.count_if(~is_out).alias("n_in"),
        F.sum(F.when(~is_out, F.col("minutes").cast("long"))).alias("_in_min"))
    return agg.select(
        "airport", "n_out",
        (F.col("_out_min") / F.col("n_out")).alias("avg_taxi_out"),
        "n_in",
        (F.col("_in_min") / F.col("n_in")).alias("avg_taxi_in"),
        ((F.coalesce("_out_min", F.lit(0)) + F.coalesce("_in_min", F.lit(0)))
         / (F.col("n_out") + F.col("n_in"))).alias("avg_taxi"))


AIRPORT_TAXI_SPLIT_SQL = f"""
SELECT airport,
       CAST(count(*) FILTER (WHERE direction = 'out') AS BIGINT) AS n_out,
       avg(minutes) FILTER (WHERE direction = 'out') AS avg_taxi_out,
       CAST(count(*) FILTER (WHERE direction = 'in') AS BIGINT) AS n_in,
       avg(minutes) FILTER (WHERE direction = 'in') AS avg_taxi_in,
       sum(minutes) / count(*) AS avg_taxi
FROM ({TAXI_MOVEMENTS_SQL}) m GROUP BY airport
"""


def airport_taxi_by_year(flights: DataFrame) -> DataFrame:
    """year, airport, n_movements, total_minutes, avg_taxi, years independent."""
    return (_airport_partials(flights, ["year"])
            .withColumn("avg_taxi", F.col("total_minutes") / F.col("n_movements")))


AIRPORT_TAXI_BY_YEAR_SQL = f"""
SELECT year, airport, CAST(count(*) AS BIGINT) AS n_movements,
       CAST(sum(minutes) AS BIGINT) AS total_minutes, sum(minutes) / count(*) AS avg_taxi
FROM ({TAXI_MOVEMENTS_SQL}) m GROUP BY year, airport
"""


# --------------------------------------------------------------------------
# Cancellations
# --------------------------------------------------------------------------

def cancellation_counts(flights: DataFrame) -> DataFrame:
    """cancellation_code, label, n_cancelled; '' is its own code."""
    return (coded_cancellations(flights)
            .groupBy("cancellation_code")
            .agg(F.count(F.lit(1)).alias("n_cancelled"))
            .select("cancellation_code", cancellation_label(F.col("cancellation_code")).alias("label"),
                    "n_cancelled"))


_LABEL_SQL = """concat(cancellation_code, ' : ', CASE cancellation_code
  WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
  WHEN 'D' THEN 'Security' ELSE 'No Common Reason' END)"""

CANCELLATION_COUNTS_SQL = f"""
SELECT cancellation_code, {_LABEL_SQL} AS label, CAST(count(*) AS BIGINT) AS n_cancelled
FROM ontime WHERE cancelled = 1 AND cancellation_code IS NOT NULL
GROUP BY cancellation_code
"""


def top_cancellation_reason(flights: DataFrame) -> DataFrame:
    """The one most common code (ties: smallest code), labelled, with its count."""
    return most_common(cancellation_counts(flights), "cancellation_code", "n_cancelled")


TOP_CANCELLATION_REASON_SQL = f"""
SELECT cancellation_code, label, n_cancelled FROM ({CANCELLATION_COUNTS_SQL}) c
ORDER BY n_cancelled DESC, cancellation_code ASC LIMIT 1
"""


def cancellation_counts_by_year(flights: DataFrame) -> DataFrame:
    """year, cancellation_code, label, n_cancelled, share of the year's coded cancellations."""
    per_code = (coded_cancellations(flights)
                .groupBy("year", "cancellation_code")
                .agg(F.count(F.lit(1)).alias("n_cancelled")))
    per_year = per_code.groupBy("year").agg(F.sum("n_cancelled").alias("_year_total"))
    return (per_code.join(per_year, "year")
            .select("year", "cancellation_code",
                    cancellation_label(F.col("cancellation_code")).alias("label"),
                    "n_cancelled",
                    (F.col("n_cancelled") / F.col("_year_total")).alias("share")))


CANCELLATION_COUNTS_BY_YEAR_SQL = f"""
SELECT year, cancellation_code, {_LABEL_SQL} AS label, CAST(count(*) AS BIGINT) AS n_cancelled,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM ontime WHERE cancelled = 1 AND cancellation_code IS NOT NULL
GROUP BY year, cancellation_code
"""


# --------------------------------------------------------------------------
# The three answers in one pass
# --------------------------------------------------------------------------

ROWS = "rows"


def flight_measures(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    with_row_marker: bool = False) -> DataFrame:
    """year, section, name, n, d, minutes: every flight's contribution to the report.

    One generator over one scan emits up to four records per flight: its
    arrival to its carrier, its two taxi movements to their airports, and its
    cancellation to its code. Grouping these by (section, name) yields all three
    answers from a single shuffle.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def rec(section, name, n, d, minutes):
        return F.struct(F.lit(section).alias("section"), name.alias("name"),
                        n.alias("n"), d.alias("d"), minutes.alias("minutes"))

    taxi = has_taxi_data()
    marker = [rec(ROWS, F.lit(""), one, zero, zero)] if with_row_marker else []
    records = F.array(
        *marker,
        F.when(F.col("arr_delay").isNotNull(),
               rec(ON_TIME, F.col("unique_carrier"), one,
                   (F.col("arr_delay") > F.lit(threshold)).cast("long"), zero)),
        F.when(taxi, rec(TAXI, F.col("origin"), one, zero, F.col("taxi_out").cast("long"))),
        F.when(taxi, rec(TAXI, F.col("dest"), one, zero, F.col("taxi_in").cast("long"))),
        F.when(is_coded_cancellation(),
               rec(CANCELLATION, F.col("cancellation_code"), one, zero, zero)))
    return (flights.select("year", F.explode(records).alias("m"))
            .where(F.col("m").isNotNull())
            .select("year", "m.*"))


def _aggregate_measures(measures: DataFrame, by: list[str]) -> DataFrame:
    return measures.groupBy(*by, "section", "name").agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"), F.sum("minutes").alias("minutes"))


def _rank_report(totals: DataFrame, k: int, by: list[str]) -> DataFrame:
    """Report rows from per-(section, name) totals n, d, minutes."""
    cols = [*by, "section", "side", "position", "name", "metric"]
    on_time = totals.where(F.col("section") == ON_TIME).withColumn(
        "metric", on_time_score(F.col("n"), F.col("d")))
    taxi = totals.where(F.col("section") == TAXI).withColumn(
        "metric", F.col("minutes") / F.col("n"))
    cancel = totals.where(F.col("section") == CANCELLATION)
    parts = [
        extremes(on_time, "name", "metric", k, by=[*by, "section"]),
        extremes(taxi, "name", "metric", k, by=[*by, "section"]),
        most_common(cancel, "name", "n", by=[*by, "section"]).select(
            *by, "section", F.lit(HIGHEST).alias("side"), F.lit(1).alias("position"),
            cancellation_label(F.col("name")).alias("name"),
            F.col("n").cast("double").alias("metric")),
    ]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out


def flight_totals(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """section, name, n, d, minutes: additive totals behind the flight report.

    Works on streaming DataFrames too, where it is the state a running report
    keeps.
    """
    return _aggregate_measures(flight_measures(flights, threshold), [])


def rank_flight_totals(totals: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The flight report from ``flight_totals``."""
    return _rank_report(totals, k, [])


def flight_report(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                  k: int = DEFAULT_K) -> DataFrame:
    """section, side, position, name, metric: the three flight answers from one scan.

    The (section, name) totals are written once as a small table before
    ranking: left lazy, Catalyst would push each section's filter below the
    shared aggregate and prune different sums per section, and the three
    sections would each scan the whole flight table.
    """
    return rank_flight_totals(materialize(flight_totals(flights, threshold), "flight-totals"), k)


FLIGHT_REPORT_SQL = f"""
SELECT 'on_time' AS section, side, position, carrier AS name, on_time_score AS metric
FROM ({CARRIER_ON_TIME_EXTREMES_SQL}) a
UNION ALL
SELECT 'taxi', side, position, airport, avg_taxi FROM ({AIRPORT_TAXI_EXTREMES_SQL}) b
UNION ALL
SELECT 'cancellation', 'highest', 1, label, CAST(n_cancelled AS DOUBLE)
FROM ({TOP_CANCELLATION_REASON_SQL}) c
"""


def progressive_flight_report(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                              k: int = DEFAULT_K) -> DataFrame:
    """through_year + flight_report columns, for every cumulative range of years.

    One pass over the flights builds yearly partial sums per (section, name),
    plus a per-year row marker so years that contribute no measure still
    bound the range. That small table is written once, the year range is read
    from it, and a per-key running total over a key-by-year grid (carrying
    stopped keys forward) feeds a per-year top-k. Each snapshot equals
    flight_report over the rows with year <= through_year.
    """
    yearly = materialize(
        _aggregate_measures(flight_measures(flights, threshold, with_row_marker=True), ["year"]),
        "yearly-flight-totals")
    _, last = year_span(yearly.where(F.col("year").isNotNull()))
    measures = yearly.where(F.col("section") != ROWS)
    running = cumulative_totals(measures, ["section", "name"], ["n", "d", "minutes"],
                                last if last is not None else 0)
    return _rank_report(running, k, ["through_year"])


def progressive_on_time(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                        k: int = DEFAULT_K) -> DataFrame:
    """through_year, side, position, carrier, on_time_score over each cumulative range."""
    _, last = year_span(flights)
    partials = _carrier_partials(flights, threshold, ["year"])
    running = cumulative_totals(partials, ["carrier"], ["n_flights", "n_delayed"],
                                last if last is not None else 0)
    scored = running.withColumn(
        "on_time_score", on_time_score(F.col("n_flights"), F.col("n_delayed")))
    return extremes(scored, "carrier", "on_time_score", k, by=["through_year"])


def progressive_taxi(flights: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """through_year, side, position, airport, avg_taxi over each cumulative range."""
    _, last = year_span(flights)
    partials = _airport_partials(flights, ["year"])
    running = cumulative_totals(partials, ["airport"], ["n_movements", "total_minutes"],
                                last if last is not None else 0)
    scored = running.withColumn("avg_taxi", F.col("total_minutes") / F.col("n_movements"))
    return extremes(scored, "airport", "avg_taxi", k, by=["through_year"])


def progressive_cancellation(flights: DataFrame) -> DataFrame:
    """through_year, cancellation_code, label, n_cancelled over each cumulative range."""
    _, last = year_span(flights)
    partials = (coded_cancellations(flights).groupBy("year", "cancellation_code")
                .agg(F.count(F.lit(1)).alias("n_cancelled")))
    running = cumulative_totals(partials, ["cancellation_code"], ["n_cancelled"],
                                last if last is not None else 0)
    top = most_common(running, "cancellation_code", "n_cancelled", by=["through_year"])
    return top.select("through_year", "cancellation_code",
                      cancellation_label(F.col("cancellation_code")).alias("label"),
                      "n_cancelled")


def carrier_cumulative_totals(flights: DataFrame,
                              threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """carrier, through_year, cum_flights, cum_delayed, on_time_score, carried forward."""
    _, last = year_span(flights)
    partials = _carrier_partials(flights, threshold, ["year"])
    running = cumulative_totals(partials, ["carrier"], ["n_flights", "n_delayed"],
                                last if last is not None else 0)
    return running.select(
        "carrier", "through_year",
        F.col("n_flights").alias("cum_flights"), F.col("n_delayed").alias("cum_delayed"),
        on_time_score(F.col("n_flights"), F.col("n_delayed")).alias("on_time_score"))


def airport_cumulative_totals(flights: DataFrame) -> DataFrame:
    """airport, through_year, cum_movements, cum_minutes, avg_taxi, carried forward."""
    _, last = year_span(flights)
    partials = _airport_partials(flights, ["year"])
    running = cumulative_totals(partials, ["airport"], ["n_movements", "total_minutes"],
                                last if last is not None else 0)
    return running.select(
        "airport", "through_year",
        F.col("n_movements").alias("cum_movements"),
        F.col("total_minutes").alias("cum_minutes"),
        (F.col("total_minutes") / F.col("n_movements")).alias("avg_taxi"))


_YEARS_SQL = """years AS (
  SELECT CAST(unnest(generate_series((SELECT min(year) FROM ontime),
                                     (SELECT max(year) FROM ontime))) AS INT) AS through_year)"""

PROGRESSIVE_ON_TIME_SQL = f"""
WITH {_YEARS_SQL},
s AS (
  SELECT y.through_year, o.unique_carrier AS carrier,
         count(*) / (count(*) + count(*) FILTER (WHERE o.arr_delay > 5)) AS on_time_score
  FROM years y JOIN ontime o ON o.year <= y.through_year
  WHERE o.arr_delay IS NOT NULL
  GROUP BY y.through_year, o.unique_carrier)
""" + _extremes_sql("s", "carrier", "on_time_score", 3, "through_year")

PROGRESSIVE_TAXI_SQL = f"""
WITH {_YEARS_SQL},
m AS ({TAXI_MOVEMENTS_SQL}),
s AS (
  SELECT y.through_year, m.airport, sum(m.minutes) / count(*) AS avg_taxi
  FROM years y JOIN m ON m.year <= y.through_year
  GROUP BY y.through_year, m.airport)
""" + _extremes_sql("s", "airport", "avg_taxi", 3, "through_year")

PROGRESSIVE_CANCELLATION_SQL = f"""
WITH {_YEARS_SQL},
c AS (
  SELECT y.through_year, o.cancellation_code, CAST(count(*) AS BIGINT) AS n_cancelled
  FROM years y JOIN ontime o ON o.year <= y.through_year
  WHERE o.cancelled = 1 AND o.cancellation_code IS NOT NULL
  GROUP BY y.through_year, o.cancellation_code),
r AS (
  SELECT *, row_number() OVER (PARTITION BY through_year
                               ORDER BY n_cancelled DESC, cancellation_code ASC) AS rn
  FROM c)
SELECT through_year, cancellation_code, {_LABEL_SQL} AS label, n_cancelled FROM r WHERE rn = 1
"""

CARRIER_CUMULATIVE_TOTALS_SQL = f"""
WITH {_YEARS_SQL},
firsts AS (SELECT unique_carrier AS carrier, min(year) AS first_year FROM ontime
           WHERE arr_delay IS NOT NULL GROUP BY unique_carrier)
SELECT f.carrier, y.through_year,
       CAST(count(o.arr_delay) AS BIGINT) AS cum_flights,
       CAST(count(*) FILTER (WHERE o.arr_delay > 5) AS BIGINT) AS cum_delayed,
       count(o.arr_delay) / (count(o.arr_delay) + count(*) FILTER (WHERE o.arr_delay > 5))
         AS on_time_score
FROM firsts f JOIN years y ON y.through_year >= f.first_year
LEFT JOIN ontime o ON o.unique_carrier = f.carrier AND o.year <= y.through_year
                  AND o.arr_delay IS NOT NULL
GROUP BY f.carrier, y.through_year
"""

AIRPORT_CUMULATIVE_TOTALS_SQL = f"""
WITH {_YEARS_SQL},
m AS ({TAXI_MOVEMENTS_SQL}),
firsts AS (SELECT airport, min(year) AS first_year FROM m GROUP BY airport)
SELECT f.airport, y.through_year, CAST(count(*) AS BIGINT) AS cum_movements,
       CAST(sum(m.minutes) AS BIGINT) AS cum_minutes, sum(m.minutes) / count(*) AS avg_taxi
FROM firsts f JOIN years y ON y.through_year >= f.first_year
JOIN m ON m.airport = f.airport AND m.year <= y.through_year
GROUP BY f.airport, y.through_year
"""


# --------------------------------------------------------------------------
# Repeated deliveries
# --------------------------------------------------------------------------

DUPLICATE_ID_COLUMNS = ["year", "month", "day_of_month", "unique_carrier", "flight_num",
                        "origin", "dest", "crs_dep_time"]


def ontime_duplicates(flights: DataFrame, flight_columns: list[str]) -> DataFrame:
    """Groups of identical flight rows (NULL equals NULL) delivered more than once.

    Grouping on every flight column is null-safe in Spark; partial aggregation
    keeps a much-repeated row cheap.
    """
    return (flights.groupBy(*flight_columns)
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"),
                 F.count_distinct("source_file").alias("n_files"))
            .where(F.col("n_copies") > 1)
            .select(*DUPLICATE_ID_COLUMNS, "n_copies", "first_loaded", "last_loaded", "n_files"))


ONTIME_DUPLICATES_SQL = """
SELECT year, month, day_of_month, unique_carrier, flight_num, origin, dest, crs_dep_time,
       CAST(count(*) AS BIGINT) AS n_copies, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
FROM ontime
GROUP BY year, month, day_of_month, dep_time, crs_dep_time, arr_time, crs_arr_time,
         unique_carrier, flight_num, tail_num, actual_elapsed_time, crs_elapsed_time, air_time,
         arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out, cancelled,
         cancellation_code, diverted, carrier_delay, weather_delay, nas_delay, security_delay,
         late_aircraft_delay, day_of_week
HAVING count(*) > 1
"""
