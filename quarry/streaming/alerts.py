"""Warn once when a carrier's last 30 days are clearly less punctual than the 30 before.

A day is judged when a record loaded 60 days after it has arrived; records that
come later than that for their own day are not counted. Each carrier's state
holds the daily counts of at most the days not yet judged and the 59 before
them, and an event-time timer wakes it for days on which nothing arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.operators.flights import DEFAULT_THRESHOLD
from quarry.operators.knock_on import DAY, day_start

SPAN = 30               # days compared with as many before them
WAIT = 2 * SPAN         # days after which a day's records are taken as complete
MIN_ROWS = 10
DAY_MS = DAY * 60_000

ALERTS = "carrier string, alert_date date, recent_late_share double, earlier_late_share double"
COUNTS = "carrier string, day int, n long, late long, seen timestamp"
STATE = "judged int, days array<int>, n array<long>, late array<long>"


def daily_counts(rows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """carrier, day, n, late, seen: flights summed within each Arrow batch of a stream.

    Rows that don't count stay, with a null ``day``, since they too show how far
    the stream has come. Summing early keeps a large carrier's task short.
    """
    day = (day_start() / DAY).cast("int")
    in_time = F.unix_micros("loaded_at") < (day.cast("long") + WAIT) * DAY_MS * 1000
    marked = rows.where("loaded_at is not null").select(
        F.col("unique_carrier").alias("carrier"),
        F.when(in_time & F.col("arr_delay").isNotNull(), day).alias("day"),
        (F.col("arr_delay") > threshold).cast("long").alias("late"), F.col("loaded_at").alias("seen"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["carrier", "day"]).aggregate(
                [([], "count_all"), ("late", "sum"), ("seen", "max")])
            yield from sums.rename_columns(["carrier", "day", "n", "late", "seen"]).to_batches()

    return marked.mapInArrow(add_up, COUNTS)


def judge(days: np.ndarray, n: np.ndarray, late: np.ndarray, first: int, last: int,
          min_rows: int = MIN_ROWS) -> list[tuple[int, float, float]]:
    """(day, recent late share, earlier late share) of each alert due from ``first`` to ``last``.

    ``days`` are the days with flights, each once, in any order.
    """
    start = first - WAIT            # one day more than the windows reach, to judge the day before too
    inside = (days >= start) & (days <= last)
    totals = np.zeros((2, last - start + 2), dtype=np.int64)
    totals[:, days[inside] - start + 1] = n[inside], late[inside]
    totals = totals.cumsum(axis=1)
    ends = np.arange(first - 1, last + 1) - start + 1
    recent_n, recent_late = totals[:, ends] - totals[:, ends - SPAN]
    earlier_n, earlier_late = totals[:, ends - SPAN] - totals[:, ends - WAIT]
    # Whole numbers, so that a difference of exactly a tenth is no alert.
    worse = 10 * (recent_late * earlier_n - earlier_late * recent_n) > recent_n * earlier_n
    bad = worse & (recent_n >= min_rows) & (earlier_n >= min_rows)
    return [(first - 1 + int(i), recent_late[i] / recent_n[i], earlier_late[i] / earlier_n[i])
            for i in np.flatnonzero(bad[1:] & ~bad[:-1]) + 1]


def punctuality_alerts(rows: DataFrame, min_rows: int = MIN_ROWS, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts on a stream of flight records that arrive in the order of ``loaded_at``.

    An alert is due for the first of each run of bad days: both spans have
    ``min_rows`` flights, and the late share rose by more than a tenth.
    """
    def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        judged, *kept = state.get if state.exists else (None, [], [], [])
        counts = pd.concat([pd.DataFrame(dict(zip(("day", "n", "late"), kept)), dtype="int64")]
                           + [part[["day", "n", "late"]].dropna().astype("int64") for part in parts])
        counts = counts.groupby("day", as_index=False).sum()
        if counts.empty:
            return
        days, n, late = (counts[name].to_numpy() for name in counts)
        if judged is None:
            judged = int(days.min()) - 1
        complete = state.getCurrentWatermarkMs() // DAY_MS - WAIT
        if complete > judged:
            # No day is bad once the last flight is a span ago.
            alerts = judge(days, n, late, judged + 1, max(min(complete, int(days.max()) + SPAN), judged + 1), min_rows)
            judged = complete
            if alerts:
                day, recent, earlier = zip(*alerts)
                yield pd.DataFrame({"carrier": key[0], "alert_date": pd.to_datetime(day, unit="D").date,
                                    "recent_late_share": recent, "earlier_late_share": earlier})
        needed = days > judged - WAIT
        if needed.any():
            state.update((judged, *(x[needed].tolist() for x in (days, n, late))))
            state.setTimeoutTimestamp((judged + 1 + WAIT) * DAY_MS - 1)
        else:
            state.remove()

    # Spark drops rows at or before the watermark. A second of leeway, added to the
    # times as well, keeps those loaded together with the last ones of an earlier batch.
    leeway = F.expr("interval 1 second")
    timed = daily_counts(rows, threshold).withColumn("seen", F.col("seen") + leeway).withWatermark("seen", "1 second")
    return timed.groupBy("carrier").applyInPandasWithState(
        update, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_punctuality_alerts(rows: DataFrame, output: str, checkpoint: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Judge all that has arrived, append new alerts to ``output``, return all so far."""
    query = (punctuality_alerts(rows, min_rows).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    query.awaitTermination()
    return rows.sparkSession.read.schema(ALERTS).parquet(output)


PUNCTUALITY_ALERTS_SQL = """WITH counted AS (
  SELECT unique_carrier AS carrier, day, count(*) AS n, count(*) FILTER (WHERE arr_delay > 5) AS late
  FROM (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS day FROM ontime)
  WHERE arr_delay IS NOT NULL AND loaded_at < (day + 60)::TIMESTAMP AT TIME ZONE 'UTC'
  GROUP BY ALL),
calendar AS (
  SELECT carrier, unnest(generate_series(min(day), max(day) + 60, INTERVAL 1 DAY))::DATE AS day
  FROM counted GROUP BY carrier),
sums AS (
  SELECT c.carrier, c.day, sum(n) OVER recent AS rn, sum(late) OVER recent AS rl,
         sum(n) OVER earlier AS en, sum(late) OVER earlier AS el
  FROM calendar c LEFT JOIN counted d ON d.carrier IS NOT DISTINCT FROM c.carrier AND d.day = c.day
  WINDOW recent AS (PARTITION BY c.carrier ORDER BY c.day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         earlier AS (PARTITION BY c.carrier ORDER BY c.day ROWS BETWEEN 59 PRECEDING AND 30 PRECEDING)),
judged AS (
  SELECT *, coalesce(rn >= 10 AND en >= 10 AND 10 * (rl * en - el * rn) > rn * en, false) AS bad FROM sums)
SELECT carrier, day AS alert_date, rl / rn AS recent_late_share, el / en AS earlier_late_share
FROM (SELECT *, lag(bad, 1, false) OVER (PARTITION BY carrier ORDER BY day) AS before FROM judged)
WHERE bad AND NOT before
  AND (day + 60)::TIMESTAMP AT TIME ZONE 'UTC' <= (SELECT max(loaded_at) FROM ontime)"""
