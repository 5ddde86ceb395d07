"""Streaming flight jobs: running totals, the live report and raw-line ingest.

Inputs are streaming DataFrames of typed on-time rows (or of raw lines for
the ingest). The aggregations are the batch operators themselves; only the
sink differs. No watermark is set on purpose: a row delivered months late
still updates its own flight month, so every key's state is kept. The keys
are carriers, airports, codes and flight months, a domain that stays small
however many rows arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import flights as fl
from quarry.sources import raw_lines
from quarry.streaming.runner import run_published


def carrier_on_time_totals(rows: DataFrame, threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    return fl.carrier_on_time(rows, threshold)


def airport_taxi_totals(rows: DataFrame) -> DataFrame:
    return fl.airport_avg_taxi(rows)


def cancellation_totals(rows: DataFrame) -> DataFrame:
    return fl.cancellation_counts(rows)


def monthly_on_time_totals(rows: DataFrame, threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    """year, month, carrier, n_flights, n_delayed, on_time_score by flight month."""
    return (fl.valid_arrivals(rows)
            .groupBy("year", "month", F.col("unique_carrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col("arr_delay") > F.lit(threshold)).alias("n_delayed"))
            .withColumn("on_time_score",
                        fl.on_time_score(F.col("n_flights"), F.col("n_delayed"))))


def run_carrier_on_time(rows: DataFrame, output: str, checkpoint: str) -> DataFrame | None:
    return run_published(carrier_on_time_totals(rows), output, checkpoint)


def run_airport_taxi(rows: DataFrame, output: str, checkpoint: str) -> DataFrame | None:
    return run_published(airport_taxi_totals(rows), output, checkpoint)


def run_cancellation_counts(rows: DataFrame, output: str, checkpoint: str) -> DataFrame | None:
    return run_published(cancellation_totals(rows), output, checkpoint)


def run_monthly_on_time(rows: DataFrame, output: str, checkpoint: str) -> DataFrame | None:
    return run_published(monthly_on_time_totals(rows), output, checkpoint)


def run_flight_report(rows: DataFrame, output: str, checkpoint: str,
                      k: int = fl.DEFAULT_K) -> DataFrame | None:
    """Keep (section, name) totals as state; republish the ranked report per batch."""
    return run_published(fl.flight_totals(rows), output, checkpoint,
                         finish=lambda totals: fl.rank_flight_totals(totals, k))


def start_flight_line_ingest(lines: DataFrame, table: str, quarantine: str,
                             checkpoint_root: str, available_now: bool = True
                             ) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse streamed raw lines into a typed flight table and a quarantine.

    Two queries over the same source, each with its own checkpoint and an
    exactly-once Parquet file sink: good rows are appended to ``table``, bad
    lines (file, line number, line, reason) to ``quarantine``. A restart
    resumes from the checkpoints; the sinks' commit logs ensure each line is
    written once.
    """
    def start(df, path, name):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(checkpoint_root, name)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start(path)

    good = start(raw_lines.parse_flight_lines(lines, "drop"), table, "rows")
    bad = start(raw_lines.flight_line_rejects(lines), quarantine, "rejects")
    return good, bad


def run_flight_line_ingest(lines: DataFrame, table: str, quarantine: str,
                           checkpoint_root: str) -> DataFrame:
    """Ingest everything available, then return the flight table."""
    for q in start_flight_line_ingest(lines, table, quarantine, checkpoint_root):
        q.awaitTermination()
    return lines.sparkSession.read.parquet(table)
