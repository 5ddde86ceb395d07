"""End-to-end jobs: raw deliveries in, typed results and written reports out.

Each ``run_*`` function takes DataFrames and output locations, so it runs on
any source; the ``(spark, tables_dir)`` functions below bind it to a folder of
tables and write under a fresh folder of the session's work area.

Flight jobs parse the raw lines once (``mode='drop'`` skips bad lines,
``'strict'`` fails on the first), writing typed rows and rejected lines in
the same pass, copy the rejected lines to a quarantine, compute their (small)
answer once and write it, then publish the rendered text. Published outputs are versioned and committed together (see
:mod:`quarry.sources.sinks`), so a failing step leaves the previous outputs
current and nothing partial becomes visible.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import shortest_decimal
from quarry.operators import completeness, flights as fl, word_pairs
from quarry.operators.ranking import year_span
from quarry.operators.reports import render_flight_report, report_lines
from quarry.session import materialize, scratch_path, work_dir
from quarry.sources import raw_lines
from quarry.sources.sinks import (commit_run, new_run_id, publish_outputs, write_key_value,
                                  write_reports)
from quarry.sources.tables import (FLIGHT_COLUMNS, read_corpus, read_deck_lines, read_ontime,
                                  read_ontime_lines)

# The columns that each flight report needs.
REPORT_COLUMNS = {fl.ON_TIME: ["unique_carrier", "arr_delay"],
                  fl.TAXI: ["year", "origin", "dest", "taxi_in", "taxi_out"],
                  fl.CANCELLATION: ["cancelled", "cancellation_code"]}
ALL_REPORT_COLUMNS = list(chain.from_iterable(REPORT_COLUMNS.values()))

# Output folder suffixes of the three flight reports.
SUFFIXES = {fl.ON_TIME: "_onScheduled", fl.TAXI: "_avgTaxiTime",
            fl.CANCELLATION: "_flightCancellationReason"}


def write_quarantine(rejects: DataFrame, quarantine: str, run_id: str) -> str:
    """Write rejected lines (file, line number, line, reason) for one run."""
    path = os.path.join(quarantine, f"run={run_id}")
    rejects.write.mode("errorifexists").parquet(path)
    return path


def write_by_kind(parsed: DataFrame, quarantine: str, run_id: str) -> DataFrame:
    """Write good and bad lines in one pass; return the good rows.

    Both go to one table in the work folder, partitioned by kind. The bad lines
    (rare) are then copied to the quarantine.
    """
    spark = parsed.sparkSession
    path = scratch_path(spark, "parsed-lines")
    parsed.write.mode("errorifexists").partitionBy("kind").parquet(path)
    written = spark.read.schema(parsed.schema).parquet(path)
    file = parsed.columns[1]
    write_quarantine(written.where(F.col("kind") == raw_lines.BAD)
                     .select(file, "line_no", "line", "reason"), quarantine, run_id)
    return written.where(F.col("kind") == raw_lines.GOOD).drop("kind", "line", "reason")


def parse_once(lines: DataFrame, quarantine: str, run_id: str, mode: str = "drop",
               columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Parse raw flight lines in one pass; return ``columns`` of the typed good rows."""
    return write_by_kind(raw_lines.flight_lines_by_kind(lines, mode, columns), quarantine, run_id)


def parse_decks_once(lines: DataFrame, quarantine: str, run_id: str,
                     mode: str = "drop") -> DataFrame:
    """Parse raw card lines in one pass; return the typed good rows."""
    return write_by_kind(raw_lines.deck_lines_by_kind(lines, mode), quarantine, run_id)


def _report_rows(section: str, typed: DataFrame) -> DataFrame:
    """flight_report rows of one section from that section's typed result."""
    if section == fl.ON_TIME:
        return typed.select(F.lit(section).alias("section"), "side", "position",
                            F.col("carrier").alias("name"),
                            F.col("on_time_score").alias("metric"))
    if section == fl.TAXI:
        return typed.select(F.lit(section).alias("section"), "side", "position",
                            F.col("airport").alias("name"), F.col("avg_taxi").alias("metric"))
    return typed.select(F.lit(section).alias("section"), F.lit("highest").alias("side"),
                        F.lit(1).alias("position"), F.col("label").alias("name"),
                        F.col("n_cancelled").cast("double").alias("metric"))


def publish_flight_report(report: DataFrame, prefix: str, sections: list[str] | None = None,
                          run_id: str | None = None, k: int = fl.DEFAULT_K) -> str:
    """Publish rendered report sections as new versions of their outputs, committed together.

    Outputs are ``prefix`` plus '_onScheduled', '_avgTaxiTime' and
    '_flightCancellationReason'; returns the run id.
    """
    sections = sections or [fl.ON_TIME, fl.TAXI, fl.CANCELLATION]
    run_id = run_id or new_run_id()
    # The report is a small written table; rendering it again per output is
    # cheaper than writing the rendered lines once more.
    rendered = render_flight_report(report, k=k)
    outputs = {prefix + SUFFIXES[s]: rendered.where(F.col("section") == s) for s in sections}
    return publish_outputs(report.sparkSession, outputs, prefix, run_id, order_by="line_no")


def run_flight_job(spark: SparkSession, lines: DataFrame, section: str, prefix: str,
                   quarantine: str, threshold: int = fl.DEFAULT_THRESHOLD,
                   k: int = fl.DEFAULT_K, mode: str = "drop") -> DataFrame:
    """One of the three flight reports over raw lines; returns its typed rows."""
    work_dir(spark)
    run_id = new_run_id()
    flights = parse_once(lines, quarantine, run_id, mode, REPORT_COLUMNS[section])
    if section == fl.ON_TIME:
        typed = fl.carrier_on_time_extremes(flights, threshold, k)
    elif section == fl.TAXI:
        typed = fl.airport_taxi_extremes(flights, k)
    else:
        typed = fl.top_cancellation_reason(flights)
    typed = materialize(typed, f"{section}-report")
    publish_flight_report(_report_rows(section, typed), prefix, [section], run_id, k)
    return typed


def run_flight_workflow(spark: SparkSession, lines: DataFrame, prefix: str, quarantine: str,
                        threshold: int = fl.DEFAULT_THRESHOLD, k: int = fl.DEFAULT_K,
                        mode: str = "drop") -> DataFrame:
    """All three reports from one parse; the three outputs are committed together."""
    work_dir(spark)
    run_id = new_run_id()
    flights = parse_once(lines, quarantine, run_id, mode, ALL_REPORT_COLUMNS)
    # The ranked report is tiny; writing it once is cheaper than re-ranking
    # it for each output and for the caller.
    report = materialize(fl.flight_report(flights, threshold, k), "flight-report")
    publish_flight_report(report, prefix, run_id=run_id, k=k)
    return report


def run_progressive_reports(spark: SparkSession, lines: DataFrame, output: str,
                            quarantine: str, threshold: int = fl.DEFAULT_THRESHOLD,
                            k: int = fl.DEFAULT_K, mode: str = "drop"
                            ) -> tuple[DataFrame, DataFrame]:
    """The three reports for every cumulative range of years, ranges without data included.

    Publishes one text file per range and section, in folders
    ``through_year=<year>/section=<section>`` of a new version of ``output``. Returns
    the ranked rows and the lines of the reports (name and value).
    """
    work_dir(spark)
    run_id = new_run_id()
    flights = parse_once(lines, quarantine, run_id, mode, ALL_REPORT_COLUMNS)
    report = materialize(fl.progressive_flight_report(flights, threshold, k),
                         "progressive-report")
    first, last = year_span(flights)
    years = spark.range(first or 0, last + 1 if last is not None else 0).select(
        F.col("id").cast("int").alias("through_year"))
    written = materialize(report_lines(report, ["through_year"], k, years), "report-lines")
    write_reports(written.withColumn("line", F.concat("name", F.lit("\t"), "value")),
                  os.path.join(output, f"run={run_id}"), ["through_year", "section"], "line_no")
    commit_run(spark, output, run_id, [output])
    return report, written.withColumn("value", F.col("value").cast("double"))


def run_missing_cards_job(spark: SparkSession, lines: DataFrame, output: str, quarantine: str,
                          mode: str = "drop") -> DataFrame:
    """Missing ranks per deck file and suit from raw card lines.

    Writes lines 'deck_file<TAB>suit<TAB>missing', sorted by deck and then
    suit, so each deck's groups are contiguous and in ascending suit order; it
    refuses an existing output folder. The deck key leads each line instead of
    naming a folder per deck, which would create one file per deck.
    """
    work_dir(spark)
    run_id = new_run_id()
    cards = parse_decks_once(lines, quarantine, run_id, mode)
    report = materialize(completeness.missing_cards_report(cards, deck="deck_file"),
                         "missing-cards")
    (report.orderBy("deck_file", "suit")
     .select(F.concat_ws("\t", "deck_file", "suit", "missing").alias("value"))
     .write.mode("errorifexists").text(output))
    return report


def run_load_flight_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str,
                          mode: str = "drop") -> DataFrame:
    """Parse raw flight lines into a typed Parquet flight table plus a quarantine."""
    run_id = new_run_id()
    parse_once(lines, quarantine, run_id, mode).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def run_load_deck_lines(spark: SparkSession, lines: DataFrame, table: str, quarantine: str,
                        mode: str = "drop") -> DataFrame:
    """Parse raw card lines into a typed Parquet card table plus a quarantine."""
    run_id = new_run_id()
    parse_decks_once(lines, quarantine, run_id, mode).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def run_word_pair_job(spark: SparkSession, docs: DataFrame, output: str,
                      candidates: int = word_pairs.DEFAULT_CANDIDATES,
                      k: int = word_pairs.DEFAULT_K) -> DataFrame:
    """Top pairs by the odds-like score, with their position.

    Writes 'score<TAB>word_a word_b' in that order; refuses an existing output folder.
    """
    work_dir(spark)
    order = Window.orderBy(F.col("score").desc(), "word_a", "word_b")  # of k rows
    top = materialize(word_pairs.top_word_pairs(docs, candidates, k)
                      .withColumn("position", F.row_number().over(order)), "top-word-pairs")
    write_key_value(top.select("position", shortest_decimal(F.col("score"), float32=True).alias("score"),
                               F.concat_ws(" ", "word_a", "word_b").alias("pair")),
                    output, "score", "pair", order_by="position")
    return top


# --------------------------------------------------------------------------
# Bound to a folder of tables
# --------------------------------------------------------------------------

def _flight_job(spark: SparkSession, tables_dir: str, section: str) -> DataFrame:
    root = scratch_path(spark, "flight-job")
    return run_flight_job(spark, read_ontime_lines(spark, tables_dir), section,
                          os.path.join(root, "flights"), os.path.join(root, "quarantine"))


def on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_job(spark, tables_dir, fl.ON_TIME)


def taxi_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_job(spark, tables_dir, fl.TAXI)


def cancellation_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flight_job(spark, tables_dir, fl.CANCELLATION)


def flight_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "flight-workflow")
    return run_flight_workflow(spark, read_ontime_lines(spark, tables_dir),
                               os.path.join(root, "flights"), os.path.join(root, "quarantine"))


def progressive_flight_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "progressive-workflow")
    ranked, _ = run_progressive_reports(spark, read_ontime_lines(spark, tables_dir),
                                        os.path.join(root, "reports"),
                                        os.path.join(root, "quarantine"))
    return ranked


def missing_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "missing-cards")
    return run_missing_cards_job(spark, read_deck_lines(spark, tables_dir),
                                 os.path.join(root, "report"), os.path.join(root, "quarantine"))


def load_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "flight-load")
    return run_load_flight_lines(spark, read_ontime_lines(spark, tables_dir),
                                 os.path.join(root, "flights"), os.path.join(root, "quarantine"))


def load_deck_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "deck-load")
    return run_load_deck_lines(spark, read_deck_lines(spark, tables_dir),
                               os.path.join(root, "cards"), os.path.join(root, "quarantine"))


def word_pair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "word-pairs")
    top = run_word_pair_job(spark, read_corpus(spark, tables_dir), os.path.join(root, "top100"))
    return top.drop("position")


def rendered_flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_flight_report(fl.flight_report(read_ontime(spark, tables_dir)))


# Equivalent DuckDB SQL: the job results equal the typed queries over the parsed lines.
_PARSED = f"ontime AS ({raw_lines.LOAD_FLIGHT_LINES_SQL})"
ON_TIME_JOB_SQL = f"WITH {_PARSED} SELECT * FROM ({fl.CARRIER_ON_TIME_EXTREMES_SQL}) q"
TAXI_TIME_JOB_SQL = f"WITH {_PARSED} SELECT * FROM ({fl.AIRPORT_TAXI_EXTREMES_SQL}) q"
CANCELLATION_REASON_JOB_SQL = f"WITH {_PARSED} SELECT * FROM ({fl.TOP_CANCELLATION_REASON_SQL}) q"
FLIGHT_WORKFLOW_SQL = f"WITH {_PARSED} SELECT * FROM ({fl.FLIGHT_REPORT_SQL}) q"
PROGRESSIVE_FLIGHT_WORKFLOW_SQL = f"""WITH {_PARSED}
SELECT through_year, 'on_time' AS section, side, position, carrier AS name, on_time_score AS metric
FROM ({fl.PROGRESSIVE_ON_TIME_SQL}) a
UNION ALL
SELECT through_year, 'taxi', side, position, airport, avg_taxi FROM ({fl.PROGRESSIVE_TAXI_SQL}) b
UNION ALL
SELECT through_year, 'cancellation', 'highest', 1, label, CAST(n_cancelled AS DOUBLE)
FROM ({fl.PROGRESSIVE_CANCELLATION_SQL}) c"""
MISSING_CARDS_JOB_SQL = f"""WITH deck_cards AS (
  SELECT deck_file AS deck_id, suit, card_rank FROM ({raw_lines.LOAD_DECK_LINES_SQL}) p)
SELECT deck_id AS deck_file, suit, missing FROM ({completeness.MISSING_CARDS_REPORT_SQL}) q"""
WORD_PAIR_JOB_SQL = word_pairs.TOP_WORD_PAIRS_SQL
