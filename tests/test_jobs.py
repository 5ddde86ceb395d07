"""End-to-end jobs: typed results against DuckDB, written outputs read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.reports import render_flight_report
from quarry.plans import jobs
from quarry.sources import raw_lines
from quarry.sources.sinks import read_published
from quarry.sources.tables import FLIGHT_COLUMNS, read_corpus, read_deck_lines, read_ontime_lines
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.on_time_job, jobs.ON_TIME_JOB_SQL),
    (jobs.taxi_time_job, jobs.TAXI_TIME_JOB_SQL),
    (jobs.cancellation_reason_job, jobs.CANCELLATION_REASON_JOB_SQL),
    (jobs.flight_workflow, jobs.FLIGHT_WORKFLOW_SQL),
    (jobs.progressive_flight_workflow, jobs.PROGRESSIVE_FLIGHT_WORKFLOW_SQL),
    (jobs.missing_cards_job, jobs.MISSING_CARDS_JOB_SQL),
    (jobs.word_pair_job, jobs.WORD_PAIR_JOB_SQL),
    (jobs.load_flight_lines, raw_lines.LOAD_FLIGHT_LINES_SQL),
    (jobs.load_deck_lines, raw_lines.LOAD_DECK_LINES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_odd(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_workflow_publishes_three_outputs(spark, sf001, scratch):
    prefix = os.path.join(scratch, "flights")
    report = jobs.run_flight_workflow(spark, read_ontime_lines(spark, sf001), prefix,
                                      os.path.join(scratch, "quarantine"))
    on_time = [r.value for r in read_published(spark, prefix + "_onScheduled", prefix).collect()]
    assert on_time[0] == "Highest 3 Probability\t0.0"
    assert on_time[4] == "Lowest 3 Probability\t0.0"
    assert len(on_time) == 8
    cancel = read_published(spark, prefix + "_flightCancellationReason", prefix).collect()
    top = report.where(F.col("section") == "cancellation").first()
    assert cancel[0].value == f"{top['name']}\t{int(top['metric'])}"
    # A second run publishes a new version and leaves the first one in place.
    jobs.run_flight_workflow(spark, read_ontime_lines(spark, sf001), prefix,
                             os.path.join(scratch, "quarantine"))
    assert len([d for d in os.listdir(prefix + "_avgTaxiTime") if d.startswith("run=")]) == 2
    rejects = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert set(rejects.columns) >= {"source_file", "line_no", "line", "reason"}


def test_failed_strict_run_publishes_nothing(spark, sf001, scratch):
    prefix = os.path.join(scratch, "flights")
    with pytest.raises(Exception):
        jobs.run_flight_workflow(spark, read_ontime_lines(spark, sf001), prefix,
                                 os.path.join(scratch, "quarantine"), mode="strict")
    assert read_published(spark, prefix + "_onScheduled", prefix) is None


def test_rendering_of_empty_sections(spark):
    empty = spark.createDataFrame([], "section string, side string, position int, "
                                      "name string, metric double")
    lines = {(r.section, r.line_no): r.line for r in render_flight_report(empty).collect()}
    assert lines == {("on_time", 1): "Highest 3 Probability\t0.0",
                     ("on_time", 2): "Lowest 3 Probability\t0.0",
                     ("taxi", 1): "No Taxi Time data available\t0.0",
                     ("cancellation", 1): "No cancellation data available\t0"}


def test_rendering_numbers(spark):
    rows = [("on_time", "highest", 1, "AA", 2 / 3), ("on_time", "lowest", 1, "AA", 0.5),
            ("taxi", "highest", 1, "JFK", 15.0), ("taxi", "lowest", 1, "JFK", 15.0),
            ("cancellation", "highest", 1, " : No Common Reason", 3.0)]
    df = spark.createDataFrame(rows, "section string, side string, position int, "
                                     "name string, metric double")
    out = {(r.section, r.line_no): r.line for r in render_flight_report(df).collect()}
    assert out[("on_time", 2)] == "AA\t0.6666666666666666"
    assert out[("on_time", 4)] == "AA\t0.5"
    assert out[("taxi", 2)] == "JFK\t15.0"
    assert out[("taxi", 3)] == "Top 3 airports with shortest taxi time\t0.0"
    assert out[("cancellation", 1)] == " : No Common Reason\t3"


def test_word_pair_job_file(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    top = jobs.run_word_pair_job(spark, read_corpus(spark, sf001), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    first = top.orderBy(F.col("score").desc(), "word_a", "word_b").first()
    assert len(lines) == 100
    assert lines[0].split("\t")[1] == f"{first['word_a']} {first['word_b']}"
    assert float(lines[0].split("\t")[0]) == pytest.approx(first["score"], rel=1e-6)
    with pytest.raises(Exception):
        jobs.run_word_pair_job(spark, read_corpus(spark, sf001), out)


def test_missing_cards_job_files(spark, sf001, scratch):
    out = os.path.join(scratch, "cards")
    report = jobs.run_missing_cards_job(spark, read_deck_lines(spark, sf001), out,
                                        os.path.join(scratch, "q"))
    parts = sorted(name for name in os.listdir(out) if name.startswith("part-"))
    written = [line for name in parts for line in open(os.path.join(out, name)).read().splitlines()]
    assert written == sorted(f"{r.deck_file}\t{r.suit}\t{r.missing}" for r in report.collect())


def test_progressive_reports_cover_years_without_data(spark, scratch):
    # Made-up flights: 1999 has none of the values that a report needs, 2000 has no flight.
    def flight(year, delay):
        values = {"year": year, "unique_carrier": "AA", "arr_delay": delay, "cancelled": 0}
        return ",".join(str(values.get(name, "NA")) for name in FLIGHT_COLUMNS)
    lines = spark.createDataFrame([("f", 1, flight(1999, "NA")), ("f", 2, flight(2001, 9)), ("f", 3, "bad")],
                                  "source_file string, line_no long, line string").withColumn(
                                      "loaded_at", F.current_timestamp())
    out = os.path.join(scratch, "reports")
    for _ in range(2):
        _, written = jobs.run_progressive_reports(spark, lines, out, os.path.join(scratch, "q"))
    on_time = {year: [r.name for r in written.where(f"through_year = {year} and section = 'on_time'")
                      .orderBy("line_no").collect()] for year in (1999, 2000, 2001)}
    headings = ["Highest 3 Probability", "Lowest 3 Probability"]
    assert on_time == {1999: headings, 2000: headings, 2001: [headings[0], "AA", headings[1], "AA"]}
    files = read_published(spark, out, out)
    assert files.select("through_year", "section").distinct().count() == 9
    assert [r.value for r in files.where("through_year = 2001 and section = 'on_time'").collect()] == \
        ["Highest 3 Probability\t0.0", "AA\t0.5", "Lowest 3 Probability\t0.0", "AA\t0.5"]


def test_jobs_write_only_the_columns_they_use(spark, sf0001, scratch):
    flights = jobs.parse_once(read_ontime_lines(spark, sf0001), scratch, "1",
                              columns=jobs.REPORT_COLUMNS["on_time"])
    assert flights.columns == ["source_file", "line_no", "loaded_at", "unique_carrier", "arr_delay"]


def test_strict_card_job_fails_without_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "cards")
    with pytest.raises(Exception, match="bad card line"):
        jobs.run_missing_cards_job(spark, read_deck_lines(spark, sf0001), out,
                                   os.path.join(scratch, "q"), mode="strict")
    assert not os.path.exists(out)
