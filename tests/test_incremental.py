"""Incremental loads: exactly-once file loading and idempotent yearly upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import percentiles
from quarry.plans import incremental as plans
from quarry.sources import incremental as inc
from quarry.sources import raw_lines
from quarry.sources.tables import read_ontime, read_ontime_lines
from tests.oracle import assert_matches_sql


def test_append_matches_sql(spark, sf001):
    assert_matches_sql(plans.append_flight_files(spark, sf001), raw_lines.LOAD_FLIGHT_LINES_SQL,
                       sf001)


def test_yearly_upsert_matches_sql(spark, sf001):
    assert_matches_sql(plans.yearly_totals_upsert(spark, sf001), inc.YEARLY_TOTALS_SQL, sf001)


def test_yearly_upsert_matches_sql_odd(spark, odd):
    assert_matches_sql(plans.yearly_totals_upsert(spark, odd), inc.YEARLY_TOTALS_SQL, odd)


def test_append_in_groups_with_a_stopped_run(spark, sf001, scratch):
    root = os.path.join(scratch, "table")
    lines = read_ontime_lines(spark, sf001)
    group = F.abs(F.xxhash64("source_file")) % 3
    inc.append_new_files(spark, lines.where(group == 0), root)
    # A run that wrote rows but stopped before its commit: invisible afterwards.
    stopped = raw_lines.flight_lines_by_kind(lines.where(group == 1))
    stopped.write.partitionBy("kind").parquet(os.path.join(root, "lines", "run=stopped"))
    inc.append_new_files(spark, lines.where(group <= 1), root)
    inc.append_new_files(spark, lines, root)
    inc.append_new_files(spark, lines, root)
    table = inc.read_flight_table(spark, root)
    expected = raw_lines.parse_flight_lines(lines)
    assert table.count() == expected.count()
    assert table.exceptAll(expected).count() == 0
    assert expected.exceptAll(table).count() == 0
    assert sorted(inc.read_rejected_lines(spark, root).collect()) == \
        sorted(raw_lines.flight_line_rejects(lines).collect())


def test_rerunning_a_year_replaces_it(spark, sf001, scratch):
    root = os.path.join(scratch, "yearly")
    flights = read_ontime(spark, sf001)
    inc.upsert_year_totals(spark, flights, 2001, root)
    inc.upsert_year_totals(spark, flights, 2002, root)
    inc.upsert_year_totals(spark, flights, 2001, root)
    out = inc.read_year_totals(spark, root)
    exp = inc.year_totals(flights.where(F.col("year").isin(2001, 2002)))
    assert out.count() == exp.count()
    assert out.exceptAll(exp.select(*out.columns)).count() == 0


def test_delay_percentiles_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(plans.delay_percentiles(spark, tables), percentiles.DELAY_PERCENTILES_SQL, tables)


def test_rerunning_a_month_replaces_its_delay_counts(spark, sf001, scratch):
    root = os.path.join(scratch, "delays")
    flights = read_ontime(spark, sf001)
    inc.add_delay_counts(spark, flights, root)
    inc.add_delay_counts(spark, flights.where("month = 3"), root)
    # A run that stopped before its commit: invisible.
    percentiles.delay_counts(flights).write.parquet(os.path.join(root, "counts", "run=stopped"))
    out, expected = inc.read_delay_counts(spark, root), percentiles.delay_counts(flights)
    assert out.count() == expected.count() and out.exceptAll(expected.select(*out.columns)).count() == 0
