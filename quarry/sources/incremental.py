"""Incremental tables: load each delivered file once; upsert yearly totals and monthly delay counts.

All are folders of immutable runs plus commit markers, written with
plain Spark writers:

* ``append_new_files``: every run parses the files not yet loaded, writes
  their typed rows and rejected lines in one pass, then the list of those
  files, and then one commit marker. Readers see only committed runs, and a file counts as
  loaded only through a committed run, so a run stopped midway leaves no
  trace: its files are offered again next time. Runs are sequential; two
  runs started at the same moment could both load a new file.
* ``upsert_year_totals``: every run writes the totals of one year as a new
  version of that year and commits it; readers take the newest committed
  version of each year, so rerunning a year replaces its rows and never
  adds any.
* ``add_delay_counts``: every run writes the delay counts of the months it is
  given; readers take each month from the newest committed run that holds it.

Nothing is ever deleted or overwritten; retiring superseded versions is an
operator's task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import flights as fl
from quarry.operators import percentiles
from quarry.sources import raw_lines
from quarry.sources.sinks import new_run_id, read_if_present
from quarry.sources.tables import FLIGHT_FIELDS

COMMITS = "_commits"
MARKER_SCHEMA = "run_id string, kind string, key string"
LINES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("loaded_at", T.TimestampType())]
    + [T.StructField(name, dtype) for name, dtype in FLIGHT_FIELDS]
    + [T.StructField(name, T.StringType()) for name in ("line", "reason", "kind", "run")])


def _commit(spark: SparkSession, root: str, run_id: str, kind: str, key: str = "") -> None:
    (spark.createDataFrame([(run_id, kind, key)], MARKER_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(os.path.join(root, COMMITS, f"run-{run_id}")))


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    path = os.path.join(root, COMMITS)
    return read_if_present(
        spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", "true"), path)


def _committed(spark: SparkSession, root: str, part: str, schema: str | T.StructType) -> DataFrame | None:
    """What committed runs wrote to the folder ``part`` of ``root``, or None before the first."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    written = spark.read.schema(schema).parquet(os.path.join(root, part))
    return written.join(commits.select(F.col("run_id").alias("run")), "run", "left_semi").drop("run")


# --------------------------------------------------------------------------
# Loading delivered files exactly once
# --------------------------------------------------------------------------

def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """source_file of every file loaded by a committed run."""
    return _committed(spark, root, "files", "source_file string, run string")


def read_flight_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The typed flight rows of every committed run."""
    lines = _committed(spark, root, "lines", LINES_SCHEMA)
    return None if lines is None else lines.where(F.col("kind") == raw_lines.GOOD).drop("kind", "line", "reason")


def read_rejected_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """source_file, line_no, line, reason of the lines that committed runs could not parse."""
    lines = _committed(spark, root, "lines", LINES_SCHEMA)
    return None if lines is None else lines.where(F.col("kind") == raw_lines.BAD).select(
        "source_file", "line_no", "line", "reason")


def append_new_files(spark: SparkSession, lines: DataFrame, root: str,
                     mode: str = "drop") -> str:
    """Load the files of ``lines`` that no committed run has loaded; returns the run id.

    The anti-join against the loaded-file list is a broadcast-sized or
    shuffle join chosen at run time; the list has one row per delivered file.
    """
    run_id = new_run_id()
    done = loaded_files(spark, root)
    new = lines.join(done, "source_file", "left_anti") if done is not None else lines
    raw_lines.flight_lines_by_kind(new, mode).write.mode("errorifexists").partitionBy("kind").parquet(
        os.path.join(root, "lines", f"run={run_id}"))
    new.select("source_file").distinct().write.mode("errorifexists").parquet(
        os.path.join(root, "files", f"run={run_id}"))
    _commit(spark, root, run_id, "append")
    return run_id


# --------------------------------------------------------------------------
# Yearly totals, upserted one year at a time
# --------------------------------------------------------------------------

def year_totals(flights: DataFrame, threshold: int = fl.DEFAULT_THRESHOLD) -> DataFrame:
    """year, carrier, n_rows, n_flights, n_delayed, n_cancelled per year and carrier."""
    return flights.groupBy("year", F.col("unique_carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("arr_delay").alias("n_flights"),
        F.count_if(F.col("arr_delay") > F.lit(threshold)).alias("n_delayed"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"))


def upsert_year_totals(spark: SparkSession, flights: DataFrame, year: int, root: str) -> str:
    """Replace the totals of ``year`` with those of ``flights``' rows of that year."""
    run_id = new_run_id()
    totals = year_totals(flights.where(F.col("year") == F.lit(year)))
    totals.write.mode("errorifexists").parquet(
        os.path.join(root, f"year-{year}", f"run-{run_id}"))
    _commit(spark, root, run_id, "year", str(year))
    return run_id


def read_year_totals(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of every year's totals."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    newest = (commits.where(F.col("kind") == "year")
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("key").orderBy(F.col("run_id").desc())))
              .where(F.col("_rank") == 1).collect())
    if not newest:
        return None
    paths = [os.path.join(root, f"year-{r['key']}", f"run-{r['run_id']}") for r in newest]
    return spark.read.parquet(*paths)


# --------------------------------------------------------------------------
# Delay counts, added month by month
# --------------------------------------------------------------------------

def add_delay_counts(spark: SparkSession, flights: DataFrame, root: str) -> str:
    """Store the delay counts of the whole months in ``flights``, replacing earlier ones of these months."""
    run_id = new_run_id()
    percentiles.delay_counts(flights).write.mode("errorifexists").parquet(os.path.join(root, "counts", f"run={run_id}"))
    _commit(spark, root, run_id, "delays")
    return run_id


def read_delay_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed delay counts of every month."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    counts = (spark.read.schema(f"{percentiles.DELAY_COUNTS}, run string").parquet(os.path.join(root, "counts"))
              .join(commits.select(F.col("run_id").alias("run")), "run", "left_semi"))
    newest = counts.groupBy("flight_month").agg(F.max("run").alias("run"))
    return counts.join(newest, ["flight_month", "run"], "left_semi").drop("run")


YEARLY_TOTALS_SQL = """
SELECT year, unique_carrier AS carrier, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(arr_delay) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE arr_delay > 5) AS BIGINT) AS n_delayed,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS n_cancelled
FROM ontime GROUP BY year, unique_carrier
"""
