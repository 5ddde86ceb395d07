"""Writers for reports and tables.

* ``write_text_lines`` / ``write_key_value`` / ``write_reports``: one text file set
  per call, refusing a folder that already exists (nothing is ever overwritten).
* Published outputs: a job that "replaces" its outputs writes a new version
  ``<root>/run=<run_id>`` of each output and then commits the run with one
  marker folder ``<commits>/run=<run_id>``. Readers take, for every output,
  the newest committed run. A job that fails before its commit leaves the
  previous outputs current, so several outputs switch together or not at
  all. Nothing is deleted: older versions stay until an operator retires
  them, and the library never removes a folder it did not create itself.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The JSON files of ``path``, or None if there is no such path; other errors are raised."""
    try:
        return reader.json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_text_lines(lines: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write the column ``line`` as text lines; fails if ``path`` exists.

    ``order_by`` is for bounded reports only (a top-k list): it puts all lines
    in one file, in the order of that column.
    """
    if order_by:
        lines = lines.repartition(1).sortWithinPartitions(order_by)
    lines.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)


def write_key_value(df: DataFrame, path: str, key: str, value: str,
                    order_by: str | None = None) -> None:
    """Write ``key<TAB>value`` lines; fails if ``path`` exists."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    write_text_lines(df.withColumn("line", line), path, order_by)


def write_reports(lines: DataFrame, path: str, keys: Sequence[str], order_by: str) -> None:
    """Write one text file of ``line`` for each value of ``keys``, in the order of a column.

    Files lie in folders ``<key>=<value>``; no key is null or empty. Fails if ``path`` exists.
    """
    # Without the coalesce, Spark sorts once more by the keys alone and may mix the lines.
    named = lines.select(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in keys], order_by,
                         F.coalesce("line", F.lit("")).alias("value"))
    (named.repartition(*keys).sortWithinPartitions(*keys, order_by).drop(order_by)
     .write.mode("errorifexists").partitionBy(*keys).text(path))


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish_outputs(spark: SparkSession, outputs: dict[str, DataFrame], commit_root: str,
                    run_id: str | None = None, order_by: str | None = None,
                    fmt: str = "text") -> str:
    """Write each ``root -> frame`` as a new version, then commit them together.

    ``fmt='text'`` writes a ``line`` column as text lines (see ``write_text_lines``),
    ``'parquet'`` the frame as is. Returns the run id. Each output is written by its own job,
    so the frames should be cheap to compute (bounded reports or state).
    """
    run_id = run_id or new_run_id()
    for root, frame in outputs.items():
        path = os.path.join(root, f"run={run_id}")
        if fmt == "parquet":
            frame.write.mode("errorifexists").parquet(path)
        else:
            write_text_lines(frame, path, order_by)
    commit_run(spark, commit_root, run_id, sorted(outputs))
    return run_id


def commit_run(spark: SparkSession, commit_root: str, run_id: str, outputs: list[str]) -> None:
    """Make the versions that a run wrote of ``outputs`` the current ones."""
    marker = spark.createDataFrame([(run_id, outputs)], "run_id string, outputs array<string>")
    marker.coalesce(1).write.mode("errorifexists").json(
        os.path.join(commit_root, COMMITS, f"run={run_id}"))


def latest_committed_run(spark: SparkSession, commit_root: str,
                         output: str | None = None) -> str | None:
    """The newest committed run id under ``commit_root`` (that wrote ``output``), or None."""
    path = os.path.join(commit_root, COMMITS)
    runs = read_if_present(spark.read.schema("run_id string, outputs array<string>"), path)
    if runs is None:
        return None
    if output is not None:
        runs = runs.where(F.array_contains("outputs", output))
    row = runs.agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def read_published(spark: SparkSession, root: str, commit_root: str) -> DataFrame | None:
    """Lines of the newest committed version of one published output."""
    run_id = latest_committed_run(spark, commit_root, root)
    if run_id is None:
        return None
    return spark.read.text(os.path.join(root, f"run={run_id}"))


def publish_table(df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Write ``df`` as Parquet version ``<root>/run=<run_id>`` and commit it."""
    run_id = run_id or new_run_id()
    df.write.mode("errorifexists").parquet(os.path.join(root, f"run={run_id}"))
    commit_run(df.sparkSession, root, run_id, [root])
    return run_id


def read_latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version written by ``publish_table``, or None."""
    run_id = latest_committed_run(spark, root)
    if run_id is None:
        return None
    return spark.read.parquet(os.path.join(root, f"run={run_id}"))
