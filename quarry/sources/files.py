"""Readers for delivered text files: flight CSV deliveries, deck files, corpora.

They turn a folder (or glob) of files into the stored-line tables the
parsers and jobs take, so raw deliveries and Parquet copies of them go
through the same code:

* ``read_flight_files``: source_file, line_no, line, loaded_at (the file's
  modification time);
* ``read_deck_files``: deck_file, line_no, line;
* ``read_corpus_files``: doc_id, source_file, text, one document per line.

Lines end at '\\r\\n', '\\r' or '\\n'; a final line end does not make an extra
empty line. Spark reads a large file in several parts at once, and line numbers
are exact however it is cut.

A file is named by its path. If the deliveries lie in folders such as
``source_file=<name>/``, pass that column as ``name_column`` to use those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def read_numbered_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """file, line_no (from 1), line, modified for every line of every file under ``path``.

    The lines are first written to the work folder with their place in the part of
    the file that a task read. The lines of the parts before give the rest of the number.
    """
    schema = "value string" + (f", `{name_column}` string" if name_column else "")
    lines = materialize(spark.read.schema(schema).text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col(name_column or "_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("line")), "delivered-lines")
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and broadcasts it only while it is small.
    parts = materialize(
        lines.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .select("path", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1
                                 - F.col("first")).alias("shift")), "delivered-parts")
    return lines.join(parts, ["path", "part"]).select(
        "file", (F.col("place") + F.col("shift")).alias("line_no"), "line", "modified")


def read_flight_files(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """source_file, line_no, line, loaded_at from comma-separated flight deliveries."""
    return read_numbered_lines(spark, path, name_column).select(
        F.col("file").alias("source_file"), "line_no", "line", F.col("modified").alias("loaded_at"))


def read_deck_files(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """deck_file, line_no, line from tab-separated deck files (one deck per file)."""
    return read_numbered_lines(spark, path, name_column).select(
        F.col("file").alias("deck_file"), F.col("line_no").cast("int").alias("line_no"), "line")


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, source_file, text: one document per line of the files under ``path``.

    doc_id is an opaque identifier, unique within one read.
    """
    return (spark.read.schema("value string").text(path)
            .select(F.monotonically_increasing_id().alias("doc_id"),
                    F.col("_metadata.file_path").alias("source_file"),
                    F.col("value").alias("text")))
