"""Raw-line queries over a folder of tables: parsing, rejects and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import raw_lines as rl
from quarry.sources.tables import read_deck_lines, read_ontime_lines


def load_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.parse_flight_lines(read_ontime_lines(spark, tables_dir), mode="drop")


def flight_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.flight_line_rejects(read_ontime_lines(spark, tables_dir))


def flight_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.flight_line_quality(read_ontime_lines(spark, tables_dir))


def load_deck_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.parse_deck_lines(read_deck_lines(spark, tables_dir), mode="drop")


def deck_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.deck_line_rejects(read_deck_lines(spark, tables_dir))
