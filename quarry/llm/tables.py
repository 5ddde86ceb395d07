"""Readers for the tables of a training-data corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder, which may lie in any store Spark reads."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
