"""Typed table readers with explicit schemas.

Every reader names its schema, so nothing is inferred at scale, and returns a
lazy scan: Catalyst prunes it to the columns a query uses and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 29 fields of the public airline on-time layout, in file order, with
# their column names and whether they hold text.
FLIGHT_FIELDS = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day_of_month", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("dep_time", T.IntegerType()),
    ("crs_dep_time", T.IntegerType()),
    ("arr_time", T.IntegerType()),
    ("crs_arr_time", T.IntegerType()),
    ("unique_carrier", T.StringType()),
    ("flight_num", T.IntegerType()),
    ("tail_num", T.StringType()),
    ("actual_elapsed_time", T.IntegerType()),
    ("crs_elapsed_time", T.IntegerType()),
    ("air_time", T.IntegerType()),
    ("arr_delay", T.IntegerType()),
    ("dep_delay", T.IntegerType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("distance", T.IntegerType()),
    ("taxi_in", T.IntegerType()),
    ("taxi_out", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.IntegerType()),
    ("carrier_delay", T.IntegerType()),
    ("weather_delay", T.IntegerType()),
    ("nas_delay", T.IntegerType()),
    ("security_delay", T.IntegerType()),
    ("late_aircraft_delay", T.IntegerType()),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]

ONTIME_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FLIGHT_FIELDS]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampType(), True)])

ONTIME_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
])

DECK_CARDS_SCHEMA = T.StructType([
    T.StructField("deck_id", T.LongType(), True),
    T.StructField("suit", T.StringType(), True),
    T.StructField("card_rank", T.IntegerType(), True),
])

DECK_LINES_SCHEMA = T.StructType([
    T.StructField("deck_file", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

SCHEMAS = {
    "ontime": ONTIME_SCHEMA,
    "ontime_lines": ONTIME_LINES_SCHEMA,
    "corpus_docs": CORPUS_SCHEMA,
    "deck_cards": DECK_CARDS_SCHEMA,
    "deck_lines": DECK_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ontime")


def read_ontime_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ontime_lines")


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_docs")


def read_deck_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deck_cards")


def read_deck_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deck_lines")


def spread(df: DataFrame) -> DataFrame:
    """Redistribute an input before CPU-heavy row work, if the session asks for it.

    A small table stored as one Parquet row group is read by a single task.
    ``spark.quarry.inputPartitions`` names the number of partitions to deal such
    inputs into; local sessions set it to their cores. Without the setting, as on
    a cluster reading tables of many splits, inputs stay as they are.
    """
    partitions = df.sparkSession.conf.get("spark.quarry.inputPartitions", None)
    if df.isStreaming or not partitions:
        return df
    return df.repartition(int(partitions))
