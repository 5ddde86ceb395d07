"""Card completeness queries over a folder of tables; each reads ``deck_cards``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import completeness as ops
from quarry.sources.tables import read_deck_cards


def missing_cards_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_cards_report(read_deck_cards(spark, tables_dir))


def suit_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.suit_holdings(read_deck_cards(spark, tables_dir))


def expected_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.expected_cards(read_deck_cards(spark, tables_dir))


def missing_card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_card_rows(read_deck_cards(spark, tables_dir))


def missing_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_ranks(read_deck_cards(spark, tables_dir))


def suit_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.suit_checksum(read_deck_cards(spark, tables_dir))


def checksum_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.checksum_disagreements(read_deck_cards(spark, tables_dir))


def deck_completeness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.deck_completeness_summary(read_deck_cards(spark, tables_dir))
