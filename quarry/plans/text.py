"""Word-pair queries over a folder of tables; each reads ``corpus_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import cooccurrence as cooc
from quarry.operators import heavy_hitters as heavy
from quarry.operators import related_words as related
from quarry.operators import word_pairs as ops
from quarry.sources.tables import read_corpus


def normalized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalized_lines(read_corpus(spark, tables_dir))


def tokenized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenized_lines(read_corpus(spark, tables_dir))


def word_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_occurrences(read_corpus(spark, tables_dir))


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.adjacent_pairs(read_corpus(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_counts(read_corpus(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_counts(read_corpus(spark, tables_dir))


def scored_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.scored_word_pairs(read_corpus(spark, tables_dir))


def top_pairs_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_pairs_by_count(read_corpus(spark, tables_dir))


def top_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_word_pairs(read_corpus(spark, tables_dir))


def pair_relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pair_relative_frequency(read_corpus(spark, tables_dir))


def top_conditional_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_conditional_pairs(read_corpus(spark, tables_dir))


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.corpus_token_totals(read_corpus(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_words(read_corpus(spark, tables_dir))


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_pairs(read_corpus(spark, tables_dir))


def word_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc.word_document_counts(read_corpus(spark, tables_dir))


def document_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc.document_pair_counts(read_corpus(spark, tables_dir))


def top_document_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc.top_document_pairs(read_corpus(spark, tables_dir))


def approx_top_pairs_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy.approx_top_pairs_by_count(read_corpus(spark, tables_dir))


def approx_document_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc.approx_document_pair_counts(read_corpus(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cooc.document_keywords(read_corpus(spark, tables_dir))


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related.related_words(read_corpus(spark, tables_dir))
