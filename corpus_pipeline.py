"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns what it keeps as a
DataFrame; ``run`` writes every result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_copies, languages, mixing, near_copies, tables
from quarry.session import materialize


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under column names that no operator uses, and the new name of each column."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of before ``numbered``, under their own names."""
    return docs.select(*[F.col(new).alias(old) for old, new in names.items()])


def keep_rows(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text ``decided`` does not drop.

    ``decided`` has one row per row of ``docs``, with ``doc_id``, ``text_hash`` and
    ``kept``. Rows that repeat both id and text become one.
    """
    decided = materialize(decided.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("stays"), F.count("*").alias("rows")), "decisions")
    dropped = decided.where("not stays")
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    # Hash tables per partition at every size: no step from one plan to another as the list grows.
    left = docs.join(dropped.hint("shuffle_hash"), same, "left_anti")
    # Ids are unique as a rule; only a table that repeats rows takes this step.
    if not decided.where("stays and rows > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "text"])
    return left


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its language; drop those in which none can be told.

    Null, empty and letterless texts go. A ``lang`` that is missing, or that is
    not among the languages found in the text, becomes the text's main one.
    Without any labelled document there are no languages to choose from; every
    text with a letter stays as it is then.
    """
    model = languages.fit(docs)
    if not model[0]:
        return docs.where(languages.has_letter(F.col("text")))
    plain, names = numbered(docs)
    found = languages.predict_languages(plain, model, names["text"])
    label = F.col(names["lang"])
    fits = F.exists("lang_mix", lambda part: part["lang"] == label)
    # Dropped by the score, not the name: labels may themselves say "und".
    return named(found.where("score > 0").withColumn(
        names["lang"], F.when(fits, label).otherwise(F.col("lang_pred"))), names)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, case aside."""
    return keep_rows(docs, exact_copies.equal_texts(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most five-word runs."""
    return keep_rows(docs, near_copies.join_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target weights."""
    plain, names = numbered(docs)
    sized = plain.withColumn("size", mixing.word_count(F.col(names["text"])))
    mixed = mixing.mix_sources(sized, source_col=names["source"], id_col=names["doc_id"])
    return named(mixing.repeat_rows(mixed), names)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, tokenizer).drop("text")


STAGES = [
    ("language", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
