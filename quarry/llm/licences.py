"""Find licence notices in documents by diagonal voting.

Every run of three words is hashed and joined to the same runs of known
phrases and notices. A hit at word i of the text and word j of the notice votes
for diagonal i - j, the place where the notice would begin. Neighbouring
diagonals are merged, which lets a notice have words added or left out, and a
place counts once enough different runs of the notice have voted for it. All of
it is built from Spark's own expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tables

GRAM = 3            # words hashed together
DRIFT = 3           # words by which neighbouring diagonals may differ
MIN_COVERED = 0.6   # share of a notice's word runs that must be found

# Phrases that name a licence; every word has to match.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Opening sentences of common public licence texts; they may differ in some words.
NOTICES = {
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this"
                " software and associated documentation files the software to deal in the software"
                " without restriction",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are"
                " permitted provided that the following conditions are met",
    "apache-2-text": "you may not use this file except in compliance with the license you may obtain"
                     " a copy of the license at",
    "gpl": "licensed under the gnu general public license",
    "cc-by-text": "this work is licensed under a creative commons attribution",
}


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    cut = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(cut, "")


def word_runs(rows: DataFrame) -> DataFrame:
    """``rows`` once per word of its array ``words``: ``at``, and the hash of the run from there in ``gram``.

    A run has ``GRAM`` words; the last words of a text begin none and have no hash.
    A row without words stays, with ``at`` null too.
    """
    names = [f"w{k}" for k in range(GRAM)]
    shifted = F.arrays_zip(*[F.slice("words", k + 1, F.size("words")) for k in range(GRAM)]).cast(
        f"array<struct<{','.join(f'{n}:string' for n in names)}>>")
    gram = F.when(F.col("run")[names[-1]].isNotNull(), F.xxhash64(*[F.col("run")[n] for n in names]))
    others = [c for c in rows.columns if c != "words"]
    return rows.select(*others, F.posexplode_outer(shifted).alias("at", "run")).select(*others, "at", gram.alias("gram"))


def notice_grams(spark: SparkSession) -> DataFrame:
    """Word runs of the known texts: ``gram``, ``notice``, ``notice_at``, ``runs``, ``exact``."""
    known = [F.struct(F.lit(label).alias("notice"), F.lit(text).alias("text"), F.lit(exact).alias("exact"))
             for exact, texts in ((True, PHRASES), (False, NOTICES)) for label, text in texts.items()]
    texts = (spark.range(1).select(F.inline(F.array(*known)))
             .select("notice", "exact", words(F.col("text")).alias("words"))
             .withColumn("runs", F.size("words") - GRAM + 1))
    return word_runs(texts).where("gram is not null").withColumnRenamed("at", "notice_at")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and ``places``.

    ``places`` lists each notice found as (notice, exact, start, covered),
    where ``start`` counts words from 0 and ``covered`` is the share of the
    notice's word runs present. It is empty for null, empty and short texts.
    Rows that repeat an id, or have none, are scanned one by one; other columns
    are not read.
    """
    grams = word_runs(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
        .withColumn("n_words", F.size("words").cast("long")))
    # The first run of each document stays even without a hit, so that no document is lost.
    # The notices are constants of this module, a few hundred rows.
    hits = (grams.join(F.broadcast(notice_grams(docs.sparkSession)), "gram", "left")
            .where(F.col("notice").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
            .repartition("row"))
    ordered = Window.partitionBy("row", "notice").orderBy("start")
    drift = F.when(F.col("exact"), 0).otherwise(DRIFT)
    apart = F.col("start") - F.lag("start").over(ordered) > drift
    # A run of the notice counts once in a span, however often the text repeats it.
    spans = (hits.withColumn("start", F.col("at") - F.col("notice_at"))
             .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("apart").over(ordered))
             .groupBy("row", "id", "n_words", "notice", "exact", "runs", "span", "notice_at")
             .agg(F.min("start").alias("start"))
             .groupBy("row", "id", "n_words", "notice", "exact", "runs", "span")
             .agg(F.min("start").alias("start"), F.count("*").alias("found")))
    covered = F.when(F.col("notice").isNotNull(), F.col("found") / F.col("runs"))
    needed = F.when(F.col("exact"), 1.0).otherwise(MIN_COVERED)
    place = F.when(covered >= needed, F.struct(
        "notice", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), covered.alias("covered")))
    return (spans.groupBy("row", "id", "n_words").agg(F.collect_list(place).alias("places"))
            .select(F.col("id").alias(id_col), "n_words", "places"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with the places of the phrases."""
    found = scan_licences(tables.read(spark, tables_dir, "documents"))
    starts = F.transform(F.filter("places", lambda p: p["exact"]), lambda p: p["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p["notice"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.filter("places", lambda p: p["exact"])).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["covered"])), F.lit(0.0)).alias("score"))
