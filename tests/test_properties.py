"""Properties that hold whatever the data: partitioning, prefixes, sums, round trips."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import flights as fl
from quarry.operators import word_pairs as wp
from quarry.sources.tables import read_corpus, read_ontime


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_partitioning(spark, sf001):
    flights = read_ontime(spark, sf001)
    base = _rows(fl.flight_report(flights))
    shuffled = flights.repartition(7, "origin").sortWithinPartitions(F.rand(3))
    assert _rows(fl.flight_report(shuffled)) == base
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(fl.flight_report(flights)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_each_progressive_snapshot_equals_its_prefix(spark, sf001):
    flights = read_ontime(spark, sf001)
    progressive = fl.progressive_on_time(flights)
    taxi = fl.progressive_taxi(flights)
    for year in (1990, 1999, 2003, 2008):
        prefix = flights.where(F.col("year") <= year)
        assert _rows(progressive.where(F.col("through_year") == year).drop("through_year")) == \
            _rows(fl.carrier_on_time_extremes(prefix))
        assert _rows(taxi.where(F.col("through_year") == year).drop("through_year")) == \
            _rows(fl.airport_taxi_extremes(prefix))


def test_relative_frequencies_sum_to_one(spark, sf001):
    rf = wp.pair_relative_frequency(read_corpus(spark, sf001))
    sums = rf.groupBy("word_a").agg(F.sum("rel_freq").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_words_minus_pairs_equals_pairable_lines(spark, sf001):
    docs = read_corpus(spark, sf001)
    words = wp.word_counts(docs).agg(F.sum("word_count")).first()[0]
    pairs = wp.pair_counts(docs).agg(F.sum("pair_count")).first()[0]
    lines = wp.tokenized_lines(docs).where("pairable").count()
    assert words - pairs == lines


def test_on_time_rate_ranks_like_score(spark, sf001):
    flights = read_ontime(spark, sf001)
    score = [(r.side, r.position, r.carrier) for r in fl.carrier_on_time_extremes(flights).collect()]
    rate = [(r.side, r.position, r.carrier)
            for r in fl.carrier_on_time_rate_extremes(flights).collect()]
    assert sorted(score) == sorted(rate)


def _clean(line: str) -> list[str]:
    kept = set(string.ascii_lowercase + " _+")
    cleaned = "".join(ch for ch in line.strip("".join(map(chr, range(33)))).lower() if ch in kept)
    return [t for t in cleaned.split(" ") if len(t) >= 2]


TEXT = st.text(alphabet=st.sampled_from(list("aAbBzZ _+-\t\r\n.,İKÉé ẞ1") + ["ǅ", "Ⅸ"]),
               max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_tokens_match_plain_python(spark, texts):
    # Random made-up documents built from letters with unusual case rules.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.line_no): list(r.tokens) for r in wp.tokenized_lines(df).collect()}
    expected = {}
    for i, t in enumerate(texts):
        lines = t.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        for n, line in enumerate(lines, start=1):
            expected[(i, n)] = _clean(line)
    assert got == expected


def test_inputs_are_spread_only_on_request(spark):
    from quarry.sources.tables import spread
    small, setting = spark.range(10, numPartitions=1), "spark.quarry.inputPartitions"
    cores = spark.conf.get(setting)
    assert spread(small).rdd.getNumPartitions() == int(cores)
    spark.conf.unset(setting)
    try:
        assert spread(small) is small
    finally:
        spark.conf.set(setting, cores)
