"""Approximate most frequent adjacent pairs with a bounded, one-sided count error.

For corpora whose exact pair table is too large to shuffle. Every task keeps a
frequent-items sketch of fixed size, and only the sketches are sent and merged,
whatever the vocabulary. A sketch that tracks at least 3.5 / eps items
overestimates a count by at most eps * N, N being all pair occurrences, and
never underestimates it. The n pairs with the largest estimates then include
every pair with a count c >= T + 2e and none with c < T - 2e, where T is the
n-th largest exact count and e = eps * N. When e < 1 the sketch holds every pair
and the counts are exact.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import adjacent_pair_structs, if_pairable
from quarry.operators.word_pairs import DEFAULT_CANDIDATES, line_tokens

DEFAULT_EPSILON = "0.0001"


def approx_top_pairs_by_count(docs: DataFrame, n: int = DEFAULT_CANDIDATES,
                              epsilon: str = DEFAULT_EPSILON) -> DataFrame:
    """word_a, word_b, est_count: at most n pairs, estimates within [c, c + eps * N].

    Spark tracks at most a million items, which allows an ``epsilon`` down to 0.0000035.
    """
    tracked = max(math.ceil(Fraction("3.5") / Fraction(epsilon)), n)
    pairs = line_tokens(docs).select(
        F.inline(adjacent_pair_structs(if_pairable(F.col("tokens")))))
    # Words hold no spaces.
    top = pairs.agg(F.call_function(
        "approx_top_k", F.concat_ws(" ", "word_a", "word_b"), F.lit(tracked), F.lit(tracked)).alias("top"))
    words = F.split("item", " ")
    return (top.select(F.inline("top"))
            .select(words[0].alias("word_a"), words[1].alias("word_b"), F.col("count").cast("double").alias("est_count"))
            .orderBy(F.col("est_count").desc(), "word_a", "word_b")
            .limit(n))
