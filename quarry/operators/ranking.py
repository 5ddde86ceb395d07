"""Ranking operators: top-k, bottom-k, both extremes, the mode, running totals.

Orderings always end in the key, so every ``limit`` has a total order and the
result does not depend on partitioning. Top-k per group uses
``row_number() <= k`` over a window, which Spark plans as a partial
``WindowGroupLimit`` on each partition before the exchange, so only k rows per
partition and group cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGHEST = "highest"
LOWEST = "lowest"


def _ranked(df: DataFrame, order: Sequence[Column], k: int,
            by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (df.withColumn("position", F.row_number().over(w))
              .where(F.col("position") <= k))


def top_k(df: DataFrame, key: str, metric: str, k: int = 3,
          by: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``metric``; ties by ``key`` ascending."""
    return _ranked(df, [F.col(metric).desc(), F.col(key).asc()], k, by)


def bottom_k(df: DataFrame, key: str, metric: str, k: int = 3,
             by: Sequence[str] = (), tie_key_descending: bool = True) -> DataFrame:
    """The k rows with the smallest ``metric``.

    Ties go by ``key`` descending by default: the bottom list is the top list
    of the ascending sort read backwards.
    """
    tie = F.col(key).desc() if tie_key_descending else F.col(key).asc()
    return _ranked(df, [F.col(metric).asc(), tie], k, by)


def extremes(df: DataFrame, key: str, metric: str, k: int = 3,
             by: Sequence[str] = (), tie_key_descending: bool = True) -> DataFrame:
    """Union of the top and bottom k, tagged ``side`` and numbered ``position``.

    With fewer than k keys each side lists them all, so a key may be on both.
    Columns: ``*by, side, position, key, metric``.
    """
    cols = [*by, "side", F.col("position").cast("int").alias("position"), key, metric]
    top = top_k(df, key, metric, k, by).withColumn("side", F.lit(HIGHEST))
    bottom = (bottom_k(df, key, metric, k, by, tie_key_descending)
              .withColumn("side", F.lit(LOWEST)))
    return top.select(*cols).unionByName(bottom.select(*cols))


def most_common(counts: DataFrame, key: str, count: str,
                by: Sequence[str] = ()) -> DataFrame:
    """The row with the largest ``count``; the smallest key wins a tie."""
    return top_k(counts, key, count, 1, by).drop("position")


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending key order."""
    return df.orderBy(*keys)


def year_span(df: DataFrame, year: str = "year") -> tuple[int | None, int | None]:
    """Smallest and largest year of a table, as plain integers.

    Reads the year column alone; the two numbers bound the running totals below.
    """
    row = df.agg(F.min(year).alias("lo"), F.max(year).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def cumulative_totals(partials: DataFrame, keys: Sequence[str], measures: Sequence[str],
                      last_year: int, year: str = "year",
                      through: str = "through_year") -> DataFrame:
    """Running totals per key for every year from the key's first year to ``last_year``.

    ``partials`` holds one row per key and year with additive measures; rows
    without a year belong to no range. A key is carried forward through years in
    which it has no rows, so a carrier that stops flying keeps its totals: each
    running sum is repeated until the key's next year, without a join. After the
    yearly pre-aggregation each key holds at most one row per year, so no window
    partition grows with the data.
    """
    keys = list(keys)
    in_order = Window.partitionBy(*keys).orderBy(year)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = partials.where(F.col(year).isNotNull()).select(
        *keys, year, F.lead(year, 1, last_year + 1).over(in_order).alias("_next"),
        *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in measures])
    return running.select(
        *keys, F.explode(F.sequence(F.col(year).cast("int"), F.col("_next").cast("int") - 1)).alias(through),
        *measures)
