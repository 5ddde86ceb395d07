"""Months in which a carrier's punctuality changed lastingly.

A carrier's months are cut into periods so that the late share stays close to
each period's mean, at a price for every cut that grows with the usual change
from one month to the next. Spark counts the flights; what is left for a
carrier is one row a month, and the best cut is found exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.flights import DEFAULT_THRESHOLD

MIN_MONTHS = 12
TIE = 1e-9     # costs that differ by less are equal


def best_periods(share: np.ndarray, min_months: int = MIN_MONTHS) -> list[int]:
    """Where each period of ``share`` begins, at the least cost.

    Among equal costs fewer periods win, then the earlier first break.
    """
    m = len(share)
    if m < 2 * min_months:
        return [0]
    price = 3 * np.log(m) * np.mean(np.diff(share) ** 2) / 2
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (share - share.mean(), (share - share.mean()) ** 2))
    start, end = np.arange(m + 1)[:, None], np.arange(m + 1)[None, :]
    length = end - start
    spread = np.where(length >= min_months, squares[end] - squares[start]
                      - (total[end] - total[start]) ** 2 / np.maximum(length, 1), np.inf)
    # rest[i]: the least cost of the months from i on, in as many periods as there were turns.
    rest, ends, costs = spread[:, m], [np.full(m + 1, m)], [spread[0, m]]
    for periods in range(2, m // min_months + 1):
        cost = spread + rest[None, :]
        least = cost.min(axis=1)
        ends.append((cost <= least[:, None] + TIE).argmax(axis=1))
        rest = least
        costs.append(least[0] + (periods - 1) * price)
    turns = int((np.array(costs) <= min(costs) + TIE).argmax())
    starts = [0]
    for k in range(turns, 0, -1):
        starts.append(int(ends[k][starts[-1]]))
    return starts


def punctuality_breaks(flights: DataFrame, min_months: int = MIN_MONTHS,
                       threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """carrier, period_no, first_month, last_month, n_flights, n_delayed, on_time_score per period.

    Months without a known arrival delay are skipped; a carrier with fewer than
    two periods' worth of months has one period.
    """
    months = (flights.where(F.col("arr_delay").isNotNull())
              .groupBy(F.col("unique_carrier").alias("carrier"), "year", "month")
              .agg(F.count("*").alias("n"), F.count_if(F.col("arr_delay") > threshold).alias("late")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["year", "month"])
        starts = best_periods((rows["late"] / rows["n"]).to_numpy(), min_months)
        name = [f"{y:04d}-{m:02d}" for y, m in zip(rows["year"], rows["month"])]
        return pd.DataFrame({
            "carrier": rows["carrier"].iloc[0], "period_no": range(1, len(starts) + 1),
            "first_month": [name[i] for i in starts], "last_month": [name[i - 1] for i in [*starts[1:], len(name)]],
            "n_flights": np.add.reduceat(rows["n"].to_numpy(), starts),
            "n_delayed": np.add.reduceat(rows["late"].to_numpy(), starts)})

    periods = months.groupBy("carrier").applyInPandas(
        cut, "carrier string, period_no int, first_month string, last_month string, n_flights long, n_delayed long")
    return periods.withColumn("on_time_score", F.col("n_flights") / (F.col("n_flights") + F.col("n_delayed")))
