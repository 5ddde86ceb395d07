"""Quickest ways between airports against a search over all stops in turn."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import itineraries
from quarry.plans import flights as plans
from tests.oracle import duck

LEGS_SQL = """SELECT origin, dest, CAST(floor(avg(actual_elapsed_time) + 0.5) AS BIGINT)
FROM ontime WHERE origin <> dest AND actual_elapsed_time > 0 GROUP BY origin, dest"""


def all_ways(legs: dict) -> dict:
    """(minutes, flights) of the best way for each pair, by allowing one more stop at a time."""
    stops = sorted({a for pair in legs for a in pair})
    best = np.full((len(stops), len(stops)), np.inf)
    for (a, b), minutes in legs.items():
        best[stops.index(a), stops.index(b)] = minutes * 1000 + 1
    for k in range(len(stops)):
        best = np.minimum(best, best[:, k, None] + 60_000 + best[None, k, :])
    return {(stops[i], stops[j]): divmod(int(best[i, j]), 1000)
            for i, j in zip(*np.nonzero(best < np.inf)) if i != j}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_equals_search_over_all_stops(spark, folder, request):
    tables = request.getfixturevalue(folder)
    legs = {(a, b): m for a, b, m in duck(tables).execute(LEGS_SQL).fetchall()}
    got = {(r["origin"], r["dest"]): tuple(r)[2:] for r in plans.fastest_itineraries(spark, tables).collect()}
    assert got == {pair: (*way, legs.get(pair)) for pair, way in all_ways(legs).items()}


def test_long_chain_ties_and_rows_that_do_not_count(spark):
    # Made-up flights: a chain of five, a detour as quick as the direct flight, and halves.
    rows = [(a, b, 10) for a, b in zip("ABCDE", "BCDEF")] + [
        ("A", "C", 80), ("X", "Y", 10), ("X", "Y", 11), ("Y", "Y", 5), (None, "A", 5), ("F", "A", None), ("F", "A", 0)]
    flights = spark.createDataFrame(rows, "origin string, dest string, actual_elapsed_time int")
    got = {(r["origin"], r["dest"]): tuple(r)[2:] for r in itineraries.fastest_itineraries(flights).collect()}
    assert len(got) == 16
    assert got["A", "F"] == (80 + 3 * 70, 4, None) and got["A", "C"] == (80, 1, 80) and got["X", "Y"] == (11, 1, 11)
    assert itineraries.fastest_itineraries(flights.limit(0)).count() == 0
