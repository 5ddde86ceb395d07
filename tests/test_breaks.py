"""Periods of a carrier's punctuality against a search of all cuts."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from quarry.operators import breaks
from quarry.plans import flights as plans
from quarry.sources.tables import read_ontime


def all_cuts(share, shortest):
    """The best cut by trying every one."""
    m = len(share)
    if m < 2 * shortest:
        return [0]
    price = 3 * math.log(m) * sum((b - a) ** 2 for a, b in zip(share, share[1:])) / (m - 1) / 2
    found = []
    for k in range(m // shortest):
        for cut in itertools.combinations(range(1, m), k):
            ends = [0, *cut, m]
            if min(b - a for a, b in zip(ends, ends[1:])) >= shortest:
                parts = [share[a:b] for a, b in zip(ends, ends[1:])]
                found.append((sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + k * price, k, cut))
    least = min(found)[0]
    return [0, *min((k, cut) for cost, k, cut in found if cost <= least + breaks.TIE)[1]]


@pytest.mark.parametrize("seed", range(12))
def test_equals_all_cuts(seed):
    draw = np.random.default_rng(seed)
    level = np.repeat(draw.choice([0.1, 0.3, 0.6], 4), 4)
    share = (level + draw.normal(size=16) * 0.03 * (seed % 3)).round(2)
    assert breaks.best_periods(share, 3) == all_cuts(share.tolist(), 3)


def test_planted_break_and_flat_series():
    noise = np.random.default_rng(5).normal(size=60) * 0.01
    assert breaks.best_periods(0.2 + noise) == [0]
    assert breaks.best_periods(0.2 + noise + 0.2 * (np.arange(60) >= 31)) == [0, 31]
    assert breaks.best_periods(np.full(60, 0.5)) == breaks.best_periods(np.array([0.5])) == [0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_periods_cover_all_flights(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = read_ontime(spark, tables).where("arr_delay is not null").select("unique_carrier", "year", "month", "arr_delay").collect()
    out = plans.punctuality_breaks(spark, tables).collect()
    assert {r["carrier"] for r in out} == {r["unique_carrier"] for r in rows}
    for r in out:
        own = [f["arr_delay"] for f in rows if f["unique_carrier"] == r["carrier"]
               and r["first_month"] <= f"{f['year']:04d}-{f['month']:02d}" <= r["last_month"]]
        late = sum(d > 5 for d in own)
        assert (r["n_flights"], r["n_delayed"], r["on_time_score"]) == (len(own), late, len(own) / (len(own) + late))
    assert sum(r["n_flights"] for r in out) == len(rows)
