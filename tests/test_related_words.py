"""Words used alike against DuckDB SQL, also when they lie in many blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import related_words as ops
from quarry.plans import text as plans
from quarry.sources.tables import read_corpus
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(plans.related_words(spark, tables), ops.RELATED_WORDS_SQL, tables)


def test_small_blocks_match_sql(spark, sf0001):
    found = ops.related_words(read_corpus(spark, sf0001), min_neighbours=60, block_words=25)
    assert_matches_sql(found, ops.RELATED_WORDS_SQL.replace(">= 200", ">= 60"), sf0001)


def test_words_with_the_same_neighbours(spark):
    # Made-up lines in which tea and coffee are used alike, and the rest is not.
    lines = ["drink hot tea now", "drink hot coffee now", "paint red wall"] * 3 + [None, "", "tea"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {(r["word"], r["related"]): r for r in ops.related_words(docs, min_neighbours=1).collect()}
    assert got["tea", "coffee"]["similarity"] == 1.0 and got["tea", "coffee"]["position"] == 1
    assert ("tea", "wall") not in got and ("tea", "tea") not in got
    assert ops.related_words(docs).count() == ops.related_words(docs.limit(0)).count() == 0


def test_rare_neighbours_take_no_matrix_rows(monkeypatch):
    # Made-up weights: two neighbours of every word, and 3000 neighbours of two words each.
    rng, width = np.random.default_rng(1), 600
    lists = [np.arange(width)] * 2 + [rng.choice(width, 2, replace=False) for _ in range(3000)]
    weights = [rng.random(len(at)) for at in lists]
    side = ops.Side(pa.chunked_array([pa.array(lists)]), pa.chunked_array([pa.array(weights)]))
    plain, rows = side.as_matrix(np.arange(len(lists)), width), []
    as_matrix = ops.Side.as_matrix
    monkeypatch.setattr(ops.Side, "as_matrix", lambda self, some, width: rows.extend(some) or as_matrix(self, some, width))
    found = np.vstack([alike for _, alike in ops.similarities(side, side, width)])
    assert np.allclose(found, plain.T @ plain, atol=1e-12)
    assert set(rows) == {0, 1}
