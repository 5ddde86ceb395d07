"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from quarry.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return out


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 60])
def test_variants_equal_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "QUERY_WORDS", 2 * index_words)
    rng = random.Random(1)
    # Made-up words over few letters, so that many are near, and odd ones: runs, one letter, very long.
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): rng.choice([3, 3, 6, 12, 24]) for _ in range(400)}
    counts |= {"aaaaa": 50, "aaaaaa": 100, "z": 3, "é" * 1000: 9, "é" * 999 + "x": 3, "漢字漢字": 4, "漢字漢": 9}
    rows = [*counts.items(), (None, 5), ("nothing", None)]
    out = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in out} == brute(counts)
    assert len(out) == len(counts)


def test_words_of_texts(spark):
    texts = ["It's École ÉCOLE, x1yz", None, "", "123", "It's"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = spelling.word_runs(docs)
    # Only A-Z change case, so the two spellings with an accent differ.
    assert sorted((r["doc_id"], r["word"]) for r in words.collect()) == sorted([
        (0, "it"), (0, "s"), (0, "École"), (0, "École"), (0, "x"), (0, "yz"), (4, "it"), (4, "s")])
    assert [tuple(r) for r in spelling.count_words(words, 2, 2).orderBy("word").collect()] == [("it", 2), ("École", 2)]


def test_empty_vocabulary(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(none).count() == 0
