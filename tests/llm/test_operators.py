"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (embedding_copies, exact_copies, languages, licences, mixing, near_copies,
                        sharding, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, source string, size long, score double, shard string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "so", "vi", "na", "pe", "do")]
rng = random.Random(3)


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG, BASE = prose(9000), prose(120).split()
# Made-up texts: copies, near copies, empty and null ones, and one of several blocks.
TEXTS = [None, "", " ", "!?", "one two", "One TWO", LONG, LONG.upper(), LONG[:-1] + "x", "É", "é",
         *[" ".join([*BASE[:k], "changed", *BASE[k + 1:]]) for k in range(0, 120, 10)],
         *[" ".join(BASE)] * 5, *[prose(40) for _ in range(30)]]


def rows_of(texts=TEXTS):
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 5 == 0 else f"s{i % 3}", i, 0.5, "z")
            for i, t in enumerate(texts)]
    return [*rows, (None, "no id", "x", "s1", None, None, None), rows[-1]]  # and a repeated row


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def runs(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_shards_are_even_and_slots_gapless(docs, empty):
    out = sharding.shard_documents(docs, 4).collect()
    assert len(out) == docs.count()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in out:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= max(len(LONG) + 1, 1.1 * sum(sizes.values()) / 4)
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("share", [3, 40])
def test_copies_share_a_shard_unless_they_overfill_it(spark, monkeypatch, share):
    # One text with a third of all rows, or one with a fortieth; others come in pairs.
    many = spark.range(8000).selectExpr("id as doc_id", f"if(id % {share} = 0, 'the same text', concat('text ', id div 2)) as text")
    for cell_bytes in (sharding.CELL_BYTES, 200):
        monkeypatch.setattr(sharding, "CELL_BYTES", cell_bytes)
        out = sharding.shard_documents(many, 16).collect()
        sizes = collections.Counter(r["shard"] for r in out)
        assert len(sizes) == 16 and max(sizes.values()) < 1.25 * min(sizes.values())
        homes = collections.defaultdict(set)
        for r in out:
            homes[r["text"]].add(r["shard"])
        assert [t for t, h in homes.items() if len(h) > 1] == (["the same text"] if share == 3 else [])
    slim = many.selectExpr("xxhash64(text) as key", "bigint(length(text)) as size", "xxhash64(doc_id) as id")
    _, parts = sharding.sampled_splitters(slim, 16)
    assert parts.max() > 16 * sharding.CELLS_PER_SHARD / (2 * share)  # no task numbers all copies


def test_water_filling():
    assert mixing.water_fill([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    filled = mixing.water_fill([10, 1000, 1000, 0], [5, 2, 1, 5])
    assert filled[0] == 30 and filled[3] == 0 and filled[1] == pytest.approx(2 * filled[2])
    assert sum(filled) == pytest.approx(2010)


def test_mix_reaches_targets_and_repeats(docs, empty):
    sized = docs.withColumn("size", mixing.word_count(docs["text"]))
    first, again = (sorted(mixing.mix_sources(sized).collect(), key=str) for _ in range(2))
    assert first == again and len(first) == docs.count()
    taken, target, largest = collections.Counter(), {}, collections.Counter()
    for r in first:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and r["repetitions"] <= 3
        taken[r["source"]] += r["size"] * r["repetitions"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - t) <= largest[s] / 2 + 1 for s, t in target.items())
    assert mixing.mix_sources(empty).count() == 0


def test_licences(spark, empty):
    notice = licences.NOTICES["mit-text"]
    texts = ["Under the MIT License, under the MIT license", "Apache License, Version 2.0", "CC-BY-NC cc by ncx",
             "under mit license", None, "", "x y " + notice.replace("free of charge", "free of any charge").title(),
             "word " * 50]
    got = {r["doc_id"]: r for r in licences.scan_licences(
        spark.createDataFrame(rows_of(texts)[:-2], SCHEMA)).collect()}
    assert [(p["notice"], p["start"]) for p in sorted(got[0]["places"])] == [("mit", 0), ("mit", 4)]
    assert [[p["notice"] for p in got[i]["places"]] for i in range(1, 8)] == [
        ["apache-2"], ["cc-by-nc"], [], [], [], ["mit-text"], []]
    assert got[6]["places"][0]["start"] in (2, 3) and got[7]["n_words"] == 50 and got[4]["n_words"] == 0
    assert licences.scan_licences(empty).count() == 0


def test_licence_words_lower_case_only_ascii(spark):
    texts = spark.createDataFrame([("MIT \u212a \u00c4B",)], "text string")
    assert texts.select(licences.words(texts["text"])).first()[0] == ["mit", "\u212a", "\u00c4b"]


def test_repeated_words_of_a_notice_count_once(spark):
    texts = ["gnu general public " * 3, "licensed under the gnu general public gnu general public"]
    got = {r["doc_id"]: r["places"] for r in licences.scan_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == []
    assert [(p["notice"], p["start"], p["covered"]) for p in got[1]] == [("gpl", 0, 0.8)]


def test_exact_copies(docs, empty):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[lower(r["text"])].append(r["doc_id"])
    digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    out = exact_copies.equal_texts(docs).collect()
    assert len(out) == docs.count() and sum(r["kept"] for r in out) == len(groups)
    for r in out:
        ids = digest[r["text_sha256"]]
        assert r["doc_id"] in ids and r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert exact_copies.equal_texts(empty).count() == 0


def test_near_copies(docs, empty):
    rows = docs.collect()
    sets = [runs(r["text"]) for r in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)]
            for i, a in enumerate(sets)]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(rows))]
    least = {k: min((rows[i]["doc_id"] for i in range(len(rows)) if root[i] == k and rows[i]["doc_id"] is not None),
                    default=None) for k in set(root)}
    want = sorted(((r["doc_id"], len(near[i]), least[root[i]]) for i, r in enumerate(rows)), key=str)
    out = near_copies.join_near_copies(docs).collect()
    assert sorted(((r["doc_id"], r["n_links"], r["component_id"]) for r in out), key=str) == want
    assert sum(r["kept"] for r in out) == len(set(root))
    assert near_copies.join_near_copies(empty).count() == 0


def test_large_group_of_near_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    texts = [" ".join([*BASE[:k], "changed", *BASE[k + 1:]]) for k in range(0, 120, 2)]
    sets = [runs(t) for t in texts]
    out = near_copies.join_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in out.collect():
        own = sets[r["doc_id"]]
        assert r["n_links"] == sum(len(own & s) >= 0.8 * len(own | s) for s in sets) - 1
        assert r["component_id"] == 0


def test_prefixes_shorten_to_the_wanted_recall():
    assert near_copies.prefix_lengths(0.99) == [near_copies.SYMBOLS]
    lengths = near_copies.prefix_lengths(0.8)
    assert lengths == sorted(lengths, reverse=True)
    rates = [near_copies.hit_rate(0.8, k) >= near_copies.RECALL for k in lengths]
    assert rates == [False] * (len(lengths) - 1) + [True]


def test_every_pair_meets_once():
    # Labels of made-up documents over few symbols, so that many share prefixes of all lengths.
    draw, trees, size = np.random.default_rng(3), near_copies.TREES, near_copies.SYMBOLS
    symbols = draw.integers(0, 2, (40, trees, size))
    labels = sum(symbols[:, :, k] << near_copies.BITS * (size - 1 - k) for k in range(size))
    met = np.zeros((40, 40), int)
    for length in (7, 6, 5):
        for tree in range(trees):
            below = labels[:, tree] >> near_copies.BITS * (size - length)
            together = below[:, None] == below
            met += together & near_copies.first_meeting(labels, labels, tree, length)
    share = (symbols[:, None, :, :5] == symbols[None, :, :, :5]).all(axis=3).any(axis=2)
    assert np.array_equal(met, share)


def test_near_copies_recall_on_a_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    sets = {r["doc_id"]: runs(r["text"]) for r in docs.collect()}
    holders = collections.defaultdict(list)
    for i, own in sets.items():
        for run in own:
            holders[run].append(i)
    want = {}
    for i, own in sets.items():
        both = collections.Counter(j for run in own for j in holders[run])
        want[i] = sum(n >= 0.8 * (len(own) + len(sets[j]) - n) for j, n in both.items() if j != i)
    got = {r["doc_id"]: r["n_links"] for r in near_copies.join_near_copies(docs).collect()}
    assert all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.995 * sum(want.values()) > 0


def test_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "BLOCK", 50)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16))
    value = centres[draw.integers(0, 12, 300)] + draw.normal(size=(300, 16)) * 0.3
    unit = value / np.linalg.norm(value, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [*enumerate(value.tolist()), *((300 + i, v) for i, v in enumerate(odd))]
    out = {r["vec_id"]: r for r in embedding_copies.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    root = np.arange(300)
    for _ in range(300):
        root = np.where(linked, root, 999).min(axis=1)
    assert len(out) == len(rows)
    for i in range(300):
        assert (out[i]["n_links"], out[i]["component_id"]) == (linked[i].sum() - 1, root[i])
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in range(300, len(rows)))
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_copies.link_embeddings(none).count() == 0


def test_far_blocks_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "BLOCK", 50)
    draw = np.random.default_rng(2)
    value = np.eye(16)[draw.integers(0, 16, 1600)] + draw.normal(size=(1600, 16)) * 0.05
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(value.tolist())], "row long, vector array<double>")
    dealt = embedding_copies.deal(rows, 0.9)
    sent = collections.defaultdict(set)
    for r in dealt.collect():
        sent[r["row"]].add((r["low"], r["high"]))
    unit = value / np.linalg.norm(value, axis=1, keepdims=True)
    assert all(sent[i] & sent[j] for i, j in np.argwhere(unit @ unit.T >= 0.9)[::7])
    assert sum(map(len, sent.values())) < 1600 * 32 / 3  # each would go to all 32 blocks


def test_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT", 5000)
    html = ["", None, "short", "short", "é" * 9000, "é" * 9000, "WARC/1.1\r\n\r\n" * 300, "x" * 999, "x" * 999, "y" * 1000]
    pages = [(i, None if i == 2 else f"http://a.example/{i} b\r\n", h, "x") for i, h in enumerate(html)]
    pages.append((None, "u", "é" * 9000, "x"))
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, bytes string"),
                        os.path.join(scratch, "warc"))
    out = warc.read_archives(spark, os.path.join(scratch, "warc")).collect()
    assert len(out) == len(pages)
    text = {p[0]: (p[2] or "").encode() for p in pages}
    for r in out:
        assert r["digest"] == hashlib.sha1(text[r["page_id"]]).hexdigest()
        if r["page_id"] == 4:
            assert (r["record_type"], r["refers_to"], r["bytes"], r["payload"]) == ("revisit", 5, 18000, None)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("response", None, text[r["page_id"]])


def test_damaged_archives_fail():
    with pytest.raises(ValueError, match="ends early"):
        warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nab")
    with pytest.raises(ValueError, match="ends early"):
        list(warc.parse_records(iter(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab".split(b"\r\n"))))
    with pytest.raises(ValueError, match="late"):
        list(warc.parse_records(iter(b"WARC/1.1\r\nContent-Length: 1\r\n\r\nab\r\n\r\n".split(b"\r\n"))))


def test_archives_of_others(spark, scratch):
    # Made-up archives: bytes that are no UTF-8, blocks that end in or consist of line breaks, segments in two files.
    def record(block, **fields):
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
        return b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (head.encode(), len(block), block)

    http = b"HTTP/1.1 200 OK\r\n\r\n"
    bodies = [b"", b"\r", b"\r\n", b"\r\n\r\nWARC/1.0\r\n\r\n", b"\xff\x00\n\xfe\r\r\n", bytes(range(256)) * 500]
    whole = [record(http + b, WARC_Type="response", WARC_Record_ID=f"<{i}>", Page_ID=i) for i, b in enumerate(bodies)]
    first = record(http + b"one ", WARC_Type="response", WARC_Record_ID="<s>", Page_ID=9, WARC_Segment_Number=1)
    second = record(b"two", WARC_Type="continuation", WARC_Record_ID="<t>", WARC_Segment_Origin_ID="<s>",
                    WARC_Segment_Number=2, WARC_Segment_Total_Length=len(http) + 7)
    info = record(b"software: x", WARC_Type="warcinfo")
    with open(os.path.join(scratch, "a.warc.gz"), "wb") as f:  # every record compressed by itself
        f.write(b"".join(gzip.compress(r) for r in [info, *whole[:4], second]))
    with open(os.path.join(scratch, "b.warc"), "wb") as f:
        f.write(b"".join([info, first, *whole[4:]]))
    out = {r["page_id"]: r["payload"] for r in warc.read_archives(spark, scratch).collect()}
    assert out == dict(enumerate(bodies)) | {9: b"one two"}


def test_languages_held_out_and_mixed(spark, sf001, empty):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = languages.fold(docs["doc_id"], 4) == 2
    model = languages.fit(docs.where(~held_out))
    out = languages.predict_languages(docs.where(held_out), model).where("length(text) > 30").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in out]) > 0.97
    halves = {r["lang"]: r["text"][:600] for r in out if len(r["text"]) > 600 and r["score"] == 1}
    mixed = spark.createDataFrame([(0, f"{halves['en']} {halves['de']}"), (1, None), (2, "12 !"), (3, "")],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in languages.predict_languages(mixed, model).collect()}
    assert {m["lang"] for m in got[0]["lang_mix"]} == {"en", "de"}
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in (1, 2, 3))
    assert languages.predict_languages(mixed, languages.fit(empty)).where("lang_pred = 'und'").count() == 4


def test_network_gradients_match_differences():
    net = toxicity.Network()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    texts = [b"one two three two", b"three four", b"", b"two five one"]
    words = toxicity.Words(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    place, doc = words.windows()
    y = np.array([0, 1, 1, 0.0])
    assert doc.tolist() == [0, 1, 2, 3] and (place < 5).sum(axis=1).tolist() == [4, 2, 0, 3]

    def loss():
        p = net.forward(net.inputs(words), place)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, g in net.gradients(words, place, y).items():
        for at in np.argsort(-np.abs(g), axis=None)[:3]:
            flat = net.p[name].reshape(-1)
            flat[at] += 1e-3
            up = loss()
            flat[at] -= 2e-3
            down = loss()
            flat[at] += 1e-3
            assert g.reshape(-1)[at] == pytest.approx((up - down) / 2e-3, rel=0.01, abs=1e-6), name


def test_windows_overlap_and_cover_all_words():
    text = " ".join(f"w{i}" for i in range(100)).encode()
    place, doc = toxicity.Words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).windows()
    assert len(doc) == -(-(100 - toxicity.WINDOW) // toxicity.STEP) + 1
    assert set(place.ravel()) == set(range(101)) and (place[1, :toxicity.STEP] == place[0, toxicity.STEP:]).all()


def test_toxicity_held_out(spark, sf001, docs, empty):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    texts, labels = read("documents"), read("labels")
    held_out = languages.fold(labels["doc_id"], 5) == 0
    model = toxicity.fit(texts, labels.where(~held_out))
    out = toxicity.score_toxicity(texts.join(labels.where(held_out), "doc_id"), model).collect()
    bad, good = ([r["toxicity"] for r in out if r["toxic"] == k] for k in (1, 0))
    # Area under the curve: the share of pairs in the right order, equal scores counting half.
    assert np.mean([(b > g) + (b == g) / 2 for b in bad for g in good]) > 0.8
    assert np.mean([g < 0.5 for g in good]) > 0.9
    scores = [r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(empty, toxicity.fit(empty, labels)).count() == 0


def test_pipeline_stages_on_odd_rows(spark, docs, empty):
    for start in (docs, empty):
        kept = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.materialize(stage(spark, kept, ""), "stage")
            assert kept.columns == docs.columns, name
        out = corpus_pipeline.STAGES[-1][1](spark, kept, "")
        assert out.count() == kept.count()
    first = corpus_pipeline.identify_languages(spark, docs, "")
    assert first.count() == docs.count() - 4
    second = corpus_pipeline.drop_exact_copies(spark, first, "")
    assert second.count() == len({lower(r["text"]) for r in first.collect()})


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay_in_the_pipeline(spark, docs, label):
    unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(
        r["text"] for r in docs.collect() if re.search(r"[^\W\d_]", r["text"] or ""))


def test_language_stage_labels_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("length(text) > 200")
    # Every tenth label is missing and every tenth wrong.
    damaged = docs.withColumn("lang", F.when(docs["doc_id"] % 10 == 0, F.lit(None)).when(
        docs["doc_id"] % 10 == 1, F.when(docs["lang"] == "en", "de").otherwise("en")).otherwise(docs["lang"]))
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_languages(spark, damaged, "").collect()}
    right = [kept[r["doc_id"]] == r["lang"] for r in docs.collect()]
    assert np.mean(right) > 0.99
    tokens = corpus_pipeline.encode(spark, corpus_pipeline.identify_languages(spark, damaged, ""), "")
    assert tokens.where("lang is null").isEmpty()
