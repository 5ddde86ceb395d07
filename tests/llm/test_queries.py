"""Corpus queries, every column of whole tables, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import pytest

from quarry.llm import bpe, exact_copies, languages, licences, mixing, sharding, toxicity, warc

# Phrases that name a licence, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r["doc_id"]: r for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}


def by_id(query, spark, tables, docs):
    rows = query(spark, tables).collect()
    assert len(rows) == len(docs)
    return {r["doc_id"]: r for r in rows}


def test_document_shards(spark, tables, docs):
    out = by_id(sharding.document_shards, spark, tables, docs)
    slots, homes, sizes = collections.defaultdict(list), collections.defaultdict(set), collections.Counter()
    for i, r in out.items():
        text = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(sizes.values()) / 16
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) <= max(1.1 * share, max(r["size"] for r in out.values()) + 1)


def test_licence_scan(spark, tables, docs):
    for i, r in by_id(licences.licence_scan, spark, tables, docs).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(docs[i]["text"]))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_source_mix(spark, tables, docs):
    out = by_id(mixing.source_mix, spark, tables, docs)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in docs.items()}
    total, taken, largest = collections.Counter(), collections.Counter(), collections.Counter()
    for i, d in docs.items():
        total[d["source"]] += size[i]
        taken[d["source"]] += out[i]["taken"]
        largest[d["source"]] = max(largest[d["source"]], size[i])
    order = sorted(total, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free = {}, set(order)
    while True:  # sources above their limit stop there, the others share the rest
        rest = sum(total.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        free -= over
    target |= share
    for i, r in out.items():
        source = docs[i]["source"]
        assert (r["size"], r["source_size"]) == (size[i], total[source]) and 0 <= r["taken"] <= 3 * size[i]
        assert r["target"] == pytest.approx(target[source])
    assert all(abs(taken[s] - target[s]) <= largest[s] + 1 for s in order)


def test_exact_copies(spark, tables, docs):
    groups = collections.defaultdict(list)
    for i, d in docs.items():
        groups[lower(d["text"])].append(i)
    for i, r in by_id(exact_copies.exact_copies, spark, tables, docs).items():
        text = lower(docs[i]["text"])
        keep = max(groups[text])
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
            keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest())


def test_token_digests(spark, tables, docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(bpe.token_digests, spark, tables, docs).items():
        ids = library.encode(docs[i]["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_predictions(spark, tables, docs):
    for i, r in by_id(languages.document_languages, spark, tables, docs).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", docs[i]["text"] or ""))
    for i, r in by_id(toxicity.document_toxicity, spark, tables, docs).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        assert r["predicted"] == (r["score"] >= 0.5)


def test_page_archives(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).collect()}
    stored = {}
    for i, html in pages.items():
        stored[html] = max(i, stored.get(html, i))
    out = warc.page_archives(spark, tables).collect()
    assert len(out) == len(pages)
    for r in out:
        html = pages[r["page_id"]]
        other = stored[html] if len(html) >= 1000 and stored[html] != r["page_id"] else None
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (
            len(html), hashlib.sha1(html).hexdigest(), "response" if other is None else "revisit", other)
