"""Encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import bpe, flat_text

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with the characters that splitting and merging treat specially.
ODD = ["", None, " ", "   ", "a", "It's we'll they've 'tis ''s x'S don'ts 're'd", "a  b \n\n c\t d ", "aaaaaaa" * 40,
       "Ünï cödé 漢字かな 🎉🎉  x y ½ ² Ⅷ 123abc", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>  c ",
       "<|endoftext", "=" * 500, "é _x_ --- \r\n", "\x00\x1c\x85 '", "'", "x'", "s"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.Vocabulary(FILE))


def encode(encoder, texts):
    raw = [t.encode() for t in texts]
    ids, at = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.one_of(st.sampled_from("aest' \n.1é漢<|>"), st.characters(codec="utf-8", categories=["L", "N", "P", "Z", "M", "Cc"], max_codepoint=0x2FFF)), max_size=40), max_size=6))
def test_matches_library_on_any_text(encoder, library, texts):
    assert encode(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_of_equal_hash_keep_their_own_ids(encoder, library):
    # A word that made-up texts repeat with its letters swapped: both have the same hash.
    first = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts = [first, first.translate(str.maketrans("ab", "ba")), f"x {first}", "a b"]
    data = np.frombuffer("".join(texts[:2]).encode(), np.uint8)
    assert len(set(flat_text.span_hashes(data, np.array([0, 1024]), np.array([1024, 2048])))) == 1
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert encode(encoder, texts) == want
    assert [encode(encoder, [t])[0] for t in reversed(texts)] == want[::-1]


def test_documents(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, token_ids string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, FILE), FILE).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(row["token_ids"]) == want
        assert row["decoded"] == (row["text"] or "") == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs, FILE), FILE).count() == 0
