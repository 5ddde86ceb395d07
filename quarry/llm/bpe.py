"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The pieces of many texts are cut out at once, and each distinct piece is
encoded once: the symbols of all of them lie in one flat array, every adjacent
pair's rank is found by binary search over the sorted pair keys, and each round
merges the lowest-ranked pairs of every piece. The result equals that of a
tokenizer file of the public "tokenizers" format with a byte-level BPE model.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import flat_text, tables

NONE = np.int64(1 << 40)   # rank of a pair that never merges
CACHE_WORDS = 1 << 20      # encoded pieces that a worker remembers
CACHE_BYTES = 1 << 25      # and their length together
LETTER, NUMBER, OTHER, SPACE = range(4)
# Endings that are pieces of their own behind an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_CLASSES: list[np.ndarray] = []


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, to the byte.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def character_classes() -> np.ndarray:
    """Letter, number, other or white space for every code point."""
    if not _CLASSES:
        kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
        of = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        of[[*range(9, 14), 0x85]] = SPACE
        _CLASSES.append(of)
    return _CLASSES[0]


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[at].astype(np.int32)
    for lead, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        these = np.flatnonzero((code >= lead) & (code < lead + (32 >> (size - 2)))
                               & (data[at] >= 0xC0))
        value = code[these] - lead
        for k in range(1, size):
            value = (value << 6) | (data[at[these] + k] & 0x3F)
        code[these] = value + (1 << 30)  # marked as done until all sizes are
    return at, np.where(code >= 1 << 30, code - (1 << 30), code)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin.

    Pieces are runs of letters, of numbers or of other characters, each with
    one space before it if there is one, contractions, and what white space is
    left. No piece crosses an offset.
    """
    at, code = code_points(data)
    n = len(at)
    if not n:
        return at
    kind = character_classes()[code]
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, offsets)] = True
    first[n] = True
    space = kind == SPACE
    changes = np.ones(n, bool)
    changes[1:] = kind[1:] != kind[:-1]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (code[:-1] == 32)
    before_text = np.zeros(n, bool)
    before_text[:-1] = ~space[1:]
    before_text &= ~first[1:]
    start = np.where(space, changes | before_text, changes & ~after_blank) | first[:-1]
    marks = np.flatnonzero(start & (code == 39))
    room = np.searchsorted(np.flatnonzero(first), marks, side="right")
    room = np.flatnonzero(first)[room] - marks - 1
    padded = np.append(code, [0, 0])
    for ending in CONTRACTIONS:
        fits = room >= len(ending)
        for k, letter in enumerate(ending):
            fits &= padded[marks + k + 1] == ord(letter)
        found = marks[fits]
        for k in range(len(ending)):
            start[found + k + 1] = False
        behind = found + len(ending) + 1
        start[behind[behind < n]] = True
    return at[start]


class Vocabulary:
    """The merges and tokens of a byte-level BPE file, as arrays of fixed size."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, byte_of = spec["model"]["vocab"], byte_characters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = vocab[char]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        tokens |= {i: token for token, i in self.special.items()}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_offsets = np.cumsum([0, *map(len, pieces)])
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def rank(self, pairs: np.ndarray) -> np.ndarray:
        """Merge ranks of pair keys, by binary search."""
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NONE)


def merge_rounds(vocab: Vocabulary, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words to the end; returns ids and the word of each, in order."""
    done: list[tuple[np.ndarray, np.ndarray]] = []

    def ranks_of(at: np.ndarray) -> np.ndarray:
        """Of the pairs that begin at these symbols; the last symbol of a word begins none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        inner = (word[at] == word[after]) & (after > at)
        return np.where(inner, vocab.rank(symbols[at] << 32 | symbols[after]), NONE)

    rank = ranks_of(np.arange(len(symbols)))
    while len(symbols):
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(begins, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
        if (over := best == NONE).any():
            done.append((symbols[over], word[over]))
            symbols, word, rank, best = symbols[~over], word[~over], rank[~over], best[~over]
            if not len(symbols):
                break
        hit = np.flatnonzero(rank == best)
        # Of overlapping pairs, as in "aaa", every second one from the left merges.
        run = np.append(True, hit[1:] != hit[:-1] + 1)
        place = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
        hit = hit[place % 2 == 0]
        symbols[hit] = vocab.merged[rank[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        moved = (np.cumsum(keep) - 1)[hit]
        symbols, word, rank = symbols[keep], word[keep], rank[keep]
        changed = np.unique(np.concatenate([moved, np.maximum(moved - 1, 0)]))
        rank[changed] = ranks_of(changed)
    if not done:
        return symbols, word
    symbols, word = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def spread_slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all slices [start, start + size) one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Encoder:
    """Encodes flat text; remembers the ids of the pieces it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.bytes, self.begin = np.zeros(0, np.uint8), np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def full(self) -> bool:
        return len(self.known) > CACHE_WORDS or len(self.bytes) > CACHE_BYTES

    def merge(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces data[start:start + size] in a row, and how many each has."""
        symbols = self.vocab.byte_ids[data[spread_slices(start, size)]]
        ids, word = merge_rounds(self.vocab, symbols, np.repeat(np.arange(len(start)), size))
        return ids.astype(np.int32), np.bincount(word, minlength=len(start))

    def learn(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Encode new pieces and add them to the memory."""
        if self.full():
            self.forget()
        ids, sizes = self.merge(data, start, size)
        place = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, place, sizes)
        self.begin = np.insert(self.begin, place, len(self.bytes) + np.cumsum(size) - size)
        self.length = np.insert(self.length, place, size)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate([self.ids, ids])
        self.bytes = np.concatenate([self.bytes, data[spread_slices(start, size)]])

    def strangers(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Pieces that differ from the remembered piece of the same hash."""
        same = self.length[at] == length
        alike, length = np.flatnonzero(same), length[same]
        if len(alike):
            equal = data[spread_slices(start[alike], length)] == self.bytes[spread_slices(self.begin[at[alike]], length)]
            same[alike] = np.logical_and.reduceat(equal, np.cumsum(length) - length)
        return np.flatnonzero(~same)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's offsets into them."""
        raw, cuts, special = data.tobytes(), [], []
        for token, token_id in self.vocab.special.items():
            at = raw.find(token)
            while at >= 0:
                text = np.searchsorted(offsets, at, side="right")
                if at + len(token) <= offsets[text]:  # not across two texts
                    special.append((at, token_id))
                    cuts += [at, at + len(token)]
                    at += len(token) - 1
                at = raw.find(token, at + 1)
        bounds = np.union1d(offsets, np.array(cuts, np.int64)) if cuts else offsets
        start = piece_starts(data, bounds[bounds < len(data)])
        if special:
            inside = np.zeros(len(data) + 1, np.int64)
            np.add.at(inside, cuts[::2], 1)
            np.add.at(inside, cuts[1::2], -1)
            spans = np.cumsum(inside)[:-1]
            start = start[(spans[start] == 0) | np.isin(start, cuts[::2])]
        end = np.append(start[1:], len(data))[:len(start)]
        hashes = flat_text.span_hashes(data, start, end)
        distinct, example, piece = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if self.full() and new.any():
            new[:] = True  # the memory starts anew with this text's pieces
        if new.any():
            of = example[new]
            self.learn(data, distinct[new], start[of], end[of] - start[of])
        at = np.searchsorted(self.known, distinct)[piece]
        first, size, known = self.first[at], self.size[at], self.ids
        if len(other := self.strangers(data, start, end - start, at)):
            ids, size[other] = self.merge(data, start[other], (end - start)[other])
            first[other] = len(known) + np.cumsum(size[other]) - size[other]
            known = np.concatenate([known, ids])
        ids = known[spread_slices(first, size)]
        before = np.append(0, np.cumsum(size))
        if special:
            place = np.searchsorted(start, [s for s, _ in special])
            keep = np.ones(len(ids), bool)
            for p, (_, token_id) in zip(place, special):
                ids[before[p]] = token_id
                keep[before[p] + 1:before[p + 1]] = False
                size[p] = 1
            ids, before = ids[keep], np.append(0, np.cumsum(size))
        return ids, before[np.searchsorted(start, offsets)]


def decode_flat(vocab: Vocabulary, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and the offsets behind each token."""
    size = np.diff(vocab.token_offsets)[ids]
    return vocab.token_bytes[spread_slices(vocab.token_offsets[ids], size)], np.append(0, np.cumsum(size))


def _with_column(docs: DataFrame, name: str, kind: T.DataType, arrow: pa.DataType, of: str, work) -> DataFrame:
    """``docs`` with a column that ``work`` makes of each batch of column ``of``."""
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        do = work()
        for batch in batches:
            if batch.num_rows:
                for first, end, column in do(batch[of]):
                    part = batch.slice(first, end - first)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, column.cast(arrow)], names=[*part.schema.names, name])

    return docs.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer: str, text_col: str = "text",
                     ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, special tokens found in it included.

    ``tokenizer`` is the path of a byte-level BPE file on the machine that calls
    this. Null and empty texts get an empty list; a column called like the
    result is replaced, all others stay.
    """
    vocab = Vocabulary(tokenizer)

    def work():
        encoder = Encoder(vocab)

        def encode(texts: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
            for first, end, data, offsets in flat_text.chunks(texts):
                ids, at = encoder.encode(data, offsets)
                yield first, end, pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
        return encode

    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), text_col, work)


def decode_documents(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids",
                     text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that each list of token ids stands for.

    A null list gives an empty text; bytes that are no valid UTF-8 become U+FFFD.
    """
    vocab = Vocabulary(tokenizer)

    def work():
        def decode(lists: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
            sizes = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            ids = lists.flatten().to_numpy()
            first = 0
            while first < len(lists):
                end = int(np.searchsorted(sizes, sizes[first] + flat_text.CHUNK, side="right")) - 1
                end = min(max(end, first + 1), len(lists))
                data, behind = decode_flat(vocab, ids[sizes[first]:sizes[end]])
                at = behind[sizes[first:end + 1] - sizes[first]]
                raw = data.tobytes()
                yield first, end, pa.array([raw[a:b].decode("utf-8", "replace")
                                            for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string())
                first = end
        return decode

    return _with_column(docs, text_col, T.StringType(), pa.string(), ids_col, work)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
