"""Score documents for toxicity with a bidirectional gated recurrent network.

Every word enters the network as two embeddings: one of the word itself, and the
mean of those of its character runs. The network reads all
overlapping windows of a text in both directions, pools its states by attention
and gives each window's probability; a document scores as its worst window.
Embeddings and network are trained together, in numpy. A document's label says
that some window is toxic, not which one: training takes the one that the
network so far finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat_text, tables
from quarry.llm.bpe import spread_slices
from quarry.llm.languages import fold

WINDOW, STEP = 32, 16      # words in a window, and between two windows' starts
HIDDEN = 6                 # states of each direction
WORD_BITS, RUN_BITS = 16, 17  # of the hashed tables of embeddings
WORD_SIZE, RUN_SIZE = 6, 4    # numbers in an embedding
RUN = 5                    # bytes in a character run
MAX_TRAINING = 6000        # labelled documents that training reads at most
MAX_CHARACTERS = 1 << 16   # of one document; of a longer one, slices spread over all of it
SLICES = 64
ROUNDS, STEPS = 3, 80     # of choosing the worst windows, and of learning from them
MIN_Z = 5.0                # standard errors from chance at which a word starts with what it told so far


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds that what these many documents hold marks a toxic one; 0 if it may be chance."""
    rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    n = toxic + clean
    spread = np.sqrt(np.maximum(n * rate * (1 - rate), 1e-9))
    odds = np.log((toxic + rate) / (clean + 1 - rate) * (1 - rate) / rate)
    return np.where((toxic - n * rate) / spread >= MIN_Z, odds, 0).astype(np.float32)


class Words:
    """The distinct words of some texts: where each occurs, and their rows in the embedding tables."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = flat_text.LOWER[data]
        start, end, self.at = flat_text.word_spans(data, offsets)
        hashes, first, self.place = np.unique(
            flat_text.span_hashes(data, start, end), return_index=True, return_inverse=True)
        self.word = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        self.size = (end - start)[first]
        # Each word with blanks behind it, so that every byte begins a run.
        begin = np.cumsum(self.size + RUN) - self.size - RUN
        own = spread_slices(begin, self.size)
        flat, key = np.zeros(int((self.size + RUN).sum()), np.uint64), np.zeros(len(own), np.uint64)
        flat[own] = data[spread_slices(start[first], self.size)]
        for k in range(RUN):
            key = key << np.uint64(8) | flat[own + k]
        self.run = (flat_text.mix(key) >> np.uint64(64 - RUN_BITS)).astype(np.int64)

    def only(self, place: np.ndarray) -> tuple[Words, np.ndarray]:
        """The words of some windows alone, and these windows as numbers of them."""
        some, new = np.unique(np.append(place, len(self.word)), return_inverse=True)
        some, few = some[:-1], copy(self)
        few.word, few.size = self.word[some], self.size[some]
        few.run = self.run[spread_slices((np.cumsum(self.size) - self.size)[some], few.size)]
        return few, new[:-1].reshape(place.shape)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All overlapping windows as numbers of words, and the text of each.

        Behind a text's end stands a number beyond the last word; a text without
        words has one window of these.
        """
        n, blank = np.diff(self.at), len(self.word)
        count = np.maximum(-(-(n - WINDOW) // STEP), 0) + 1
        doc = np.repeat(np.arange(len(n)), count)
        first = self.at[:-1][doc] + STEP * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
        at = first[:, None] + np.arange(WINDOW)
        return np.where(at < self.at[1:][doc][:, None], np.append(self.place, blank)[np.minimum(at, len(self.place))], blank), doc


def sigmoid(v: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * v))


class Network:
    """Embeddings, a gated recurrent unit in each direction, attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        h, draw = HIDDEN, lambda *shape, size=0.3: rng.normal(0, size, shape).astype(np.float32)
        self.p = {"att": draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32),
                  "word": draw(1 << WORD_BITS, WORD_SIZE, size=0.01), "run": draw(1 << RUN_BITS, RUN_SIZE, size=0.01)}
        for way in "fb":  # forwards, backwards
            self.p |= {way + "x": draw(WORD_SIZE + RUN_SIZE, 3 * h), way + "h": draw(h, 3 * h), way + "0": np.zeros(3 * h, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """What every distinct word enters the network as; a last row of zeros stands behind a text's end."""
        x = np.zeros((len(words.word) + 1, WORD_SIZE + RUN_SIZE), self.p["word"].dtype)
        if len(words.word):
            x[:-1, :WORD_SIZE] = self.p["word"][words.word]
            x[:-1, WORD_SIZE:] = np.add.reduceat(self.p["run"][words.run], np.cumsum(words.size) - words.size) / words.size[:, None]
        return x

    def _read(self, drive: np.ndarray, place: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction for windows of words, whose weighted inputs are in ``drive``."""
        h, u = np.zeros((len(place), HIDDEN), drive.dtype), self.p[way + "h"]
        states = np.zeros((*place.shape, HIDDEN), drive.dtype)
        for t in range(place.shape[1]) if way == "f" else reversed(range(place.shape[1])):
            own, new = h @ u, drive[place[:, t]]
            gates = sigmoid(new[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            z, r, back = gates[:, :HIDDEN], gates[:, HIDDEN:], own[:, 2 * HIDDEN:]
            new = np.tanh(new[:, 2 * HIDDEN:] + r * back)
            if keep is not None:
                keep.append((t, h, z, r, back, new))
            h = new + z * (h - new)
            states[:, t] = h
        return states

    def forward(self, x: np.ndarray, place: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability that each window is toxic; ``x`` has the inputs, ``place`` the windows."""
        trace = {way: [] for way in "fb"} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._read(x @ self.p[way + "x"] + self.p[way + "0"], place, way, trace[way])
                                 for way in "fb"], axis=2)
        pull = states @ self.p["att"]
        pull = np.exp(pull - pull.max(axis=1, keepdims=True))
        pull /= pull.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,ntk->nk", pull, states)
        if keep is not None:
            keep |= {"trace": trace, "states": states, "pull": pull, "pooled": pooled}
        return sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def gradients(self, words: Words, place: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, for every weight and embedding."""
        kept: dict = {}
        x = self.inputs(words)
        error = ((self.forward(x, place, kept) - y) / len(y)).astype(x.dtype)
        states, pull, pooled = kept["states"], kept["pull"], kept["pooled"]
        g = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_pull = pull * np.einsum("ntk,nk->nt", states - pooled[:, None], d_pooled)
        g["att"] = np.einsum("nt,ntk->k", d_pull, states)
        d_states = pull[..., None] * d_pooled[:, None] + d_pull[..., None] * self.p["att"]
        d_x = np.zeros_like(x)
        for k, way in enumerate("fb"):
            own, u = d_states[..., k * HIDDEN:(k + 1) * HIDDEN], self.p[way + "h"]
            g[way + "h"], later = np.zeros_like(u), np.zeros((len(place), HIDDEN), x.dtype)
            d_drive = np.zeros((len(x), 3 * HIDDEN), x.dtype)
            for t, h, z, r, back, new in reversed(kept["trace"][way]):
                dh = own[:, t] + later
                d_new = dh * (1 - z) * (1 - new ** 2)
                d_z, d_r = dh * (h - new) * z * (1 - z), d_new * back * r * (1 - r)
                np.add.at(d_drive, place[:, t], np.concatenate([d_z, d_r, d_new], axis=1))
                inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[way + "h"] += h.T @ inner
                later = dh * z + inner @ u.T
            g |= {way + "x": x.T @ d_drive, way + "0": d_drive.sum(axis=0)}
            d_x += d_drive @ self.p[way + "x"].T
        g |= {name: np.zeros_like(self.p[name]) for name in ("word", "run")}
        np.add.at(g["word"], words.word, d_x[:-1, :WORD_SIZE])
        np.add.at(g["run"], words.run, np.repeat(d_x[:-1, WORD_SIZE:] / words.size[:, None], words.size, axis=0))
        return g


class Model:
    """Network and embeddings, fitted on texts with labels 0 and 1."""

    def __init__(self, texts: list[str], toxic: np.ndarray, seed: int = 0):
        self.network = Network(seed)
        if not len(texts):
            return
        # A few MB of text at a time, as when scoring, so that memory stays small.
        parts = [(Words(data, offsets), toxic[first:end].astype(np.float32))
                 for first, end, data, offsets in flat_text.chunks(pa.array(texts))]
        self._start(parts)
        share = np.array([len(labels) for _, labels in parts]) / len(texts)
        rng, moments = np.random.default_rng(seed), {}
        for turn in range(ROUNDS):
            drawn = []
            for words, labels in parts:
                place, doc = words.windows()
                order = np.lexsort((self._score(words, place), doc))
                worst = order[np.append(np.diff(doc[order]) > 0, True)]
                # Any window of a clean text is clean.
                clean = rng.permutation(np.flatnonzero(labels[doc] == 0))[:len(worst)]
                drawn.append([(place[own], labels[doc[own]]) for own in (worst, clean)])
            for step in range(turn * STEPS + 1, (turn + 1) * STEPS + 1):
                part = rng.choice(len(parts), p=share)
                picks = [(rng.integers(0, len(y), n), place, y) for n, (place, y) in zip((224, 32), drawn[part]) if len(y)]
                place, y = (np.concatenate([pick[k][pick[0]] for pick in picks]) for k in (1, 2))
                self._learn(self.network.gradients(*parts[part][0].only(place), y), moments, step)

    def _start(self, parts: list[tuple[Words, np.ndarray]]) -> None:
        """Let the first number of each embedding be what the labels say of its word or run alone."""
        sums = {name: np.zeros((2, 1 << bits)) for name, bits in (("word", WORD_BITS), ("run", RUN_BITS))}
        for words, labels in parts:
            first = np.cumsum(words.size) - words.size
            for label, start, end in zip(labels.astype(int), words.at, words.at[1:]):
                own = np.unique(words.place[start:end])
                sums["word"][label, np.unique(words.word[own])] += 1
                sums["run"][label, np.unique(words.run[spread_slices(first[own], words.size[own])])] += 1
        toxic = np.concatenate([labels for _, labels in parts])
        # A word has several runs, of which few tell anything.
        for name, weight in (("word", 1), ("run", 4)):
            self.network.p[name][:, 0] += weight * evidence(*sums[name][::-1], int(toxic.sum()), int((1 - toxic).sum()))

    def _learn(self, gradients: dict[str, np.ndarray], moments: dict, step: int) -> None:
        """One step of Adam; of the embeddings, only those of the batch move."""
        for k, g in gradients.items():
            m, v = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            rows = np.flatnonzero(g.any(axis=1)) if k in ("word", "run") else slice(None)
            g = g[rows]
            m[rows] += 0.1 * (g - m[rows])
            v[rows] += 0.01 * (g * g - v[rows])
            rate = 0.001 if k in ("word", "run") else 0.02
            self.network.p[k][rows] -= rate * (m[rows] / (1 - 0.9 ** step)) / (np.sqrt(v[rows] / (1 - 0.99 ** step)) + 1e-6)

    def _score(self, words: Words, place: np.ndarray) -> np.ndarray:
        x = self.network.inputs(words)
        return np.concatenate([np.zeros(0), *(self.network.forward(x, place[i:i + 4096]) for i in range(0, len(place), 4096))])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest window probability of each text."""
        words = Words(data, offsets)
        place, doc = words.windows()
        worst = np.zeros(len(offsets) - 1)
        np.maximum.at(worst, doc, self._score(words, place))
        return worst


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``MAX_TRAINING`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is left out). Of a text
    longer than ``MAX_CHARACTERS``, ``SLICES`` slices spread evenly are read.
    """
    some = (labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING))
    length = F.length("text")
    slices = F.transform(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda i: F.substring(
        "text", (i * length / SLICES).cast("int") + 1, F.lit(MAX_CHARACTERS // SLICES)))
    text = F.when(length > MAX_CHARACTERS, F.array_join(slices, " ")).otherwise(F.col("text"))
    rows = (docs.where(F.col("text").isNotNull()).join(F.broadcast(some), "doc_id")
            .select("doc_id", text.alias("text"), "toxic").toPandas().sort_values("doc_id", kind="stable"))
    return Model(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity`` from 0 to 1.

    Null and empty texts score as a window without words. A column called
    ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = [model.score(data, offsets) for _, _, data, offsets in flat_text.chunks(batch[text_col])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores), pa.float64())],
                                                 names=[*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, toxicity double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit(docs, tables.read(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
