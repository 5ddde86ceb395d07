"""Group the spelling variants of a vocabulary: words that are one edit apart.

Of two words that differ in one inserted, deleted or replaced character, one
half of either is the same in both. So every word is searched twice: its right
half exactly and then leftwards with one error, and its left half exactly and
then rightwards. Each direction has an FM-index over the words with a delimiter
behind each: a search narrows an interval of suffix ranks character by
character. An index covers a range of the vocabulary sorted from the side that
matches exactly, so a word only visits the ranges that hold its half.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import spread_slices
from quarry.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_WORDS = 1 << 16    # words in an index, about
QUERY_WORDS = 1 << 18    # words searched in an index by one task, about
SAMPLES = 64             # words sampled for each boundary between two indexes
BATCH = 4096             # words searched at a time


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, A-Z lower-cased: the id column and ``word``.

    Null and empty texts give no rows; a repeated document counts each time.
    """
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(LETTERS), 0)
    return docs.select(F.col(id_col), F.explode(runs).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and frequent enough; no null."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def flat_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    return (np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32),
            np.fromiter(map(len, words), np.int64, len(words)))


class WordIndex:
    """An FM-index over words, each with a delimiter behind it; extends matches leftwards."""

    def __init__(self, words: list[str]):
        codes, size = flat_codes(words)
        self.alphabet = np.unique(codes)
        behind = np.cumsum(size + 1)
        text = np.zeros(behind[-1], np.int64)  # 0 is the delimiter
        text[spread_slices(behind - size - 1, size)] = np.searchsorted(self.alphabet, codes) + 1
        word = np.repeat(np.arange(len(words)), size + 1)
        n, place = len(text), np.arange(len(text))
        left = behind[word] - place  # characters to the delimiter, itself included
        rank, width = text, 1
        while True:  # doubling: ranks of 1, 2, 4, ... characters; equal suffixes stay in order of place
            after = np.where(left > width, rank[np.minimum(place + width, n - 1)] + 1, 0)
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.zeros(n, np.int64)
            rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
            width *= 2
            if width >= left.max():
                break
        before = text[order - 1]  # of a word's first character, the delimiter of the word before
        self.n, self.n_words = n, len(words)
        # Sorted by character and then rank: a place here is the rank of the suffix one character longer.
        self.steps = np.sort(before * n + place)
        self.owner = word[order[before == 0]]

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of these code points; one that no word has gets a number no word has."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, len(self.alphabet) + 1)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the matches with one more character in front."""
        return np.searchsorted(self.steps, symbol * self.n + low), np.searchsorted(self.steps, symbol * self.n + high)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) one edit apart.

        The edit lies before the last ``exact`` characters of the searched word.
        """
        codes, size = flat_codes(words)
        text, end = np.append(self.symbols(codes), 0), np.cumsum(size)
        begin, every = end - size, np.arange(1, len(self.alphabet) + 1)
        # A search has matched a word's characters from ``at`` on, with an error among them or not.
        query, at, wrong = np.arange(len(words)), end.copy(), np.zeros(len(words), bool)
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.n_words)
        found = [np.zeros(0, np.int64)]
        while len(query):
            open_ = ~wrong & (end[query] - at >= exact[query])
            q, p, lo, hi = query[open_], at[open_], low[open_], high[open_]
            more = p > begin[q]
            lows, highs = self.extend(lo[:, None], hi[:, None], every)
            i, c = np.nonzero(lows < highs)
            swap = more[i] & (text[p[i] - 1] != every[c])
            lows, highs = lows[i, c], highs[i, c]
            # One character too many in the index, another one, or one too few.
            query, at, low, high = (np.concatenate(x) for x in (
                (query, q[i], q[i][swap], q[more]), (at, p[i], p[i][swap] - 1, p[more] - 1),
                (low, lows, lows[swap], lo[more]), (high, highs, highs[swap], hi[more])))
            wrong = np.append(wrong, np.ones(len(query) - len(wrong), bool))
            over = at == begin[query]
            last = over & wrong
            first, behind = self.extend(low[last], high[last], np.zeros(last.sum(), np.int64))
            found.append(np.repeat(query[last], behind - first) * self.n_words
                         + self.owner[spread_slices(first, behind - first)])
            query, at, low, high, wrong = (x[~over] for x in (query, at - 1, low, high, wrong))
            low, high = self.extend(low, high, text[at])
            query, at, low, high, wrong = (x[low < high] for x in (query, at, low, high, wrong))
        pairs = np.unique(np.concatenate(found))
        return pairs // self.n_words, pairs % self.n_words


def search_range(rows: pa.Table) -> pa.Table:
    """Search one range in one direction: for each searched word, its near words' number and the best of them."""
    leftwards = rows["side"][0].as_py() == 0
    word, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    held, asked = (np.flatnonzero(rows[c].to_numpy()) for c in ("held", "asked"))
    turned = word if leftwards else np.array([w[::-1] for w in word], object)
    size = np.fromiter(map(len, word), np.int64, len(word))
    exact = size - size // 2 if leftwards else size // 2
    count, best = np.zeros(len(word), np.int64), np.full(len(word), -1)
    if len(held):
        index = WordIndex(turned[held].tolist())
        for i in range(0, len(asked), BATCH):
            own = asked[i:i + BATCH]
            q, found = index.near(turned[own].tolist(), exact[own])
            q, found = own[q], held[found]
            if not leftwards:  # words with the same right half are found leftwards
                new = np.array([not b.endswith(a[len(a) // 2:]) for a, b in zip(word[q], word[found])], bool)
                q, found = q[new], found[new]
            np.add.at(count, q, 1)
            for a, b in zip(q.tolist(), found.tolist()):
                if best[a] < 0 or (-n[b], word[b]) < (-n[best[a]], word[best[a]]):
                    best[a] = b
    best = best[asked]
    return pa.table({"word": pa.array(word[asked], pa.string()), "n": n[asked], "near": count[asked],
                     "best_n": pa.array(n[best], pa.int64(), mask=best < 0),
                     "best": pa.array(word[best], pa.string(), mask=best < 0)})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (distinct ``word``, ``n``) with ``n_near`` and the near word ``best`` of largest ``best_n``."""
    total = vocabulary.count()
    indexes = 1 + total // INDEX_WORDS
    drawn = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLES * (indexes - 1)) if total else vocabulary
    # Boundaries need no more than the first characters; there is one for INDEX_WORDS words.
    ends = drawn.select(F.reverse("word").substr(1, 64), F.col("word").substr(1, 64)).toPandas()
    bounds = [sorted(set(np.sort(ends.iloc[:, k].to_numpy(object))[::SAMPLES][1:])) for k in (0, 1)]

    @F.pandas_udf("array<struct<side:int,range:int,held:boolean>>")
    def visits(words: pd.Series) -> pd.Series:
        """The ranges that may hold a word's right (side 0) or left half, and its own one among them."""
        def of(word: str) -> Iterator[tuple[int, int, bool]]:
            half = len(word) // 2
            for side, key, exact in ((0, word[::-1], len(word) - half), (1, word, half)):
                own, first, last = (bisect_right(bounds[side], k) for k in (key, key[:exact], key[:exact] + "\U0010FFFF"))
                yield from ((side, at, at == own) for at in range(first, last + 1))
        return words.map(lambda word: list(of(word)))

    visit = vocabulary.select("word", "n", F.explode(visits("word")).alias("at")).select("word", "n", "at.*")
    visit = materialize(visit, "range-visits")
    # A range that very many words visit is searched by several tasks; one row per range.
    tasks = visit.groupBy("side", "range").agg((F.count("*") / QUERY_WORDS).cast("int").alias("last"))
    dealt = (visit.join(tasks, ["side", "range"])
             .withColumn("own", F.pmod(F.xxhash64("word"), F.col("last") + 1).cast("int"))
             .withColumn("task", F.explode(F.when(F.col("held"), F.sequence(F.lit(0), "last")).otherwise(F.array("own"))))
             .select("side", "range", "task", "word", "n", "held", (F.col("task") == F.col("own")).alias("asked")))
    found = dealt.groupBy("side", "range", "task").applyInArrow(
        search_range, "word string, n long, near long, best_n long, best string")
    top = F.min(F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best", "best_n")))
    return (found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), top.alias("top"))
            .select("word", "n", "n_near", "top.best", "top.best_n"))


def group_variants(vocabulary: DataFrame, dominance: float = 2.0) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``vocabulary`` has distinct words and their counts ``n``. Two words are near
    if one inserted, deleted or replaced character turns one into the other. A
    word's ``form`` is its near word of largest count, the first in code-point
    order of equals, if that is at least ``dominance`` times the word's own;
    else null. ``root`` is where the forms of forms end, the word itself if it
    has none. Null words and counts are left out; an empty table gives no rows.
    """
    vocabulary = materialize(vocabulary.where("word is not null and n is not null")
                             .select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    rules = F.col("best_n") >= dominance * F.col("n")
    words = materialize(near_words(vocabulary).select(
        "word", "n", "n_near", F.when(rules, F.col("best")).alias("form"),
        F.when(rules, F.col("best_n")).alias("form_n")), "near-words")
    # Counts grow along a chain, so it has an end; every round doubles the steps taken.
    jumps = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(jumps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        jumps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return words.join(jumps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
