"""Predict the languages of documents as a mixture.

Character three-grams counted over all labelled documents give each language a
likelihood for every word. Expectation-maximisation then estimates in which
proportions a document mixes the languages, and the set of languages is the one
with the highest likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import flat_text, tables

BUCKETS = 1 << 15   # hashed three-grams per language
ROUNDS = 6          # of expectation-maximisation
SMOOTHING = 0.5     # added to every count
UNKNOWN = "und"     # texts without a letter, or no language to choose from


def gram_keys(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on, any non-word byte being a blank."""
    clean = np.where(flat_text.WORD_BYTE[data], flat_text.LOWER[data], 32).astype(np.uint32)
    clean = np.concatenate([clean, np.full(2, 32, np.uint32)])
    gram = clean[:-2] | clean[1:-1] << np.uint32(8) | clean[2:] << np.uint32(16)
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def count_grams(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all rows; each task sends its sums only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for first, end, data, offsets in flat_text.chunks(batch["text"]):
                keys, of = gram_keys(data), langs[first:end]
                for lang in set(of):
                    own = np.repeat(of == lang, np.diff(offsets))
                    sums[lang] = sums.get(lang, 0) + np.bincount(keys[own], minlength=BUCKETS)
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used, pa.int32()),
                "n": pa.array(n[used], pa.int64())})

    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return (known.mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and their log likelihood per bucket: ``BUCKETS`` numbers a language."""
    counts = count_grams(labelled, text_col, lang_col).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BUCKETS), SMOOTHING)
    table[counts["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int),
          counts["bucket"].to_numpy(int)] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language proportions, and how many of the largest belong to its set.

    Texts without a word get equal proportions and one language.
    """
    n_docs, n_langs = len(offsets) - 1, len(table)
    share, size = np.full((n_docs, n_langs), 1 / n_langs), np.ones(n_docs, int)
    start, end, at = flat_text.word_spans(data, offsets)
    words = np.diff(at)
    full = np.flatnonzero(words)
    if not len(full):
        return share, size
    keys, begins = gram_keys(data), at[:-1][full]
    # The three-grams that begin in a word; the blank behind it belongs to the last two.
    edges = np.stack([start, end], axis=1).ravel()
    fit_of = np.stack([np.add.reduceat(np.append(row[keys], np.float32(0)), edges)[::2] for row in table])
    peak = fit_of.max(axis=0)
    fit_of = np.exp(np.maximum(fit_of - peak, -30))
    words, doc = words[full], np.repeat(np.arange(len(full)), words[full])
    pi = np.full((n_langs, len(full)), 1 / n_langs, np.float32)
    for _ in range(ROUNDS):
        part = fit_of * pi[:, doc]
        part /= part.sum(axis=0)
        pi = np.add.reduceat(part, begins, axis=1) / words
    pi = np.maximum(pi, 1e-9)
    order = np.argsort(-pi, axis=0, kind="stable")
    best, gain = np.full(len(full), -np.inf), np.zeros((n_langs, len(doc)), np.float32)
    gain[:] = fit_of * pi[:, doc]
    so_far, shares = np.zeros(len(doc)), np.zeros(len(full))
    for k in range(n_langs):
        so_far += gain[order[k][doc], np.arange(len(doc))]
        shares += pi[order[k], np.arange(len(full))]
        fits = np.add.reduceat(np.log(so_far / shares[doc] + 1e-30), begins) - k * np.log(words + 1)
        better = fits > best
        size[full[better]] = k + 1
        best = np.maximum(best, fits)
    share[full] = pi.T
    return share, size


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray],
                      text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred``, ``score`` and ``lang_mix``.

    ``lang_mix`` is the chosen set with its proportions, largest first;
    ``lang_pred`` its first language and ``score`` that one's proportion in the
    set. A text that is null, empty or has no letter is ``und`` with score 0 and
    an empty mix. Columns called like the results are replaced.
    """
    names, table = model
    docs = docs.drop("lang_pred", "score", "lang_mix")
    mix_type = "array<struct<lang:string,share:double>>"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            mixes: list[list[dict]] = []
            for _, _, data, offsets in flat_text.chunks(batch[text_col]):
                share, size = mixtures(data, offsets, table)
                order = np.argsort(-share, axis=1, kind="stable")
                for s, o, k in zip(share, order, size):
                    total = s[o[:k]].sum()
                    mixes.append([{"lang": names[i], "share": float(s[i] / total)} for i in o[:k]])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(mixes, kind)],
                                             names=[*batch.schema.names, "lang_mix"])

    if not names:
        mixed = docs.withColumn("lang_mix", F.array().cast(mix_type))
    else:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
        mixed = docs.mapInArrow(predict, f"{fields}, lang_mix {mix_type}")
    mixed = mixed.withColumn("lang_mix", F.when(has_letter(F.col(text_col)), F.col("lang_mix")).otherwise(F.array().cast(mix_type)))
    top = F.get("lang_mix", F.lit(0))
    return (mixed.withColumn("lang_pred", F.coalesce(top["lang"], F.lit(UNKNOWN)))
            .withColumn("score", F.coalesce(top["share"], F.lit(0.0))))


def fold(id_col: Column, folds: int) -> Column:
    """A stable fold number from a document's id."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
