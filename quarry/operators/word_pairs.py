"""Word and adjacent-word-pair statistics over a corpus of documents.

Input: a DataFrame with ``doc_id`` and ``text``. Lines, cleaning and tokens
follow :mod:`quarry.functions.text`. Only *pairable* lines (two or more
tokens) feed word and pair counts, so the last word of a line counts as a
word and a single-token line counts for nothing.

Scores:

* ``score`` (odds-like) = pair_count / (word_count(word_a) - pair_count) as a
  32-bit float, and 0 when the two counts are equal, so a perfect collocation
  ranks last. ``top_word_pairs`` scores only the ``candidates`` most frequent
  pairs and keeps the best ``k``.
* ``rel_freq`` (conditional) = pair_count / a_total, where a_total is the
  number of pairs starting with word_a; each word's values sum to 1.

Scale: tokens are produced once per line and shuffled once, as partially
aggregated (word_a, word_b) records that include one (last token, NULL)
record per line; word counts are a second, much smaller aggregation of that
result. Zipf-hot words and pairs are combined on each partition before the
shuffle. Top-k cuts run as ``TakeOrderedAndProject`` (k rows per partition),
and the only broadcast side is the candidate set, bounded by ``candidates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (adjacent_pair_structs, clean_line, if_pairable,
                                   pair_and_tail_structs, split_lines, tokenize)
from quarry.session import materialize
from quarry.sources.tables import spread

DEFAULT_CANDIDATES = 1000
DEFAULT_K = 100
DEFAULT_MIN_COUNT = 5


# --------------------------------------------------------------------------
# Lines and tokens
# --------------------------------------------------------------------------

def normalized_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no (from 1), clean."""
    return spread(docs).select("doc_id",
                               F.posexplode(split_lines(F.col("text"))).alias("_pos", "_line")) \
        .select("doc_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
                clean_line(F.col("_line")).alias("clean"))


def tokenized_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, tokens, n_tokens, pairable (n_tokens >= 2)."""
    lines = normalized_lines(docs)
    return (lines.select("doc_id", "line_no", tokenize(F.col("clean")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens"))
            .withColumn("pairable", F.col("n_tokens") >= 2))


def line_tokens(docs: DataFrame) -> DataFrame:
    """tokens of every line, without line numbers: the input of all counts."""
    lines = spread(docs).select(F.explode(split_lines(F.col("text"))).alias("_line"))
    return lines.select(tokenize(clean_line(F.col("_line"))).alias("tokens"))


def pairable_lines(tokenized: DataFrame) -> DataFrame:
    """Lines with at least two tokens."""
    return tokenized.where(F.size("tokens") >= 2)


def word_occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, position, word for every token of every pairable line."""
    t = tokenized_lines(docs)
    return t.select("doc_id", "line_no",
                    F.posexplode(if_pairable(F.col("tokens"))).alias("_pos", "word")) \
        .select("doc_id", "line_no", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def adjacent_pairs(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, position, word_a, word_b for every adjacent pair."""
    t = tokenized_lines(docs)
    pairs = adjacent_pair_structs(if_pairable(F.col("tokens")))
    return (t.select("doc_id", "line_no", F.posexplode(pairs).alias("_pos", "_p"))
            .select("doc_id", "line_no", (F.col("_pos") + 1).cast("int").alias("position"),
                    "_p.word_a", "_p.word_b"))


# --------------------------------------------------------------------------
# Counts
# --------------------------------------------------------------------------

def pair_tail_counts(docs: DataFrame) -> DataFrame:
    """word_a, word_b, n: adjacent pair counts plus (last token, NULL) line-end counts."""
    t = line_tokens(docs)
    return (t.select(F.inline(pair_and_tail_structs(if_pairable(F.col("tokens")))))
            .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n")))


def shared_pair_tail_counts(docs: DataFrame) -> DataFrame:
    """``pair_tail_counts`` written once as a table in the session's work folder.

    Queries that read the aggregated pair table more than once (candidates,
    word totals, distinct counts) would otherwise re-scan and re-tokenize the
    whole corpus per reader, because Catalyst pushes each reader's filters and
    semi-joins below the aggregate and the branches stop sharing an exchange.
    The table holds the distinct pairs, far smaller than the text, and it
    also cuts the lineage so a lost executor does not re-tokenize.
    """
    return materialize(pair_tail_counts(docs), "pair-tail-counts")


def pair_counts_from(ptc: DataFrame) -> DataFrame:
    return ptc.where(F.col("word_b").isNotNull()).select(
        "word_a", "word_b", F.col("n").alias("pair_count"))


def word_counts_from(ptc: DataFrame) -> DataFrame:
    """word, word_count: every token of pairable lines, last ones included."""
    return ptc.groupBy(F.col("word_a").alias("word")).agg(F.sum("n").alias("word_count"))


def pair_counts(docs: DataFrame) -> DataFrame:
    """word_a, word_b, pair_count."""
    return pair_counts_from(pair_tail_counts(docs))


def word_counts(docs: DataFrame) -> DataFrame:
    """word, word_count."""
    return word_counts_from(pair_tail_counts(docs))


def odds_score(pair_count, word_count):
    """pair_count / (word_count - pair_count) as float32; 0 when the counts are equal."""
    return (F.when(word_count == pair_count, F.lit(0.0))
            .otherwise(pair_count / (word_count - pair_count)).cast("float"))


def scored_word_pairs(docs: DataFrame) -> DataFrame:
    """word_a, word_b, pair_count, word_count, score for every distinct pair.

    Both sides of the join on word_a are written tables, which lets adaptive
    execution split a word that begins very many pairs over several tasks.
    """
    ptc = shared_pair_tail_counts(docs)
    words = materialize(word_counts_from(ptc).withColumnRenamed("word", "word_a"), "word-counts")
    return (pair_counts_from(ptc).join(words, "word_a")
            .select("word_a", "word_b", "pair_count", "word_count",
                    odds_score(F.col("pair_count"), F.col("word_count")).alias("score")))


def top_pairs_by_count(docs: DataFrame, n: int = DEFAULT_CANDIDATES) -> DataFrame:
    """position, word_a, word_b, pair_count: the n most frequent pairs.

    The cut to n rows comes first, so that only they meet in one task for
    numbering, however large n is.
    """
    order = Window.orderBy(F.col("pair_count").desc(), F.col("word_a"), F.col("word_b"))
    return (top_pairs_by_count_from(pair_tail_counts(docs), n)
            .select(F.row_number().over(order).cast("int").alias("position"),
                    "word_a", "word_b", "pair_count"))


def top_word_pairs(docs: DataFrame, candidates: int = DEFAULT_CANDIDATES,
                   k: int = DEFAULT_K) -> DataFrame:
    """word_a, word_b, pair_count, word_count, score: the k best of the candidate pairs.

    Word counts are computed only for the first words of the candidates: the
    aggregated pair table is semi-joined with the (bounded) candidate word set
    before it is grouped by word.
    """
    return top_word_pairs_from_counts(shared_pair_tail_counts(docs), candidates, k)


def top_pairs_by_count_from(ptc: DataFrame, n: int = DEFAULT_CANDIDATES) -> DataFrame:
    """The n most frequent pairs (ties by word_a, word_b), as a top-n cut."""
    return (pair_counts_from(ptc)
            .orderBy(F.col("pair_count").desc(), F.col("word_a"), F.col("word_b"))
            .limit(n))


def attach_word_counts(pairs: DataFrame, ptc: DataFrame) -> DataFrame:
    """pairs + word_count of word_a, for a bounded set of pairs.

    The pair-and-tail table is semi-joined with the pairs' first words (a
    broadcast of at most as many rows as ``pairs``) before it is grouped by
    word, so only those words are summed.
    """
    first_words = F.broadcast(pairs.select("word_a").distinct())
    counts = (ptc.join(first_words, "word_a", "left_semi")
              .groupBy("word_a").agg(F.sum("n").alias("word_count")))
    return F.broadcast(pairs).join(counts, "word_a")


def top_pairs_by_score(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k pairs with the largest score, ties by word_a then word_b."""
    return scored.orderBy(F.col("score").desc(), F.col("word_a"), F.col("word_b")).limit(k)


def top_word_pairs_from_counts(ptc: DataFrame, candidates: int = DEFAULT_CANDIDATES,
                               k: int = DEFAULT_K) -> DataFrame:
    """``top_word_pairs`` from an existing pair-and-tail count table (word_a, word_b, n)."""
    cands = top_pairs_by_count_from(ptc, candidates)
    scored = attach_word_counts(cands, ptc).select(
        "word_a", "word_b", "pair_count", "word_count",
        odds_score(F.col("pair_count"), F.col("word_count")).alias("score"))
    return top_pairs_by_score(scored, k)


def first_word_totals(pairs: DataFrame) -> DataFrame:
    """word_a, a_total: all pairs of each first word, written once.

    A join with a written table can be split at a very frequent word; one
    straight behind the aggregation cannot.
    """
    return materialize(pairs.groupBy("word_a").agg(F.sum("pair_count").alias("a_total")), "first-words")


def pair_relative_frequency(docs: DataFrame) -> DataFrame:
    """word_a, word_b, pair_count, a_total, rel_freq = pair_count / a_total."""
    pairs = pair_counts_from(shared_pair_tail_counts(docs))
    totals = first_word_totals(pairs)
    return (pairs.join(totals, "word_a")
            .select("word_a", "word_b", "pair_count", "a_total",
                    (F.col("pair_count") / F.col("a_total")).alias("rel_freq")))


def top_conditional_pairs(docs: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                          k: int = DEFAULT_K) -> DataFrame:
    """The k pairs with the largest rel_freq among those seen at least min_count times.

    a_total covers every pair of word_a, so it is computed before the filter;
    the filter then shrinks the join's big side to the frequent pairs.
    """
    pairs = pair_counts_from(shared_pair_tail_counts(docs))
    totals = first_word_totals(pairs)
    frequent = pairs.where(F.col("pair_count") >= min_count)
    scored = (frequent.join(totals, "word_a")
              .select("word_a", "word_b", "pair_count", "a_total",
                      (F.col("pair_count") / F.col("a_total")).alias("rel_freq")))
    return scored.orderBy(F.col("rel_freq").desc(), F.col("word_a"), F.col("word_b")).limit(k)


def corpus_token_totals(docs: DataFrame) -> DataFrame:
    """One row: n_docs, n_null_text, n_lines, n_pairable_lines, n_tokens, n_pairs,
    n_distinct_words, n_distinct_pairs.

    The corpus is tokenized once: every token count follows from the
    pair-and-tail aggregate (each pairable line has exactly one line-end
    record, every token starts a pair or ends a line). Document and line
    counts need no cleaning at all. The partial results are unioned as
    tagged rows and folded into one row by a final global aggregate, so no
    join is needed.
    """
    docs_in = spread(docs)
    doc_part = docs_in.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
        F.coalesce(F.sum(F.size(split_lines(F.col("text")))), F.lit(0)).cast("long")
        .alias("n_lines"))
    ptc = pair_tail_counts(docs)
    is_pair = F.col("word_b").isNotNull()
    count_part = ptc.agg(
        F.coalesce(F.sum(F.when(~is_pair, F.col("n"))), F.lit(0)).alias("n_pairable_lines"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"),
        F.coalesce(F.sum(F.when(is_pair, F.col("n"))), F.lit(0)).alias("n_pairs"),
        F.count_distinct("word_a").alias("n_distinct_words"),
        F.count_if(is_pair).alias("n_distinct_pairs"))
    names = ["n_docs", "n_null_text", "n_lines", "n_pairable_lines", "n_tokens", "n_pairs",
             "n_distinct_words", "n_distinct_pairs"]

    def tagged(df):
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast("long").alias(c)
                           for c in names])

    stacked = tagged(doc_part).unionByName(tagged(count_part))
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) for c in names])


def approx_distinct_words(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """est_distinct_words: HyperLogLog++ estimate of the vocabulary of pairable lines.

    ``approx_count_distinct`` merges fixed-size sketches from every partition,
    so memory does not grow with the vocabulary.
    """
    words = line_tokens(docs).select(F.explode(if_pairable(F.col("tokens"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double")
                     .alias("est_distinct_words"))


def approx_distinct_pairs(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """est_distinct_pairs: HyperLogLog++ estimate of distinct ordered adjacent pairs."""
    pairs = line_tokens(docs).select(
        F.inline(adjacent_pair_structs(if_pairable(F.col("tokens")))))
    # The pair key joins the two words with a separator that cleaning removes.
    key = F.concat_ws("\t", F.col("word_a"), F.col("word_b"))
    return pairs.agg(F.approx_count_distinct(key, rsd).cast("double")
                     .alias("est_distinct_pairs"))


# --------------------------------------------------------------------------
# Equivalent DuckDB SQL over a ``corpus_docs`` view
# --------------------------------------------------------------------------

_TOKENS_SQL = r"""lines AS (
  SELECT doc_id, CAST(unnest(range(1, len(parts) + 1)) AS INT) AS line_no,
         unnest(parts) AS line
  FROM (SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS parts
        FROM corpus_docs WHERE text IS NOT NULL) d),
cleaned AS (
  SELECT doc_id, line_no,
         regexp_replace(lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                        '[^a-z _+]', '', 'g') AS clean
  FROM lines),
toks AS (
  SELECT doc_id, line_no, clean,
         list_filter(string_split(clean, ' '), lambda x: length(x) >= 2) AS tokens
  FROM cleaned),
pairable AS (SELECT * FROM toks WHERE len(tokens) >= 2),
occ AS (
  SELECT doc_id, line_no, CAST(unnest(range(1, len(tokens) + 1)) AS INT) AS position,
         unnest(tokens) AS word
  FROM pairable),
prs AS (
  SELECT doc_id, line_no, CAST(i AS INT) AS position, tokens[i] AS word_a, tokens[i + 1] AS word_b
  FROM (SELECT doc_id, line_no, tokens, unnest(range(1, len(tokens))) AS i FROM pairable) x),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS word_count FROM occ GROUP BY word),
pc AS (SELECT word_a, word_b, CAST(count(*) AS BIGINT) AS pair_count FROM prs
       GROUP BY word_a, word_b)"""

NORMALIZED_LINES_SQL = f"WITH {_TOKENS_SQL} SELECT doc_id, line_no, clean FROM cleaned"

TOKENIZED_LINES_SQL = f"""WITH {_TOKENS_SQL}
SELECT doc_id, line_no, tokens, CAST(len(tokens) AS INT) AS n_tokens,
       len(tokens) >= 2 AS pairable FROM toks"""

WORD_OCCURRENCES_SQL = f"WITH {_TOKENS_SQL} SELECT doc_id, line_no, position, word FROM occ"

ADJACENT_PAIRS_SQL = f"""WITH {_TOKENS_SQL}
SELECT doc_id, line_no, position, word_a, word_b FROM prs"""

WORD_COUNTS_SQL = f"WITH {_TOKENS_SQL} SELECT word, word_count FROM wc"

PAIR_COUNTS_SQL = f"WITH {_TOKENS_SQL} SELECT word_a, word_b, pair_count FROM pc"

_SCORE_SQL = """CASE WHEN wc.word_count = pc.pair_count THEN CAST(0 AS FLOAT)
     ELSE CAST(pc.pair_count / (wc.word_count - pc.pair_count) AS FLOAT) END"""

SCORED_WORD_PAIRS_SQL = f"""WITH {_TOKENS_SQL}
SELECT pc.word_a, pc.word_b, pc.pair_count, wc.word_count, {_SCORE_SQL} AS score
FROM pc JOIN wc ON wc.word = pc.word_a"""

TOP_PAIRS_BY_COUNT_SQL = f"""WITH {_TOKENS_SQL}
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, word_a, word_b) AS INT) AS position,
       word_a, word_b, pair_count
FROM pc ORDER BY pair_count DESC, word_a, word_b LIMIT 1000"""

TOP_WORD_PAIRS_SQL = f"""WITH {_TOKENS_SQL},
cand AS (SELECT * FROM pc ORDER BY pair_count DESC, word_a, word_b LIMIT 1000)
SELECT pc.word_a, pc.word_b, pc.pair_count, wc.word_count, {_SCORE_SQL} AS score
FROM cand pc JOIN wc ON wc.word = pc.word_a
ORDER BY score DESC, pc.word_a, pc.word_b LIMIT 100"""

_REL_FREQ_SELECT = """
SELECT word_a, word_b, pair_count,
       CAST(sum(pair_count) OVER (PARTITION BY word_a) AS BIGINT) AS a_total,
       pair_count / sum(pair_count) OVER (PARTITION BY word_a) AS rel_freq
FROM pc"""

PAIR_RELATIVE_FREQUENCY_SQL = f"WITH {_TOKENS_SQL} {_REL_FREQ_SELECT}"

TOP_CONDITIONAL_PAIRS_SQL = f"""WITH {_TOKENS_SQL},
rf AS ({_REL_FREQ_SELECT})
SELECT * FROM rf WHERE pair_count >= 5
ORDER BY rel_freq DESC, word_a, word_b LIMIT 100"""

CORPUS_TOKEN_TOTALS_SQL = f"""WITH {_TOKENS_SQL}
SELECT (SELECT count(*) FROM corpus_docs) AS n_docs,
       (SELECT count(*) FROM corpus_docs WHERE text IS NULL) AS n_null_text,
       (SELECT count(*) FROM toks) AS n_lines,
       (SELECT count(*) FROM pairable) AS n_pairable_lines,
       (SELECT count(*) FROM occ) AS n_tokens,
       (SELECT count(*) FROM prs) AS n_pairs,
       (SELECT count(*) FROM wc) AS n_distinct_words,
       (SELECT count(*) FROM pc) AS n_distinct_pairs"""
