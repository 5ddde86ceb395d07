"""Completeness checks: which members of an expected set each group lacks.

The expected set here is a 52-card deck: four suits by ranks 1 to 13. A deck
is a group key (``deck_id`` for typed cards, ``deck_file`` for raw files) with
at least one row. Each deck is checked for the four standard suits and for
every other suit string it contains, verbatim, so 'hearts' and ' HEARTS' are
groups of their own.

Held ranks are gathered as a 14-bit mask (a bitwise-OR aggregate), so a
group's partial state is one integer whatever its row count; a deck that
holds a third of all rows is combined on each partition before the shuffle
like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four suits of a standard deck and its rank range (1 = ace ... 13 = king).
STANDARD_SUITS = ["CLUBS", "DIAMONDS", "HEARTS", "SPADES"]
LOW_RANK, HIGH_RANK = 1, 13
DECK_SIZE = len(STANDARD_SUITS) * (HIGH_RANK - LOW_RANK + 1)

# The checksum verdict: a suit counts as complete when its ranks sum to more than
# this (a full suit sums to 91).
CHECKSUM_LIMIT = 90

NOTHING_MISSING = "None of the cards are missing"


def in_rank_range(rank: Column) -> Column:
    return rank.between(LOW_RANK, HIGH_RANK)


def with_standard_suits(groups: DataFrame, deck: str = "deck_id") -> DataFrame:
    """``groups``, one row per deck and suit, and a row for every standard suit a deck lacks.

    Each row brings the four standard suits along without values, and a second
    grouping merges them, so the cards are read once and nothing is joined. The
    values of a suit that no card has are NULL.
    """
    values = [f for f in groups.schema if f.name not in (deck, "suit")]
    added = [F.struct(F.lit(suit).alias("suit"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in values])
             for suit in STANDARD_SUITS]
    own = F.struct("suit", *[f.name for f in values])
    return (groups.select(deck, F.inline(F.array(own, *added)))
            .groupBy(deck, "suit").agg(*[F.max(f.name).alias(f.name) for f in values]))


def held_mask() -> Column:
    """Aggregate: the bits of all ranks held."""
    bit = F.when(in_rank_range(F.col("card_rank")),
                 F.call_function("shiftleft", F.lit(1), F.col("card_rank")))
    return F.coalesce(F.bit_or(bit), F.lit(0))


def suit_masks(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, mask: bit r set when rank r (1 to 13) is held, per observed group.

    A bitwise-OR aggregate: its state is one integer per group whatever the
    row count, it merges partially before the shuffle, and it works as the
    state of a streaming aggregation. Other ranks and NULL set no bit but
    still make the suit a group of its deck.
    """
    return cards.groupBy(deck, "suit").agg(held_mask().alias("mask"))


def absent_ranks(mask: Column) -> Column:
    """The ranks whose bits are not set, ascending; all of them for NULL."""
    return F.filter(F.sequence(F.lit(LOW_RANK), F.lit(HIGH_RANK)), lambda r: F.call_function(
        "shiftright", F.coalesce(mask, F.lit(0)), r).bitwiseAND(F.lit(1)) == 0)


def missing_from_masks(masks: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, missing, n_missing for every group, from ``suit_masks`` rows."""
    return (with_standard_suits(masks, deck)
            .select(deck, "suit", absent_ranks(F.col("mask")).alias("missing"))
            .withColumn("n_missing", F.size("missing")))


def missing_ranks(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, missing (ascending array), n_missing, for every group of every deck."""
    return missing_from_masks(suit_masks(cards, deck), deck)


def format_missing(missing: Column) -> Column:
    """Ranks joined by two spaces with one trailing space, or the all-present message."""
    return F.when(F.size(missing) == 0, F.lit(NOTHING_MISSING)).otherwise(
        F.concat(F.array_join(F.transform(missing, lambda r: r.cast("string")), "  "),
                 F.lit(" ")))


def missing_cards_report(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, missing as text: '7  8  10  11 ' or 'None of the cards are missing'."""
    return report_from_masks(suit_masks(cards, deck), deck)


def report_from_masks(masks: DataFrame, deck: str = "deck_id") -> DataFrame:
    """The missing-cards text report from ``suit_masks`` rows."""
    return missing_from_masks(masks, deck).select(
        deck, "suit", format_missing(F.col("missing")).alias("missing"))


def expected_cards(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, card_rank: 13 rows for every group of every deck."""
    return with_standard_suits(suit_masks(cards, deck), deck).select(
        deck, "suit",
        F.explode(F.sequence(F.lit(LOW_RANK), F.lit(HIGH_RANK))).alias("card_rank"))


def missing_card_rows(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, card_rank: one row per absent card.

    The table form of ``missing_ranks``: exploding each group's missing list
    gives exactly ``expected_cards`` anti-joined with the held cards, with one
    shuffle fewer.
    """
    return missing_ranks(cards, deck).select(
        deck, "suit", F.explode("missing").alias("card_rank"))


def suit_holdings(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, n_rows, held (every distinct non-NULL rank), rank_sum, per observed group."""
    return (cards.groupBy(deck, "suit")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("card_rank")).alias("held"),
                 F.coalesce(F.sum(F.col("card_rank").cast("long")), F.lit(0).cast("long"))
                 .alias("rank_sum")))


def rank_sums(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, rank_sum, checksum_complete (rank_sum > 90) and mask, for every group."""
    sums = cards.groupBy(deck, "suit").agg(
        F.sum(F.col("card_rank").cast("long")).alias("rank_sum"), held_mask().alias("mask"))
    return (with_standard_suits(sums, deck)
            .withColumn("rank_sum", F.coalesce("rank_sum", F.lit(0).cast("long")))
            .withColumn("checksum_complete", F.col("rank_sum") > CHECKSUM_LIMIT))


def suit_checksum(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """deck, suit, rank_sum, checksum_complete (rank_sum > 90), for every group."""
    return rank_sums(cards, deck).select(deck, "suit", "rank_sum", "checksum_complete")


def checksum_disagreements(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """Groups whose sum verdict differs from the true set comparison."""
    return (rank_sums(cards, deck).withColumn("n_missing", F.size(absent_ranks(F.col("mask"))))
            .where(F.col("checksum_complete") != (F.col("n_missing") == 0))
            .select(deck, "suit", "rank_sum", "checksum_complete", "n_missing"))


def deck_completeness_summary(cards: DataFrame, deck: str = "deck_id") -> DataFrame:
    """Per deck: n_rows, n_invalid, n_cards, n_repeats, n_missing, complete.

    Two grouped aggregates: first per (deck, suit, rank) so repeats collapse,
    then per deck. Both combine partially before their shuffle.
    """
    valid = F.col("suit").isin(*STANDARD_SUITS) & in_rank_range(F.col("card_rank"))
    per_card = (cards.withColumn("_valid", F.coalesce(valid, F.lit(False)))
                .groupBy(deck, "suit", "card_rank", "_valid")
                .agg(F.count(F.lit(1)).alias("_rows")))
    per_deck = per_card.groupBy(deck).agg(
        F.sum("_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_rows"))), F.lit(0).cast("long"))
        .alias("n_invalid"),
        F.count_if(F.col("_valid")).cast("int").alias("n_cards"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_rows"))), F.lit(0).cast("long"))
        .alias("_valid_rows"))
    return per_deck.select(
        deck, "n_rows", "n_invalid", "n_cards",
        (F.col("_valid_rows") - F.col("n_cards")).alias("n_repeats"),
        (F.lit(DECK_SIZE) - F.col("n_cards")).cast("int").alias("n_missing"),
        (F.col("n_cards") == DECK_SIZE).alias("complete"))


# Equivalent DuckDB SQL over a ``deck_cards`` view, one constant per query.

_GROUPS_SQL = """groups AS (
  SELECT DISTINCT deck_id, suit FROM (
    SELECT d.deck_id, s.suit FROM (SELECT DISTINCT deck_id FROM deck_cards) d,
      (VALUES ('CLUBS'), ('DIAMONDS'), ('HEARTS'), ('SPADES')) s(suit)
    UNION ALL SELECT deck_id, suit FROM deck_cards) u)"""

EXPECTED_CARDS_SQL = f"""
WITH {_GROUPS_SQL}
SELECT g.deck_id, g.suit, CAST(r.card_rank AS INT) AS card_rank
FROM groups g, (SELECT unnest(range(1, 14)) AS card_rank) r
"""

MISSING_CARD_ROWS_SQL = f"""
SELECT e.deck_id, e.suit, e.card_rank FROM ({EXPECTED_CARDS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM deck_cards c
                  WHERE c.deck_id = e.deck_id AND c.suit = e.suit AND c.card_rank = e.card_rank)
"""

MISSING_RANKS_SQL = f"""
WITH {_GROUPS_SQL},
m AS ({MISSING_CARD_ROWS_SQL})
SELECT g.deck_id, g.suit,
       coalesce(list(m.card_rank ORDER BY m.card_rank) FILTER (WHERE m.card_rank IS NOT NULL),
                CAST([] AS INT[])) AS missing,
       CAST(count(m.card_rank) AS INT) AS n_missing
FROM groups g LEFT JOIN m ON m.deck_id = g.deck_id AND m.suit = g.suit
GROUP BY g.deck_id, g.suit
"""

MISSING_CARDS_REPORT_SQL = f"""
SELECT deck_id, suit,
       CASE WHEN n_missing = 0 THEN 'None of the cards are missing'
            ELSE array_to_string(list_transform(missing, lambda x: CAST(x AS VARCHAR)), '  ') || ' '
       END AS missing
FROM ({MISSING_RANKS_SQL}) r
"""

SUIT_HOLDINGS_SQL = """
SELECT deck_id, suit, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(list(DISTINCT card_rank ORDER BY card_rank) FILTER (WHERE card_rank IS NOT NULL),
                CAST([] AS INT[])) AS held,
       CAST(coalesce(sum(card_rank), 0) AS BIGINT) AS rank_sum
FROM deck_cards GROUP BY deck_id, suit
"""

SUIT_CHECKSUM_SQL = f"""
WITH {_GROUPS_SQL}
SELECT g.deck_id, g.suit, CAST(coalesce(sum(c.card_rank), 0) AS BIGINT) AS rank_sum,
       coalesce(sum(c.card_rank), 0) > 90 AS checksum_complete
FROM groups g LEFT JOIN deck_cards c ON c.deck_id = g.deck_id AND c.suit = g.suit
GROUP BY g.deck_id, g.suit
"""

CHECKSUM_DISAGREEMENTS_SQL = f"""
SELECT s.deck_id, s.suit, s.rank_sum, s.checksum_complete, r.n_missing
FROM ({SUIT_CHECKSUM_SQL}) s JOIN ({MISSING_RANKS_SQL}) r USING (deck_id, suit)
WHERE s.checksum_complete <> (r.n_missing = 0)
"""

DECK_COMPLETENESS_SUMMARY_SQL = """
WITH c AS (
  SELECT *, coalesce(suit IN ('CLUBS', 'DIAMONDS', 'HEARTS', 'SPADES')
                     AND card_rank BETWEEN 1 AND 13, false) AS valid FROM deck_cards)
SELECT deck_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS n_invalid,
       CAST(count(DISTINCT CASE WHEN valid THEN suit || ':' || card_rank END) AS INT) AS n_cards,
       CAST(count(*) FILTER (WHERE valid)
            - count(DISTINCT CASE WHEN valid THEN suit || ':' || card_rank END) AS BIGINT)
         AS n_repeats,
       CAST(52 - count(DISTINCT CASE WHEN valid THEN suit || ':' || card_rank END) AS INT)
         AS n_missing,
       count(DISTINCT CASE WHEN valid THEN suit || ':' || card_rank END) = 52 AS complete
FROM c GROUP BY deck_id
"""
