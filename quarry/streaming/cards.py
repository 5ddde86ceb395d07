"""Streaming missing cards: per deck and suit, a held-rank bitmask kept as state.

Raw card lines are parsed as they arrive (bad lines go to a quarantine
stream); each (deck file, suit) keeps one integer of state, and the full
report is republished after every batch, shrinking as cards turn up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from quarry.operators import completeness
from quarry.sources import raw_lines
from quarry.streaming.runner import run_published


def run_missing_cards(lines: DataFrame, output: str, quarantine: str,
                      checkpoint_root: str) -> DataFrame | None:
    bad = (raw_lines.deck_line_rejects(lines).writeStream.format("parquet")
           .outputMode("append")
           .option("checkpointLocation", os.path.join(checkpoint_root, "rejects"))
           .trigger(availableNow=True).start(quarantine))
    cards = raw_lines.parse_deck_lines(lines, "drop")
    masks = completeness.suit_masks(cards, deck="deck_file")
    result = run_published(masks, output, os.path.join(checkpoint_root, "masks"),
                           finish=lambda m: completeness.report_from_masks(m, deck="deck_file"))
    bad.awaitTermination()
    return result
