"""Column expressions for turning documents into cleaned lines and tokens.

All are built-in Spark expressions (regular expressions, ``split`` and
higher-order array functions), evaluated in the JVM without a Python round trip.

Cleaning rules:

* a document splits into lines at ``\\r\\n``, ``\\r`` or ``\\n``; a NULL text
  has no lines and an empty text is one empty line;
* a line loses the characters at or below U+0020 at both ends, is lower-cased
  by Unicode rules, and then every character other than ``a-z``, space, ``_``
  and ``+`` is deleted (not replaced), so tabs and hyphens fuse their
  neighbours and accented letters vanish;
* tokens are the space-separated pieces of two or more characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
DISALLOWED = r"[^a-z _+]"
MIN_TOKEN_LENGTH = 2


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` (NULL for NULL)."""
    return F.split(text, LINE_BREAK, -1)


# Characters whose Unicode lower-case form contains a letter a-z: A-Z, U+0130
# (capital I with dot above, lower-cased to i plus a combining dot) and U+212A
# (Kelvin sign, lower-cased to k); each maps to the ASCII letter it keeps.
UPPER_TO_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0130\u212a"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyzik"


def clean_line(line: Column, disallowed: str = DISALLOWED) -> Column:
    """Trim control characters and spaces, lower-case, delete disallowed characters.

    With the default allowed set (a-z, space, '_', '+'), lower-casing by
    Unicode rules and then deleting everything else keeps exactly what a
    ``translate`` of the characters above keeps, so the line is never run
    through a full Unicode case mapping. Other allowed sets use ``lower``.
    """
    trimmed = F.regexp_replace(line, EDGE_CONTROL, "")
    if disallowed == DISALLOWED:
        return F.regexp_replace(F.translate(trimmed, UPPER_TO_ASCII, ASCII_LOWER), disallowed, "")
    return F.regexp_replace(F.lower(trimmed), disallowed, "")


def tokenize(clean: Column, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Space-separated pieces of ``clean`` with at least ``min_length`` characters."""
    return F.filter(F.split(clean, " ", -1), lambda w: F.length(w) >= min_length)


def if_pairable(tokens: Column) -> Column:
    """``tokens`` when the line has two or more, else NULL.

    Generators over NULL emit nothing, so this replaces a row filter: a filter
    on the token count would be pushed below the projection and evaluate the
    cleaning expressions twice per line.
    """
    return F.when(F.size(tokens) >= 2, tokens)


def adjacent_pair_structs(tokens: Column) -> Column:
    """Array of struct(word_a, word_b) for each token and its successor."""
    n = F.size(tokens)
    return F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1),
                      lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")))


def pair_and_tail_structs(tokens: Column) -> Column:
    """Adjacent pairs plus one (last token, NULL) record.

    Every token of a line is either the first word of a pair or the last
    token, so grouping these records by ``word_a`` counts every token exactly
    once: word and pair counts come out of a single shuffle.
    """
    tail = F.array(F.struct(F.element_at(tokens, -1).alias("word_a"),
                            F.lit(None).cast("string").alias("word_b")))
    return F.concat(adjacent_pair_structs(tokens), tail)
