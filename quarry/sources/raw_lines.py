"""Parse delivered raw text lines into typed rows, setting bad lines aside.

Both parsers work on a table of stored lines (one row per line, with its file
and 1-based line number), so a delivery can be re-parsed, audited and
streamed like any other table. Every line gets a ``kind``:

* ``blank``: empty once one trailing carriage return is removed;
* ``header`` (flight lines only): first comma field is 'year' in any case;
* ``good``: parses into a typed row;
* ``bad``: kept in the quarantine with a ``reason``.

Fields are split with no quote handling and are not trimmed. An integer
field must be an optional '-' and digits within 32-bit range ('12.0', '',
' 7' and '+7' are bad); in flight lines it may also be NA in any letter case,
which becomes NULL.

``mode='drop'`` skips bad lines; ``mode='strict'`` fails the job on the first
bad line it meets, naming its file and line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import FLIGHT_COLUMNS, FLIGHT_FIELDS, spread

GOOD, BAD, BLANK, HEADER = "good", "bad", "blank", "header"
FIELD_COUNT, BAD_INTEGER, BAD_RANK = "field_count", "bad_integer", "bad_rank"
MODES = ("drop", "strict")

INTEGER_PATTERN = r"^-?[0-9]+\z"
FLIGHT_FIELD_COUNT = len(FLIGHT_FIELDS)
# Text columns of a flight line; NA in them is NULL except in the carrier code,
# where 'NA' is a real carrier.
VERBATIM_COLUMNS = {"unique_carrier"}


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")),
                  F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _int32_ok(field: Column) -> Column:
    """An optional '-' and digits whose value fits in 32 bits; false for NULL."""
    return F.coalesce(field.rlike(INTEGER_PATTERN) & field.try_cast("int").isNotNull(),
                      F.lit(False))


def _pinned_split(lines: DataFrame, keep: list[str], sep: str) -> DataFrame:
    """keep + line + _body + fields, with the split evaluated exactly once per line.

    The split runs inside a one-element ``inline`` generator. Filters on
    values derived from ``fields`` cannot be pushed below a generator, so
    Catalyst will not inline the split into every check of the line.
    """
    body = strip_one_cr(F.col("line"))
    return spread(lines).select(*keep, "line", F.inline(F.array(F.struct(
        body.alias("_body"), F.split(body, sep, -1).alias("fields")))))


# No character outside ASCII upper- or lower-cases to a letter of 'NA' or
# 'year', so comparing after an ASCII-only translate is exactly a
# case-insensitive comparison, without a Unicode case mapping per field.

def _is_na(field: Column) -> Column:
    """NA in any letter case."""
    return (F.length(field) == 2) & (F.translate(field, "na", "NA") == F.lit("NA"))


def _is_header(first_field: Column) -> Column:
    """'year' in any letter case."""
    return F.translate(first_field, "YEAR", "year") == F.lit("year")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def _fail_on_bad(df: DataFrame, file_col: str, what: str) -> DataFrame:
    """Make ``kind`` raise at the first bad line, naming its file and line.

    The error sits in the value every later filter reads, so no predicate
    ordering can skip it.
    """
    message = F.concat(F.lit(f"bad {what} line "), F.col(file_col), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    return df.withColumn("kind", F.when(F.col("kind") == F.lit(BAD), F.raise_error(message))
                         .otherwise(F.col("kind")))


# --------------------------------------------------------------------------
# Flight lines
# --------------------------------------------------------------------------

def _flight_shape_pattern() -> str:
    """One regular expression for a whole well-formed flight line.

    29 comma-separated fields; integer fields are an optional '-' and digits
    or NA in any letter case, text fields are anything but a comma.
    """
    int_field = "(?:-?[0-9]+|[Nn][Aa])"
    parts = [int_field if t.typeName() == "integer" else "[^,]*" for _, t in FLIGHT_FIELDS]
    return "^" + ",".join(parts) + r"\z"


FLIGHT_SHAPE = _flight_shape_pattern()


def classify_flight_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_no, loaded_at, line, fields, kind, reason.

    ``fields`` holds the comma fields of the line without its trailing
    carriage return. A line's shape is checked with one regular expression;
    the 32-bit range of its integer fields with ``try_cast``.
    """
    split = _pinned_split(lines, ["source_file", "line_no", "loaded_at"], ",")
    n = F.size("fields")
    # Once the shape holds, an integer field is NA or digits; nine characters
    # always fit in 32 bits, so only longer fields need the checked cast.
    in_range = F.lit(True)
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS):
        if dtype.typeName() == "integer":
            f = F.get(F.col("fields"), i)
            in_range = in_range & ((F.length(f) < 10) | f.try_cast("int").isNotNull())
    shape_ok = F.col("_body").rlike(FLIGHT_SHAPE)
    kind = (F.when(F.col("_body") == "", F.lit(BLANK))
            .when(_is_header(F.get(F.col("fields"), 0)), F.lit(HEADER))
            .when(n != FLIGHT_FIELD_COUNT, F.lit(BAD))
            .when(~shape_ok, F.lit(BAD))
            .when(~in_range, F.lit(BAD))
            .otherwise(F.lit(GOOD)))
    reason = (F.when(F.col("kind") != BAD, F.lit(None).cast("string"))
              .when(n != FLIGHT_FIELD_COUNT, F.lit(FIELD_COUNT))
              .otherwise(F.lit(BAD_INTEGER)))
    return split.withColumn("kind", kind).withColumn("reason", reason).drop("_body")


def _typed_flight_columns() -> list[Column]:
    return [v.alias(name) for v, (name, _) in zip(_typed_flight_values(), FLIGHT_FIELDS)]


def _typed_flight_values() -> list[Column]:
    cols = []
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS):
        f = F.get(F.col("fields"), i)
        if dtype.typeName() == "integer":
            # Validated: NA in any case or a 32-bit integer. The plain cast
            # cannot fail here; a failing cast (as for NA) is far slower.
            cols.append(F.when(~_is_na(f), f.cast("int")))
        elif name in VERBATIM_COLUMNS:
            cols.append(f)
        else:
            cols.append(F.when(~_is_na(f), f))
    return cols


def parse_flight_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed flight rows of the good lines: source_file, line_no, loaded_at + 29 fields."""
    _check_mode(mode)
    classified = classify_flight_lines(lines)
    if mode == "strict":
        classified = _fail_on_bad(classified, "source_file", "flight")
    good = classified.where(F.col("kind") == GOOD)
    return good.select("source_file", "line_no", "loaded_at", *_typed_flight_columns())


def flight_lines_by_kind(lines: DataFrame, mode: str = "drop",
                         columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """kind ('good' | 'bad'), the typed ``columns`` (good lines), line and reason (bad lines).

    One pass over the lines yields both the typed rows and the quarantine;
    written partitioned by ``kind``, either side is read back alone.
    """
    _check_mode(mode)
    classified = classify_flight_lines(lines)
    if mode == "strict":
        classified = _fail_on_bad(classified, "source_file", "flight")
    good = F.col("kind") == GOOD
    cols = [F.when(good, c).alias(name)
            for c, name in zip(_typed_flight_values(), FLIGHT_COLUMNS) if name in columns]
    return (classified.where(F.col("kind").isin(GOOD, BAD))
            .select("kind", "source_file", "line_no", "loaded_at", *cols,
                    F.when(~good, F.col("line")).alias("line"), "reason"))


def flight_line_rejects(lines: DataFrame) -> DataFrame:
    """source_file, line_no, line (unchanged), reason for every bad line."""
    return (classify_flight_lines(lines).where(F.col("kind") == BAD)
            .select("source_file", "line_no", "line", "reason"))


def flight_line_quality(lines: DataFrame) -> DataFrame:
    """Per delivered file: loaded_at, n_lines, n_blank, n_header, n_rows, n_rejected,
    n_distinct_lines (distinct texts among good lines, one trailing CR aside)."""
    c = classify_flight_lines(lines)
    kind = F.col("kind")
    return c.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == BLANK).alias("n_blank"),
        F.count_if(kind == HEADER).alias("n_header"),
        F.count_if(kind == GOOD).alias("n_rows"),
        F.count_if(kind == BAD).alias("n_rejected"),
        F.count_distinct(F.when(kind == GOOD, strip_one_cr(F.col("line")))).alias("n_distinct_lines"))


# --------------------------------------------------------------------------
# Deck lines
# --------------------------------------------------------------------------

def classify_deck_lines(lines: DataFrame) -> DataFrame:
    """deck_file, line_no, line, kind, reason, fields (tab fields without the trailing CR)."""
    split = _pinned_split(lines, ["deck_file", "line_no"], "\t")
    n = F.size("fields")
    rank_ok = _int32_ok(F.get(F.col("fields"), 1))
    kind = (F.when(F.col("_body") == "", F.lit(BLANK))
            .when((n < 2) | ~rank_ok, F.lit(BAD))
            .otherwise(F.lit(GOOD)))
    reason = (F.when(F.col("kind") != BAD, F.lit(None).cast("string"))
              .when(n < 2, F.lit(FIELD_COUNT))
              .otherwise(F.lit(BAD_RANK)))
    return split.withColumn("kind", kind).withColumn("reason", reason).drop("_body")


def parse_deck_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """deck_file, line_no, suit (verbatim), card_rank for every good line."""
    _check_mode(mode)
    classified = classify_deck_lines(lines)
    if mode == "strict":
        classified = _fail_on_bad(classified, "deck_file", "card")
    return (classified.where(F.col("kind") == GOOD)
            .select("deck_file", "line_no",
                    F.get(F.col("fields"), 0).alias("suit"),
                    F.get(F.col("fields"), 1).cast("int").alias("card_rank")))


def deck_lines_by_kind(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """kind ('good' | 'bad'), deck_file, line_no, suit and card_rank (good lines),
    line and reason (bad lines): typed cards and quarantine from one pass."""
    _check_mode(mode)
    classified = classify_deck_lines(lines)
    if mode == "strict":
        classified = _fail_on_bad(classified, "deck_file", "card")
    good = F.col("kind") == GOOD
    return (classified.where(F.col("kind").isin(GOOD, BAD))
            .select("kind", "deck_file", "line_no",
                    F.when(good, F.get(F.col("fields"), 0)).alias("suit"),
                    F.when(good, F.get(F.col("fields"), 1).cast("int")).alias("card_rank"),
                    F.when(~good, F.col("line")).alias("line"), "reason"))


def deck_line_rejects(lines: DataFrame) -> DataFrame:
    """deck_file, line_no, line (unchanged), reason for every bad line."""
    return (classify_deck_lines(lines).where(F.col("kind") == BAD)
            .select("deck_file", "line_no", "line", "reason"))


# --------------------------------------------------------------------------
# Equivalent DuckDB SQL over ``ontime_lines`` and ``deck_lines`` views
# --------------------------------------------------------------------------

def _int_ok_sql(f: str) -> str:
    return (f"(upper({f}) = 'NA' OR (regexp_full_match({f}, '-?[0-9]+') "
            f"AND TRY_CAST({f} AS INTEGER) IS NOT NULL))")


def _flight_lines_sql() -> str:
    checks = " AND ".join(_int_ok_sql(f"fields[{i + 1}]")
                          for i, (_, t) in enumerate(FLIGHT_FIELDS) if t.typeName() == "integer")
    return f"""b AS (
  SELECT source_file, line_no, loaded_at, line,
         CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1)
              ELSE line END AS body
  FROM ontime_lines),
f AS (SELECT *, string_split(body, ',') AS fields FROM b),
k AS (
  SELECT *, CASE WHEN body = '' THEN 'blank'
                 WHEN lower(fields[1]) = 'year' THEN 'header'
                 WHEN len(fields) <> 29 THEN 'bad'
                 WHEN NOT ({checks}) THEN 'bad'
                 ELSE 'good' END AS kind,
            CASE WHEN len(fields) <> 29 THEN 'field_count' ELSE 'bad_integer' END AS why
  FROM f)"""


def _typed_sql() -> str:
    cols = []
    for i, (name, t) in enumerate(FLIGHT_FIELDS):
        f = f"fields[{i + 1}]"
        if t.typeName() == "integer":
            cols.append(f"CASE WHEN upper({f}) = 'NA' THEN NULL ELSE CAST({f} AS INTEGER) END AS {name}")
        elif name in VERBATIM_COLUMNS:
            cols.append(f"{f} AS {name}")
        else:
            cols.append(f"CASE WHEN upper({f}) = 'NA' THEN NULL ELSE {f} END AS {name}")
    return ",\n       ".join(cols)


LOAD_FLIGHT_LINES_SQL = f"""WITH {_flight_lines_sql()}
SELECT source_file, line_no, loaded_at,
       {_typed_sql()}
FROM k WHERE kind = 'good'"""

FLIGHT_LINE_REJECTS_SQL = f"""WITH {_flight_lines_sql()}
SELECT source_file, line_no, line, why AS reason FROM k WHERE kind = 'bad'"""

FLIGHT_LINE_QUALITY_SQL = f"""WITH {_flight_lines_sql()}
SELECT source_file, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS n_header,
       CAST(count(*) FILTER (WHERE kind = 'good') AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE kind = 'bad') AS BIGINT) AS n_rejected,
       CAST(count(DISTINCT body) FILTER (WHERE kind = 'good') AS BIGINT) AS n_distinct_lines
FROM k GROUP BY source_file"""

_DECK_LINES_SQL = """b AS (
  SELECT deck_file, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1)
              ELSE line END AS body
  FROM deck_lines),
f AS (SELECT *, string_split(body, chr(9)) AS fields FROM b),
k AS (
  SELECT *, CASE WHEN body = '' THEN 'blank'
                 WHEN len(fields) < 2 THEN 'bad'
                 WHEN NOT coalesce(regexp_full_match(fields[2], '-?[0-9]+')
                                   AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL, false)
                   THEN 'bad'
                 ELSE 'good' END AS kind,
            CASE WHEN len(fields) < 2 THEN 'field_count' ELSE 'bad_rank' END AS why
  FROM f)"""

LOAD_DECK_LINES_SQL = f"""WITH {_DECK_LINES_SQL}
SELECT deck_file, line_no, fields[1] AS suit, CAST(fields[2] AS INTEGER) AS card_rank
FROM k WHERE kind = 'good'"""

DECK_LINE_REJECTS_SQL = f"""WITH {_DECK_LINES_SQL}
SELECT deck_file, line_no, line, why AS reason FROM k WHERE kind = 'bad'"""
