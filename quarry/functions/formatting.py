"""Number formatting for rendered reports, evaluated in the JVM.

Reports print doubles and 32-bit floats as the shortest decimal that reads
back to the same value, in plain notation with at least one digit after the
point ('0.5', '2.0', '8526.0', '0.00001'). The candidate with p significant
digits is ``format_number`` (round half to even) with the matching number of
decimals; the first p whose text parses back to the value wins. Candidates
are built by one higher-order expression over p = 1..17 (1..9 for floats),
so no Python worker is involved. Values whose shortest form would need
rounding inside the integer part (at least 1e16 for doubles, 1e8 for floats)
print all their integer digits instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(col: Column, float32: bool = False) -> Column:
    """Shortest round-trip plain decimal of a double (or 32-bit float) column."""
    kind = "float" if float32 else "double"
    x = col.cast(kind)
    max_digits = 9 if float32 else 17
    magnitude = F.floor(F.log10(F.abs(x.cast("double"))))

    def candidate(p: Column) -> Column:
        decimals = F.greatest(p - 1 - magnitude, F.lit(0)).cast("int")
        return F.regexp_replace(F.call_function("format_number", x, decimals), ",", "")

    texts = F.transform(F.sequence(F.lit(1), F.lit(max_digits)), candidate)
    first = F.element_at(F.filter(texts, lambda s: s.cast(kind) == x), 1)
    trimmed = F.regexp_replace(first, r"(\.[0-9]*?)0+$", "$1")
    plain = (F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0")))
             .when(trimmed.contains("."), trimmed)
             .otherwise(F.concat(trimmed, F.lit(".0"))))
    return F.when(x == 0, F.lit("0.0")).when(x.isNull(), F.lit(None)).otherwise(plain)
