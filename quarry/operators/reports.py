"""Render the flight report as text lines: headings, data lines and no-data lines.

Each line is ``name<TAB>value``. Per section:

* on_time: 'Highest k Probability' (0.0), the highest carriers by position,
  'Lowest k Probability' (0.0), the lowest carriers, each with its score;
* taxi: 'Top k airports with longest taxi time' (0.0), the highest airports,
  'Top k airports with shortest taxi time' (0.0), the lowest airports; or the
  single line 'No Taxi Time data available' (0.0) when there is no airport;
* cancellation: the label with its count as an integer, or
  'No cancellation data available' (0).

Doubles print as the shortest decimal that reads back to the same value.
Fixed lines are generated per report group with ``inline`` and kept or
dropped with a semi or anti join on the sections present, so the rendering
is one small distributed plan over the (bounded) report rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.formatting import shortest_decimal
from quarry.operators.flights import CANCELLATION, ON_TIME, TAXI
from quarry.operators.ranking import HIGHEST

NO_TAXI_DATA = "No Taxi Time data available"
NO_CANCELLATION_DATA = "No cancellation data available"


def fixed_lines(k: int = 3) -> list[tuple[str, int, str, str, str]]:
    """(section, block, name, value, when) of every heading and no-data line.

    ``when`` is 'always', 'present' (only if the section has rows) or
    'absent' (only if it has none). Blocks order lines within a section:
    0 first heading, 1 highest rows, 2 second heading, 3 lowest rows.
    """
    return [
        (ON_TIME, 0, f"Highest {k} Probability", "0.0", "always"),
        (ON_TIME, 2, f"Lowest {k} Probability", "0.0", "always"),
        (TAXI, 0, f"Top {k} airports with longest taxi time", "0.0", "present"),
        (TAXI, 2, f"Top {k} airports with shortest taxi time", "0.0", "present"),
        (TAXI, 0, NO_TAXI_DATA, "0.0", "absent"),
        (CANCELLATION, 0, NO_CANCELLATION_DATA, "0", "absent"),
    ]


def report_lines(report: DataFrame, by: Sequence[str] = (), k: int = 3,
                 groups: DataFrame | None = None) -> DataFrame:
    """*by, section, line_no, name, value (text) from the rows of ``flight_report``.

    With ``by``, every group has a report of its own. ``groups`` lists the groups to
    report, those without any rows included; by default they are those of the rows.
    """
    by = list(by)
    spark = report.sparkSession
    value = (F.when(F.col("section") == CANCELLATION,
                    F.col("metric").cast("long").cast("string"))
             .otherwise(shortest_decimal(F.col("metric"))))
    data = report.select(
        *by, "section",
        F.when(F.col("side") == HIGHEST, F.lit(1)).otherwise(F.lit(3)).alias("block"),
        F.col("position").cast("int").alias("position"),
        F.col("name"), value.alias("value"))

    if groups is None:
        groups = report.select(*by).distinct() if by else spark.range(1).select()
    structs = [F.struct(F.lit(s).alias("section"), F.lit(b).alias("block"),
                        F.lit(0).alias("position"), F.lit(n).alias("name"),
                        F.lit(v).alias("value"), F.lit(w).alias("when"))
               for s, b, n, v, w in fixed_lines(k)]
    fixed = groups.select(*by, F.inline(F.array(*structs)))
    present = report.select(*by, "section").distinct()
    keys = [*by, "section"]
    always = fixed.where(F.col("when") == "always")
    if_present = fixed.where(F.col("when") == "present").join(present, keys, "left_semi")
    if_absent = fixed.where(F.col("when") == "absent").join(present, keys, "left_anti")
    cols = [*by, "section", "block", "position", "name", "value"]
    lines = (data.select(*cols)
             .unionByName(always.select(*cols))
             .unionByName(if_present.select(*cols))
             .unionByName(if_absent.select(*cols)))
    order = Window.partitionBy(*keys).orderBy("block", "position")
    return lines.select(
        *by, "section",
        F.row_number().over(order).cast("int").alias("line_no"), "name", "value")


def render_flight_report(report: DataFrame, by: Sequence[str] = (), k: int = 3,
                         groups: DataFrame | None = None) -> DataFrame:
    """*by, section, line_no, line: ``report_lines`` as ``name<TAB>value``."""
    return report_lines(report, by, k, groups).select(
        *by, "section", "line_no", F.concat("name", F.lit("\t"), "value").alias("line"))
