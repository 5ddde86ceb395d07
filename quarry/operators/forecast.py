"""How likely a departing flight is to arrive late, learnt from the years before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.flights import DEFAULT_THRESHOLD
from quarry.session import materialize

EARLIEST, LATEST = -15, 60  # minutes; flights that leave earlier or later count with these
PRIOR = 20                  # flights' weight of the broader group's share in a group's own


def late_arrival_forecast(flights: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The flights of the newest year with ``late_probability``, judged at departure.

    The probability is the share of flights that arrived more than ``threshold`` minutes
    late in earlier years, among those that left with the same delay and carrier. A group
    of few flights leans on all flights of its departure delay, and those on all flights,
    so that a new or missing carrier gets the share of its departure delay.

    Only flights with both delays known count. Repeated rows stay repeated. Without an
    earlier year there is no result.
    """
    known = flights.where("dep_delay is not null and arr_delay is not null").withColumn(
        "left_late", F.greatest(F.lit(EARLIEST), F.least(F.lit(LATEST), "dep_delay")))
    newest = known.agg(F.max("year")).first()[0]
    past = known.where(F.col("year") < F.lit(newest).cast("int"))
    groups = materialize(past.groupBy("left_late", "unique_carrier").agg(
        F.count("*").alias("n"), F.count_if(F.col("arr_delay") > threshold).alias("late")), "past-delays")
    n, late = groups.agg(F.sum("n"), F.sum("late")).first()
    overall = late / n if n else None

    def share(broader):
        return (F.col("late") + PRIOR * broader) / (F.col("n") + PRIOR)

    by_delay = groups.groupBy("left_late").agg(F.sum("n").alias("n"), F.sum("late").alias("late")).select(
        "left_late", share(F.lit(overall)).alias("of_delay"))
    by_carrier = groups.join(by_delay, "left_late").select(
        "left_late", "unique_carrier", share(F.col("of_delay")).alias("of_carrier"))
    # At most one row for each minute and carrier, written so that Spark knows how few they are.
    by_delay, by_carrier = materialize(by_delay, "late-by-delay"), materialize(by_carrier, "late-by-carrier")
    return (known.where(F.col("year") == F.lit(newest).cast("int")).where(F.lit(overall is not None))
            .join(by_delay, "left_late", "left").join(by_carrier, ["left_late", "unique_carrier"], "left")
            .select("year", "month", "day_of_month", F.col("unique_carrier").alias("carrier"),
                    "flight_num", "origin", "dest", "dep_delay", "arr_delay",
                    F.coalesce("of_carrier", "of_delay", F.lit(overall).cast("double"))
                    .alias("late_probability")))
