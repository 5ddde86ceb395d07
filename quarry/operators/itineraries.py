"""The quickest way between any two airports, changes of plane included.

Flights are first summed up to one leg per pair of airports. From there on the
work depends on the number of airports only: the ways found last are extended
by one leg at a time until none gets quicker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

CHANGE = 60             # minutes that a change of plane takes
LEGS_BELOW = 1 << 20    # more legs than any quickest way can have


def flown_legs(flights: DataFrame) -> DataFrame:
    """origin, dest, minutes: the mean time a flight really takes, to the minute, halves up."""
    return (flights.where("origin <> dest and actual_elapsed_time > 0")
            .groupBy("origin", "dest").agg(F.sum("actual_elapsed_time").alias("total"), F.count("*").alias("n"))
            .select("origin", "dest", F.expr("(2 * total + n) div (2 * n)").alias("minutes")))


def fastest_itineraries(flights: DataFrame, change: int = CHANGE) -> DataFrame:
    """origin, dest, total_minutes, n_flights, direct_minutes for every pair that flights connect.

    Of equally quick ways the one with the fewest flights counts. ``direct_minutes``
    is null where no flight goes directly. There are as many rounds as the longest of
    the quickest ways has flights, and one more.
    """
    # One number orders ways by time and then by flights, and adds up over legs.
    # Each leg bears the time of a change; the way's last one is taken off at the end.
    cost = (F.col("minutes") + change) * LEGS_BELOW + 1
    legs = materialize(flown_legs(flights).withColumn("cost", cost), "legs")
    onward = legs.select(F.col("origin").alias("dest"), F.col("dest").alias("next"), F.col("cost").alias("more"))
    ways = legs.select("origin", "dest", "cost", F.lit(True).alias("quicker"))
    while not ways.where("quicker").isEmpty():
        longer = (ways.where("quicker").join(onward, "dest").where("origin <> next")
                  .select("origin", F.col("next").alias("dest"), (F.col("cost") + F.col("more")).alias("cost")))
        known = ways.select("origin", "dest", "cost", F.col("cost").alias("before"))
        best = (known.unionByName(longer, allowMissingColumns=True)
                .groupBy("origin", "dest").agg(F.min("cost").alias("cost"), F.min("before").alias("before")))
        ways = materialize(best.select(
            "origin", "dest", "cost", (F.col("before").isNull() | (F.col("cost") < F.col("before"))).alias("quicker")),
            "ways")
    return ways.join(legs.drop("cost"), ["origin", "dest"], "left").select(
        "origin", "dest", (F.floor(F.col("cost") / LEGS_BELOW) - change).alias("total_minutes"),
        (F.col("cost") % LEGS_BELOW).cast("int").alias("n_flights"), F.col("minutes").alias("direct_minutes"))
