"""Trips as a flow between zones: how central each zone is in it, and how many routes it takes."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fareframe.sources.workspace import materialize


def zone_flow_ranking(trips: DataFrame, damping: float = 0.85, error: float = 1e-8) -> DataFrame:
    """Trips out of and into each zone, and its ``score``; all scores are positive and sum to 1.

    A rider goes on from zone to zone: with chance ``damping`` as the trips that leave the zone do, else to
    any zone.  From a zone that no trip leaves, the rider goes on to any zone.  The score is the share of
    time spent in a zone.  Trips without one of their zones are left out.

    Trips shrink to one row per pair of zones first.  Then scores pass along those rows, step by step, until
    each is right to ``error`` relative to itself.  Every step is checkpointed, so a lost executor repeats
    one step at most.
    """
    pickup, dropoff = F.col("pickup_location_id"), F.col("dropoff_location_id")
    flows = trips.where(pickup.isNotNull() & dropoff.isNotNull()).groupBy(pickup.alias("origin"), dropoff.alias("target"))
    flows = materialize(flows.agg(F.count("*").alias("trips")))
    leaving = flows.select(F.col("origin").alias("location_id"), F.col("trips").alias("trips_out"), F.lit(0).alias("trips_in"))
    arriving = flows.select(F.col("target").alias("location_id"), F.lit(0).alias("trips_out"), F.col("trips").alias("trips_in"))
    zones = materialize(leaving.union(arriving).groupBy("location_id").agg(F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")))
    number, every_trip = zones.agg(F.count("*"), F.sum("trips_in")).first()
    if not number:
        return zones.withColumn("score", F.lit(0.0))
    outgoing = zones.select(F.col("location_id").alias("origin"), "trips_out")
    shares = materialize(flows.join(outgoing, "origin").select("origin", "target", (F.col("trips") / F.col("trips_out")).alias("share")))

    def waiting(score: Column) -> Column:
        """Sum of the scores of zones that no trip leaves."""
        return F.sum(F.when(F.col("trips_out") == 0, score).otherwise(0.0))

    scores = zones.withColumn("score", F.col("trips_in") / every_trip)
    stuck = scores.agg(waiting(F.col("score"))).first()[0]
    # The distance to the solution shrinks by the damping in each step, and no score is below (1 - damping) / number.
    least = error * (1 - damping) / number
    for _ in range(math.ceil(math.log(least / 2) / math.log(damping))):
        arrived = shares.join(scores, F.col("origin") == F.col("location_id")).groupBy("target").agg(F.sum(F.col("share") * F.col("score")).alias("arrived"))
        score = (1 - damping + damping * stuck) / number + damping * F.coalesce("arrived", F.lit(0.0))
        seen = Observation()
        scores = materialize(
            scores.join(arrived, F.col("location_id") == F.col("target"), "left")
            .select("location_id", "trips_out", "trips_in", F.col("score").alias("before"), score.alias("score"))
            .observe(seen, waiting(F.col("score")).alias("stuck"), F.sum(F.abs(F.col("score") - F.col("before"))).alias("change"))
            .drop("before")
        )
        stuck = seen.get["stuck"]
        if seen.get["change"] * damping <= least * (1 - damping):
            break
    return scores


def daily_routes(trips: DataFrame) -> DataFrame:
    """For each pickup date its ``trips``, and a sketch of its different ``routes`` of at most about 16 kB.

    Sketches of several dates can be merged; a route taken on more than one of them counts once.
    """
    pickup, dropoff = (F.col(name).cast("long") for name in ("pickup_location_id", "dropoff_location_id"))
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.hll_sketch_agg(F.shiftleft(pickup, 32) + dropoff, F.lit(14)).alias("routes"))
    )


def merged_routes() -> list[Column]:
    """Aggregates over rows of ``daily_routes``: their trips, and about how many different routes they took."""
    return [F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate")]


def routes_by_period(days: DataFrame) -> DataFrame:
    """Trips and different routes per calendar month, quarter and year, from rows of ``daily_routes``."""
    periods = [
        F.struct(F.lit(kind).alias("period_kind"), F.trunc("pickup_date", kind).alias("period_start")) for kind in ("month", "quarter", "year")
    ]
    return days.select("trips", "routes", F.inline(F.array(*periods))).groupBy("period_kind", "period_start").agg(*merged_routes())


def routes_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """Trips and different routes from ``first`` to ``last``, both included, from rows of ``daily_routes``."""
    return days.where(F.col("pickup_date").between(first, last)).agg(*merged_routes())
