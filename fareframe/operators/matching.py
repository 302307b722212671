"""Trips matched with other trips of the same route: the one before, or one recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.operators.occupancy import wall_clock_micros
from fareframe.operators.series import cents

ROUTE = ("pickup_location_id", "dropoff_location_id")


def last_trip_before(trips: DataFrame) -> DataFrame:
    """Each trip with a pickup time and both zones, with the last one on its route that had ended by then.

    If several ended at that moment, the largest ``trip_id`` counts; a trip is never its own previous one,
    and without any, the ``previous_`` columns are null.

    Every trip asks at its pickup and answers at its dropoff.  Both are sorted by time within one hour of a
    route, so a busy route is spread over many tasks; the last answers of earlier hours come from a table
    with a row per route and hour.  Two answers are kept, because the latest may be the asking trip itself.
    """
    own = [F.struct(F.col(time).alias("time"), F.lit(asks).alias("asks")) for time, asks in (("pickup_datetime", True), ("dropoff_datetime", False))]
    events = (
        trips.select(*ROUTE, "trip_id", "fare_amount", F.explode(F.array(*own)).alias("event"))
        .select(*ROUTE, "trip_id", "fare_amount", "event.*")
        .where("time is not null")
        .withColumn("hour", F.struct(F.to_date("time").alias("day"), F.hour("time").alias("hour")))
        .withColumn("answer", F.when(~F.col("asks"), F.struct("time", "trip_id", "fare_amount")))
    )

    def latest(column: Column | str, window: Window, own_row: bool) -> Column:
        """The last value of ``column`` so far that is not null."""
        return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1))

    def with_second(second: Column) -> Column:
        return F.when(F.col("answer").isNotNull(), F.struct("answer", second.alias("second")))

    in_hour = Window.partitionBy(*ROUTE, "hour").orderBy("time", "asks", "trip_id")
    events = events.withColumn("second", latest("answer", in_hour, own_row=False))
    events = events.withColumn("known", latest(with_second(F.col("second")), in_hour, own_row=True))

    by_hour = Window.partitionBy(*ROUTE).orderBy("hour")
    hours = events.groupBy(*ROUTE, "hour").agg(F.max_by("known", F.struct("time", "asks", "trip_id")).alias("known"))
    hours = hours.select(*ROUTE, "hour", "known.*").withColumn("second", F.coalesce("second", latest("answer", by_hour, own_row=False)))
    hours = hours.select(*ROUTE, "hour", latest(with_second(F.col("second")), by_hour, own_row=False).alias("carried"))

    # Answers from the latest on; the first that is not the trip's own is the one.
    answers = F.array("known.answer", "known.second", "carried.answer", "carried.second")
    previous = F.filter(answers, lambda answer: answer["trip_id"] != F.col("trip_id"))
    return (
        events.where("asks")
        .join(hours, [*ROUTE, "hour"])
        .withColumn("previous", F.get(previous, F.lit(0)))
        .select(
            "trip_id",
            F.col("time").alias("pickup_datetime"),
            "fare_amount",
            F.col("previous.trip_id").alias("previous_trip_id"),
            F.col("previous.time").alias("previous_dropoff_datetime"),
            F.col("previous.fare_amount").alias("previous_fare_amount"),
        )
    )


def recorded_twice(trips: DataFrame, minutes: float = 5, dollars: float = 2) -> DataFrame:
    """Trips that match an earlier loaded one, with the first such trip and the differences to it.

    Trips match on the same route with pickups and dropoffs at most ``minutes`` and total amounts at most
    ``dollars`` apart.  Trips that lack one of these values match none.

    Exact copies become one entry first, so that a trip loaded very often is compared once.  Entries meet
    by route and by slices of pickup time twice as long as the tolerance: each is looked up in the one or
    two slices that its tolerance reaches.
    """
    tolerance, most = round(minutes * 60_000_000), F.lit(dollars).cast("decimal(18, 2)")
    entry = [*ROUTE, "pickup", "dropoff", "amount"]
    trips = trips.select(
        "trip_id",
        *ROUTE,
        wall_clock_micros("pickup_datetime").alias("pickup"),
        wall_clock_micros("dropoff_datetime").alias("dropoff"),
        cents(F.col("total_amount")).alias("amount"),
    ).dropna()
    entries = trips.groupBy(*entry).agg(F.min("trip_id").alias("first"), F.max("trip_id").alias("last"))

    def slice_of(pickup: Column) -> Column:
        return F.floor(pickup / (2 * tolerance or 1))

    reached = F.array_distinct(F.array(slice_of(F.col("pickup") - tolerance), slice_of(F.col("pickup") + tolerance)))
    asking = entries.select(*ROUTE, F.explode(reached).alias("slice"), F.struct("pickup", "dropoff", "amount", "last").alias("own"))
    known = entries.select(*ROUTE, slice_of(F.col("pickup")).alias("slice"), F.struct("first", "pickup", "dropoff", "amount").alias("earlier"))

    def apart(name: str) -> Column:
        return F.col(f"own.{name}") - F.col(f"earlier.{name}")

    close = (F.abs(apart("pickup")) <= tolerance) & (F.abs(apart("dropoff")) <= tolerance) & (F.abs(apart("amount")) <= most)
    firsts = (
        asking.join(known, [*ROUTE, "slice"])
        .where(close & (F.col("earlier.first") < F.col("own.last")))
        .groupBy(*ROUTE, "own.pickup", "own.dropoff", "own.amount")
        .agg(F.min("earlier").alias("earlier"))
    )
    return (
        trips.join(firsts, entry)
        .where(F.col("earlier.first") < F.col("trip_id"))
        .select(
            "trip_id",
            F.col("earlier.first").alias("earlier_trip_id"),
            ((F.col("pickup") - F.col("earlier.pickup")) / 1e6).alias("pickup_gap_seconds"),
            ((F.col("dropoff") - F.col("earlier.dropoff")) / 1e6).alias("dropoff_gap_seconds"),
            (F.col("amount") - F.col("earlier.amount")).cast("double").alias("amount_gap"),
        )
    )
