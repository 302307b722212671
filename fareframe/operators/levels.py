"""Lasting changes in a daily series: the levels it stays at, and when it moves from one to the next."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareframe.operators.series import cents


def level_ends(values: np.ndarray, shortest: int) -> list[int]:
    """Where the levels of a series end, so that they fit it best.

    The best cut has the smallest sum of squared deviations from the levels' means, plus a price for each
    further level that grows with the day-to-day noise.  It is found exactly, from the best cuts of all
    beginnings of the series.
    """
    days = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if days > 1 else 0.0
    if noise == 0 or days < 2 * shortest:
        return [days]
    price = 4 * noise * math.log(days)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred**2))
    best, start_of_last = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    best[0] = -price
    for end in range(shortest, days + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + spread + price
        start_of_last[end] = np.argmin(total)
        best[end] = total[start_of_last[end]]
    ends = [days]
    while start := start_of_last[ends[-1]]:
        ends.append(int(start))
    return ends[::-1]


def revenue_levels(trips: DataFrame, first: date, last: date, shortest: int = 90) -> DataFrame:
    """Levels of each pickup zone's daily revenue from ``first`` to ``last``, of at least ``shortest`` days.

    Zones without a trip in that time are left out.  Trips shrink to one row per zone and date before a
    zone's days come together in one task, so its size depends on the dates alone.
    """
    days = (last - first).days + 1
    day = F.to_date("pickup_datetime")
    revenue = F.coalesce(F.sum(cents(F.col("total_amount"))), F.lit(0)).cast("double")
    daily = (
        trips.where(day.between(first, last) & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", F.date_diff(day, F.lit(first)).alias("day"))
        .agg(revenue.alias("revenue"))
    )

    def of_zone(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(days)
        values[rows["day"]] = rows["revenue"]
        ends = level_ends(values, shortest)
        starts = [0, *ends[:-1]]
        means = [values[start:end].mean() for start, end in zip(starts, ends)]
        return pd.DataFrame(
            {
                "pickup_location_id": rows["pickup_location_id"].iat[0],
                "first_date": [first + timedelta(start) for start in starts],
                "last_date": [first + timedelta(end - 1) for end in ends],
                "mean_amount": means,
                "change": [None, *np.diff(means)],
            }
        )

    result = "pickup_location_id int, first_date date, last_date date, mean_amount double, change double"
    # The rows are few but take long each, so they go to all cores instead of as many as their size asks for.
    spread = daily.repartition(daily.sparkSession.sparkContext.defaultParallelism, "pickup_location_id")
    return spread.groupBy("pickup_location_id").applyInPandas(of_zone, result)
