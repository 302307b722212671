"""Daily demand per pickup zone: a weekly pattern with a trend, fitted to the past and carried forward."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(of_date: Column, first: date) -> Column:
    return F.date_diff(of_date, F.lit(first))


def fit_demand(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Each zone's model of its daily trips from ``first`` to ``last``: ``pickup_location_id``, ``first_day``, ``effects``.

    ``effects`` has the level of each weekday, Monday first, and the change from one date to the next.  They
    are the least-squares fit over all dates, those without trips included.  All zones share the dates, so the
    equations are solved once, and a zone's fit is that solution applied to eight sums over its trips.
    """
    numbers = np.arange((last - first).days + 1)
    weekdays = (numbers + first.weekday()) % 7
    if len(np.unique(weekdays)) < 7 or len(numbers) < 8:
        raise ValueError("the past must cover every weekday, and one of them twice")
    known = np.column_stack([weekdays[:, None] == np.arange(7), numbers]).astype(float)
    solution = np.linalg.inv(known.T @ known)

    day = F.to_date("pickup_datetime")
    sums = [F.count_if(F.weekday(day) == weekday).cast("double") for weekday in range(7)] + [F.sum(_number(day, first)).cast("double")]
    totals = trips.where(day.between(first, last)).groupBy("pickup_location_id").agg(F.array(*sums).alias("sums"))
    effects = [sum(float(factor) * F.get("sums", F.lit(at)) for at, factor in enumerate(row)) for row in solution]
    return totals.select("pickup_location_id", F.lit(first).alias("first_day"), F.array(*effects).alias("effects"))


def forecast_demand(models: DataFrame, first: date, days: int) -> DataFrame:
    """Trips to expect in each zone on ``days`` dates from ``first``, from models that ``fit_demand`` made."""
    dates = F.sequence(F.lit(first), F.lit(first + timedelta(days - 1)))
    day = F.col("forecast_date")
    expected = F.get("effects", F.weekday(day)) + F.get("effects", F.lit(7)) * F.date_diff(day, "first_day")
    return models.withColumn("forecast_date", F.explode(dates)).select(
        "pickup_location_id", "forecast_date", F.greatest(expected, F.lit(0.0)).alias("expected_trips")
    )
