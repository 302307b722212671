"""What a trip should cost: a linear fare model learnt from cleaned trips, stored and applied to new ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareframe.functions.features import is_weekend, time_of_day
from fareframe.functions.schema import map_source_names
from fareframe.plans.cleaning import clean_trip_rows, read_trips
from fareframe.sources import tables
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import fresh_table_name

TIMES_OF_DAY = ("morning", "afternoon", "evening", "night")
TERMS = ("constant", "trip_distance", "is_weekend", *TIMES_OF_DAY)


def fit_fares(cleaned: DataFrame) -> DataFrame:
    """The least-squares fit of the fare on distance, time of day and weekend: ``term``, ``coefficient``.

    Spark reduces the trips to at most eight groups of equal time of day and weekend.  Each group's
    means and its spread of distances stand for its trips in the fit, which gives the same
    coefficients as the trips themselves.  Without trips the model has no rows.
    """
    groups = cleaned.groupBy("time_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("trip_distance").alias("distance"),
        F.avg("fare_amount").alias("fare"),
        F.var_pop("trip_distance").alias("spread"),
        F.covar_pop("trip_distance", "fare_amount").alias("slope"),
    )
    inputs, fares = [], []
    for g in groups.collect():
        of_time = [float(g.time_of_day == time) for time in TIMES_OF_DAY]
        inputs.append(np.sqrt(g.n) * np.array([1.0, g.distance, float(g.is_weekend), *of_time]))
        fares.append(np.sqrt(g.n) * g.fare)
        if g.spread > 0:
            inputs.append(np.sqrt(g.n * g.spread) * np.eye(len(TERMS))[1])
            fares.append(np.sqrt(g.n / g.spread) * g.slope)
    found = np.linalg.lstsq(np.array(inputs), np.array(fares), rcond=None)[0].tolist() if inputs else []
    return cleaned.sparkSession.createDataFrame(list(zip(TERMS, found)), "term string, coefficient double")


def with_estimated_fare(trips: DataFrame, model: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_fare``; NULL without a pickup, a finite distance or a fitted model."""
    terms = {row.term: row.coefficient for row in model.collect()}
    if not terms:
        return trips.withColumn("estimated_fare", F.lit(None).cast("double"))
    pickup, distance = F.col("pickup_datetime"), F.col("trip_distance")
    of_time = F.lit(0.0)
    for time in TIMES_OF_DAY:
        of_time = F.when(time_of_day(pickup) == time, terms[time]).otherwise(of_time)
    of_weekend = F.when(is_weekend(pickup), terms["is_weekend"]).otherwise(0.0)
    estimate = F.lit(terms["constant"]) + distance * terms["trip_distance"] + of_time + of_weekend
    known = pickup.isNotNull() & ~F.isnan(distance) & (F.abs(distance) != float("inf"))
    return trips.withColumn("estimated_fare", F.when(known, estimate))


def estimate_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare charged and fare estimated for every delivered trip; the model is stored as a table."""
    model = tables.replace(fit_fares(clean_trip_rows(read_trips(spark, data_dir))), fresh_table_name(spark, "fare_model"))
    delivered = map_source_names(read_table_file(spark, data_dir, "trip_records"))
    return with_estimated_fare(delivered.select("pickup_datetime", "trip_distance", "fare_amount"), model)
