"""How demand and revenue develop in each pickup zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fareframe.operators.demand import fit_demand, forecast_demand
from fareframe.operators.levels import revenue_levels
from fareframe.plans.cleaning import clean_trip_rows
from fareframe.plans.history import consolidate_trip_history
from fareframe.sources import tables
from fareframe.sources.files import read_table_file
from fareframe.sources.workspace import fresh_table_name


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1), last: date = date(2024, 12, 31), days: int = 28
) -> DataFrame:
    """Trips to expect in each pickup zone on the dates after ``last``, from stored models of the time before."""
    models = fit_demand(read_table_file(spark, data_dir, "loaded_trips"), first, last)
    return forecast_demand(tables.replace(models, fresh_table_name(spark, "zone_demand_models")), last + timedelta(1), days)


def revenue_level_shifts(
    spark: SparkSession, data_dir: str, first: date = date(2021, 7, 1), last: date = date(2024, 12, 31)
) -> DataFrame:
    """Levels of each pickup zone's daily revenue over the whole cleaned history, with the changes between them."""
    cleaned = clean_trip_rows(consolidate_trip_history(spark, data_dir), carry=("pickup_location_id",))
    return revenue_levels(cleaned, first, last)
