"""How far two tables' values lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareframe.operators.quantiles import order_bucket


def value_drift(delivered: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each of ``columns``: values on both sides, missing shares, and the largest gap between distributions.

    The gap is the largest difference between the shares of delivered and of stored values at or below any
    number: 0 for equal distributions, 1 for ranges that do not overlap.  NULL and NaN are missing values.

    Values are counted first, which shrinks repeated ones on every task.  Running totals are taken over
    coarse ranges of values and then within each range, so no task orders all values of a column.
    """

    def counted(df: DataFrame, delivered: int) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in columns]
        return df.select(F.inline(F.array(*entries)), F.lit(delivered).alias("delivered"), F.lit(1 - delivered).alias("stored"))

    def total(name: str) -> Column:
        return F.sum(name).alias(name)

    # A column has its row also where both tables are empty.
    names = delivered.sparkSession.createDataFrame([(c, None, 0, 0) for c in columns], "column_name string, value double, delivered int, stored int")
    # Adding 0.0 makes one value of 0.0 and -0.0.
    values = counted(delivered, 1).union(counted(stored, 0)).union(names).withColumn("value", F.col("value") + F.lit(0.0))
    values = values.groupBy("column_name", "value").agg(total("delivered"), total("stored")).withColumn("range", order_bucket(F.col("value")))
    has_value = F.col("value").isNotNull()

    every = values.groupBy("column_name").agg(
        *[F.coalesce(F.sum(F.when(has_value, F.col(side))), F.lit(0)).alias(f"{side}_values") for side in ("delivered", "stored")],
        *[total(side).alias(f"{side}_rows") for side in ("delivered", "stored")],
    )
    known = values.where(has_value)
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = known.groupBy("column_name", "range").agg(total("delivered"), total("stored"))
    ranges = ranges.select("column_name", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in ("delivered", "stored")])
    so_far = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)

    def share(side: str) -> Column:
        return (F.col(f"{side}_before") + F.sum(side).over(so_far)) / F.nullif(F.col(f"{side}_values"), F.lit(0))

    gaps = (
        known.join(ranges, ["column_name", "range"])
        .join(F.broadcast(every), "column_name")  # one row per column
        .select("column_name", F.abs(share("delivered") - share("stored")).alias("gap"))
        .groupBy("column_name")
        .agg(F.max("gap").alias("largest_gap"))
    )

    def missing_share(side: str) -> Column:
        rows = F.col(f"{side}_rows")
        return ((rows - F.col(f"{side}_values")) / F.nullif(rows, F.lit(0))).alias(f"{side}_missing_share")

    return every.join(gaps, "column_name", "left").select(
        "column_name", "delivered_values", "stored_values", missing_share("delivered"), missing_share("stored"), "largest_gap"
    )
