"""Daily series: revenue or trip counts per pickup date, moving averages, peaks and troughs.

Aggregation comes first (partial and final hash aggregation by date), so the ordered windows
afterwards see one row per calendar date that has trips - a table bounded by the time span, not by
the trip count.  Only that small table is brought into a single ordered partition.

Revenue is summed as ``decimal(18, 2)`` per trip (cent precision), so daily totals are exact and
do not depend on how rows were partitioned; comparisons for peaks and troughs use the exact
decimals, and the outputs are doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Trailing window of the moving average: this row and up to six rows before it.
MOVING_AVERAGE_ROWS = 7
# Label placement on a revenue chart: a week to the right, 100 above a peak or below a trough.
LABEL_DAYS_AFTER = 7
LABEL_OFFSET = 100.0


def _by_date(by: Sequence[str] = ()) -> Window:
    """Dates in order, within each group of ``by`` (one ordered partition per group)."""
    return Window.partitionBy(*by).orderBy("pickup_date") if by else Window.orderBy("pickup_date")


def cents(amount: Column, scale: int = 2) -> Column:
    """An amount as an exact decimal; NULL and NaN become NULL, and an infinite amount fails the job."""
    infinite = F.abs(amount) == float("inf")
    known = F.when(infinite, F.raise_error(F.lit("infinite amount"))).when(~F.isnan(amount), amount)
    return known.cast(T.DecimalType(18, scale))


def daily_revenue(
    df: DataFrame,
    ts: str = "pickup_datetime",
    amount: str = "total_amount",
    scale: int = 2,
    by: Sequence[str] = (),
) -> DataFrame:
    """``pickup_date`` and exact ``revenue`` (decimal) per date that has rows with a pickup.

    NULL and NaN amounts are skipped; a date whose amounts are all missing totals 0.  With
    ``by``, one series per group.
    """
    zero = F.lit(0).cast(T.DecimalType(28, scale))
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*by, F.to_date(F.col(ts)).alias("pickup_date"))
        .agg(F.coalesce(F.sum(cents(F.col(amount), scale)), zero).alias("revenue"))
    )


def daily_counts(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """``pickup_date`` and ``trips`` (rows, repeats counted) per date with a pickup."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(F.col(ts)).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trailing_mean(value: str, rows: int = MOVING_AVERAGE_ROWS, by: Sequence[str] = ()) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it, by date."""
    frame = _by_date(by).rowsBetween(-(rows - 1), Window.currentRow)
    return F.sum(value).over(frame).cast("double") / F.count(value).over(frame)


def calendar_window(days: int = MOVING_AVERAGE_ROWS):
    """Window over the series dates from ``days - 1`` days before through this date."""
    return Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-(days - 1), Window.currentRow)


def extremum(value: str, by: Sequence[str] = ()) -> Column:
    """'peak' if strictly above both neighbouring rows, 'trough' if strictly below, else NULL."""
    v = F.col(value)
    before = F.lag(v).over(_by_date(by))
    after = F.lead(v).over(_by_date(by))
    return F.when((before < v) & (after < v), F.lit("peak")).when(
        (before > v) & (after > v), F.lit("trough")
    )


def extremum_label(kind: Column, total: Column) -> Column:
    """'Peak: $1234.50' / 'Trough: $-10.00': exact two decimals, no separators."""
    prefix = F.when(kind == "peak", F.lit("Peak: $")).when(kind == "trough", F.lit("Trough: $"))
    return F.concat(prefix, total.cast(T.DecimalType(38, 2)).cast("string"))


def label_date(kind: Column, date: Column) -> Column:
    return F.when(kind.isNotNull(), F.date_add(date, LABEL_DAYS_AFTER))


def label_amount(kind: Column, total: Column) -> Column:
    value = total.cast("double")
    return F.when(kind == "peak", value + LABEL_OFFSET).when(kind == "trough", value - LABEL_OFFSET)


def revenue_trend(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Chart-ready rows from :func:`daily_revenue`, ordered by (group and) date.

    Columns: ``by``, then ``pickup_date, total_amount, avg_7d, extremum, label, label_date,
    label_amount``.  With ``by`` every group is its own series: averages and neighbours never
    cross groups, and each group is one ordered window partition of one row per date.
    """
    marked = daily.select(
        *by,
        "pickup_date",
        "revenue",
        trailing_mean("revenue", by=by).alias("avg_7d"),
        extremum("revenue", by=by).alias("extremum"),
    )
    kind = F.col("extremum")
    return marked.select(
        *by,
        "pickup_date",
        F.col("revenue").cast("double").alias("total_amount"),
        "avg_7d",
        "extremum",
        extremum_label(kind, F.col("revenue")).alias("label"),
        label_date(kind, F.col("pickup_date")).alias("label_date"),
        label_amount(kind, F.col("revenue")).alias("label_amount"),
    ).orderBy(*by, "pickup_date")


def calendar_trend(daily: DataFrame) -> DataFrame:
    """Daily revenue with both the 7-row and the 7-calendar-day trailing means."""
    window = calendar_window()
    return daily.select(
        "pickup_date",
        F.col("revenue").cast("double").alias("total_amount"),
        trailing_mean("revenue").alias("avg_7d"),
        (F.sum("revenue").over(window).cast("double") / F.count("revenue").over(window)).alias(
            "avg_7_calendar_days"
        ),
        F.count("revenue").over(window).cast("int").alias("days_in_window"),
    ).orderBy("pickup_date")


def count_trend(counts: DataFrame) -> DataFrame:
    """Daily trip counts with the 7-row mean and strict peaks and troughs."""
    return counts.select(
        "pickup_date",
        "trips",
        trailing_mean("trips").alias("avg_7d"),
        extremum("trips").alias("extremum"),
    ).orderBy("pickup_date")
