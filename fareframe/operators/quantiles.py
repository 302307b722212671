"""Exact and approximate quantiles that scale with the data, optionally per group.

Exact quantiles (linear interpolation at position ``p * (n - 1)``, as pandas, numpy and
DuckDB's ``quantile_cont`` define them) are computed without funnelling a group's values into one
task.  Spark's own ``percentile`` keeps a value-to-count map per group and merges every partial map
in a single task; here the work is spread out instead:

1. **Histogram.**  ``groupBy(group, value).count()`` - map-side partial aggregation collapses
   repeated values (a hot value costs one row per map task), and the shuffle is spread over all
   reducers by value.
2. **Coarse buckets.**  Each distinct value gets an order-preserving bucket: its sign and
   ``floor(log2|v| * 256)``, i.e. 256 buckets per power of two (each about 0.27 % wide).  A group
   has at most ``2 * 2100 * 256 + 1`` buckets whatever the data size, so the running bucket
   totals are a window over a bounded table.
3. **Rank lookup.**  The buckets holding the target ranks (at most two per probability) are
   joined back to the histogram, and a running count inside just those buckets finds the values
   at ranks ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))``.

The result has one row per group present in the data: the group columns, ``n`` and one column per
probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order-preserving buckets per power of two; bounds the bucket table of a group (see above).
BUCKETS_PER_OCTAVE = 256
_BUCKET_OFFSET = 1075 * BUCKETS_PER_OCTAVE  # log2 of the smallest subnormal double is -1074
_INFINITE_BUCKET = 2100 * BUCKETS_PER_OCTAVE  # above log2 of the largest double (< 1024)


def order_bucket(v: Column) -> Column:
    """A bigint that never decreases as ``v`` increases; about 0.27 % of relative width."""
    sign = F.signum(v).cast("long")
    magnitude = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE) + _BUCKET_OFFSET
    bucket = (
        F.when(v == 0, F.lit(0).cast("long"))
        .when(F.abs(v) == float("inf"), sign * _INFINITE_BUCKET)
        .otherwise(sign * magnitude)
    )
    # Never NULL for non-NULL input; coalesce makes that visible to the optimizer, so joins on
    # the bucket add no filters and both uses of the histogram share one shuffle.
    return F.coalesce(bucket, F.lit(0).cast("long"))


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linear interpolation between neighbouring order statistics, as numpy computes it."""
    diff = high - low
    return (
        F.when(low == high, low)
        .when(fraction < 0.5, low + diff * fraction)
        .otherwise(high - diff * (F.lit(1.0) - fraction))
    )


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact, interpolated quantiles of ``column`` per group of ``by``.

    NULL and NaN values are ignored; repeated values count each time.  Returns the ``by``
    columns, ``n`` (values counted) and one double column per probability, named ``names``
    (default ``q0, q1, ...``).  Groups without values are absent.
    """
    keys = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probabilities))]
    value = F.col(column).cast("double")
    values = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))

    histogram = (
        values.groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", order_bucket(F.col("_v")))
    )
    buckets = histogram.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    running = _window(keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_end", F.sum("_bc").over(running))
        .withColumn("_n", F.sum("_bc").over(_window(keys)))
        .withColumn("_start", F.col("_end") - F.col("_bc"))
    )

    def positions(n: Column, p: float) -> tuple[Column, Column, Column]:
        pos = F.lit(float(p)) * (n - 1).cast("double")
        return F.floor(pos), F.ceil(pos), pos - F.floor(pos)

    holds_target = F.lit(False)
    for p in probabilities:
        low, high, _ = positions(F.col("_n"), p)
        for rank in (low, high):
            holds_target = holds_target | ((F.col("_start") <= rank) & (rank < F.col("_end")))
    targets = buckets.where(holds_target).select(
        *[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys)],
        F.col("_b").alias("_tb"),
        "_start",
        "_n",
    )
    if not keys:
        # At most two buckets per probability: a proven bound, so broadcasting is safe.
        targets = F.broadcast(targets)
    # Group keys may be NULL (a group of its own), so they join null-safely.
    condition = F.col("_b") == F.col("_tb")
    for i, k in enumerate(keys):
        condition = condition & F.col(k).eqNullSafe(F.col(f"_t{i}"))
    picked = histogram.join(targets, on=condition).drop(
        "_tb", *[f"_t{i}" for i in range(len(keys))]
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = picked.withColumn("_hi", F.col("_start") + F.sum("_c").over(within)).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_lo") <= rank) & (rank < F.col("_hi")), F.col("_v")))

    aggs = [F.max("_n").alias("n")]
    for i, p in enumerate(probabilities):
        low, high, _ = positions(F.col("_n"), p)
        aggs += [value_at(low).alias(f"_low{i}"), value_at(high).alias(f"_high{i}")]
    grouped = picked.groupBy(*keys).agg(*aggs)

    out = [F.col(k) for k in keys] + [F.col("n")]
    for i, p in enumerate(probabilities):
        _, _, fraction = positions(F.col("n"), p)
        out.append(_interpolate(F.col(f"_low{i}"), F.col(f"_high{i}"), fraction).alias(names[i]))
    # Without group columns an empty input still aggregates to one row; drop it.
    return grouped.where(F.col("n").isNotNull()).select(*out)


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    relative_error: float = 0.001,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Approximate quantiles with rank error at most ``relative_error * n`` (Greenwald-Khanna).

    One pass of mergeable sketches with partial aggregation; the estimates are values that occur
    in the column.  Returns ``by``, ``n`` and one column per probability.
    """
    keys = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probabilities))]
    accuracy = int(round(1.0 / relative_error))
    value = F.col(column).cast("double")
    values = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sketch = F.percentile_approx("_v", list(map(float, probabilities)), accuracy)
    grouped = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    return grouped.select(
        *keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )
