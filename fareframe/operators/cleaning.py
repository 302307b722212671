"""Trip cleaning: drop incomplete rows, then remove distance and fare outliers by IQR fences.

The rules:

* a row is *complete* when none of the seven cleaning columns is NULL or NaN (infinite values
  are kept);
* fences are ``Q1 - k*IQR`` and ``Q3 + k*IQR`` (``k = 1.5``), with exact interpolated quartiles
  and bounds included;
* fences are fitted **sequentially**: the fare fences are computed over the rows that passed the
  distance fences, not over all complete rows;
* fences cover the whole input, or each group of ``by`` columns (for example the pickup month).

How it runs: fitting a fence is a distributed exact-quantile job (see
:mod:`fareframe.operators.quantiles`).  Global fences come back as two numbers and are applied as
literal predicates, so the cleaned output is a single scan-filter-project stage with no join or
shuffle.  Per-group fences are checkpointed (small: one row per group) and attached with a hash
join that is broadcast only after counting the groups; beyond the limit the join shuffles and
adaptive execution splits skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareframe.functions.schema import present
from fareframe.operators.quantiles import approx_quantiles, exact_quantiles
from fareframe.sources.workspace import materialize

# The seven columns the cleaning step reads; a row missing any of them is dropped.
CLEANING_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "payment_type",
    "total_amount",
)
# Columns tested for outliers, in the order the tests run.
OUTLIER_COLUMNS = ("trip_distance", "fare_amount")
IQR_MULTIPLIER = 1.5
MISSING_STEP = "missing_values"
# Largest per-group fence table that is broadcast to every task.
MAX_BROADCAST_GROUPS = 100_000
# Rank error of approximate quartiles, as a fraction of the rows, when fences are approximate.
APPROX_RELATIVE_ERROR = 0.0001

FENCE_FIELDS = ("rows_in", "q1", "q3", "iqr", "lower_fence", "upper_fence")


def complete(df: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS) -> Column:
    """True when none of ``columns`` is NULL or NaN."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    condition = F.lit(True)
    for c in columns:
        condition = condition & present(F.col(c), types[c])
    return condition


def complete_rows(df: DataFrame, columns: Sequence[str] = CLEANING_COLUMNS) -> DataFrame:
    """The ``columns`` of rows where none of them is NULL or NaN; repeats kept."""
    return df.select(*columns).where(complete(df, columns))


def iqr_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
    method: str = "exact",
) -> DataFrame:
    """Per group: ``rows_in`` (values counted), ``q1``, ``q3``, ``iqr`` and the two fences.

    ``method="exact"`` interpolates exact quartiles; ``method="approx"`` takes quartiles from
    one pass of mergeable sketches, with rank error at most ``APPROX_RELATIVE_ERROR * n``.
    """
    if method == "exact":
        q = exact_quantiles(df, column, (0.25, 0.75), by=by, names=("q1", "q3"))
    elif method == "approx":
        q = approx_quantiles(df, column, (0.25, 0.75), by=by, relative_error=APPROX_RELATIVE_ERROR, names=("q1", "q3"))
    else:
        raise ValueError("method must be 'exact' or 'approx'")
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        F.col("n").alias("rows_in"),
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


@dataclass(frozen=True)
class Fences:
    """Fitted fences of one column: a small materialised table, and its row when global."""

    column: str
    by: tuple[str, ...]
    table: DataFrame
    row: Row | None = None

    @property
    def lower(self) -> float | None:
        return None if self.row is None else self.row["lower_fence"]

    @property
    def upper(self) -> float | None:
        return None if self.row is None else self.row["upper_fence"]


def fit_fences(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = IQR_MULTIPLIER, method: str = "exact"
) -> Fences:
    """Fit fences of ``column`` over ``df`` (computed now, once)."""
    table = iqr_fences(df, column, by, k, method)
    if not by:
        row = table.first()
        return Fences(column, (), table, row)
    return Fences(column, tuple(by), materialize(table))


# Rough bytes per column of a small per-group table, to compare with the broadcast threshold.
_BYTES_PER_COLUMN = 16
# Multipliers of the size suffixes Spark accepts in byte settings.
_SIZE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def _size_in_bytes(text: str) -> int:
    """A Spark byte setting such as '10485760b', '20MB' or '-1' as a number of bytes."""
    value = text.strip().lower()
    digits = value.lstrip("-").rstrip("bkmg")
    unit = value[len(value.rstrip("bkmg")):] or "b"
    number = int(value[: len(value) - len(value.lstrip("-"))] + digits)
    return number * _SIZE_UNITS[unit] if number >= 0 else number


def _may_broadcast(table: DataFrame) -> bool:
    """True when ``table`` is small enough to broadcast under the session's own threshold.

    The row count must not exceed :data:`MAX_BROADCAST_GROUPS` and the estimated size must fit
    ``spark.sql.autoBroadcastJoinThreshold``; a session that disables broadcast joins (-1)
    gets none.
    """
    limit = _size_in_bytes(table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))
    if limit < 0:
        return False
    rows = table.count()
    return rows <= MAX_BROADCAST_GROUPS and rows * len(table.columns) * _BYTES_PER_COLUMN <= max(limit, 0)


def attach_groups(df: DataFrame, table: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join a small per-group table to ``df`` on ``by`` (NULL keys match NULL keys).

    The table (materialised, so counting it is cheap) is broadcast when :func:`_may_broadcast`
    allows; otherwise the join shuffles and adaptive execution splits skewed groups.
    """
    renamed = table.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
        *[c for c in table.columns if c not in by],
    )
    right = F.broadcast(renamed) if _may_broadcast(table) else renamed
    condition = F.lit(True)
    for i, c in enumerate(by):
        condition = condition & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return df.join(right, condition, how).drop(*[f"_g{i}" for i in range(len(by))])


def with_fences(df: DataFrame, fences: Fences, lower: str, upper: str) -> DataFrame:
    """Add the fences that apply to each row as columns ``lower`` and ``upper``."""
    if not fences.by:
        return df.withColumns(
            {
                lower: F.lit(fences.lower).cast("double"),
                upper: F.lit(fences.upper).cast("double"),
            }
        )
    table = fences.table.select(
        *fences.by, F.col("lower_fence").alias(lower), F.col("upper_fence").alias(upper)
    )
    return attach_groups(df, table, fences.by)


def inside(column: str, fences: Fences) -> Column | None:
    """Predicate for global fences (literal bounds, inclusive); None for grouped fences."""
    if fences.by:
        return None
    return F.col(column).between(F.lit(fences.lower), F.lit(fences.upper))


def keep_inside(df: DataFrame, fences: Fences) -> DataFrame:
    """Rows of ``df`` whose value lies within its group's fences, bounds included."""
    predicate = inside(fences.column, fences)
    if predicate is not None:
        return df.where(predicate)
    lower, upper = f"_lo_{fences.column}", f"_hi_{fences.column}"
    fenced = with_fences(df, fences, lower, upper)
    return fenced.where(F.col(fences.column).between(F.col(lower), F.col(upper))).drop(lower, upper)


def fit_sequential_fences(
    complete_df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
    method: str = "exact",
) -> list[Fences]:
    """Fences for each column in turn, each fitted over the rows that passed the earlier ones."""
    fitted = []
    current = complete_df
    for column in columns:
        fences = fit_fences(current, column, by, k, method)
        fitted.append(fences)
        current = keep_inside(current, fences)
    return fitted


def remove_outliers(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Apply fitted fences one after the other."""
    for f in fences:
        df = keep_inside(df, f)
    return df


def clean(
    df: DataFrame,
    columns: Sequence[str] = CLEANING_COLUMNS,
    outlier_columns: Sequence[str] = OUTLIER_COLUMNS,
    by: Sequence[str] = (),
    k: float = IQR_MULTIPLIER,
    carry: Sequence[str] = (),
    method: str = "exact",
) -> tuple[DataFrame, list[Fences]]:
    """Complete rows within the sequential fences, with ``by``, ``columns`` and ``carry`` kept.

    ``carry`` columns ride along unchanged and play no part in completeness or fences.
    ``method="approx"`` fits approximate fences (see :func:`iqr_fences`).  Returns the lazy
    cleaned frame and the fitted fences.
    """
    keep = list(dict.fromkeys([*by, *columns, *carry]))
    base = df.select(*keep).where(complete(df, columns))
    fences = fit_sequential_fences(base, outlier_columns, by, k, method)
    return remove_outliers(base, fences), fences


def tag_removals(
    df: DataFrame,
    fences: Sequence[Fences],
    columns: Sequence[str] = CLEANING_COLUMNS,
) -> DataFrame:
    """Every row of ``df`` plus ``removed_by`` and the fences of the test that removed it.

    ``removed_by`` is ``'missing_values'`` for incomplete rows, the column name for a row outside
    that column's fences, and NULL for rows that cleaning keeps.  ``lower_fence`` and
    ``upper_fence`` are the removing test's fences (NULL otherwise).
    """
    tagged = df.withColumn("_complete", complete(df, columns))
    reason = F.when(~F.col("_complete"), F.lit(MISSING_STEP))
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for f in fences:
        lo, hi = f"_lo_{f.column}", f"_hi_{f.column}"
        tagged = with_fences(tagged, f, lo, hi)
        outside = ~F.col(f.column).between(F.col(lo), F.col(hi))
        reason = reason.when(outside, F.lit(f.column))
    for f in fences:
        lo, hi = f"_lo_{f.column}", f"_hi_{f.column}"
        is_it = F.col("_removed_by") == f.column
        lower = F.when(is_it, F.col(lo)).otherwise(lower)
        upper = F.when(is_it, F.col(hi)).otherwise(upper)
    tagged = tagged.withColumn("_removed_by", reason)
    tagged = tagged.withColumns({"lower_fence": lower, "upper_fence": upper})
    drop = ["_complete"] + [c for f in fences for c in (f"_lo_{f.column}", f"_hi_{f.column}")]
    return tagged.drop(*drop).withColumnRenamed("_removed_by", "removed_by")


def step_counts(tagged: DataFrame, by: Sequence[str] = (), outlier_columns: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Rows entering, removed and left by each cleaning step, per group of ``by``.

    ``tagged`` comes from :func:`tag_removals`.  Steps are ``missing_values`` then
    ``<column>_outliers`` for each outlier column, numbered from 1.
    """
    removed = F.col("removed_by")
    aggs = [F.count(F.lit(1)).alias("_total"), F.count_if(removed == MISSING_STEP).alias("_r0")]
    aggs += [F.count_if(removed == c).alias(f"_r{i + 1}") for i, c in enumerate(outlier_columns)]
    counts = tagged.groupBy(*by).agg(*aggs)
    steps = [MISSING_STEP] + [f"{c}_outliers" for c in outlier_columns]
    entries = []
    rows_in = F.col("_total")
    for i, step in enumerate(steps):
        removed_here = F.col(f"_r{i}")
        entries.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(i + 1).alias("step_order"),
                rows_in.alias("rows_in"),
                removed_here.alias("rows_removed"),
                (rows_in - removed_here).alias("rows_out"),
            )
        )
        rows_in = rows_in - removed_here
    return counts.select(*by, F.inline(F.array(*entries)))


FENCE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("iqr", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
        T.StructField("rows_out", T.LongType()),
    ]
)


def fence_report(complete_df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """One row per global fence: rows it covers, quartiles, fences and rows within them.

    Each fence's ``rows_out`` is the next fence's ``rows_in``; the last one is counted.  A fence
    fitted over no rows reports ``rows_in = 0``, NULL statistics and ``rows_out = 0``.
    """
    spark = complete_df.sparkSession
    last_out = remove_outliers(complete_df, fences).count() if fences else 0
    rows = []
    for i, f in enumerate(fences):
        stats = f.row.asDict() if f.row is not None else dict.fromkeys(FENCE_FIELDS)
        rows_in = stats["rows_in"] or 0
        if i + 1 < len(fences):
            nxt = fences[i + 1].row
            rows_out = nxt["rows_in"] if nxt is not None else 0
        else:
            rows_out = last_out
        rows.append(
            (f.column, rows_in, stats["q1"], stats["q3"], stats["iqr"], stats["lower_fence"], stats["upper_fence"], rows_out)
        )
    return spark.createDataFrame(rows, FENCE_REPORT_SCHEMA)


def fence_report_by_group(complete_df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Per group and fence: rows covered, quartiles, fences and rows within them.

    Every group with complete rows gets one row per fence; a later fence whose group kept no
    rows reports ``rows_in = 0`` with NULL statistics.  Fence tables are small (one row per
    group) and are joined null-safely on the group columns.
    """
    by = list(fences[0].by)
    groups = fences[0].table.select(*by)
    survivors = materialize(
        remove_outliers(complete_df, fences).groupBy(*by).agg(F.count(F.lit(1)).alias("_out"))
    )

    def stats(f: Fences) -> DataFrame:
        return f.table.select(*by, *FENCE_FIELDS)

    def rows_in(f: Fences) -> DataFrame:
        return f.table.select(*by, F.col("rows_in").alias("_out"))

    parts = []
    for i, f in enumerate(fences):
        out = rows_in(fences[i + 1]) if i + 1 < len(fences) else survivors
        part = attach_groups(attach_groups(groups, stats(f), by), out, by)
        parts.append(
            part.select(
                *by,
                F.lit(f.column).alias("column_name"),
                F.coalesce(F.col("rows_in"), F.lit(0)).cast("long").alias("rows_in"),
                "q1",
                "q3",
                "iqr",
                "lower_fence",
                "upper_fence",
                F.coalesce(F.col("_out"), F.lit(0)).cast("long").alias("rows_out"),
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
