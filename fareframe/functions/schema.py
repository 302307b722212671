"""The typed trip table: its columns, how source names map onto it, and how values convert.

Trip source files arrive with the source's own column names (mixed case, older layouts with text
times and whole-number codes).  Loading them means three steps, all plain column expressions:

1. normalise each name (lower case, spaces to underscores) and rename the six source names that
   differ from the table's;
2. refuse columns the table does not have;
3. cast every value to the table's type, failing the job on values that do not fit instead of
   silently truncating or wrapping them.

The same rules are exposed as boolean "rule" columns so a caller can count or quarantine bad rows
before loading (see :func:`rule_violations`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 columns of the trip table, in table order, with their declared types.
TRIP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.ShortType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type", T.ShortType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

TRIP_TABLE_COLUMNS = tuple(f.name for f in TRIP_TABLE_SCHEMA.fields)

# SQL types of a trip table created in a database over JDBC, where the type that Spark derives would not
# do: one letter for the flag, and exact decimals for distance and money.
TRIP_TABLE_SQL_TYPES = {"store_and_fwd_flag": "VARCHAR(1)"} | {
    f.name: "DECIMAL(38, 15)"
    for f in TRIP_TABLE_SCHEMA.fields
    if isinstance(f.dataType, T.DoubleType) and f.name != "passenger_count"
}

# Source column names (after lower-casing and turning spaces into underscores) that the trip
# table renames.  Every other normalised name is kept as it is.
SOURCE_NAME_MAP = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

# Time text accepted from older source files: exactly 'YYYY-MM-DD HH:MM:SS'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def payment_code(code: Column) -> Column:
    """A payment code as a smallint; one that does not fit fails the job in any ANSI mode."""
    too_large = F.concat(F.lit("payment_type does not fit: "), code.cast("string"))
    return F.when(code.isNull() | code.between(-32768, 32767), code.cast("smallint")).otherwise(F.raise_error(too_large))


# Validation rules, in the order they are checked when a row needs one reason.
RULES = (
    "pickup_time_invalid",
    "dropoff_time_invalid",
    "vendor_id_out_of_range",
    "rate_code_id_out_of_range",
    "payment_type_out_of_range",
    "location_out_of_range",
    "flag_too_long",
)

_INTEGRAL_RANGES = {
    T.ShortType: (-32768, 32767),
    T.IntegerType: (-2147483648, 2147483647),
    T.LongType: (-9223372036854775808, 9223372036854775807),
}


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore (no trimming)."""
    return name.lower().replace(" ", "_")


def target_name(source_name: str) -> str:
    """Trip table name that a source column maps to (it may not be a trip table column)."""
    normal = normalize_name(source_name)
    return SOURCE_NAME_MAP.get(normal, normal)


def map_source_names(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename a source frame's columns to trip table names; raise if two names collide."""
    mapping = SOURCE_NAME_MAP if mapping is None else mapping
    names = [mapping.get(normalize_name(c), normalize_name(c)) for c in df.columns]
    seen: dict[str, str] = {}
    for source, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"source columns {seen[name]!r} and {source!r} both map to {name!r}")
        seen[name] = source
    return df.toDF(*names)


def unknown_columns(columns: Iterable[str], schema: T.StructType = TRIP_TABLE_SCHEMA) -> list[str]:
    """Mapped column names that the target schema does not have."""
    known = set(schema.fieldNames())
    return [c for c in columns if c not in known]


def _is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def present(col: Column, data_type: T.DataType) -> Column:
    """True when a value is neither NULL nor, for floating types, NaN."""
    if _is_floating(data_type):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def valid_time_text(col: Column) -> Column:
    """True for text that is exactly a valid 'YYYY-MM-DD HH:MM:SS' date and time."""
    return col.rlike(TIME_TEXT_PATTERN) & col.try_cast(T.TimestampNTZType()).isNotNull()


def _whole_number(col: Column, data_type: T.DataType) -> Column:
    """A code as a whole number: fractions round half to even and NaN becomes NULL."""
    if _is_floating(data_type):
        return F.when(~F.isnan(col), F.bround(col, 0))
    if isinstance(data_type, T.DecimalType):
        return F.bround(col, 0)
    return col


def fits(col: Column, source_type: T.DataType, target_type: T.DataType) -> Column:
    """False when a non-missing value cannot be stored in ``target_type``; NULL otherwise passes.

    Integral targets take whole numbers within their range (after rounding half to even);
    text targets of the trip table hold one character at most; timestamps from text must be
    exact 'YYYY-MM-DD HH:MM:SS' values; floating targets from text must parse as numbers.
    """
    if type(target_type) in _INTEGRAL_RANGES:
        low, high = _INTEGRAL_RANGES[type(target_type)]
        if isinstance(source_type, T.StringType):
            number = col.try_cast(T.DoubleType())
            whole = _whole_number(number, T.DoubleType())
            return col.isNull() | (whole.isNotNull() & whole.between(low, high)) | F.isnan(number)
        whole = _whole_number(col, source_type)
        return whole.isNull() | whole.between(low, high)
    if isinstance(target_type, T.TimestampNTZType) and isinstance(source_type, T.StringType):
        return col.isNull() | valid_time_text(col)
    if isinstance(target_type, T.StringType):
        return col.isNull() | (F.length(col) <= 1)
    if _is_floating(target_type) and isinstance(source_type, T.StringType):
        return col.isNull() | col.try_cast(target_type).isNotNull()
    return F.lit(True)


def convert(col: Column, source_type: T.DataType, target_type: T.DataType) -> Column:
    """Cast a value that :func:`fits` to the target type (codes round half to even, NaN to NULL)."""
    if type(target_type) in _INTEGRAL_RANGES:
        if isinstance(source_type, T.StringType):
            return _whole_number(col.try_cast(T.DoubleType()), T.DoubleType()).cast(target_type)
        return _whole_number(col, source_type).cast(target_type)
    if isinstance(target_type, T.TimestampNTZType) and isinstance(source_type, T.StringType):
        return F.when(valid_time_text(col), col.try_cast(T.TimestampNTZType()))
    return col.cast(target_type)


def conform(
    df: DataFrame,
    schema: T.StructType = TRIP_TABLE_SCHEMA,
    *,
    on_violation: str = "fail",
) -> DataFrame:
    """Select ``df`` (already renamed) as ``schema``: cast present columns, NULL-fill absent ones.

    Unknown columns raise ``ValueError`` before any data is read.  With ``on_violation="fail"``
    a value that does not fit its type fails the Spark job through ``raise_error`` (so a write
    that uses the result commits nothing); with ``"null"`` such values become NULL, for callers
    that have already filtered bad rows out.
    """
    extra = unknown_columns(df.columns, schema)
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = []
    for field in schema.fields:
        if field.name not in types:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = F.col(field.name)
        value = convert(source, types[field.name], field.dataType)
        if on_violation == "fail":
            ok = fits(source, types[field.name], field.dataType)
            message = F.concat(
                F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "),
                F.coalesce(source.cast("string"), F.lit("NULL")),
            )
            value = F.when(ok, value).otherwise(F.raise_error(message).cast(field.dataType))
        exprs.append(value.alias(field.name))
    return df.select(*exprs)


def rule_violations(df: DataFrame) -> dict[str, Column]:
    """One boolean column per validation rule, for a frame with trip table names.

    A rule is true when the row breaks it; NULL and NaN never break a rule, and rules for
    absent columns are always false.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    target = dict((f.name, f.dataType) for f in TRIP_TABLE_SCHEMA.fields)

    def broken(name: str) -> Column:
        if name not in types:
            return F.lit(False)
        return ~F.coalesce(fits(F.col(name), types[name], target[name]), F.lit(True))

    return {
        "pickup_time_invalid": broken("pickup_datetime"),
        "dropoff_time_invalid": broken("dropoff_datetime"),
        "vendor_id_out_of_range": broken("vendor_id"),
        "rate_code_id_out_of_range": broken("rate_code_id"),
        "payment_type_out_of_range": broken("payment_type"),
        "location_out_of_range": broken("pickup_location_id") | broken("dropoff_location_id"),
        "flag_too_long": broken("store_and_fwd_flag"),
    }


def first_violation(df: DataFrame) -> Column:
    """Name of the first rule (in :data:`RULES` order) that a row breaks, else NULL."""
    rules = rule_violations(df)
    reason = None
    for name in RULES:
        reason = F.when(rules[name], F.lit(name)) if reason is None else reason.when(rules[name], F.lit(name))
    return reason


def ddl(schema: T.StructType = TRIP_TABLE_SCHEMA) -> str:
    """Column list for ``CREATE TABLE`` with Spark SQL types."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
