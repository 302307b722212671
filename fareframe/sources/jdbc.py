"""Relational databases over JDBC: reads in ranges of equal size, and writes that show in full or not at all.

A read is split by a time column.  One query asks the database for the rows of every hour, and ranges
are cut from those counts, so that each executor pulls about as many rows as any other, whatever stray
dates the table holds.

A write fills a staging table beside the target first, from all executors at once and with a commit for
each partition, as Spark writes to databases.  Once all rows are there, one transaction brings them into
the target.  A failed write leaves the target as it was, and readers never see a part of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareframe.sources.workspace import materialize

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000

# SQL types of the cleaned trips table, where the type that Spark derives would not do.
CLEANED_SQL_TYPES = {"time_of_day": "VARCHAR(20)"}


def column_types_option(types: Mapping[str, str]) -> str:
    """The ``createTableColumnTypes`` option text for a name-to-SQL-type mapping."""
    return ", ".join(f"{name} {sql}" for name, sql in types.items())


@dataclass(frozen=True)
class Database:
    """A database that every executor can reach, with its connection ``properties`` (user, password, driver).

    The JDBC driver must be on the class path of Spark's driver and executors.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        """A table, or a query in brackets with a name; with ``predicates``, a partition for each of them."""
        settings = {"fetchsize": str(DEFAULT_FETCH_SIZE), "preferTimestampNTZ": "true", **self.properties}
        if predicates:
            return self.spark.read.jdbc(self.url, table, predicates=list(predicates), properties=settings)
        return self.spark.read.jdbc(self.url, table, properties=settings)

    def create(self, df: DataFrame, table: str, column_types: Mapping[str, str]) -> None:
        """Write ``df`` to new ``table``, with the SQL types of ``column_types`` and Spark's choice for other columns."""
        settings = {"batchsize": str(DEFAULT_BATCH_SIZE), "createTableColumnTypes": column_types_option(column_types)}
        df.write.jdbc(self.url, table, mode="errorifexists", properties={**settings, **self.properties})

    def run_together(self, statements: Sequence[str]) -> None:
        """Run ``statements`` in one transaction: all of them take effect, or none."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        in_transaction(java.sql.DriverManager.getConnection(self.url, properties), statements)


def in_transaction(connection, statements: Sequence[str]) -> None:
    """Run ``statements`` on a JDBC ``connection`` in one transaction, and close it."""
    try:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
    finally:
        connection.close()


def hourly_counts(table: str, column: str) -> str:
    """A query for the number of rows of ``table`` in each hour of the time ``column``."""
    day, hour = f"CAST({column} AS DATE)", f"EXTRACT(HOUR FROM {column})"
    return f"(SELECT {day} AS row_day, {hour} AS row_hour, COUNT(*) AS row_count FROM {table} GROUP BY {day}, {hour}) row_counts"


def even_ranges(column: str, counts: Sequence[tuple[datetime | None, int]], number: int) -> list[str]:
    """Conditions that split a table into about ``number`` ranges of ``column`` with equally many rows.

    ``counts`` has the rows of each hour, by its start; ``None`` stands for rows without a time, which make a
    range of their own.  No range has over twice the average, unless a single hour has.  The first and the
    last range are open, so every row is in exactly one, also one that was added after the count.
    """
    timed = sorted((start, rows) for start, rows in counts if start is not None)
    average = sum(rows for _, rows in timed) / number
    starts, filled = [], 0
    for start, rows in timed:
        if filled and filled + rows / 2 > average:
            starts.append(f"TIMESTAMP '{start}'")
            filled = 0
        filled += rows
    after = [f"{column} >= {start}" for start in starts]
    before = [f"{column} < {start}" for start in starts]
    ranges = [" AND ".join(filter(None, both)) for both in zip(["", *after], [*before, ""])]
    return [*(ranges if starts else [f"{column} IS NOT NULL"]), f"{column} IS NULL"]


def read_table_in_ranges(database: Database, table: str, column: str, number: int) -> DataFrame:
    """Read ``table`` in about ``number`` parallel ranges of the time ``column`` with equally many rows."""
    counts = database.read(hourly_counts(table, column)).select(
        (F.to_timestamp_ntz(F.col("row_day").cast("string")) + F.make_dt_interval(hours=F.col("row_hour").cast("int"))).alias("start"),
        F.col("row_count").cast("long"),
    )
    return database.read(table, even_ranges(column, [tuple(row) for row in counts.collect()], number))


@contextmanager
def staged(df: DataFrame, database: Database, table: str, column_types: Mapping[str, str]) -> Iterator[str]:
    """The name of a new table beside ``table`` that holds ``df``; it is gone after the ``with`` block.

    Spark commits each partition by itself, and one that is written again after a lost executor could leave
    its rows twice.  So the stored rows are counted before the table is used.
    """
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    sent = Observation()
    try:
        database.create(df.observe(sent, F.count(F.lit(1)).alias("row_count")), staging, column_types)
        stored = database.read(f"(SELECT COUNT(*) AS row_count FROM {staging}) staged_rows").first()["row_count"]
        if int(stored) != sent.get["row_count"]:
            raise RuntimeError(f"{staging} holds {stored} rows instead of {sent.get['row_count']}; {table} is unchanged")
        yield staging
    finally:
        database.run_together([f"DROP TABLE IF EXISTS {staging}"])


def append_rows(df: DataFrame, database: Database, table: str, column_types: Mapping[str, str]) -> DataFrame:
    """Add all rows of ``df`` to ``table``, created if absent; returns them as the database stored them."""
    columns = ", ".join(df.columns)
    with staged(df, database, table, column_types) as staging:
        stored = materialize(database.read(staging))
        database.run_together(
            [
                f"CREATE TABLE IF NOT EXISTS {table} AS SELECT {columns} FROM {staging} WHERE 1 = 0",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
            ]
        )
    return stored


def replace_table(df: DataFrame, database: Database, table: str, column_types: Mapping[str, str]) -> DataFrame:
    """Put a table with the rows and columns of ``df`` in place of ``table``, also when empty, and read it."""
    with staged(df, database, table, column_types) as staging:
        database.run_together([f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {staging} RENAME TO {table.split('.')[-1]}"])
    return database.read(table)
