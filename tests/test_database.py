"""Reads from and writes to databases, as far as they can be checked without one.

Read ranges are run by Spark over a trip table.  Writes go to a stand-in that records every statement.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fareframe.functions.schema import TRIP_TABLE_SCHEMA
from fareframe.plans import database as jobs
from fareframe.sources import jdbc


def counted(spark, ranges, table):
    return [spark.table(table).where(condition).count() for condition in ranges]


def test_stray_dates_leave_the_ranges_even():
    start = datetime(2022, 1, 1)
    counts = [(start + timedelta(hours=n), 90 + n % 20) for n in range(24 * 365)]
    counts += [(datetime(1970, 1, 1), 1), (datetime(2008, 12, 31, 23), 2), (datetime(2098, 5, 1), 1), (None, 7)]
    ranges = jdbc.even_ranges("t", counts, 100)
    starts = [datetime.fromisoformat(text.split("'")[1]) for text in ranges[1:-1]]
    rows = [sum(n for t, n in counts if t and a <= t < b) for a, b in zip([datetime.min, *starts], [*starts, datetime.max])]
    assert ranges[-1] == "t IS NULL" and 95 <= len(rows) <= 105
    assert max(rows) < 2 * sum(rows) / len(rows) and sum(rows) == sum(n for t, n in counts if t)


def test_every_row_is_in_one_range(spark, odd):
    trips = spark.read.parquet(f"{odd}/loaded_trips.parquet").select("pickup_datetime")
    trips.createOrReplaceTempView("stored_trips")

    class Views:
        def read(self, table, predicates=()):
            self.predicates = predicates
            return spark.sql(f"SELECT * FROM {table}")

    views = Views()
    jdbc.read_table_in_ranges(views, "stored_trips", "pickup_datetime", 10)
    rows = counted(spark, views.predicates, "stored_trips")
    assert sum(rows) == trips.count() and rows[-1] == trips.where("pickup_datetime is null").count() > 0
    assert 9 <= len(rows) - 1 <= 12 and max(rows) < 2 * sum(rows[:-1]) / (len(rows) - 1)


@pytest.mark.parametrize("counts", [[], [(None, 3)], [(datetime(2022, 1, 1), 5)]])
def test_small_tables_are_read_whole(counts):
    assert jdbc.even_ranges("t", counts, 8) == ["t IS NOT NULL", "t IS NULL"]


class Connection:
    """Stands in for a JDBC connection and fails at a statement that holds ``fails_at``."""

    def __init__(self, fails_at=None):
        self.calls, self.fails_at = [], fails_at

    def createStatement(self):
        return self

    def execute(self, statement):
        self.calls.append(statement)
        if self.fails_at and self.fails_at in statement:
            raise RuntimeError("refused")

    def setAutoCommit(self, on):
        self.calls.append(f"auto-commit {on}")

    def commit(self):
        self.calls.append("commit")

    def rollback(self):
        self.calls.append("rollback")

    def close(self):
        self.calls.append("close")


def test_statements_share_one_transaction():
    connection = Connection()
    jdbc.in_transaction(connection, ["a", "b"])
    assert connection.calls == ["auto-commit False", "a", "b", "commit", "close"]
    connection = Connection(fails_at="b")
    with pytest.raises(RuntimeError, match="refused"):
        jdbc.in_transaction(connection, ["a", "b", "c"])
    assert connection.calls == ["auto-commit False", "a", "b", "rollback", "close"]


class Recorded:
    """Stands in for a database: keeps new tables as frames and records what runs in transactions."""

    def __init__(self, repeats=1, fails_at=None):
        self.tables, self.done, self.repeats, self.fails_at = {}, [], repeats, fails_at

    def create(self, df, table, column_types):
        kept = df.sparkSession.createDataFrame(df.collect(), df.schema)
        for _ in range(self.repeats - 1):
            kept = kept.union(kept)
        self.tables[table] = kept

    def read(self, table, predicates=()):
        if table.startswith("(SELECT COUNT(*)"):
            return self.tables[table.split(" FROM ")[1].split(")")[0]].agg(F.count("*").alias("row_count"))
        return self.tables[table]

    def run_together(self, statements):
        connection = Connection(self.fails_at)
        try:
            jdbc.in_transaction(connection, statements)
        finally:
            if "commit" in connection.calls:
                self.done += statements
        for statement in statements:
            if " RENAME TO " in statement:
                old, new = statement.removeprefix("ALTER TABLE ").split(" RENAME TO ")
                self.tables[new] = self.tables.pop(old)


def test_loaded_rows_appear_in_one_step(spark, sf0001):
    database = Recorded()
    loaded = jobs.ingest_trip_files_to_database(spark, f"{sf0001}/trip_records.parquet", database, "trips")
    assert loaded.count() == spark.read.parquet(f"{sf0001}/trip_records.parquet").count()
    assert loaded.schema.simpleString() == TRIP_TABLE_SCHEMA.simpleString()
    create, insert, drop = database.done
    (staging,) = database.tables
    assert create.startswith("CREATE TABLE IF NOT EXISTS trips AS ") and create.endswith(f"FROM {staging} WHERE 1 = 0")
    assert insert.startswith("INSERT INTO trips (vendor_id, ") and drop == f"DROP TABLE IF EXISTS {staging}"


def test_failed_loads_leave_the_table_as_it_was(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    source.withColumn("VendorID", F.lit(40001).cast("long")).write.parquet(str(tmp_path / "bad"))
    path = f"{sf0001}/trip_records.parquet"
    for database, files in ((Recorded(), str(tmp_path / "bad")), (Recorded(repeats=2), path), (Recorded(fails_at="INSERT"), path)):
        with pytest.raises(Exception):
            jobs.ingest_trip_files_to_database(spark, files, database, "trips")
        assert [statement.split("_staging_")[0] for statement in database.done] == ["DROP TABLE IF EXISTS trips"]


def test_cleaned_trips_take_the_place_of_the_old_table(spark, sf0001, monkeypatch):
    database = Recorded()
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    monkeypatch.setattr(jdbc, "read_table_in_ranges", lambda *_: trips)
    cleaned = jobs.clean_trips_to_database(database, "taxi.trips", "cleaned_trips")
    assert cleaned.count() > 0 and cleaned.schema["payment_type"].dataType.simpleString() == "smallint"
    assert database.done[0] == "DROP TABLE IF EXISTS cleaned_trips" and database.done[1].endswith("RENAME TO cleaned_trips")
