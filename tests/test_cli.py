"""The command-line runner lists the jobs and writes a job's result as Parquet."""

from __future__ import annotations

from fareframe.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "extrema")
    assert main(["run", "revenue_extrema", sf0001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["pickup_date", "extremum", "total_amount", "label", "label_date", "label_amount"]
    assert written.count() == JOBS["revenue_extrema"](spark, sf0001).count()


def test_table_commands(spark, sf0001):
    from fareframe.sources.files import table_file
    from fareframe.sources.workspace import fresh_table_name

    trips, cleaned, trend = (fresh_table_name(spark, s) for s in ("trips", "cleaned", "trend"))
    assert main(["ingest", table_file(sf0001, "trip_records"), trips]) == 0
    loaded = spark.table(trips).count()
    assert main(["add-feature-columns", trips]) == 0
    assert main(["refresh", table_file(sf0001, "trip_records"), trips, cleaned, trend]) == 0
    assert spark.table(trips).count() == 2 * loaded
    assert main(["backfill", trips]) == 0
    assert spark.table(trips).where("trip_duration IS NULL AND pickup_datetime IS NOT NULL").count() == 0
    assert spark.table(trend).count() > 0 and spark.table(cleaned).count() > 0
