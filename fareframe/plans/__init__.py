"""End-to-end jobs and reports over the trip tables, each taking ``(spark, data_dir)``."""
