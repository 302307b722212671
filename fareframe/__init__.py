"""fareframe: taxi trip ingestion, cleaning and revenue trends as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions: trip table schema and conversions, per-trip features.
* ``operators`` - DataFrame to DataFrame steps: exact quantiles, IQR cleaning, daily series, profiles.
* ``sources`` - reading and writing: source files, catalog tables, CSV, JDBC, scratch space.
* ``plans`` - the end-to-end jobs and reports, each callable as ``fn(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of ingestion, features and daily revenue.
"""

__version__ = "0.1.0"
