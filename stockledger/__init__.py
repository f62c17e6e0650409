"""stockledger: stock planning and inventory analytics on Apache Spark.

The package turns quarterly energy targets into exact daily plans, turns a raw
movement log into a floored daily stock ledger, publishes a validated star
schema and reports on it.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL column expressions, so Catalyst plans, prunes and
pushes down as usual and the work runs on executors.

Layout:

* ``functions``  -- column-expression helpers (exact ratios, calendar, text).
* ``sources``    -- declared-schema readers and writers (Parquet, CSV, JDBC,
  versioned table publishing).
* ``operators``  -- the building blocks: planning, ledger, movements, star
  schema, data-quality checks, merges.
* ``plans``      -- runnable queries over a folder of input tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the movement jobs.
"""

__version__ = "0.1.0"
