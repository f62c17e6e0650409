"""Session settings and shared locations.

Jobs never pick machine-local folders: anything they persist (published
tables, streaming state, lineage cuts) lives under a shared folder.  That
folder is read from the session -- ``spark.stockledger.output.dir`` when set,
otherwise a ``stockledger`` folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.stockledger.output.dir"

# Settings the operators are tuned for.  AQE coalesces the small shuffles the
# ledger windows produce and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "stockledger", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Raises when the session has none: a lineage cut or a streaming checkpoint
    on a machine-local folder would not survive the loss of an executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return directory


def tasks_for(spark: SparkSession, rows: int, each: int) -> int:
    """Number of tasks that take about ``each`` of ``rows`` rows, but no fewer than run at a time.

    Spark merges shuffled partitions by their compressed size.  Rows that
    compress well, or become more after the shuffle, need a number of their own
    to be sorted in little memory.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // each))


def output_dir(spark: SparkSession) -> str:
    """Root folder for job outputs (published tables, reports, stream state)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/stockledger"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below :func:`output_dir`."""
    return f"{output_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_rows(df: DataFrame) -> DataFrame:
    """Write a large ``df`` to the shared folder once, and read it from there.

    Like :func:`cut_lineage`, but the rows are compressed and later steps read
    only the columns that they use.
    """
    path = new_run_dir(df.sparkSession, "kept_rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
