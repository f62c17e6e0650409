"""Loading the star schema into a relational database over JDBC.

Dimensions are written before the fact; rows go in batches from the executors.
Some databases refuse to truncate a table that a foreign key refers to, so
such keys are best added after the load.  Each table is replaced as a
whole (``overwrite`` with ``truncate`` keeps the table definition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Load order: dimensions first, then the fact that references them.
STAR_LOAD_ORDER = ("dim_warehouse", "dim_product", "dim_date", "dim_quarterly_targets", "fact_daily_inventory")


def write_star_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int | None = None,
) -> list[str]:
    """Write the star tables to ``url`` in load order; returns the table names written."""
    props = dict(properties or {})
    written = []
    for name in STAR_LOAD_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        if writers:
            df = df.repartition(writers)
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .jdbc(url, name, properties=props)
        )
        written.append(name)
    return written


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back from the database."""
    return spark.read.jdbc(url, name, properties=dict(properties or {}))
