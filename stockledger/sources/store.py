"""Publishing a set of tables so readers see either the old or the new set.

Files give no transaction across tables.  Each publish therefore writes every
table into a fresh version folder and, only once all of them are complete,
appends one row to the location's ``_manifest`` data set.  Readers resolve the
newest manifest entry and read that version's tables, so a crash part-way
through a publish leaves the previous version in force.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def new_version() -> str:
    """Name of a version folder that no other job uses."""
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def commit_version(spark: SparkSession, location: str, version: str, tables: list[str], batch_id: int | None = None) -> None:
    """Make a version whose files are complete the one that readers see."""
    entry = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), tables, batch_id)], _MANIFEST_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/{MANIFEST}")


def publish_tables(
    tables: dict[str, DataFrame],
    location: str,
    partition_by: dict[str, list[str]] | None = None,
    sort_within: dict[str, list[str]] | None = None,
    batch_id: int | None = None,
) -> str:
    """Write ``tables`` as a new version under ``location`` and commit it; returns the version.

    ``partition_by`` and ``sort_within`` optionally give per-table partition
    columns and an in-file sort, so readers can prune partitions and skip row
    groups by Parquet statistics.  ``batch_id`` tags the version with the
    streaming micro-batch that produced it (see :func:`last_batch_id`).
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    version = new_version()
    root = location.rstrip("/")
    for name, df in tables.items():
        out = df
        if sort_within and name in sort_within:
            out = out.sortWithinPartitions(*sort_within[name])
        writer = out.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/{version}/{name}")
    commit_version(spark, root, version, sorted(tables), batch_id)
    return version


def _latest_entry(spark: SparkSession, location: str):
    """The newest manifest row under ``location``, or None when nothing was published there."""
    try:
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location.rstrip('/')}/{MANIFEST}")
        return manifest.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def has_published(spark: SparkSession, location: str) -> bool:
    """True when a version has been committed under ``location``."""
    return _latest_entry(spark, location) is not None


def current_version(spark: SparkSession, location: str) -> str:
    """The newest committed version under ``location``."""
    row = _latest_entry(spark, location)
    if row is None:
        raise FileNotFoundError(f"no published version under {location}")
    return row["version"]


def last_batch_id(spark: SparkSession, location: str) -> int | None:
    """The micro-batch id of the newest committed version, or None when there is none."""
    row = _latest_entry(spark, location)
    return None if row is None else row["batch_id"]


def read_published(spark: SparkSession, location: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` of the current (or given) version under ``location``."""
    v = version or current_version(spark, location)
    return spark.read.parquet(f"{location.rstrip('/')}/{v}/{name}")


def table_scan(spark: SparkSession, location: str, name: str, fmt: str = "published") -> DataFrame:
    """Read a table back: ``published`` (versioned set), ``parquet`` or ``table`` (catalog name)."""
    if fmt == "published":
        return read_published(spark, location, name)
    if fmt == "parquet":
        return spark.read.parquet(f"{location.rstrip('/')}/{name}")
    if fmt == "table":
        return spark.table(name)
    raise ValueError(f"unknown format {fmt!r}")
