"""Keyed merges into persistent tables of movements.

``upsert_current`` keeps, per ``movement_id``, the version with the greatest
``recorded_at``.  That merge is commutative, associative and idempotent, so
the same rows applied twice, or batches applied in any order or split, give the
same table.  ``insert_absent`` keeps the row that came first.

The tables are split by the hash of the id.  A merge reads and writes only the
buckets that hold ids of the batch, and of these only the ones that change.  It
publishes a new version that shares all other files with the last one (see
:mod:`stockledger.sources.parts`), so a merge stopped half-way leaves the
previous version in force and can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.movements import current_movements, earliest_movements
from stockledger.session import cut_lineage
from stockledger.sources.parts import bucket, list_parts, part_names, publish_parts, read_parts

TABLE = "movements"
BUCKETS = 256


def merge_latest(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current version per ``movement_id`` over the existing table and a new batch."""
    rows = batch if existing is None else existing.unionByName(batch)
    return current_movements(rows)


def read_current_table(spark: SparkSession, location: str) -> DataFrame | None:
    """The table's current version, or None when nothing was merged yet."""
    return read_parts(spark, location, TABLE) if list_parts(spark, location, TABLE) else None


def _merge_buckets(
    spark: SparkSession, location: str, batch: DataFrame, changes: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Put the rows that ``changes(batch, stored)`` returns in the place of those with their ids."""
    part = bucket("movement_id", buckets=BUCKETS)
    if list_parts(spark, location, TABLE):
        stored = read_parts(spark, location, TABLE, part_names(batch.select(part.alias("part"))))
    else:
        stored = spark.createDataFrame([], batch.schema)
    changed = cut_lineage(changes(batch, stored).withColumn("part", part))
    touched = part_names(changed)
    if touched or not list_parts(spark, location, TABLE):
        kept = stored.withColumn("part", part).where(F.col("part").isin(touched)).join(changed.select("movement_id"), "movement_id", "left_anti")
        publish_parts(spark, location, {TABLE: (changed.unionByName(kept), touched)})
    return read_parts(spark, location, TABLE)


def upsert_current(spark: SparkSession, location: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the persistent current-version table at ``location``; returns the new table."""

    def newer(rows: DataFrame, stored: DataFrame) -> DataFrame:
        before = stored.select("movement_id", F.col("recorded_at").alias("_before"))
        later = F.col("_before").isNull() | (F.col("recorded_at") > F.col("_before"))
        return current_movements(rows).join(before, "movement_id", "left").where(later).select(rows.columns)

    return _merge_buckets(spark, location, batch, newer)


def insert_absent(spark: SparkSession, location: str, batch: DataFrame) -> DataFrame:
    """Add the movements of ``batch`` whose ids the persistent table lacks; returns the new table."""
    return _merge_buckets(
        spark, location, batch, lambda rows, stored: earliest_movements(rows).join(stored.select("movement_id"), "movement_id", "left_anti")
    )


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: str = "movement_id") -> DataFrame:
    """Add incoming rows whose key is new; when ids collide the existing row stays.

    Within ``incoming`` the earliest-recorded row per key is the one offered.
    """
    offered = earliest_movements(incoming)
    fresh = offered.join(existing.select(key).distinct(), key, "left_anti")
    return existing.unionByName(fresh)
