"""Joins that bring a group's result back to its rows, however large the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group with more than one of this many parts of all grouped rows is a hot one.
HOT_PARTS = 1000
# Most bytes of a table that is sent to every task.
BROADCAST_BYTES = 16 << 20


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, value: str) -> DataFrame:
    """Add the ``value`` of its group to every row; null where there is no group.

    ``groups`` has one row for each non-null string ``key``, the number of its
    rows as ``size`` and ``value``.  Fewer than ``HOT_PARTS`` groups can be hot,
    so these are broadcast, and no task has to take all rows of one.  The other
    groups meet their rows in an ordinary join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_PARTS > total
    found = F.struct(F.col(value).alias("value"))
    frequent = groups.where(hot).select(key, found.alias("hot_found"))
    others = groups.where(~hot).select(F.col(key).alias("cold_key"), found.alias("cold_found"))
    # Rows of hot groups, and those without a key, are spread over all tasks.
    spread = F.concat(F.lit("~"), F.monotonically_increasing_id())
    cold_key = F.when(F.col("hot_found").isNull(), F.coalesce(key, spread)).otherwise(spread)
    return (
        rows.join(F.broadcast(frequent), key, "left")
        .withColumn("cold_key", cold_key)
        .join(others, "cold_key", "left")
        .select(*rows.columns, F.coalesce("hot_found", "cold_found")["value"].alias(value))
    )


def broadcast_small(table: DataFrame, row_bytes: Column | int = 40) -> DataFrame:
    """The table, to be broadcast if its measured size allows it and shuffled if not."""
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
