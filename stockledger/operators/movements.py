"""Movement-log operators: current versions, validation and daily flows.

The log is append-only and dirty: resent copies, later corrections of the
same ``movement_id``, mixed-case types, unknown sites and events outside the
period.  These operators reduce it to the current version of each movement,
label every invalid one with the first failing reason, and aggregate the rest
into daily flows per site and product.

Scale notes: the only shuffles over the full log are the one keyed by
``movement_id``, into tasks of a bounded number of rows, and the daily
aggregation.  That one is keyed by site, product and day, so a site holding a
large share of the log never lands in one task.  Dimension lookups are
semi-joins that Spark broadcasts when the dimension is small and sort-merges
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END, PERIOD_START
from stockledger.functions.text import normalized_type
from stockledger.session import tasks_for

# Columns of the log that validation and daily flows need.
FLOW_INPUTS = ("movement_id", "warehouse_id", "product_id", "movement_type", "quantity", "event_time", "recorded_at")
# Log rows that one task reduces to one version each.
VERSIONS_EACH = 250_000
FLOW_TYPES = ("SHIP", "PROD", "RECV")
KNOWN_TYPES = ("SHIP", "PROD", "RECV", "ADJ")

# Reasons a current movement is rejected, in the order they are checked.
REASONS = (
    "unknown_type",
    "null_quantity",
    "bad_quantity",
    "null_product",
    "unknown_site",
    "unknown_product",
    "out_of_period",
)


def _first_version(log: DataFrame, order: Column) -> DataFrame:
    """The first row of each ``movement_id`` in the given order.

    The log is dealt out by movement to so many tasks that each sorts a bounded
    number of rows.  Copies are dropped as they arrive, so a movement that was
    resent very often takes no more memory than others.
    """
    tasks = tasks_for(log.sparkSession, log.count(), VERSIONS_EACH)
    versions = log.repartition(tasks, "movement_id").distinct()
    ranked = versions.withColumn("_version", F.row_number().over(Window.partitionBy("movement_id").orderBy(order)))
    return ranked.where("_version = 1").drop("_version")


def current_movements(log: DataFrame) -> DataFrame:
    """Keep, per ``movement_id``, the row with the latest ``recorded_at``.

    Rows sharing ``movement_id`` and ``recorded_at`` are resent copies, so any
    one of them stands for the group.  One shuffle on ``movement_id``, of all
    columns of ``log``: select those that are needed before.
    """
    return _first_version(log, F.col("recorded_at").desc())


def earliest_movements(log: DataFrame) -> DataFrame:
    """Keep, per ``movement_id``, the row with the earliest ``recorded_at``."""
    return _first_version(log, F.col("recorded_at").asc())


def _in_period(event_time: str, start: dt.date, end: dt.date):
    d = F.to_date(F.col(event_time))
    return d.between(F.lit(start), F.lit(end))


def with_reason(
    current: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Add ``type`` (normalised movement type) and ``reason`` (null when valid).

    ``reason`` is the first failing check of :data:`REASONS`.  Site and product
    must exist in the dimensions by exact text.
    """
    site_ids = warehouses.select(F.col("id").alias("_site")).distinct()
    product_ids = products.select(F.col("id").alias("_product")).distinct()
    df = (
        current.withColumn("type", normalized_type("movement_type"))
        .join(site_ids, F.col("warehouse_id") == F.col("_site"), "left")
        .join(product_ids, F.col("product_id") == F.col("_product"), "left")
    )
    t, q = F.col("type"), F.col("quantity")
    reason = (
        F.when(~t.isin(*KNOWN_TYPES), "unknown_type")
        .when(q.isNull(), "null_quantity")
        .when((t != "ADJ") & (q <= 0), "bad_quantity")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_site").isNull(), "unknown_site")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(~_in_period("event_time", start, end), "out_of_period")
    )
    return df.withColumn("reason", reason).drop("_site", "_product")


def valid_movements(
    current: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    types: tuple[str, ...] = FLOW_TYPES,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Current movements that pass validation, restricted to ``types``.

    Adds ``type`` and ``date`` (event date).  Non-adjustments need a positive
    quantity; adjustments need a non-null one and keep their sign.
    """
    t, q = F.col("type"), F.col("quantity")
    quantity_ok = F.when(t == "ADJ", q.isNotNull()).otherwise(q > 0)
    site_ids = warehouses.select(F.col("id").alias("warehouse_id"))
    product_ids = products.select(F.col("id").alias("product_id"))
    return (
        current.withColumn("type", normalized_type("movement_type"))
        .where(t.isin(*types) & quantity_ok & _in_period("event_time", start, end))
        .join(site_ids, "warehouse_id", "left_semi")
        .join(product_ids, "product_id", "left_semi")
        .withColumn("date", F.to_date("event_time"))
    )


def daily_flows(valid: DataFrame, with_adjustments: bool = False, tasks: int | None = None) -> DataFrame:
    """Sum valid quantities per site, product and event date, one column per type.

    Output: ``warehouse_id, product_id, date, units_shipped, units_produced,
    units_received[, units_adjusted], n_movements``.  With ``tasks``, movements
    are dealt out by site, product and day to that many tasks, each of which
    then holds its share of the sums only.
    """
    keys = ["warehouse_id", "product_id", "date"]
    if tasks:
        valid = valid.repartition(tasks, *keys)
    q = F.col("quantity").cast("long")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("type") == kind, q)), F.lit(0).cast("long"))

    aggs = [
        total("SHIP").alias("units_shipped"),
        total("PROD").alias("units_produced"),
        total("RECV").alias("units_received"),
    ]
    if with_adjustments:
        aggs.append(total("ADJ").alias("units_adjusted"))
    aggs.append(F.count(F.lit(1)).alias("n_movements"))
    return valid.groupBy(*keys).agg(*aggs)
