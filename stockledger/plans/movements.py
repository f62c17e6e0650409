"""Queries over the raw movement log: ledger, audits, reconciliations and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import quarter_label
from stockledger.functions.numeric import round_ratio
from stockledger.operators import analytics as A
from stockledger.operators import ledger as L
from stockledger.operators import movements as M
from stockledger.operators import planning as P
from stockledger.operators.restatement import restate
from stockledger.session import new_run_dir, output_dir, tasks_for
from stockledger.sources.tables import read_input

# Log rows that one task of the duplicate audit holds.
MOVEMENTS_EACH = 500_000


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "stock_movements"),
        read_input(spark, data_dir, "warehouses"),
        read_input(spark, data_dir, "products"),
    )


def movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The floored daily ledger from the movement log, with working columns."""
    return A.movement_ledger(*_inputs(spark, data_dir))


def _current_valid(spark: SparkSession, data_dir: str, types=M.FLOW_TYPES) -> DataFrame:
    log, sites, kinds = _inputs(spark, data_dir)
    return M.valid_movements(M.current_movements(log.select(*M.FLOW_INPUTS)), sites, kinds, types=types)


def movements_to_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ledger from the movement log and write it, partitioned by quarter.

    The log is reduced to current versions and classified once, and that
    table is written (one shuffle of the log, and a lineage cut).  Invalid
    versions go to a quarantine output with their reason; the ledger is built
    from the valid ones.  Outputs are replaced on rerun; the ledger is
    returned as read back.
    """
    log, sites, kinds = _inputs(spark, data_dir)
    root = f"{output_dir(spark)}/movements_to_daily_ledger"
    current = M.current_movements(log.drop("note", "reference"))
    M.with_reason(current, sites, kinds).write.mode("overwrite").parquet(f"{root}/classified")
    classified = spark.read.parquet(f"{root}/classified")
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    ledger = A.ledger_from_current(
        classified.where(F.col("reason").isNull()).drop("type", "reason"), sites, kinds
    ).select(*A.LEDGER_COLUMNS)
    # The ledger is partitioned by series; each task writes one sorted file per quarter it holds.
    (
        ledger.sortWithinPartitions("quarter", "warehouse_id", "product_id", "date")
        .write.mode("overwrite")
        .partitionBy("quarter")
        .parquet(f"{root}/ledger")
    )
    return spark.read.parquet(f"{root}/ledger").select(*A.LEDGER_COLUMNS)


def daily_movement_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipped, produced, received and net adjusted units per site and product."""
    valid = _current_valid(spark, data_dir, types=M.KNOWN_TYPES)
    tasks = L.series_tasks(*_inputs(spark, data_dir)[1:])
    return M.daily_flows(valid, with_adjustments=True, tasks=tasks).select(
        "warehouse_id", "product_id", "date", "units_shipped", "units_produced",
        "units_received", "units_adjusted", "n_movements",
    )


def quarantine_bad_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current movement versions failing validation, with the first failing reason."""
    log, sites, kinds = _inputs(spark, data_dir)
    current = M.current_movements(log.select(*M.FLOW_INPUTS))
    return M.with_reason(current, sites, kinds).where(F.col("reason").isNotNull()).select(
        "movement_id", "recorded_at", "reason"
    )


def late_movement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-recorded movements and the worst delay per site and event month."""
    log = (
        read_input(spark, data_dir, "stock_movements")
        .select("movement_id", "recorded_at", "warehouse_id", "event_time")
        .dropDuplicates(["movement_id", "recorded_at"])
    )
    # Times have no zone, so their difference is the same in every session.
    late = F.col("recorded_at") - F.col("event_time")
    longest = F.max(late)
    hours = F.extract(F.lit("DAY"), longest) * 24 + F.extract(F.lit("HOUR"), longest)
    part_hour = F.extract(F.lit("MINUTE"), longest) * 60 + F.extract(F.lit("SECOND"), longest)
    return log.groupBy("warehouse_id", F.date_format("event_time", "yyyy-MM").alias("event_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late > F.expr("INTERVAL '24' HOUR")).alias("n_late"),
        (hours - F.when(part_hour < 0, 1).otherwise(0)).cast("long").alias("max_delay_hours"),
    )


def duplicate_movement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source system: rows, resent copies, distinct movements and corrected movements.

    Rows equal in movement and recording time are copies, so one grouping by
    those feeds every count.  A movement recorded at two or more times is
    corrected, and counts under every source it has rows in.  The log is dealt
    out by movement once, to so many tasks that each holds a bounded number of
    rows, and every step up to the counts by source stays within them.
    """
    log = read_input(spark, data_dir, "stock_movements").select("movement_id", "recorded_at", "source")
    versions = (
        log.repartition(tasks_for(spark, log.count(), MOVEMENTS_EACH), "movement_id")
        .groupBy("movement_id", "recorded_at", "source")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("movement_id")))
    )
    movements = versions.groupBy("movement_id", "source").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), (F.max("_versions") >= 2).alias("_corrected")
    )
    return movements.groupBy("source").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("long").alias("n_resent"),
        F.count(F.lit(1)).alias("n_movements"),
        F.count_if("_corrected").alias("n_corrected"),
    )


def ledger_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped per site, product and quarter: exported ledger against the movement log."""
    snapshot = (
        read_input(spark, data_dir, "daily_inventory")
        .groupBy("warehouse_id", "product_id", F.col("quarter").alias("quarter_label"))
        .agg(F.sum("units_shipped").alias("snapshot_shipped"), F.lit(True).alias("_snap"))
    )
    moved = (
        _current_valid(spark, data_dir, types=("SHIP",))
        .groupBy("warehouse_id", "product_id", quarter_label("date").alias("quarter_label"))
        .agg(F.sum("quantity").alias("movement_shipped"))
    )
    keys = ["warehouse_id", "product_id", "quarter_label"]
    out = snapshot.join(moved, keys, "full_outer")
    snap = F.when(F.col("_snap").isNull(), F.lit(0)).otherwise(F.col("snapshot_shipped")).cast("long")
    mov = F.coalesce(F.col("movement_shipped"), F.lit(0)).cast("long")
    return out.select(*keys, snap.alias("snapshot_shipped"), mov.alias("movement_shipped"), (snap - mov).alias("diff"))


def stockout_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor days and units short per site-product-quarter run."""
    return A.stockout_shortfall(movement_ledger(spark, data_dir))


def reorder_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-day reorder alert streaks per site and product."""
    return A.reorder_streaks(movement_ledger(spark, data_dir))


def rolling_safety_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert days under a trailing 28-day demand rule against the fixed quarterly rule."""
    return A.rolling_safety_stock_alerts(movement_ledger(spark, data_dir))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly stock turnover per site and product."""
    return A.inventory_turnover(movement_ledger(spark, data_dir))


def quarter_end_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value held at each quarter end across all sites, at $290 per kWh."""
    products = read_input(spark, data_dir, "products")
    return A.quarter_end_inventory_value(movement_ledger(spark, data_dir), products)


def minimum_opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least opening stock per run that keeps stock off the zero floor."""
    return A.minimum_opening_stock(movement_ledger(spark, data_dir))


def safety_days_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest days-of-cover safety setting per series with alerts on at most 5% of days."""
    return A.safety_days_search(movement_ledger(spark, data_dir))


def alert_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert days and rate under each stock-alert rule."""
    rules = read_input(spark, data_dir, "alert_rules")
    return A.alert_rule_comparison(movement_ledger(spark, data_dir), rules)


def unusual_shipment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-days shipping more than three standard deviations above the series mean."""
    return A.unusual_shipment_days(A.movement_flows(*_inputs(spark, data_dir)))


def approx_shipment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of daily units shipped per series."""
    return A.shipment_quantiles(A.movement_flows(*_inputs(spark, data_dir)))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units shipped per day of week per site over every day of the period."""
    valid = _current_valid(spark, data_dir)
    sites = valid.select("warehouse_id").distinct()
    shipped = valid.where(F.col("type") == "SHIP").select(
        "warehouse_id", "date", F.col("quantity").alias("units_shipped")
    )
    return A.weekday_profile(shipped, sites)


def product_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual share of shipped energy per product line and quarter against the planned mix."""
    shipments = _current_valid(spark, data_dir, types=("SHIP",))
    return A.product_mix_drift(
        shipments, read_input(spark, data_dir, "products"), read_input(spark, data_dir, "product_mix")
    )


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct document references per site and event month.

    One HyperLogLog sketch of 2^14 buckets for each group, in one pass.  Small
    groups come out exact, and large ones within about one percent.
    """
    log = read_input(spark, data_dir, "stock_movements").select("warehouse_id", "event_time", "reference")
    return (
        log.where(F.col("reference").isNotNull())
        .groupBy("warehouse_id", F.date_format("event_time", "yyyy-MM").alias("event_month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("reference", F.lit(14))).alias("n_documents"),
        )
    )


def plan_vs_actual_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned quarterly shipments per site and product against the movement log."""
    targets = read_input(spark, data_dir, "quarterly_deployments")
    mix = read_input(spark, data_dir, "product_mix")
    routes = read_input(spark, data_dir, "routes")
    products = read_input(spark, data_dir, "products")
    alloc = P.allocate_to_sites(P.split_targets(targets, mix, products), routes)
    keys = ["warehouse_id", "product_id", "quarter_label"]
    planned = alloc.groupBy(*keys).agg(F.sum("units_shipped").alias("_planned"))
    actual = (
        _current_valid(spark, data_dir, types=("SHIP",))
        .groupBy("warehouse_id", "product_id", quarter_label("date").alias("quarter_label"))
        .agg(F.sum("quantity").alias("_actual"))
    )
    out = planned.join(actual, keys, "full_outer")
    p = F.coalesce(F.col("_planned"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("_actual"), F.lit(0)).cast("long")
    return out.select(
        *keys,
        p.alias("planned"),
        a.alias("actual"),
        (a - p).alias("gap"),
        round_ratio(a * 100, p, 1).alias("attainment_pct"),
    )


def storage_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage limit in units for every routed site and product."""
    routes, sites, kinds = (read_input(spark, data_dir, n) for n in ("routes", "warehouses", "products"))
    pairs = routes.select("warehouse_id", "product_id").distinct()
    return L.storage_capacity(pairs, sites, kinds).select("warehouse_id", "product_id", "max_storage")


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-product-quarter run of the movement ledger: shipped total, days, safety and opening stock."""
    ledger = movement_ledger(spark, data_dir)
    return ledger.groupBy("warehouse_id", "product_id", F.col("quarter").alias("quarter_label")).agg(
        F.first("run_shipped").alias("run_shipped"),
        F.first("run_days").alias("run_days"),
        F.first("safety_stock").alias("safety_stock"),
        F.first("opening_stock").alias("opening_stock"),
    )


def restate_ledger(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Quarters of the ledger that movements recorded from ``as_of`` on have changed.

    A ledger is stored from the rows recorded before, and the others are then
    applied to it.  See :func:`stockledger.operators.restatement.restate`.
    """
    log, sites, kinds = _inputs(spark, data_dir)
    location = new_run_dir(spark, "restated_ledger")
    earlier = F.col("recorded_at") < F.lit(as_of).cast("timestamp_ntz")
    restate(spark, location, log.where(earlier), sites, kinds)
    return restate(spark, location, log.where(~earlier), sites, kinds)
