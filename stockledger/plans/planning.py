"""Planning queries: quarterly regional targets to exact daily plans and a plan ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.operators import ledger as L
from stockledger.operators import planning as P
from stockledger.operators import quality as Q
from stockledger.operators import star as S
from stockledger.session import output_dir
from stockledger.sources.csv import csv_scan, csv_sink
from stockledger.sources.tables import read_input

log = logging.getLogger(__name__)

RUN = ["region", "warehouse_id", "product_id", "quarter_label"]

PLAN_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("units_received", T.IntegerType()),
        T.StructField("units_produced", T.IntegerType()),
        T.StructField("units_shipped", T.IntegerType()),
        T.StructField("closing_stock", T.IntegerType()),
        T.StructField("reorder_flag", T.BooleanType()),
        T.StructField("capacity_utilization_pct", T.DoubleType()),
    ]
)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    targets, mix, products = (read_input(spark, data_dir, n) for n in ("quarterly_deployments", "product_mix", "products"))
    return P.split_targets(targets, mix, products)


def split_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's quarterly target split across product lines, in GWh and whole units."""
    return _split(spark, data_dir).select(
        "region",
        "quarter_label",
        "product_id",
        F.col("line_gwh").cast("double").alias("gwh"),
        F.col("units").cast("long").alias("units"),
    )


def _allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.allocate_to_sites(_split(spark, data_dir), read_input(spark, data_dir, "routes"))


def allocate_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's quarterly product units allocated over its routed sites."""
    return _allocation(spark, data_dir).select(
        "region", "quarter_label", "product_id", "warehouse_id", F.col("units_shipped").cast("long")
    )


def daily_plan(allocation: DataFrame, weights: DataFrame) -> DataFrame:
    """Spread each run's shipped, produced and received totals over its quarter's days.

    ``allocation`` has one row per run (region, quarter, product, site) with
    ``year``, ``quarter`` and ``units_shipped``; ``weights`` has one weight
    column per flow per site, product and date (resent copies are dropped).
    All three spreads share one run partitioning and one date sort.
    """
    runs = P.plan_totals(allocation.withColumnRenamed("units_shipped", "total_shipped").withColumn(
        "units_shipped", F.col("total_shipped")))
    days = P.quarter_days(runs)
    w = weights.distinct()
    df = days.join(w, ["date", "warehouse_id", "product_id"], "left")
    for total, weight, out in (
        ("total_shipped", "w_shipped", "units_shipped"),
        ("total_produced", "w_produced", "units_produced"),
        ("total_received", "w_received", "units_received"),
    ):
        df = df.drop(out) if out in df.columns else df
        df = P.distribute_total(df, RUN, total, weight, out)
    return df


def plan_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily planned shipped, produced and received units per region, site, product and date."""
    plan = daily_plan(_allocation(spark, data_dir), read_input(spark, data_dir, "daily_weights"))
    return plan.select(
        "region", "date", "warehouse_id", "product_id",
        F.col("units_shipped").cast("long"), F.col("units_produced").cast("long"), F.col("units_received").cast("long"),
    )


def plan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily plan ledger: the plan's flows with floored stock, utilization and alerts."""
    routes = read_input(spark, data_dir, "routes")
    plan = daily_plan(P.allocate_to_sites(_split(spark, data_dir), routes), read_input(spark, data_dir, "daily_weights"))
    # Every planned site-product pair is a route: take the pairs from the (small) routes table,
    # not from the plan, so the plan is neither recomputed nor shuffled for this lookup.
    pairs = routes.select("warehouse_id", "product_id").distinct()
    capacity = L.storage_capacity(
        pairs, read_input(spark, data_dir, "warehouses"), read_input(spark, data_dir, "products")
    )
    # The run's quarter label becomes the ledger's quarter, so the ledger windows reuse the
    # spreading windows' partitioning (region, site, product, quarter).
    flows = plan.select(
        "region", "date", "warehouse_id", "product_id", "units_shipped", "units_produced", "units_received",
        F.col("quarter_label").alias("quarter"),
    )
    ledger = L.daily_ledger(flows, capacity, series=("region", "warehouse_id", "product_id"))
    return ledger.select(
        "region",
        "date",
        "quarter",
        "warehouse_id",
        "product_id",
        F.col("units_received").cast("int"),
        F.col("units_produced").cast("int"),
        F.col("units_shipped").cast("int"),
        F.col("closing_stock").cast("int"),
        "reorder_flag",
        "capacity_utilization_pct",
    )


def plan_targets_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn regional quarterly targets into a daily plan ledger and write it out.

    The ledger is written as a header CSV file set (replacing earlier output)
    and read back under its declared schema; the run's profile (rows, first
    and last date, sites) and shipped control totals per quarter and site are
    written beside it.  Returns the ledger as read back.
    """
    for name in ("quarterly_deployments", "product_mix", "routes", "products", "warehouses", "daily_weights"):
        read_input(spark, data_dir, name, in_order=True)
    root = f"{output_dir(spark)}/plan_targets_to_ledger"
    csv_sink(plan_ledger(spark, data_dir), f"{root}/ledger")
    written = csv_scan(spark, f"{root}/ledger", PLAN_LEDGER_SCHEMA)
    as_text = written.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    Q.ledger_profile(as_text).write.mode("overwrite").parquet(f"{root}/profile")
    Q.shipped_control_totals(as_text).write.mode("overwrite").parquet(f"{root}/control_totals")
    return written


def check_planning_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the planning inputs that break a constraint or contradict another table, per rule."""
    names = ("quarterly_deployments", "product_mix", "routes", "products", "warehouses")
    return Q.check_planning_inputs(*(read_input(spark, data_dir, n) for n in names))


def dim_quarterly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target dimension: label, total energy, and energy and units per product line."""
    targets, mix, products = (read_input(spark, data_dir, n) for n in ("quarterly_deployments", "product_mix", "products"))
    return S.dim_quarterly_targets(targets, mix, products)
