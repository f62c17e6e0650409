"""Forecasting and re-planning queries over the movement log and the targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END
from stockledger.operators import analytics as A
from stockledger.operators import forecast as FC
from stockledger.operators import planning as P
from stockledger.sources.tables import read_input


def _movement_inputs(spark: SparkSession, data_dir: str):
    return tuple(read_input(spark, data_dir, n) for n in ("stock_movements", "warehouses", "products"))


def shipment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units shipped forecast for next quarter per site and product."""
    return FC.shipment_forecast(A.movement_flows(*_movement_inputs(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments of every past quarter against the forecast from earlier history only."""
    return FC.forecast_backtest(A.movement_flows(*_movement_inputs(spark, data_dir)))


def quarter_end_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of cover at each quarter's end: closing stock over the next quarter's forecast."""
    return FC.quarter_end_cover(A.movement_ledger(*_movement_inputs(spark, data_dir)))


def planning_units(targets: DataFrame, mix: DataFrame, products: DataFrame, quarter: str, year: int) -> DataFrame:
    """Units per region and mix product for the planning quarter.

    A region without a target for that quarter carries its latest target forward.
    """
    split = P.split_targets(targets, mix, products).withColumn(
        "_idx", F.col("year") * 4 + F.substring("quarter", 2, 1).cast("int")
    )
    wanted = year * 4 + int(quarter[1])
    latest = Window.partitionBy("region", "product_id").orderBy(F.col("_idx").desc())
    chosen = split.where(F.col("_idx") <= wanted).withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return chosen.select(
        "region",
        F.lit(f"{quarter} {year}").alias("quarter_label"),
        F.lit(year).alias("year"),
        "product_id",
        "units",
    )


def demand_driven_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next quarter's site allocation from forecast demand and current stock."""
    log, sites, products = _movement_inputs(spark, data_dir)
    targets, mix, routes = (read_input(spark, data_dir, n) for n in ("quarterly_deployments", "product_mix", "routes"))
    first, _ = FC.next_quarter(PERIOD_END)
    quarter, year = f"Q{(first.month - 1) // 3 + 1}", first.year
    ledger = A.movement_ledger(log, sites, products)
    flows = ledger.select("warehouse_id", "product_id", "date", "units_shipped")
    forecast = (
        FC.shipment_forecast(flows)
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("forecast_units").alias("forecast_units"))
    )
    stock = ledger.where(F.col("date") == F.lit(PERIOD_END)).select(
        "warehouse_id", "product_id", F.col("closing_stock").alias("current_stock")
    )
    units = planning_units(targets, mix, products, quarter, year)
    return FC.demand_driven_replan(units, routes, forecast, stock)
