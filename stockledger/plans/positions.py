"""Queries on stock positions, and on what the movement log says about plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import feedback, positions
from stockledger.operators import movements as M
from stockledger.operators.ledger import series_tasks
from stockledger.plans.movements import movement_ledger
from stockledger.sources.tables import read_input, read_inputs


def _valid_movements(spark: SparkSession, data_dir: str, types: tuple[str, ...] = M.FLOW_TYPES) -> DataFrame:
    log, sites, kinds = read_inputs(spark, data_dir, "stock_movements", "warehouses", "products")
    return M.valid_movements(M.current_movements(log.select(*M.FLOW_INPUTS)), sites, kinds, types=types)


def daily_operations_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and product on the last day: stock, alert and its length, and last week's flows."""
    return positions.operations_board(movement_ledger(spark, data_dir))


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and age of the units on hand per site and product on the last day."""
    return positions.stock_age(movement_ledger(spark, data_dir), read_input(spark, data_dir, "products"))


def production_stop_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, product and quarter, how long stock would have lasted had production stopped."""
    return positions.production_stop_cover(movement_ledger(spark, data_dir))


def plan_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units to send between sites so that those below their safety stock are filled up."""
    return positions.stock_transfers(movement_ledger(spark, data_dir))


def weekday_plan_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plan weights for the second quarter of 2026 from the weekday pattern of the movement log."""
    tasks = series_tasks(*read_inputs(spark, data_dir, "warehouses", "products"))
    flows = M.daily_flows(_valid_movements(spark, data_dir), tasks=tasks)
    return feedback.weekday_weights(flows, read_input(spark, data_dir, "routes"), dt.date(2026, 4, 1), dt.date(2026, 6, 30))


def route_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's actual share of its region's shipments per quarter against its planned share."""
    return feedback.route_share_drift(_valid_movements(spark, data_dir, ("SHIP",)), read_input(spark, data_dir, "routes"))
