"""Physical plans stay JVM-side, avoid cartesian products, prune scans, and don't depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockledger.operators import analytics as A
from stockledger.plans import forecast, movements, planning, reports, star
from stockledger.sources.tables import read_input

ANALYTIC = [
    reports.target_attainment, reports.monthly_shipments, reports.utilization_summary, reports.reorder_frequency,
    reports.production_gap, reports.weekday_weekend, reports.top_shipment_days, reports.qoq_growth,
    reports.health_scorecard, reports.site_throughput, reports.inventory_value, reports.alert_share,
    reports.qoq_energy_growth, movements.daily_movement_flows, movements.quarantine_bad_movements,
    movements.late_movement_audit, movements.duplicate_movement_audit, movements.ledger_snapshot_reconciliation,
    movements.stockout_shortfall, movements.reorder_streaks, movements.rolling_safety_stock_alerts,
    movements.inventory_turnover, movements.quarter_end_inventory_value, movements.minimum_opening_stock,
    movements.safety_days_search, movements.alert_rule_comparison, movements.unusual_shipment_days,
    movements.approx_shipment_quantiles, movements.weekday_profile, movements.product_mix_drift,
    movements.approx_distinct_documents, movements.plan_vs_actual_shipments, planning.split_targets,
    planning.allocate_to_sites, planning.plan_to_daily, planning.dim_quarterly_targets, star.dim_date,
    star.calendar_sort_keys, star.check_primary_key, star.check_foreign_keys, star.check_not_null,
    star.check_domains, star.table_row_counts, star.ledger_profile, star.shipped_control_totals,
    star.load_verification, forecast.shipment_forecast, forecast.demand_driven_replan,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ANALYTIC, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, data_dirs, query):
    # The one allowed: a fixed-size parameter table, sent to where the other rows are.
    plan = _plan(query(spark, data_dirs["sf0.001"])).replace("BroadcastNestedLoopJoin BuildRight, Cross", "")
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__}: {word}"


def test_scan_reads_only_needed_columns(spark, data_dirs):
    plan = _plan(reports.site_throughput(spark, data_dirs["sf0.001"]))
    scans = [line for line in plan.splitlines() if "daily_inventory" in line and "ReadSchema" in line]
    assert scans and all("closing_stock" not in s and "reorder_flag" not in s for s in scans)


def test_no_unpartitioned_window_over_movements(spark, data_dirs):
    plan = _plan(movements.movement_ledger(spark, data_dirs["sf0.001"]))
    assert "SinglePartition" not in plan


def test_ledger_does_not_depend_on_partitioning(spark, data_dirs):
    d = data_dirs["odd"]
    log, sites, kinds = (read_input(spark, d, n) for n in ("stock_movements", "warehouses", "products"))
    cols = ["warehouse_id", "product_id", "date", "closing_stock", "reorder_flag", "capacity_utilization_pct"]
    a = A.movement_ledger(log, sites, kinds).select(*cols)
    b = A.movement_ledger(log.repartition(13, F.rand(7)), sites, kinds).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
