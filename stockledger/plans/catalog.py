"""All runnable queries by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockledger.plans import cycle, forecast, io, movements, planning, positions, reports, star, streams

_NAMES = {
    planning: ["split_targets", "allocate_to_sites", "plan_to_daily", "plan_targets_to_ledger", "dim_quarterly_targets", "check_planning_inputs"],
    star: [
        "load_star_schema", "dim_warehouse", "dim_product", "dim_date", "fact_daily_inventory", "calendar_sort_keys",
        "surrogate_key", "check_primary_key", "check_foreign_keys", "check_not_null", "check_domains",
        "table_row_counts", "ledger_profile", "shipped_control_totals", "load_verification", "add_quarter_to_star",
    ],
    reports: [
        "target_attainment", "monthly_shipments", "utilization_summary", "reorder_frequency", "production_gap", "receipts_vs_production",
        "weekday_weekend", "top_shipment_days", "qoq_growth", "health_scorecard", "site_throughput",
        "inventory_value", "alert_share", "qoq_energy_growth",
    ],
    movements: [
        "movements_to_daily_ledger", "daily_movement_flows", "quarantine_bad_movements", "late_movement_audit",
        "duplicate_movement_audit", "ledger_snapshot_reconciliation", "stockout_shortfall", "reorder_streaks",
        "rolling_safety_stock_alerts", "inventory_turnover", "quarter_end_inventory_value", "minimum_opening_stock",
        "safety_days_search", "alert_rule_comparison", "unusual_shipment_days", "approx_shipment_quantiles",
        "weekday_profile", "product_mix_drift", "approx_distinct_documents", "plan_vs_actual_shipments",
        "storage_capacity", "days_of_cover", "restate_ledger",
    ],
    io: ["ledger_csv_round_trip", "upsert_current_movements", "refresh_reports", "refresh_dashboard"],
    streams: ["stream_daily_flows", "stream_reorder_alerts", "stream_hourly_site_shipments"],
    cycle: ["run_planning_cycle", "run_nightly_update"],
    positions: [
        "daily_operations_board", "stock_age", "production_stop_cover", "plan_stock_transfers", "weekday_plan_weights", "route_share_drift",
    ],
    forecast: ["shipment_forecast", "demand_driven_replan", "forecast_backtest", "quarter_end_cover"],
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module, names in _NAMES.items() for name in names
}
