"""Reference SQL by query name, for checking queries against DuckDB over the same tables."""

from __future__ import annotations

from stockledger.plans import movements_sql as M
from stockledger.plans import planning_sql as P
from stockledger.plans import reports_sql as R
from stockledger.plans import star_sql as S
from stockledger.plans.sqltext import VALID_MOVEMENTS


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the input tables registered as views under their names."""
    plan_vs_actual = "WITH " + P._ALLOCATION + "," + VALID_MOVEMENTS + M.PLAN_VS_ACTUAL_SHIPMENTS_SQL_BODY
    return {
        **R.STANDARD_REPORTS_SQL,
        "refresh_reports": R.REFRESH_REPORTS_SQL,
        "refresh_dashboard": S.REFRESH_DASHBOARD_SQL,
        "site_throughput": R.SITE_THROUGHPUT_SQL,
        "inventory_value": R.INVENTORY_VALUE_SQL,
        "alert_share": R.ALERT_SHARE_SQL,
        "qoq_energy_growth": R.QOQ_ENERGY_GROWTH_SQL,
        "check_primary_key": S.CHECK_PRIMARY_KEY_SQL,
        "check_foreign_keys": S.CHECK_FOREIGN_KEYS_SQL,
        "check_not_null": S.CHECK_NOT_NULL_SQL,
        "check_domains": S.CHECK_DOMAINS_SQL,
        "table_row_counts": S.TABLE_ROW_COUNTS_SQL,
        "ledger_profile": S.LEDGER_PROFILE_SQL,
        "shipped_control_totals": S.SHIPPED_CONTROL_TOTALS_SQL,
        "load_verification": S.LOAD_VERIFICATION_SQL,
        "dim_date": S.DIM_DATE_SQL,
        "calendar_sort_keys": S.CALENDAR_SORT_KEYS_SQL,
        "surrogate_key": S.SURROGATE_KEY_SQL,
        "load_star_schema": S.LOAD_STAR_SCHEMA_SQL,
        "ledger_csv_round_trip": S.LEDGER_CSV_ROUND_TRIP_SQL,
        "dim_quarterly_targets": S.DIM_QUARTERLY_TARGETS_SQL,
        "split_targets": P.SPLIT_TARGETS_SQL,
        "allocate_to_sites": P.ALLOCATE_TO_SITES_SQL,
        "plan_to_daily": P.PLAN_TO_DAILY_SQL,
        "plan_targets_to_ledger": P.PLAN_TARGETS_TO_LEDGER_SQL,
        "movements_to_daily_ledger": M.MOVEMENTS_TO_DAILY_LEDGER_SQL,
        "daily_movement_flows": M.DAILY_MOVEMENT_FLOWS_SQL,
        "quarantine_bad_movements": M.QUARANTINE_BAD_MOVEMENTS_SQL,
        "late_movement_audit": M.LATE_MOVEMENT_AUDIT_SQL,
        "duplicate_movement_audit": M.DUPLICATE_MOVEMENT_AUDIT_SQL,
        "ledger_snapshot_reconciliation": M.LEDGER_SNAPSHOT_RECONCILIATION_SQL,
        "stockout_shortfall": M.STOCKOUT_SHORTFALL_SQL,
        "reorder_streaks": M.REORDER_STREAKS_SQL,
        "rolling_safety_stock_alerts": M.ROLLING_SAFETY_STOCK_ALERTS_SQL,
        "inventory_turnover": M.INVENTORY_TURNOVER_SQL,
        "quarter_end_inventory_value": M.QUARTER_END_INVENTORY_VALUE_SQL,
        "minimum_opening_stock": M.MINIMUM_OPENING_STOCK_SQL,
        "safety_days_search": M.SAFETY_DAYS_SEARCH_SQL,
        "alert_rule_comparison": M.ALERT_RULE_COMPARISON_SQL,
        "unusual_shipment_days": M.UNUSUAL_SHIPMENT_DAYS_SQL,
        "weekday_profile": M.WEEKDAY_PROFILE_SQL,
        "product_mix_drift": M.PRODUCT_MIX_DRIFT_SQL,
        "plan_vs_actual_shipments": plan_vs_actual,
        "stream_daily_flows": M.STREAM_DAILY_FLOWS_SQL,
        "stream_reorder_alerts": M.STREAM_REORDER_ALERTS_SQL,
        "stream_hourly_site_shipments": M.STREAM_HOURLY_SITE_SHIPMENTS_SQL,
        "upsert_current_movements": M.UPSERT_CURRENT_MOVEMENTS_SQL,
        "dim_warehouse": S.DIM_WAREHOUSE_SQL,
        "dim_product": S.DIM_PRODUCT_SQL,
        "fact_daily_inventory": S.FACT_DAILY_INVENTORY_SQL,
        "storage_capacity": M.STORAGE_CAPACITY_SQL,
        "days_of_cover": M.DAYS_OF_COVER_SQL,
    }
