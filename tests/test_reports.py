"""Report edge cases: rounding ties, double rounding, quarter gaps and the calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockledger.operators import reports as R
from stockledger.operators import star as S

LEDGER = (
    "date string, quarter string, warehouse_id string, product_id string, units_received int, "
    "units_produced int, units_shipped int, closing_stock int, reorder_flag boolean, capacity_utilization_pct double"
)


def _sites(spark):
    return spark.createDataFrame(
        [("W1", "North", "s", "c", "p", "10", "active", 2020), ("W2", "North", "s", "c", "p", "5", "active", 2020)],
        "id string, name string, state string, country string, Product string, capacity_gwh string, status string, opened_year int",
    )


def _products(spark):
    return spark.createDataFrame(
        [("P1", "Pack", "t", 13.5, 0.1)], "id string, name string, type string, capacity_kWh double, unit_weight_tons double"
    )


def test_reorder_share_rounds_tie_up(spark):
    rows = [("2024-01-%02d" % (i % 28 + 1), "Q1 2024", "W1", "P1", 0, 0, 0, 0, i < 23, 0.0) for i in range(80)]
    out = R.reorder_frequency(spark.createDataFrame(rows, LEDGER), _sites(spark)).first()
    assert (out.total_days, out.reorder_days, out.reorder_pct) == (80, 23, 28.8)


def test_mean_is_not_rounded_twice(spark):
    rows = [("2024-01-01", "Q1 2024", "W1", "P1", 0, 0, 100 if i == 0 else 0, 0, False, 0.0) for i in range(2001)]
    out = R.monthly_shipments(spark.createDataFrame(rows, LEDGER), _sites(spark)).first()
    assert out.total_shipped == 100 and out.avg_daily_shipped == 0.0


def test_sites_sharing_a_name_merge(spark):
    rows = [("2024-01-01", "Q1 2024", w, "P1", 0, 5, 4, 0, True, 0.0) for w in ("W1", "W2", "W9")]
    out = R.production_gap(spark.createDataFrame(rows, LEDGER), _sites(spark)).collect()
    assert len(out) == 1 and out[0].total_shipped == 8 and out[0].surplus_pct == 25.0


def test_idle_site_has_null_surplus_and_no_weekday_rows(spark):
    rows = [("2024-01-0%d" % d, "Q1 2024", "W1", "P1", 0, 0, 0, 0, False, 0.0) for d in range(1, 8)]
    df = spark.createDataFrame(rows, LEDGER)
    assert R.production_gap(df, _sites(spark)).first().surplus_pct is None
    assert R.weekday_weekend(df, _sites(spark)).count() == 0
    assert R.top_shipment_days(df, _sites(spark), _products(spark)).count() == 0


def test_growth_needs_adjacent_known_quarters(spark):
    shipped = {"Q4 2024": 100, "Q1 2025": 150, "Q3 2025": 90, "Q4 2025": 0, "Q1 2026": 40}
    rows = [("2024-01-01", q, "W1", "P1", 0, 0, s, 0, False, 0.0) for q, s in shipped.items()]
    targets = spark.createDataFrame(
        [("R", q[:2], int(q[3:]), Decimal("1.00")) for q in shipped] + [("R", "Q2", 2025, Decimal("1.00"))],
        "region string, quarter string, year int, GWh decimal(10,2)",
    )
    out = {r.current_quarter: r.qoq_growth_pct for r in R.qoq_growth(spark.createDataFrame(rows, LEDGER), _products(spark), targets).collect()}
    assert out == {"Q1 2025": 50.0, "Q4 2025": -100.0, "Q1 2026": None}


def test_calendar_attributes(spark):
    rows = [(d, "Q1 2024", "W1", "P1", 0, 0, 0, 0, False, 0.0) for d in ("2024-12-30", "2024-02-29", "2024-13-01", "24-1-1")]
    dims = {r.date_key: r for r in S.dim_date(spark.createDataFrame(rows, LEDGER)).collect()}
    assert set(dims) == {"2024-12-30", "2024-02-29"}
    a = dims["2024-12-30"]
    assert (a.year, a.week_of_year, a.day_of_week, a.day_name, a.month_name) == (2024, 1, 0, "Monday", "December")
    b = dims["2024-02-29"]
    assert (b.week_of_year, b.day_of_week, b.is_month_end, b.is_weekend) == (9, 3, True, False)
    assert b.full_date == dt.date(2024, 2, 29) and b.quarter_label == "Q1 2024"


def test_inventory_value_uses_last_date(spark):
    rows = [
        ("2026-03-30", "Q1 2026", "W1", "P1", 0, 0, 0, 10, False, 0.0),
        ("2026-03-31", "Q1 2026", "W1", "P1", 0, 0, 0, 204, False, 0.0),
        ("2026-03-31", "Q1 2026", "W1", "P1", 0, 0, 0, 200, False, 0.0),
    ]
    out = R.inventory_value(spark.createDataFrame(rows, LEDGER), _sites(spark), _products(spark)).first()
    assert out.stock_units == 204 and out.value_usd == 204 * 13.5 * 290


def test_report_parameters(spark):
    rows = [
        ("2025-12-31", "Q4 2025", "W1", "P1", 0, 0, 4, 10, True, 50.0),
        ("2026-03-31", "Q1 2026", "W1", "P1", 0, 0, 2, 20, False, 100.0),
    ]
    df = spark.createDataFrame(rows, LEDGER)
    latest = R.health_scorecard(df, _sites(spark), _products(spark)).first()
    assert (latest.avg_stock, latest.days_below_safety, latest.avg_daily_shipments) == (20.0, 0, 2.0)
    earlier = R.health_scorecard(df, _sites(spark), _products(spark), quarter="Q4 2025").first()
    assert (earlier.avg_stock, earlier.days_below_safety, earlier.avg_util_pct) == (10.0, 1, 50.0)
    as_of = R.inventory_value(df, _sites(spark), _products(spark), cost_per_kwh="100", as_of="2026-01-15").first()
    assert as_of.stock_units == 10 and as_of.value_usd == 10 * 13.5 * 100
