"""Dashboard figures: subtotals, stock that isn't summed over time, and replaced outputs."""

from __future__ import annotations

from decimal import Decimal

from stockledger.operators.dashboard import dashboard_rows
from stockledger.plans import io, star
from stockledger.session import output_dir
from stockledger.sources.store import read_published

LEDGER = (
    "date string, quarter string, warehouse_id string, product_id string, units_produced long, units_shipped long, "
    "closing_stock long, reorder_flag boolean, capacity_utilization_pct double"
)


def test_subtotals_by_hand(spark):
    facts = spark.createDataFrame(
        [
            ("2024-01-01", "Q1 2024", "A", "x", 5, 10, 70, True, 10.004),
            ("2024-03-31", "Q1 2024", "A", "x", 5, 20, 50, False, 20.0),
            ("2024-03-31", "Q1 2024", "A", "x", 0, 0, 60, True, 30.0),
            ("2024-02-01", "Q1 2024", "B", "y", 1, 1, 8, False, 40.0),
            ("2024-04-01", "Q2 2024", "A", "x", 2, 3, 40, False, 50.0),
        ],
        LEDGER,
    )
    products = spark.createDataFrame([("x", "X", 10.0), ("y", "Y", 0.5)], "id string, name string, capacity_kWh double")
    goal = ("north", "Q1", 2024, Decimal("2.50"))
    targets = spark.createDataFrame(
        [goal, goal, ("south", "Q1", 2024, Decimal("1.00")), ("north", "Q3", 2024, Decimal("9.00"))],
        "region string, quarter string, year int, GWh decimal(10,2)",
    )
    rows = dashboard_rows(facts, products, targets, cost_per_kwh=2).collect()
    found = {(r.quarter_label, r.warehouse_id, r.product_id): r for r in rows}
    assert len(found) == len(rows) == 7 + 4 + 7
    total, first = found[None, None, None], found["Q1 2024", None, None]
    # Over all quarters only the latest stock of each site's product counts: 40 of x, 8 of y.
    assert total.stock_usd == (40 * 10 + 8 * 0.5) * 2 and first.stock_usd == (60 * 10 + 8 * 0.5) * 2
    assert abs(total.shipped_gwh - 330.5 / 1e6) < 1e-15 and abs(first.produced_gwh - 100.5 / 1e6) < 1e-15
    assert (total.target_gwh, first.target_gwh, found["Q2 2024", None, None].target_gwh) == (3.5, 3.5, None)
    assert found["Q1 2024", "A", None].target_gwh is None and first.alert_days == 2
    assert found["Q1 2024", "A", "x"].avg_utilization_pct == 20.0


def test_figures_and_calendar_are_published_together(spark, data_dirs):
    data_dir = data_dirs["sf0.001"]
    held = io.refresh_dashboard(spark, data_dir)
    n_rows = held.count()
    assert io.refresh_dashboard(spark, data_dir).count() == n_rows == held.count()
    location = f"{output_dir(spark)}/dashboard/{io.data_key(data_dir)}"
    assert read_published(spark, location, "calendar").count() == star.calendar_sort_keys(spark, data_dir).count()
