"""Target split, site allocation and exact daily spreading."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from stockledger.operators import planning as P


def _spread(spark, total, weights):
    rows = [("r", dt.date(2024, 1, 1) + dt.timedelta(days=i), total, w) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "run string, date date, total long, w double")
    return [r.units for r in P.distribute_total(df, ["run"], "total", "w", "units").orderBy("date").collect()]


def test_spread_edges(spark):
    assert _spread(spark, 10, [1.0, 1.0, 1.0]) == [4, 3, 3]
    assert _spread(spark, 10, [1.0] * 4) == [4, 2, 2, 2]
    assert _spread(spark, 6, [1.0] * 10) == [-3] + [1] * 9
    assert _spread(spark, 11, [1.0, -5.0]) == [10, 1]
    assert _spread(spark, 0, [1.0, 2.0, 3.0]) == [0, 0, 0]
    assert _spread(spark, 10, [None, 1.0]) == [1, 9]


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 100_000), st.lists(st.floats(-2, 3, allow_nan=False), min_size=1, max_size=92))
def test_spread_sums_to_total(spark, total, weights):
    assert sum(_spread(spark, total, weights)) == total


def _scenario(spark):
    targets = spark.createDataFrame(
        [("R", "Q1", 2024, Decimal("4.10")), ("R", "Q1", 2025, Decimal("10.40")), ("R", "Q1", 2025, Decimal("10.40"))],
        "region string, quarter string, year int, GWh decimal(10,2)",
    )
    mix = spark.createDataFrame(
        [("PRD-01", "grid", Decimal("0.9000")), ("PRD-03", "home", Decimal("0.1000"))],
        "product_id string, line string, share decimal(5,4)",
    )
    products = spark.createDataFrame(
        [("PRD-01", "A", "t", 3900.0, 1.0), ("PRD-03", "B", "t", 13.5, 1.0)],
        "id string, name string, type string, capacity_kWh double, unit_weight_tons double",
    )
    routes = spark.createDataFrame(
        [
            ("R", "PRD-01", "WH-01", 1, Decimal("0.6700"), 2022),
            ("R", "PRD-01", "WH-02", 2, Decimal("0.3300"), 2025),
            ("R", "PRD-03", "WH-03", 1, Decimal("1.0000"), 2019),
        ],
        "region string, product_id string, warehouse_id string, priority int, share decimal(5,4), active_from_year int",
    )
    return targets, mix, products, routes


def test_split_and_allocate_published_figures(spark):
    targets, mix, products, routes = _scenario(spark)
    units = P.split_targets(targets, mix, products)
    got = {(r.quarter_label, r.product_id): r.units for r in units.collect()}
    assert got[("Q1 2024", "PRD-01")] == 946
    assert got[("Q1 2024", "PRD-03")] == 30370
    assert got[("Q1 2025", "PRD-01")] == 2400
    assert len(got) == 4  # the resent target row counts once
    alloc = {(r.quarter_label, r.warehouse_id): r.units_shipped for r in P.allocate_to_sites(units, routes).collect()}
    assert alloc[("Q1 2024", "WH-01")] == 946 and alloc[("Q1 2024", "WH-02")] == 0
    assert alloc[("Q1 2025", "WH-01")] == 1608 and alloc[("Q1 2025", "WH-02")] == 792
    assert alloc[("Q1 2025", "WH-03")] == 77037


def test_plan_totals_truncate(spark):
    df = spark.createDataFrame([(2169,)], "units_shipped long")
    row = P.plan_totals(df).first()
    assert (row.total_produced, row.total_received) == (2277, 2385)
