"""Planning checks with a fault for every rule, forecasts of past quarters, and typed numbers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.functions.numeric import mean_parts, rounded_mean, typed_number
from stockledger.operators import forecast as FC
from stockledger.operators import ledger as L
from stockledger.operators import quality as Q


def planning_tables(spark, faulty: bool):
    """Made-up planning inputs, clean or with every fault that the checks know."""
    targets = [("R", "Q1", 2024, D(1)), ("R", "Q2", 2024, D(0))]
    mix = [("P1", "grid", D("0.75")), ("P2", "home", D("0.25"))]
    routes = [("R", "P1", "W1", 1, D("0.6"), 2024), ("R", "P1", "W2", 2, D("0.4"), 2025), ("R", "P2", "W1", 1, D("1"), 2023)]
    products, sites = [("P1", 4000.0), ("P2", 10.0)], [("W1",), ("W2",)]
    if faulty:
        targets += [("R", "Q1", 2024, D(2)), ("R", "Q9", 2024, D(1)), (None, "Q3", 2024, D(1)), ("R", "Q4", 2023, D(1)), ("S", "Q1", 2024, D("99999999"))]
        mix += [("P2", "home", None), ("P8", "other", D("0.1"))]
        routes += [("T", "P9", "W1", 1, D("1"), 2024), ("T", "P1", "W9", 1, D("0.5"), 2024)]
        products, sites = [*products, ("P1", 4000.0)], [*sites, ("W1",), ("W1",)]
    return (
        spark.createDataFrame(targets, "region string, quarter string, year int, GWh decimal(10,2)"),
        spark.createDataFrame(mix, "product_id string, line string, share decimal(5,4)"),
        spark.createDataFrame(routes, "region string, product_id string, warehouse_id string, priority int, share decimal(5,4), active_from_year int"),
        spark.createDataFrame(products, "id string, capacity_kWh double"),
        spark.createDataFrame(sites, "id string"),
    )


def test_planning_checks_find_each_fault(spark):
    clean = {(r.table_name, r.rule): r.n_rows for r in Q.check_planning_inputs(*planning_tables(spark, False)).collect()}
    assert len(clean) == 14 and not any(clean.values())
    found = {(r.table_name, r.rule): r.n_rows for r in Q.check_planning_inputs(*planning_tables(spark, True)).collect()}
    assert found == {
        ("warehouses", "repeated_key"): 2,
        ("products", "repeated_key"): 1,
        ("quarterly_deployments", "repeated_key"): 1,
        ("quarterly_deployments", "missing_value"): 1,
        ("quarterly_deployments", "bad_quarter"): 1,
        ("quarterly_deployments", "too_many_units"): 1,
        ("quarterly_deployments", "no_open_route"): 5,  # P8 has no route anywhere
        ("product_mix", "repeated_key"): 1,
        ("product_mix", "missing_value"): 1,
        ("product_mix", "unknown_product"): 1,
        ("product_mix", "bad_shares"): 4,
        ("routes", "unknown_product"): 1,
        ("routes", "unknown_site"): 1,
        ("routes", "bad_shares"): 1,
    }


@pytest.fixture(scope="module")
def flows(spark):
    """Daily shipments of a steady, a silent and a varying series over nine quarters."""
    rng, start = np.random.default_rng(1), dt.date(2024, 1, 1)
    days = [start + dt.timedelta(k) for k in range(821)]
    units = {"steady": [7] * 821, "silent": [0] * 821, "varying": (rng.integers(0, 50, 821) + np.arange(821) // 40).tolist()}
    rows = [(name, "P", day, n) for name, found in units.items() for day, n in zip(days, found, strict=True)]
    return spark.createDataFrame(rows, "warehouse_id string, product_id string, date date, units_shipped long")


def test_past_quarters_are_forecast_from_earlier_ones(spark, flows):
    found = {(r.warehouse_id, r.quarter_label): r for r in FC.forecast_backtest(flows).collect()}
    assert len(found) == 24 and ("steady", "Q1 2024") not in found
    for (name, _), row in found.items():
        if name != "varying":
            assert row.forecast_units == row.actual_units and row.forecast_error == 0
    history = [(r.date, r.units_shipped) for r in flows.where("warehouse_id = 'varying'").orderBy("date").collect()]
    index = lambda d: d.year * 4 + (d.month - 1) // 3
    for first, last, label in ((dt.date(2024, 10, 1), dt.date(2024, 12, 31), "Q4 2024"), (dt.date(2026, 1, 1), dt.date(2026, 3, 31), "Q1 2026")):
        past = [(d, n) for d, n in history if d < first]
        quarters = sorted({index(d) for d, _ in past})
        means = [np.mean([n for d, n in past if index(d) == q]) for q in quarters]
        level = np.polyval(np.polyfit(np.array(quarters) - index(first), means, 1), 0)
        usual = np.mean([n for _, n in past])
        factor = [np.mean([n for d, n in past if d.weekday() == k]) / usual for k in range(7)]
        expected = sum(level * factor[(first + dt.timedelta(k)).weekday()] for k in range((last - first).days + 1))
        assert found["varying", label].forecast_units == pytest.approx(expected)
    changed = flows.withColumn("units_shipped", F.when(F.col("date") >= "2025-04-01", 1000).otherwise(F.col("units_shipped")))
    later = {(r.warehouse_id, r.quarter_label): r.forecast_units for r in FC.forecast_backtest(changed).collect()}
    assert later["varying", "Q2 2025"] == found["varying", "Q2 2025"].forecast_units


def test_cover_at_quarter_ends(flows):
    ledger = flows.withColumn("quarter", FC.quarter_label("date")).withColumn("closing_stock", F.when(F.month("date") % 3 == 0, 70).otherwise(1))
    found = {(r.warehouse_id, r.quarter_label): r for r in FC.quarter_end_cover(ledger).collect()}
    assert len(found) == 27 and found["steady", "Q1 2026"][3:] == (70, 7.0, 10.0)
    assert found["silent", "Q1 2024"][3:] == (70, 0.0, None)


def test_typed_numbers_and_huge_storage_limits(spark):
    texts = ["10", " 2.5 ", "10d", "1e30", "1e40", "99999999999999", "NaN", "TBD", "", None, "-1"]
    rows = spark.createDataFrame(list(zip([f"W{k}" for k in range(len(texts))], texts)), "id string, capacity_gwh string")
    numbers = [r[0] for r in rows.orderBy(F.substring("id", 2, 9).cast("int")).select(typed_number(F.col("capacity_gwh"))).collect()]
    assert numbers == [10, 2.5, None, 1e30, 1e40, 99999999999999, None, None, None, None, -1]
    products = spark.createDataFrame([("P", 13.5)], "id string, capacity_kWh double")
    pairs = rows.select(F.col("id").alias("warehouse_id"), F.lit("P").alias("product_id"))
    limits = {r.warehouse_id: r.max_storage for r in L.storage_capacity(pairs, rows, products).collect()}
    expected = [29629, 7407, None, 10**18, 10**18, 99999999999999 * 400_000 // 135, None, None, None, None, 1]
    assert [limits[f"W{k}"] for k in range(len(texts))] == expected


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(1, 44.4449999999), (2, 44.445), (3, -44.445), (4, 1e25)], "k int, v double")
    means = rows.groupBy("k").agg(*(c.alias(n) for c, n in zip(mean_parts(F.col("v")), "abcd", strict=True)))
    found = {r.k: r.m for r in means.select("k", rounded_mean(*map(F.col, "abcd"), 2).alias("m")).collect()}
    assert found == {1: 44.44, 2: 44.45, 3: -44.45, 4: 1e25}
