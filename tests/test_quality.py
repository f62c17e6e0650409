"""Data-quality checks find each injected fault once."""

from __future__ import annotations

from decimal import Decimal

from stockledger.operators import quality as Q
from stockledger.operators.merge import insert_if_absent

LEDGER = (
    "date string, quarter string, warehouse_id string, product_id string, units_received int, "
    "units_produced int, units_shipped int, closing_stock int, reorder_flag boolean, capacity_utilization_pct double"
)


def _inputs(spark):
    good = ("2024-01-01", "Q1 2024", "W1", "P1", 1, 1, 1, 1, False, 10.0)
    rows = [
        good,
        good,  # repeated key
        ("2024-01-02", "Q1 2024", "W9", "P1", 1, 1, 1, 1, False, 10.0),  # unknown site
        ("2024-01-03", "Q1 2024", "W1", "P1", 1, 1, None, 1, False, 10.0),  # null measure
        ("2024-01-04", "Q1 2024", "WH-12345678", "P1", 1, 1, 1, 1, False, 10.0),  # 11-character ID
        ("2024-01-05", "Q1 2024", "W1", "P1", 1, 1, 1, 1, False, 12345.678),  # utilization overflow
    ]
    ledger = spark.createDataFrame(rows, LEDGER)
    sites = spark.createDataFrame(
        [("W1", "North", "s", "c", "p", "10", "active", 2020)],
        "id string, name string, state string, country string, Product string, capacity_gwh string, status string, opened_year int",
    )
    products = spark.createDataFrame(
        [("P1", "Pack", "t", 13.5, 0.1)], "id string, name string, type string, capacity_kWh double, unit_weight_tons double"
    )
    targets = spark.createDataFrame([("R", "Q1", 2024, Decimal("1.00"))], "region string, quarter string, year int, GWh decimal(10,2)")
    return ledger, sites, products, targets


def test_each_fault_found_once(spark):
    ledger, sites, products, targets = _inputs(spark)
    pk = Q.check_primary_key(ledger, ["date", "warehouse_id", "product_id"]).collect()
    assert [(r.date, r.n_rows) for r in pk] == [("2024-01-01", 2)]
    fk = {(r.column_name, r.value): r.n_rows for r in Q.check_foreign_keys(ledger, sites, products, targets).collect()}
    assert fk == {("warehouse_id", "W9"): 1, ("warehouse_id", "WH-12345678"): 1}
    nn = {(r.table_name, r.column_name): r.n_rows for r in Q.check_not_null({"daily_inventory": ledger}).collect()}
    assert nn[("daily_inventory", "units_shipped")] == 1 and sum(nn.values()) == 1 and len(nn) == 10
    dom = {(r.column_name, r.rule): r.n_rows for r in Q.check_domains({"daily_inventory": ledger}).collect()}
    assert dom == {("warehouse_id", "too_long"): 1, ("capacity_utilization_pct", "overflow"): 1}


def test_domain_rules_on_sites(spark):
    sites = spark.createDataFrame(
        [
            ("W1", "x" * 101, "s", "c", "p", "TBD", "active", 2020),
            ("W2", "ok", "s", "c", "p", " 12.5 ", "Active", 2020),
            ("W3", "ok", "s", "c", "p", "123456789.999", "active", None),
        ],
        "id string, name string, state string, country string, Product string, capacity_gwh string, status string, opened_year int",
    )
    dom = {(r.column_name, r.rule): r.n_rows for r in Q.check_domains({"warehouses": sites}).collect()}
    assert dom == {("name", "too_long"): 1, ("capacity_gwh", "uncastable"): 1, ("capacity_gwh", "overflow"): 1}


def test_existing_row_wins(spark):
    schema = "movement_id long, recorded_at timestamp_ntz, quantity int"
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    existing = spark.createDataFrame([(1, t, 5), (2, t, 7)], schema)
    incoming = spark.createDataFrame([(2, t + dt.timedelta(days=1), 99), (3, t + dt.timedelta(days=2), 4), (3, t + dt.timedelta(days=1), 3)], schema)
    out = {r.movement_id: r.quantity for r in insert_if_absent(existing, incoming).collect()}
    assert out == {1: 5, 2: 7, 3: 3}
