"""Floored running stock, days of cover, utilization and flags."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockledger.operators import ledger as L

D0 = dt.date(2024, 1, 1)


def _run(spark, opening, produced, shipped, run="r1"):
    rows = [(run, D0 + dt.timedelta(days=i), opening, p, s) for i, (p, s) in enumerate(zip(produced, shipped))]
    return spark.createDataFrame(rows, "run string, date date, opening_stock long, units_produced long, units_shipped long")


def _fold(opening, produced, shipped):
    out, stock = [], opening
    for p, s in zip(produced, shipped):
        stock = max(0, stock + p - s)
        out.append(stock)
    return out


def test_floor_flag_and_cap(spark):
    df = L.running_stock(_run(spark, 5, [0, 0, 4, 1], [3, 6, 1, 0]), ["run"])
    df = df.withColumn("safety_stock", F.lit(3)).withColumn("max_storage", F.lit(3))
    df = df.withColumn("flag", L.reorder_flag(F.col("closing_stock"), F.col("safety_stock"))).withColumn(
        "util", L.capacity_utilization(F.col("closing_stock"), F.col("max_storage"))
    )
    rows = df.orderBy("date").collect()
    assert [r.closing_stock for r in rows] == [2, 0, 3, 4]
    assert [r.flag for r in rows] == [True, True, False, False]
    assert [r.util for r in rows] == [66.67, 0.0, 100.0, 100.0]


def test_utilization_without_limit_is_null(spark):
    val = spark.range(1).select(L.capacity_utilization(F.lit(5), F.lit(None).cast("long")).alias("u")).first().u
    assert val is None


@settings(max_examples=20, deadline=None)
@given(
    st.integers(0, 50),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=40),
)
def test_equals_sequential_fold(spark, opening, flows):
    produced = [p for p, _ in flows]
    shipped = [s for _, s in flows]
    rows = L.running_stock(_run(spark, opening, produced, shipped), ["run"]).orderBy("date").collect()
    got = [r.closing_stock for r in rows]
    assert got == _fold(opening, produced, shipped)
    assert min(got) >= 0


def test_days_of_cover_exact_and_restart_each_quarter(spark):
    # Two quarters: 793 units over 91 days, then nothing; each quarter opens on its own demand.
    days = [dt.date(2024, 4, 1) + dt.timedelta(days=i) for i in range(91)]
    days += [dt.date(2024, 7, 1) + dt.timedelta(days=i) for i in range(92)]
    shipped = [793 if i == 0 else 0 for i in range(91)] + [0] * 92
    df = spark.createDataFrame(
        [("W", "P", d, s, 0, 0) for d, s in zip(days, shipped)],
        "warehouse_id string, product_id string, date date, units_shipped long, units_produced long, units_received long",
    )
    cap = spark.createDataFrame([("W", "P", 100)], "warehouse_id string, product_id string, max_storage long")
    led = L.daily_ledger(df, cap)
    q2 = led.where("quarter = 'Q2 2024'").orderBy("date").collect()
    q3 = led.where("quarter = 'Q3 2024'").orderBy("date").collect()
    assert q2[0].safety_stock == 61 and q2[0].opening_stock == 78
    assert q3[0].safety_stock == 0 and q3[0].opening_stock == 0
    assert q2[0].closing_stock == 0 and q3[0].closing_stock == 0
    assert all(not r.reorder_flag for r in q3)


def test_tiny_site_storage_is_at_least_one(spark):
    pairs = spark.createDataFrame([("W", "P")], "warehouse_id string, product_id string")
    sites = spark.createDataFrame([("W", " 0.01 ")], "id string, capacity_gwh string")
    kinds = spark.createDataFrame([("P", 3900.0)], "id string, capacity_kWh double")
    assert L.storage_capacity(pairs, sites, kinds).first().max_storage == 1
    bad = spark.createDataFrame([("W", "TBD")], "id string, capacity_gwh string")
    assert L.storage_capacity(pairs, bad, kinds).first().max_storage is None


def test_zero_fill_covers_every_day(spark):
    daily = spark.createDataFrame(
        [("W", "P", dt.date(2024, 1, 3), 5, 1, 2), ("W", "P", dt.date(2024, 1, 5), 7, 0, 0)],
        "warehouse_id string, product_id string, date date, units_shipped long, units_produced long, units_received long",
    )
    out = L.zero_fill(daily, start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 7)).orderBy("date").collect()
    assert [r.date.day for r in out] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.units_shipped for r in out] == [0, 0, 5, 0, 7, 0, 0]
    assert [r.units_received for r in out] == [0, 0, 2, 0, 0, 0, 0]
