"""Approximate queries stay within their error bounds; the forecast matches a brute-force fit."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from stockledger.operators import analytics as A
from stockledger.operators import forecast as FC
from stockledger.plans import movements
from stockledger.sources.tables import read_input


def _flows(spark, d):
    return A.movement_flows(*(read_input(spark, d, n) for n in ("stock_movements", "warehouses", "products")))


def test_quantiles_within_rank_tolerance(spark, data_dirs):
    d = data_dirs["odd"]
    got = {(r.warehouse_id, r.product_id): r for r in movements.approx_shipment_quantiles(spark, d).collect()}
    series = {}
    for r in _flows(spark, d).select("warehouse_id", "product_id", "units_shipped").collect():
        series.setdefault((r.warehouse_id, r.product_id), []).append(r.units_shipped)
    assert set(got) == set(series)
    for key, values in series.items():
        values.sort()
        n = len(values)
        assert got[key].n_days == n == 821
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95), (0.99, got[key].p99)):
            exact_rank = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)  # ranks holding value v
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (key, q, v)


def test_distinct_documents_within_bounds(spark, data_dirs):
    d = data_dirs["sf0.01"]
    log = read_input(spark, d, "stock_movements").where(F.col("reference").isNotNull())
    exact = {
        (r.warehouse_id, r.m): (r.n, r.k)
        for r in log.groupBy("warehouse_id", F.date_format("event_time", "yyyy-MM").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("reference").alias("k"))
        .collect()
    }
    got = {(r.warehouse_id, r.event_month): (r.n_rows, r.n_documents) for r in movements.approx_distinct_documents(spark, d).collect()}
    assert set(got) == set(exact)
    within5 = 0
    for key, (n, k) in exact.items():
        gn, gk = got[key]
        assert gn == n
        if k <= 100:
            assert gk == k
        assert abs(gk - k) <= 0.10 * k
        within5 += abs(gk - k) <= 0.05 * k
    assert within5 >= 0.95 * len(exact)


def test_trend_matches_least_squares(spark):
    # Made-up series: a straight line in quarterly means plus weekday noise.
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(365):
        day = start + dt.timedelta(days=i)
        q = (day.month - 1) // 3
        rows.append(("W", "P", day, 10 + 3 * q + (day.weekday() % 3)))
    flows = spark.createDataFrame(rows, "warehouse_id string, product_id string, date date, units_shipped long")
    level = FC.trend_level(flows, dt.date(2025, 1, 1)).first()
    ys = [np.mean([r[3] for r in rows if (r[2].month - 1) // 3 == q]) for q in range(4)]
    slope, intercept = np.polyfit(np.array([-4, -3, -2, -1]), np.array(ys), 1)
    assert math.isclose(level.level, intercept, rel_tol=1e-9) and math.isclose(level.trend, slope, rel_tol=1e-9)


def test_forecast_held_out_quarter(spark, data_dirs):
    flows = _flows(spark, data_dirs["sf0.01"])
    cut = dt.date(2025, 12, 31)
    fc = FC.shipment_forecast(flows, history_end=cut)
    predicted = {(r.warehouse_id, r.product_id): r.t for r in fc.groupBy("warehouse_id", "product_id").agg(F.sum("forecast_units").alias("t")).collect()}
    actual_q = flows.where((F.col("date") > F.lit(cut)) & (F.col("date") <= F.lit(dt.date(2026, 3, 31))))
    actual = {(r.warehouse_id, r.product_id): r.t for r in actual_q.groupBy("warehouse_id", "product_id").agg(F.sum("units_shipped").alias("t")).collect()}
    prev_q = flows.where((F.col("date") > F.lit(dt.date(2025, 9, 30))) & (F.col("date") <= F.lit(cut)))
    naive = {(r.warehouse_id, r.product_id): r.t * 90 / 92 for r in prev_q.groupBy("warehouse_id", "product_id").agg(F.sum("units_shipped").alias("t")).collect()}
    keys = [k for k in actual if actual[k] > 0]
    err = sum(abs(predicted[k] - actual[k]) for k in keys) / sum(actual[k] for k in keys)
    err_naive = sum(abs(naive[k] - actual[k]) for k in keys) / sum(actual[k] for k in keys)
    # The forecast must be usable on the held-out quarter and not far behind a last-quarter baseline.
    assert err < 0.5 and err <= err_naive * 1.5, (err, err_naive)


def test_replan_conserves_units(spark, data_dirs):
    from stockledger.plans import forecast

    out = forecast.demand_driven_replan(spark, data_dirs["sf0.01"])
    groups = out.groupBy("region", "product_id").agg(
        F.first("units").alias("u"), F.sum("replanned_units").alias("r"), F.sum("route_share_units").alias("s")
    ).collect()
    assert groups and all(g.u == g.r == g.s for g in groups)


def test_replan_splits_by_net_need(spark):
    from decimal import Decimal

    units = spark.createDataFrame([("R", "Q2 2026", 2026, "P", 100)], "region string, quarter_label string, year int, product_id string, units long")
    routes = spark.createDataFrame(
        [("R", "P", "A", 1, Decimal("0.5000"), 2020), ("R", "P", "B", 2, Decimal("0.5000"), 2020), ("R", "P", "C", 3, Decimal("0.0000"), 2030)],
        "region string, product_id string, warehouse_id string, priority int, share decimal(5,4), active_from_year int",
    )
    forecast = spark.createDataFrame([("A", "P", 50.0), ("B", "P", 20.0)], "warehouse_id string, product_id string, forecast_units double")
    stock = spark.createDataFrame([("A", "P", 20), ("B", "P", 10)], "warehouse_id string, product_id string, current_stock long")
    out = {r.warehouse_id: r for r in FC.demand_driven_replan(units, routes, forecast, stock).collect()}
    # Needs 30 and 10: 100 units split 3:1; route C is not open yet.
    assert set(out) == {"A", "B"}
    assert (out["A"].need, out["B"].need) == (30, 10)
    assert (out["A"].replanned_units, out["B"].replanned_units) == (75, 25)
    assert (out["A"].route_share_units, out["B"].route_share_units) == (50, 50)
    # No need anywhere: the route shares apply.
    stock_full = spark.createDataFrame([("A", "P", 90), ("B", "P", 90)], "warehouse_id string, product_id string, current_stock long")
    out = {r.warehouse_id: r.replanned_units for r in FC.demand_driven_replan(units, routes, forecast, stock_full).collect()}
    assert out == {"A": 50, "B": 50}
