"""Stock positions and plan feedback, against plain loops over the same ledger."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockledger.functions.calendar import PERIOD_END, PERIOD_START
from stockledger.operators import positions as P
from stockledger.plans import positions
from stockledger.plans.movements import movement_ledger
from stockledger.sources.tables import read_input


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_dirs):
    """A data folder, its ledger, and the ledger's rows by series."""
    d = data_dirs[request.param]
    ledger = movement_ledger(spark, d).cache()
    series = defaultdict(list)
    for r in sorted(ledger.collect(), key=lambda r: (r.warehouse_id, r.product_id, r.date)):
        series[r.warehouse_id, r.product_id].append(r)
    return d, ledger, series


def rounded(value, places: int) -> float:
    return float(Decimal(value).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_operations_board(stored):
    _, ledger, series = stored
    found = {(r.warehouse_id, r.product_id): r for r in P.operations_board(ledger).collect()}
    assert found.keys() == series.keys()
    for key, rows in series.items():
        alerts = next((k for k, r in enumerate(reversed(rows)) if not r.reorder_flag), len(rows))
        shipped, produced = (sum(getattr(r, c) for r in rows[-7:]) for c in ("units_shipped", "units_produced"))
        last = rows[-1]
        assert tuple(found[key])[2:] == (
            last.closing_stock, last.safety_stock, last.reorder_flag, alerts, shipped, produced, produced - shipped
        )


def test_stock_age(stored, spark):
    d, ledger, series = stored
    kinds = read_input(spark, d, "products")
    kwh = {r.id: r.capacity_kWh for r in kinds.collect()}
    for r in P.stock_age(ledger, kinds).collect():
        left, held = r.closing_stock, []
        rows = series[r.warehouse_id, r.product_id]
        assert left == rows[-1].closing_stock
        for day in reversed(rows):
            units = min(left, day.units_produced)
            left -= units
            held += [(day.date, units)] if units else []
        total = sum(u for _, u in held)
        assert (r.undated_units, r.oldest_date) == (left, held[-1][0] if held else None)
        mean = sum((PERIOD_END - day).days * u for day, u in held) / total if total else None
        assert r.mean_age_days == mean or math.isclose(r.mean_age_days, mean)
        if kwh[r.product_id] is not None:
            assert r.value_usd == rounded(Decimal(str(kwh[r.product_id])) * r.closing_stock * 290, 2)


def test_production_stop_cover(stored):
    _, ledger, series = stored
    want = {}
    for key, rows in series.items():
        runs = defaultdict(lambda: [None, None, 0, 0])
        for k, r in enumerate(rows):
            run, left, lasting = runs[r.quarter], r.closing_stock, None
            for n, later in enumerate(rows[k + 1 :]):
                left -= later.units_shipped
                if left < 0:
                    lasting = n
                    break
            if lasting is not None:
                if run[0] is None or lasting < run[0]:
                    run[:2] = lasting, r.date
                run[2 if r.reorder_flag else 3] += lasting < 7
        want |= {(*key, q): tuple(run) for q, run in runs.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in P.production_stop_cover(ledger).collect()} == want


def served(stocks: dict[str, int]) -> dict[tuple[str, str], int]:
    """Transfers by the rule itself: the largest need first, from the largest spare."""
    need = sorted(([-v, k] for k, v in stocks.items() if v < 0), key=lambda x: (-x[0], x[1]))
    spare = sorted(([v, k] for k, v in stocks.items() if v > 0), key=lambda x: (-x[0], x[1]))
    moved = {}
    while need and spare:
        units = min(need[0][0], spare[0][0])
        moved[spare[0][1], need[0][1]] = units
        for side in (need, spare):
            side[0][0] -= units
            if side[0][0] == 0:
                side.pop(0)
    return moved


def test_stock_transfers(stored):
    _, ledger, series = stored
    stocks = defaultdict(dict)
    for (site, product), rows in series.items():
        stocks[product][site] = rows[-1].closing_stock - rows[-1].safety_stock
    want = {(p, *pair): units for p, s in stocks.items() for pair, units in served(s).items()}
    assert {tuple(r)[:3]: r.units for r in P.stock_transfers(ledger).collect()} == want


@pytest.mark.parametrize(
    "stocks", [{"A": -5, "B": -3, "C": 6, "D": 4}, {"A": -5, "B": 5}, {"A": -5, "B": -5, "C": 5, "D": 5, "E": 0}, {"A": 3}, {"A": -2, "B": -2, "C": 1}]
)
def test_transfers_between_few_sites(spark, stocks):
    rows = [("P", site, PERIOD_END, 10 + over, 10) for site, over in stocks.items()]
    ledger = spark.createDataFrame(rows, "product_id string, warehouse_id string, date date, closing_stock long, safety_stock long")
    assert {(r.from_warehouse_id, r.to_warehouse_id): r.units for r in P.stock_transfers(ledger).collect()} == served(stocks)


def test_weekday_plan_weights(stored, spark):
    d, _, series = stored
    found = positions.weekday_plan_weights(spark, d).collect()
    pairs = {(r.warehouse_id, r.product_id) for r in read_input(spark, d, "routes").collect()}
    assert len(found) == 91 * len(pairs) and {(r.warehouse_id, r.product_id) for r in found} == pairs
    for r in found:
        rows = series.get((r.warehouse_id, r.product_id), [])
        for flow in ("shipped", "produced", "received"):
            every = [getattr(x, f"units_{flow}") for x in rows]
            same = [v for v, x in zip(every, rows, strict=True) if x.date.weekday() == r.date.weekday()]
            want = sum(same) / len(same) / (sum(every) / len(every)) if sum(every) else 1.0
            assert math.isclose(r[f"w_{flow}"], want)


def test_route_share_drift(stored, spark):
    d, _, series = stored
    shipped = defaultdict(int)
    for key, rows in series.items():
        for r in rows:
            shipped[(*key, r.quarter)] += r.units_shipped
    groups = defaultdict(set)
    for r in read_input(spark, d, "routes").collect():
        groups[r.region, r.product_id].add(r)
    want = {}
    quarters = [f"Q{k % 4 + 1} {2024 + k // 4}" for k in range(9)]
    for (region, product), routes in groups.items():
        for q in quarters:
            opened = sorted((r.priority, r.warehouse_id, r.share) for r in routes if r.active_from_year <= int(q[3:]))
            plan = {site: share for _, site, share in opened}
            if opened:
                plan[opened[-1][1]] = 1 - sum(share for *_, share in opened[:-1])
            total = sum(shipped[r.warehouse_id, product, q] for r in routes)
            for r in routes:
                units, planned = shipped[r.warehouse_id, product, q], plan.get(r.warehouse_id, Decimal(0))
                actual = Decimal(100 * units) / total if total else None
                want[region, product, r.warehouse_id, q] = (
                    units, rounded(actual, 2) if total else None, rounded(planned * 100, 2), rounded(actual - planned * 100, 2) if total else None
                )
    assert {tuple(r)[:4]: tuple(r)[4:] for r in positions.route_share_drift(spark, d).collect()} == want


def test_period_has_the_days_that_the_loops_count():
    assert (PERIOD_END - PERIOD_START) == dt.timedelta(820)
