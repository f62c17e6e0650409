"""Whole cycles: plans reproduce their targets, stopped runs go on, and updates equal a fresh run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockledger.plans import cycle
from stockledger.session import new_run_dir
from stockledger.sources.parts import list_parts, read_parts
from stockledger.sources.store import read_published
from stockledger.sources.tables import read_inputs


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_planned_shipments_reproduce_the_targets(spark, data_dirs, capsys):
    rows = cycle.run_planning_cycle(spark, data_dirs["sf0.001"]).collect()
    assert rows and all(r.target_gwh == 0 or abs(r.actual_gwh - r.target_gwh) < 0.2 for r in rows)
    shown = capsys.readouterr().out
    assert all(text in shown for text in ("ledger: n_rows", "shipped: Q1 2024", "fact_daily_inventory: ", "units shipped"))


def test_a_stopped_cycle_goes_on(spark, data_dirs, monkeypatch):
    location = new_run_dir(spark, "stopped_cycle")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(cycle, "write_reports", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            cycle.run_planning_cycle(spark, data_dirs["odd"], location)
    before = [list_parts(spark, f"{location}/{name}", table) for name, table in (("ledger", "ledger"), ("star", "fact_daily_inventory"))]
    resumed = cycle.run_planning_cycle(spark, data_dirs["odd"], location)
    after = [list_parts(spark, f"{location}/{name}", table) for name, table in (("ledger", "ledger"), ("star", "fact_daily_inventory"))]
    assert before == after and before[0]
    assert same(resumed, cycle.run_planning_cycle(spark, data_dirs["odd"]))


def test_update_equals_a_run_over_everything(spark, data_dirs):
    log, *masters = read_inputs(spark, data_dirs["sf0.001"], "stock_movements", *cycle.MASTERS)
    late = F.col("recorded_at") >= F.lit(dt.datetime(2026, 3, 31)).cast("timestamp_ntz")
    stepwise, at_once = (new_run_dir(spark, f"update_{k}") for k in "ab")
    first = {r.report_name: r for r in cycle.update_cycle(spark, stepwise, log.where(~late), masters).collect()}
    old = list_parts(spark, f"{stepwise}/star", "fact_daily_inventory")
    second = {r.report_name: r for r in cycle.update_cycle(spark, stepwise, log.where(late), masters).collect()}
    new = list_parts(spark, f"{stepwise}/star", "fact_daily_inventory")
    assert len(second) == 9 and any(r.n_new for r in second.values())
    assert all(r.n_rows - r.n_new + r.n_gone == first[name].n_rows for name, r in second.items())
    assert old != new and old.keys() == new.keys()
    cycle.update_cycle(spark, at_once, log, masters)
    for name in second:
        assert same(*(read_published(spark, f"{where}/reports", name) for where in (stepwise, at_once))), name
    for name in ("dim_date", "fact_daily_inventory"):
        assert same(*(read_parts(spark, f"{where}/star", name).drop("id") for where in (stepwise, at_once))), name
    ids = read_parts(spark, f"{stepwise}/star", "fact_daily_inventory").select("id")
    assert ids.distinct().count() == ids.count()
    again = cycle.update_cycle(spark, stepwise, log, masters).collect()
    assert all(r.n_new == r.n_gone == 0 for r in again)
