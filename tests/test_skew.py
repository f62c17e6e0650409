"""Hot groups: a group of identical rows holding a third of the input is split across tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.operators import star as S
from stockledger.operators import movements as M
from stockledger.operators.analytics import movement_ledger
from stockledger.operators.ledger import SERIES_EACH
from stockledger.operators.movements import current_movements
from stockledger.plans import movements
from stockledger.schemas import DAILY_INVENTORY, STOCK_MOVEMENTS
from stockledger.session import new_run_dir

import datetime as dt
import re


def test_surrogate_key_spreads_identical_rows(spark):
    # Made-up ledger rows: one row repeated to a third of the table.
    hot = ("2024-01-01", "Q1 2024", "W1", "P1", 1, 1, 1, 1, False, 1.0)
    rest = [("2024-01-%02d" % (i % 28 + 1), "Q1 2024", "W%d" % (i % 7), "P1", i, 0, 0, 0, True, 0.0) for i in range(2000)]
    df = spark.createDataFrame([hot] * 1000 + rest, DAILY_INVENTORY).repartition(8)
    # Keep the range partitions as planned (this input is small enough for them to be merged).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = S.surrogate_key(df, S.ledger_load_order(df))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ids = sorted(r.id for r in numbered.select("id").collect())
    assert ids == list(range(1, 3001))
    hot_ids = sorted(r.id for r in numbered.where(F.col("units_received") == 1).where(F.col("warehouse_id") == "W1")
                     .where(F.col("closing_stock") == 1).select("id").collect())
    assert hot_ids == list(range(hot_ids[0], hot_ids[0] + 1000))
    parts = numbered.where(F.col("closing_stock") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_current_versions_limit_copies_map_side(spark):
    # Made-up log: one movement resent many times.
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "W1", "P1", "SHIP", 5, t, t, "wms", "DOC", None)] * 500 + [
        (i, "W1", "P1", "SHIP", 5, t, t, "wms", "DOC", None) for i in range(2, 200)
    ]
    df = spark.createDataFrame(rows, STOCK_MOVEMENTS).repartition(4)
    cur = current_movements(df)
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert cur.count() == 199 and cur.where("movement_id = 1").count() == 1


def test_series_are_dealt_out_by_their_number(spark):
    # Made-up log: one shipment for each of 64 sites and 80 products.
    t = F.lit(dt.datetime(2024, 1, 2)).cast("timestamp_ntz")
    sites = spark.range(64).select(F.concat(F.lit("W"), "id").alias("id"), F.lit("1").alias("capacity_gwh"))
    kinds = spark.range(80).select(F.concat(F.lit("P"), "id").alias("id"), F.lit(10.0).alias("capacity_kWh"))
    log = sites.select(F.col("id").alias("warehouse_id")).crossJoin(kinds.select(F.col("id").alias("product_id"))).select(
        "*", F.xxhash64("warehouse_id", "product_id").alias("movement_id"), F.lit("SHIP").alias("movement_type"),
        F.lit(5).alias("quantity"), t.alias("event_time"), t.alias("recorded_at"),
    )
    ledger = movement_ledger(log, sites, kinds, start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 3))
    tasks = ledger.groupBy(F.spark_partition_id()).agg(F.count_distinct("warehouse_id", "product_id").alias("n")).collect()
    assert sum(r.n for r in tasks) == 64 * 80
    assert max(r.n for r in tasks) < 2 * SERIES_EACH
    assert ledger.count() == 3 * 64 * 80


def test_duplicate_audit_deals_out_the_log_by_its_length(spark, monkeypatch):
    # Made-up log: 4,000 movements, of which some are resent and some corrected.
    folder = new_run_dir(spark, "audit_test")
    t = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    later = t + F.expr("make_dt_interval(0, cast(id % 2 as int))")
    first = spark.range(4000).select(F.col("id").alias("movement_id"), t.alias("recorded_at"))
    again = spark.range(1000).select(F.col("id").alias("movement_id"), later.alias("recorded_at"))
    known = {"movement_id", "recorded_at"}
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in STOCK_MOVEMENTS if f.name not in known | {"source"}]
    first.unionByName(again).select("*", F.lit("wms").alias("source"), *others).write.parquet(f"{folder}/stock_movements.parquet")
    monkeypatch.setattr(movements, "MOVEMENTS_EACH", 100)
    audit = movements.duplicate_movement_audit(spark, folder)
    assert [tuple(r) for r in audit.collect()] == [("wms", 5000, 500, 4000, 500)]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(movement_id#\d+L?, 50\), REPARTITION_BY_NUM", plan)


def test_log_is_dealt_out_before_it_is_sorted(spark, monkeypatch):
    # Made-up log: 4,000 movements, and one that was resent 4,000 times.
    monkeypatch.setattr(M, "VERSIONS_EACH", 100)
    t = dt.datetime(2025, 1, 1)
    movement = [F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(STOCK_MOVEMENTS[1:], ("W1", "P1", "SHIP", 5, t, t, "wms", "DOC", None))]
    log = spark.range(8000).select(F.greatest(F.col("id") - 4000, F.lit(0)).alias("movement_id"), *movement)
    current = current_movements(log)
    tasks = current.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000
    assert max(r["count"] for r in tasks) < 200
    plan = current._jdf.queryExecution().executedPlan().toString()
    # Copies go before the sort, and nothing is sorted or collected before the shuffle.
    sort, copies, shuffle = (plan.index(step) for step in ("Sort [movement_id", "HashAggregate", "Exchange hashpartitioning(movement_id"))
    assert sort < copies < shuffle
    assert not re.search("Sort|Aggregate|Window", plan[shuffle:].split("== Initial Plan")[0])


def test_daily_flows_are_summed_in_the_given_number_of_tasks(spark):
    # Made-up movements: two a day over 600 days, at two sites that take turns.
    days = spark.range(1200).select(
        F.concat(F.lit("W"), F.col("id") % 2).alias("warehouse_id"), F.concat(F.lit("P"), F.col("id") % 2).alias("product_id"),
        F.lit("SHIP").alias("type"), F.lit(5).alias("quantity"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 600).cast("int")).alias("date"),
    )
    flows = M.daily_flows(days, tasks=30)
    tasks = flows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 600 and max(r["count"] for r in tasks) < 60
    assert flows.where("units_shipped = 10 and n_movements = 2").count() == 600
