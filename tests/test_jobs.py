"""Jobs that write outputs replace them on rerun and give the same tables."""

from __future__ import annotations

from stockledger.plans import movements, star
from stockledger.session import output_dir
from stockledger.sources.store import current_version, read_published


def test_movement_ledger_rerun_replaces_output(spark, data_dirs):
    d = data_dirs["odd"]
    first = movements.movements_to_daily_ledger(spark, d).count()
    second = movements.movements_to_daily_ledger(spark, d)
    assert second.count() == first
    assert second.select("warehouse_id", "product_id", "date").distinct().count() == first
    root = f"{output_dir(spark)}/movements_to_daily_ledger"
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert quarantine.count() == quarantine.select("movement_id").distinct().count() > 0
    assert set(spark.read.parquet(f"{root}/ledger").inputFiles()) and all(
        "quarter=" in f for f in spark.read.parquet(f"{root}/ledger").inputFiles()
    )


def test_star_rerun_gives_identical_tables(spark, data_dirs):
    d = data_dirs["odd"]
    location = f"{output_dir(spark)}/load_star_schema/star"
    counts1 = {r.table_name: r.n_rows for r in star.load_star_schema(spark, d).collect()}
    v1 = current_version(spark, location)
    counts2 = {r.table_name: r.n_rows for r in star.load_star_schema(spark, d).collect()}
    v2 = current_version(spark, location)
    assert counts1 == counts2 and v1 != v2
    for name in ("dim_warehouse", "dim_product", "dim_quarterly_targets", "dim_date", "fact_daily_inventory"):
        a = read_published(spark, location, name, v1).drop("id")
        b = read_published(spark, location, name, v2).drop("id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    fact = read_published(spark, location, "fact_daily_inventory", v2)
    assert fact.agg({"id": "max"}).first()[0] == fact.count() == counts2["fact_daily_inventory"]


def test_plan_ledger_reports_agree_with_written_ledger(spark, data_dirs):
    from pyspark.sql import functions as F

    from stockledger.plans import planning

    d = data_dirs["odd"]
    ledger = planning.plan_targets_to_ledger(spark, d)
    root = f"{output_dir(spark)}/plan_targets_to_ledger"
    profile = spark.read.parquet(f"{root}/profile").first()
    assert profile.n_rows == ledger.count()
    assert profile.n_sites == ledger.select("warehouse_id").distinct().count()
    totals = {(r.quarter, r.warehouse_id): r.units_shipped for r in spark.read.parquet(f"{root}/control_totals").collect()}
    want = {
        (r.quarter, r.warehouse_id): r.s
        for r in ledger.groupBy("quarter", "warehouse_id").agg(F.sum("units_shipped").alias("s")).collect()
    }
    assert totals == want
    # Shipped totals per run equal the allocation exactly.
    alloc = planning.allocate_to_sites(spark, d).groupBy("quarter_label", "warehouse_id").agg(F.sum("units_shipped").alias("s"))
    assert {(r.quarter_label, r.warehouse_id): r.s for r in alloc.collect()} == want


def test_movement_ledger_is_written_by_tasks_of_few_series(spark, data_dirs, monkeypatch):
    from pyspark.sql import functions as F

    from stockledger.operators import ledger as L

    monkeypatch.setattr(L, "SERIES_EACH", 16)
    ledger = movements.movements_to_daily_ledger(spark, data_dirs["sf0.001"])
    files = ledger.groupBy(F.input_file_name()).agg(F.count_distinct("warehouse_id", "product_id").alias("n")).collect()
    assert max(r.n for r in files) < 48


def test_movement_ledger_reduces_the_log_in_tasks_of_few_rows(spark, data_dirs, monkeypatch):
    from pyspark.sql import functions as F

    from stockledger.operators import movements as M

    monkeypatch.setattr(M, "VERSIONS_EACH", 100)
    movements.movements_to_daily_ledger(spark, data_dirs["sf0.001"])
    classified = spark.read.parquet(f"{output_dir(spark)}/movements_to_daily_ledger/classified")
    files = classified.groupBy(F.input_file_name()).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r.n for r in files) > 2000
    assert max(r.n for r in files) < 200
