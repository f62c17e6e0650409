"""Jobs that update stored tables: only what changed is written, and repeats change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockledger.operators import analytics as A
from stockledger.operators import merge
from stockledger.operators.restatement import read_ledger, restate
from stockledger.plans import star
from stockledger.session import new_run_dir
from stockledger.sources.parts import list_parts, publish_parts, read_parts
from stockledger.sources.store import current_version
from stockledger.sources.tables import read_input, read_inputs


def same(a, b) -> bool:
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_a_version_shares_the_parts_that_stay(spark):
    location = new_run_dir(spark, "parts_test")
    rows = spark.range(30).withColumn("part", (F.col("id") % 3).cast("string"))
    first = publish_parts(spark, location, {"t": (rows, ["0", "1", "2"]), "u": (rows.limit(0), [])})
    second = publish_parts(spark, location, {"t": (rows.where("id = 1"), ["1", "2"])})
    assert list_parts(spark, location, "t") == {"0": first, "1": second}
    assert sorted(r.id for r in read_parts(spark, location, "t").collect()) == sorted([*range(0, 30, 3), 1])
    assert read_parts(spark, location, "t", version=first).count() == 30
    assert read_parts(spark, location, "u").columns == ["id"] and read_parts(spark, location, "u").isEmpty()


def test_small_merges_leave_other_buckets_alone(spark):
    day = lambda k: dt.datetime(2026, 1, k)
    rows = lambda *found: spark.createDataFrame(list(found), "movement_id long, recorded_at timestamp_ntz, quantity int")
    location = new_run_dir(spark, "merge_test")
    merge.upsert_current(spark, location, rows(*((k, day(2), k) for k in range(100))))
    before = list_parts(spark, location, merge.TABLE)
    found = merge.upsert_current(spark, location, rows((7, day(3), -7), (8, day(1), -8), (7, day(3), -7)))
    after = list_parts(spark, location, merge.TABLE)
    assert {r.movement_id: r.quantity for r in found.collect()} == {k: -7 if k == 7 else k for k in range(100)}
    assert sum(after[part] != before[part] for part in before) == 1
    found = merge.insert_absent(spark, location, rows((7, day(1), 0), (200, day(5), 2), (200, day(4), 1)))
    assert {r.movement_id: r.quantity for r in found.where("movement_id in (7, 200)").collect()} == {7: -7, 200: 1}


def test_restated_ledger_equals_a_new_one(spark, data_dirs):
    log, sites, kinds = read_inputs(spark, data_dirs["sf0.001"], "stock_movements", "warehouses", "products")
    late = F.col("recorded_at") >= F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz")
    # One correction takes a movement out of an old quarter.
    gone = log.where("trim(upper(movement_type)) = 'SHIP' and quantity > 0 and event_time < '2024-03-01'").orderBy("movement_id").limit(1)
    gone = gone.withColumn("quantity", F.lit(0)).withColumn("recorded_at", F.lit(dt.datetime(2026, 5, 1)).cast("timestamp_ntz"))
    gone = spark.createDataFrame(gone.collect(), log.schema)
    location = new_run_dir(spark, "restate_test")
    restate(spark, location, log.where(~late), sites, kinds)
    old, old_parts = read_ledger(spark, location), list_parts(spark, location, "ledger")
    changed = restate(spark, location, log.where(late).unionByName(gone), sites, kinds)
    new, new_parts = read_ledger(spark, location), list_parts(spark, location, "ledger")
    assert same(new, A.movement_ledger(log.unionByName(gone), sites, kinds))

    flows = ["units_shipped", "units_produced", "units_received"]
    was, now = ({(r.warehouse_id, r.product_id, r.quarter, r.date): r for r in t.collect()} for t in (old, new))
    expected: dict[tuple, list[int]] = {}
    for key in {*was, *now}:
        pair = was.get(key), now.get(key)
        values = [tuple(r[c] if r else 0 for c in flows) for r in pair]
        run = expected.setdefault(key[:3], [0] * 5)
        more = [values[0] != values[1], values[0][0], values[1][0], *(bool(r and r.reorder_flag) for r in pair)]
        run[:] = [a + b for a, b in zip(run, more, strict=True)]
    assert {tuple(r)[:3]: list(r)[3:] for r in changed.collect()} == {k: v for k, v in expected.items() if v[0]}
    quarters = {key[2].replace(" ", "_") for key, run in expected.items() if run[0]}
    assert {"Q1_2024", "Q1_2026"} <= quarters
    assert all(new_parts[part] == version for part, version in old_parts.items() if part.partition("-")[0] not in quarters)

    version = current_version(spark, location)
    assert restate(spark, location, log, sites, kinds).isEmpty()
    assert current_version(spark, location) == version and same(read_ledger(spark, location), new)


def test_a_quarter_delivered_twice_adds_nothing(spark, data_dirs):
    names = ("daily_inventory", "warehouses", "products", "quarterly_deployments", "product_mix")
    ledger, sites, kinds, targets, mix = read_inputs(spark, data_dirs["odd"], *names)
    location, quarter = new_run_dir(spark, "quarter_test"), "Q3 2024"
    is_new = F.col("quarter").eqNullSafe(quarter)
    first = star.publish_star_by_quarter(spark, location, ledger.where(~is_new), sites, kinds, targets, mix)
    deliver = lambda rows: {r.table_name: r for r in star.deliver_quarter(spark, location, quarter, rows, sites, kinds, targets).collect()}
    added = deliver(ledger.where(is_new))
    whole, quarantine = star.build_star(ledger, sites, kinds, targets, mix)
    assert {n: r.rows_after for n, r in added.items()} == {n: t.count() for n, t in (whole | {"quarantine": quarantine}).items()}
    fact = read_parts(spark, location, "fact_daily_inventory")
    before = read_parts(spark, location, "fact_daily_inventory", version=first)
    assert before.exceptAll(fact).isEmpty()  # published rows keep their ids and values
    new = fact.where(F.col("quarter_label") == quarter).agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).first()
    assert (new.low, new.high) == (before.count() + 1, before.count() + new.n)
    again = deliver(ledger.where(is_new).repartition(3))
    assert all(r.rows_added == 0 for r in again.values()) and same(read_parts(spark, location, "fact_daily_inventory"), fact)
    assert deliver(ledger.where(is_new).limit(5))["dim_date"].rows_added == 0


def test_star_checks_cover_targets_and_mix(spark):
    from stockledger.operators.quality import check_domains

    targets = spark.createDataFrame([("R", "Quarter 1", 2024)], "region string, quarter string, year int")
    mix = spark.createDataFrame([("PRD-0000001", "grid")], "product_id string, line string")
    found = {(r.table_name, r.column_name, r.rule) for r in check_domains({"quarterly_deployments": targets, "product_mix": mix}).collect()}
    assert found == {("quarterly_deployments", "quarter", "too_long"), ("product_mix", "product_id", "too_long")}


def test_planning_inputs_in_another_order_are_rejected(spark, data_dirs):
    import pytest

    folder = new_run_dir(spark, "order_test")
    routes = read_input(spark, data_dirs["sf0.001"], "routes")
    routes.select(*reversed(routes.columns)).write.parquet(f"{folder}/routes.parquet")
    assert read_input(spark, folder, "routes").columns == routes.columns
    with pytest.raises(ValueError, match="expected columns"):
        read_input(spark, folder, "routes", in_order=True)


def test_a_part_gets_one_file(spark):
    location = new_run_dir(spark, "files_test")
    rows = spark.range(0, 3000, 1, 8).withColumn("part", (F.col("id") % 3).cast("string"))
    # Tables this small would be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_parts(spark, location, {"t": (rows, ["0", "1", "2"])}, sort={"t": ["id"]})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(read_parts(spark, location, "t").inputFiles()) == 3 and read_parts(spark, location, "t").count() == 3000


def test_numbering_reads_only_the_columns_in_use(spark):
    from stockledger.operators.star import surrogate_key

    rows = spark.range(500).select((-F.col("id")).alias("a"), F.col("id").cast("string").alias("b"))
    numbered = surrogate_key(rows, [F.col("a")])
    assert [r.b for r in numbered.orderBy("id").limit(3).collect()] == ["499", "498", "497"]
    assert "ReadSchema: struct<_mid:bigint>" in numbered.select("id")._jdf.queryExecution().toString()
