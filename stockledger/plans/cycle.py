"""Whole cycles in one job: a stored ledger, the star schema built from it, and the nine reports.

Each step publishes its tables before the next begins.  The star schema keeps
a note of the ledger files that it was loaded from, so a run loads only the
quarters that changed since, and a run that stopped half-way goes on where it
stopped when it is started again at the same location.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import quality as Q
from stockledger.operators.restatement import LEDGER, restate
from stockledger.plans.planning import plan_ledger
from stockledger.plans.reports import standard_reports
from stockledger.plans.star import MEASURES, STAR_ORDER, STAR_TABLES, build_star, quarter_part
from stockledger.schemas import DAILY_INVENTORY
from stockledger.session import new_run_dir
from stockledger.sources.parts import list_parts, part_names, publish_parts, read_parts
from stockledger.sources.store import current_version, has_published, publish_tables, read_published
from stockledger.sources.tables import conform, read_inputs

MASTERS = ("warehouses", "products", "quarterly_deployments", "product_mix")
LOADED_PARTS = "loaded_ledger_parts"
# A site of unknown capacity has no utilization; its rows load all the same.
REQUIRED = [m for m in MEASURES if m != "capacity_utilization_pct"]


def exported(ledger: DataFrame) -> DataFrame:
    """A ledger in the columns and types of the exported one, with dates as text."""
    return conform(ledger.withColumn("date", F.date_format("date", "yyyy-MM-dd")), DAILY_INVENTORY)


def show_ledger(ledger: DataFrame) -> None:
    """Print a ledger's size, period and sites, and its first ten rows."""
    profile = Q.ledger_profile(ledger).first()
    print("ledger: " + ", ".join(f"{name} {value}" for name, value in profile.asDict().items()))
    for row in Q.ledger_preview(ledger).collect():
        print("  " + " ".join(str(value) for value in row))


def load_changed_quarters(spark: SparkSession, location: str, masters: list[DataFrame]) -> None:
    """Bring the star schema of a location up to date with its ledger, in one published version.

    Facts, dates and quarantined rows of a quarter are replaced when any of
    the quarter's ledger files is new; those of other quarters keep their
    files and ids.  New fact rows are numbered on from the largest id kept.
    """
    ledger, star = f"{location}/ledger", f"{location}/star"
    stored = list_parts(spark, ledger, LEDGER)
    known = list_parts(spark, star, LOADED_PARTS)
    loaded = {r.name: r.version for r in read_parts(spark, star, LOADED_PARTS).collect()} if known else {}
    quarter_of = lambda part: part.partition("-")[0]
    stale = sorted({quarter_of(p) for p in stored.keys() | loaded.keys() if stored.get(p) != loaded.get(p)})
    if stale or not has_published(spark, star):
        rows = exported(read_parts(spark, ledger, LEDGER, [p for p in stored if quarter_of(p) in stale]))
        tables, quarantine = build_star(rows, *masters, required=REQUIRED)
        kept = [p for p in list_parts(spark, star, "fact_daily_inventory") if p not in stale]
        if kept:
            last = read_parts(spark, star, "fact_daily_inventory", kept).agg(F.max("id")).first()[0]
            tables["fact_daily_inventory"] = tables["fact_daily_inventory"].withColumn("id", F.col("id") + last)
        by_quarter = {"fact_daily_inventory": "quarter_label", "dim_date": "quarter_label", "quarantine": "quarter"}
        changes = {
            name: (df.withColumn("part", quarter_part(F.col(by_quarter[name]))), stale)
            if name in by_quarter
            else (df.withColumn("part", F.lit("all")), ["all"])
            for name, df in (tables | {"quarantine": quarantine}).items()
        }
        versions = spark.createDataFrame(sorted(stored.items()), "name string, version string")
        changes[LOADED_PARTS] = (versions.withColumn("part", F.lit("all")), ["all"])
        publish_parts(spark, star, changes, sort=STAR_ORDER)
    for name in (*STAR_TABLES, "quarantine"):
        print(f"{name}: {read_parts(spark, star, name).count()} rows")
    facts = loaded_ledger(spark, location)
    for row in Q.load_verification(facts, masters[0]).collect():
        print(f"loaded {row['quarter_label']} {row['warehouse_name']}: {row['units_shipped']} units shipped")


def loaded_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The facts of a location's star schema, in the columns of the exported ledger."""
    facts = read_parts(spark, f"{location}/star", "fact_daily_inventory")
    return conform(facts.withColumnsRenamed({"date_key": "date", "quarter_label": "quarter"}), DAILY_INVENTORY)


def write_reports(spark: SparkSession, location: str, masters: list[DataFrame]) -> str:
    """Publish the nine standard reports over a location's star schema; returns their version."""
    warehouses, products, targets, _ = masters
    return publish_tables(
        standard_reports(loaded_ledger(spark, location), warehouses, products, targets), f"{location}/reports"
    )


def run_planning_cycle(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """From quarterly energy targets to a daily plan ledger, star schema and reports, in one run.

    Returns the planned energy of every quarter against its target.  Without a
    ``location`` the run has a folder of its own.  With that of a run that
    stopped, the plan ledger that it had written is taken over.
    """
    location = location or new_run_dir(spark, "planning_cycle")
    masters = read_inputs(spark, data_dir, *MASTERS)
    if not has_published(spark, f"{location}/ledger"):
        plan = plan_ledger(spark, data_dir).drop("region").withColumn("part", quarter_part(F.col("quarter")))
        quarters = part_names(masters[2].select(quarter_part(F.concat_ws(" ", "quarter", "year")).alias("part")))
        publish_parts(spark, f"{location}/ledger", {LEDGER: (plan, quarters)}, sort={LEDGER: ["warehouse_id", "product_id", "date"]})
    ledger = exported(read_parts(spark, f"{location}/ledger", LEDGER))
    show_ledger(ledger)
    for row in Q.shipped_control_totals(ledger).toLocalIterator():
        print("shipped: " + " ".join(str(value) for value in row))
    load_changed_quarters(spark, location, masters)
    version = write_reports(spark, location, masters)
    return read_published(spark, f"{location}/reports", "target_attainment", version)


def update_cycle(spark: SparkSession, location: str, rows: DataFrame, masters: list[DataFrame]) -> DataFrame:
    """Carry log rows through a location's ledger, star schema and reports, and count what changed.

    Returns one row per report: its rows now, those that it didn't hold before,
    and those that it held and no longer does.  Repeated rows match one to one.
    Rows that were carried through before change nothing.
    """
    reports = f"{location}/reports"
    before = current_version(spark, reports) if has_published(spark, reports) else None
    restate(spark, f"{location}/ledger", rows, *masters[:2])
    show_ledger(exported(read_parts(spark, f"{location}/ledger", LEDGER)))
    load_changed_quarters(spark, location, masters)
    after = write_reports(spark, location, masters)

    def change(name: str) -> DataFrame:
        new = read_published(spark, reports, name, after)
        old = read_published(spark, reports, name, before) if before else new.limit(0)
        size = lambda df, alias: df.agg(F.count(F.lit(1)).alias(alias))
        counts = size(new, "n_rows").crossJoin(size(new.exceptAll(old), "n_new")).crossJoin(size(old.exceptAll(new), "n_gone"))
        return counts.select(F.lit(name).alias("report_name"), "n_rows", "n_new", "n_gone")

    names = ("target_attainment", "monthly_shipments", "utilization_summary", "reorder_frequency", "production_gap",
             "weekday_weekend", "top_shipment_days", "qoq_growth", "health_scorecard")
    return reduce(DataFrame.unionByName, map(change, names))


def run_nightly_update(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    """Carry the movements recorded from ``since`` on through ledger, star schema and reports.

    The same chain first runs over the rows recorded before.
    """
    log, *masters = read_inputs(spark, data_dir, "stock_movements", *MASTERS)
    location = new_run_dir(spark, "nightly_update")
    earlier = F.col("recorded_at") < F.lit(since).cast("timestamp_ntz")
    update_cycle(spark, location, log.where(earlier), masters)
    return update_cycle(spark, location, log.where(~earlier), masters)
