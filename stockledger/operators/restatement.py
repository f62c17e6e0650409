"""A stored stock ledger that late, new and corrected movements bring up to date.

Beside the ledger, the store keeps the current version of every movement.
New rows are compared with it, and the difference in daily flows tells which
site-product quarters change.  Only the series concerned are computed again,
by the same operators that build a ledger from the whole log, and only the
parts that hold changed quarters are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.calendar import quarter_label
from stockledger.operators import analytics as A
from stockledger.operators import ledger as L
from stockledger.operators import movements as M
from stockledger.session import keep_rows, tasks_for
from stockledger.sources.parts import bucket, list_parts, part_names, publish_parts, read_parts

MOVEMENTS, LEDGER = "movements", "ledger"
MOVEMENT_BUCKETS = 64
SERIES_BUCKETS = 16
_VERSION = ["recorded_at", "warehouse_id", "product_id", "type", "quantity", "date", "counts"]
_EMPTY_MOVEMENTS = (
    "movement_id long, recorded_at timestamp_ntz, warehouse_id string, product_id string, type string, quantity int, date date, counts boolean"
)
_EMPTY_LEDGER = (
    "date date, quarter string, warehouse_id string, product_id string, units_received long, units_produced long, "
    "units_shipped long, closing_stock long, reorder_flag boolean, capacity_utilization_pct double"
)


def _ledger_part() -> Column:
    """Quarter and series bucket, as in ``Q1_2026-7``."""
    return F.concat(F.translate("quarter", " ", "_"), F.lit("-"), bucket(*A.SERIES, buckets=SERIES_BUCKETS))


def _stored(spark: SparkSession, location: str, name: str, empty: str, parts: list[str] | None = None) -> DataFrame:
    stored = bool(list_parts(spark, location, name))
    return read_parts(spark, location, name, parts) if stored else spark.createDataFrame([], empty)


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """The stored ledger as it is now."""
    return _stored(spark, location, LEDGER, _EMPTY_LEDGER)


def newer_versions(stored: DataFrame, rows: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Movements that are new or recorded later than the stored version, which comes as ``before``.

    ``counts`` tells whether a version enters the ledger.  It is stored, so a
    version is taken out again just as it was put in.
    """
    latest = M.with_reason(M.current_movements(rows.select(*M.FLOW_INPUTS)), warehouses, products)
    latest = latest.select(
        "movement_id",
        *(c for c in _VERSION if c not in ("date", "counts")),
        F.to_date("event_time").alias("date"),
        (F.col("reason").isNull() & F.col("type").isin(*M.FLOW_TYPES)).alias("counts"),
    )
    before = stored.select("movement_id", F.struct(*_VERSION).alias("before"))
    later = F.col("before").isNull() | (F.col("recorded_at") > F.col("before.recorded_at"))
    return latest.join(before, "movement_id", "left").where(later)


def flow_changes(versions: DataFrame) -> DataFrame:
    """Difference that new versions make to the daily flows, without days that stay equal."""
    added = versions.where("counts").select(*_VERSION)
    removed = versions.where("before.counts").select("before.*").withColumn("quantity", -F.col("quantity"))
    tasks = tasks_for(versions.sparkSession, versions.count(), M.VERSIONS_EACH)
    changes = M.daily_flows(added.unionByName(removed), tasks=tasks).drop("n_movements")
    return changes.where(_any_flow())


def _any_flow() -> Column:
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in L.FLOW_COLUMNS])


def _run_totals(ledger: DataFrame, when: str) -> DataFrame:
    return ledger.groupBy(*A.RUN).agg(
        F.sum("units_shipped").alias(f"shipped_{when}"), F.count_if("reorder_flag").alias(f"alert_days_{when}")
    )


def restate(spark: SparkSession, location: str, rows: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Apply log rows to the ledger stored at ``location`` and list the quarters that they change.

    The ledger afterwards equals one built from all rows applied so far, in
    whatever order and batches they came.  An empty location is a ledger
    without movements, so the first call builds it.  Rows that were applied
    before change nothing.  The new version is published at the end: a job that
    stops half-way leaves the old one in force and can be run again.

    Returns one row per site, product and quarter with a changed day:
    ``changed_days``, and the units shipped and alert days before and after.
    """
    stored = _stored(spark, location, MOVEMENTS, _EMPTY_MOVEMENTS)
    versions = keep_rows(newer_versions(stored, rows, warehouses, products))
    changes = keep_rows(flow_changes(versions))
    series = changes.select(*A.SERIES).distinct()

    buckets = part_names(series.select(bucket(*A.SERIES, buckets=SERIES_BUCKETS).alias("part")))
    near = [p for p in list_parts(spark, location, LEDGER) if p.rpartition("-")[2] in buckets]
    before = _stored(spark, location, LEDGER, _EMPTY_LEDGER, near)
    known = before.join(series, A.SERIES, "left_semi")
    flows = known.select(*A.SERIES, "date", *L.FLOW_COLUMNS).unionByName(changes)
    flows = flows.groupBy(*A.SERIES, "date").agg(*(F.sum(c).alias(c) for c in L.FLOW_COLUMNS)).where(_any_flow())
    after = keep_rows(A.ledger_from_flows(flows, warehouses, products).select(*A.LEDGER_COLUMNS))

    changed_days = changes.groupBy(*A.SERIES, quarter_label("date").alias("quarter")).agg(F.count(F.lit(1)).alias("changed_days"))
    runs = keep_rows(
        _run_totals(known, "before").join(_run_totals(after, "after"), A.RUN, "full_outer").join(changed_days, A.RUN, "left")
    )
    if not versions.isEmpty():
        # A series that appears or vanishes does so in every quarter.
        moved = runs.where("changed_days is not null or shipped_before is null or shipped_after is null")
        replaced = part_names(moved.select(_ledger_part().alias("part")))
        others = before.join(series, A.SERIES, "left_anti").select(*A.LEDGER_COLUMNS)
        ledger = others.unionByName(after).withColumn("part", _ledger_part()).where(F.col("part").isin(replaced))
        by_id = bucket("movement_id", buckets=MOVEMENT_BUCKETS)
        touched = part_names(versions.select(by_id.alias("part")))
        current = (
            stored.withColumn("part", by_id).where(F.col("part").isin(touched)).join(versions.select("movement_id"), "movement_id", "left_anti")
            .unionByName(versions.drop("before").withColumn("part", by_id))
        )
        publish_parts(
            spark, location, {LEDGER: (ledger, replaced), MOVEMENTS: (current, touched)}, sort={LEDGER: [*A.SERIES, "date"]}
        )
    totals = [F.coalesce(F.col(f"{what}_{when}"), F.lit(0)).cast("long").alias(f"{what}_{when}")
              for what in ("shipped", "alert_days") for when in ("before", "after")]
    return runs.where("changed_days is not null").select(*A.SERIES, F.col("quarter").alias("quarter_label"), "changed_days", *totals)
