"""Streaming versions of the movement jobs.

The movement log arrives as files in roughly ``recorded_at`` order.  Every
stream here keeps, per ``movement_id``, the latest version it has counted in
Spark's state store, and turns each new version into *deltas*: the old
version's contribution taken out, the new one's put in.  Resent copies (same
``movement_id`` and ``recorded_at``) and stale versions produce nothing.

Everything is JVM-side: row expressions compute each row's key, validity
and contribution; a native streaming aggregation keeps each movement's
versions in the state store (update mode, so a batch emits only the
movements it touched); array functions then pick the newest version and the
one counted before, and emit signed deltas.

After each micro-batch the deltas are summed per output key and folded into a
totals table, published as a new version tagged with the batch id.  The
totals table is bounded by sites x products x days (or hours), not by the log,
so per-batch work grows with the batch.  A batch replayed after a restart is
recognised by its id and skipped, so totals are never counted twice; the
state store replays from its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockledger.functions.calendar import PERIOD_END, PERIOD_START
from stockledger.functions.text import normalized_type
from stockledger.operators.analytics import ledger_from_flows
from stockledger.schemas import STOCK_MOVEMENTS
from stockledger.sources.store import last_batch_id, publish_tables, read_published

TOTALS = "totals"
RESULT = "result"


def movement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read movement-log files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(STOCK_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def on_time(stream: DataFrame, grace_days: int = 7) -> DataFrame:
    """Rows recorded no later than ``grace_days`` after the end of their event date."""
    deadline = F.to_timestamp(F.date_add(F.to_date("event_time"), grace_days + 1))
    return stream.where(F.col("recorded_at").cast("timestamp") <= deadline)


def flow_contributions(stream: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Each row's key (site, product, event day) and its contribution to the daily flows.

    ``counted`` is the movement-ledger validity rule: SHIP, PROD or RECV after
    trimming and upper-casing, a positive quantity, a known site and product,
    and an event date inside the period.
    """
    sites = warehouses.select(F.col("id").alias("_site")).distinct()
    kinds = products.select(F.col("id").alias("_product")).distinct()
    t = normalized_type("movement_type")
    day = F.to_date("event_time")
    # Dimension lookups are plain joins: Spark broadcasts them when it measures them small.
    df = stream.join(sites, F.col("warehouse_id") == F.col("_site"), "left").join(
        kinds, F.col("product_id") == F.col("_product"), "left"
    )
    counted = (
        t.isin("SHIP", "PROD", "RECV")
        & (F.col("quantity") > 0)
        & F.col("_site").isNotNull()
        & F.col("_product").isNotNull()
        & day.between(F.lit(PERIOD_START), F.lit(PERIOD_END))
    )
    q = F.coalesce(F.col("quantity").cast("long"), F.lit(0).cast("long"))
    return df.select(
        "movement_id",
        F.unix_micros(F.col("recorded_at").cast("timestamp")).alias("recorded_us"),
        F.coalesce(counted, F.lit(False)).alias("counted"),
        F.coalesce(F.col("warehouse_id"), F.lit("")).alias("warehouse_id"),
        F.coalesce(F.col("product_id"), F.lit("")).alias("product_id"),
        F.coalesce(F.unix_date(day), F.lit(0)).cast("long").alias("day"),
        F.when(t == "SHIP", q).otherwise(0).alias("units_shipped"),
        F.when(t == "PROD", q).otherwise(0).alias("units_produced"),
        F.when(t == "RECV", q).otherwise(0).alias("units_received"),
    )


def shipment_contributions(stream: DataFrame, grace_hours: int = 24) -> DataFrame:
    """SHIP rows with a positive quantity recorded within ``grace_hours`` of their hour's end, keyed by site and hour."""
    hour = F.date_trunc("hour", F.col("event_time").cast("timestamp"))
    deadline = hour + F.expr("INTERVAL 1 HOUR") + F.make_dt_interval(hours=F.lit(grace_hours))
    counted = stream.where(
        (normalized_type("movement_type") == "SHIP")
        & (F.col("quantity") > 0)
        & (F.col("recorded_at").cast("timestamp") <= deadline)
    )
    return counted.select(
        "movement_id",
        F.unix_micros(F.col("recorded_at").cast("timestamp")).alias("recorded_us"),
        F.lit(True).alias("counted"),
        F.coalesce(F.col("warehouse_id"), F.lit("")).alias("warehouse_id"),
        F.unix_micros(hour).alias("hour_us"),
        F.col("quantity").cast("long").alias("units_shipped"),
    )


def version_changes(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Streaming state: every version seen per movement, emitted when the movement changes.

    ``rows`` has ``movement_id, recorded_us, counted``, the output ``keys``
    and ``values``.  Each version is tagged with the micro-batch's timestamp
    (``arrived``; fixed per batch and replayed with it), so the batch step can
    tell the versions that were already counted from the new ones.  A
    movement holds a handful of versions, so the state per key stays small.
    Update mode: each batch emits only the movements that received rows.
    """
    tagged = rows.withColumn("arrived", F.unix_micros(F.current_timestamp()))
    version = F.struct("recorded_us", "arrived", "counted", *keys, *values)
    return tagged.groupBy("movement_id").agg(F.collect_set(version).alias("versions"))


def deltas_from_changes(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Signed deltas of the changed movements' counted contributions (a batch transformation).

    The newest version now (by ``recorded_at``) replaces the newest version
    counted before this batch when it is strictly newer: the old contribution
    is taken out (if it counted) and the new one put in (if it counts).
    Resent copies and stale versions change nothing.
    """
    versions = F.col("versions")
    batch_ts = F.array_max(F.transform(versions, lambda v: v["arrived"]))
    newest = F.array_max(versions)
    before = F.array_max(F.filter(versions, lambda v: v["arrived"] < batch_ts))
    df = changes.select(newest.alias("_new"), before.alias("_old"))
    changed = F.col("_old").isNull() | (F.col("_new.recorded_us") > F.col("_old.recorded_us"))

    def contribution(side: str, sign: int):
        return F.struct(
            *[F.col(f"{side}.{k}").alias(k) for k in keys],
            *[(F.col(f"{side}.{v}") * sign).alias(v) for v in values],
            F.lit(sign).cast("long").alias("n_movements"),
        )

    empty = F.array().cast(
        T.ArrayType(
            T.StructType(
                [T.StructField(k, changes.schema["versions"].dataType.elementType[k].dataType) for k in keys]
                + [T.StructField(v, T.LongType()) for v in values]
                + [T.StructField("n_movements", T.LongType())]
            )
        )
    )
    take_out = F.when(changed & F.col("_old").isNotNull() & F.col("_old.counted"), F.array(contribution("_old", -1)))
    put_in = F.when(changed & F.col("_new.counted"), F.array(contribution("_new", 1)))
    return df.select(F.inline(F.concat(F.coalesce(take_out, empty), F.coalesce(put_in, empty))))


def fold_deltas(
    spark: SparkSession,
    location: str,
    keys: list[str],
    values: list[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding a batch's deltas to the totals published at ``location``.

    Keys whose movement count drops to zero disappear.  ``finish`` turns the
    new totals into the published ``result`` (the totals themselves by default).
    """
    measures = [*values, "n_movements"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = last_batch_id(spark, location)
        if done is not None and batch_id <= done:
            return  # this batch was applied before a restart
        delta = deltas_from_changes(batch, keys, values).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        if done is None:
            merged = delta
        else:
            previous = read_published(spark, location, TOTALS)
            merged = previous.select(*keys, *measures).unionByName(delta)
        totals = merged.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures]).where(
            F.col("n_movements") > 0
        )
        tables = {TOTALS: totals}
        if finish is not None:
            tables[RESULT] = finish(totals)
        publish_tables(tables, location, batch_id=batch_id)

    return apply


def run_deltas(
    changes: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the version-state stream with ``apply`` as its micro-batch sink."""
    writer = changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, location: str, table: str = RESULT) -> DataFrame:
    """The latest published result of a stream."""
    return read_published(spark, location, table)


# ---------------------------------------------------------------- result shapes

FLOW_VALUES = ["units_shipped", "units_produced", "units_received"]
FLOW_KEYS = ["warehouse_id", "product_id", "day"]
HOURLY_KEYS = ["warehouse_id", "hour_us"]


def daily_flow_rows(totals: DataFrame) -> DataFrame:
    """Daily totals in their published shape (site, product, date)."""
    return totals.select(
        "warehouse_id", "product_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        *FLOW_VALUES, "n_movements",
    )


def reorder_alert_rows(warehouses: DataFrame, products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """From daily totals, the site-product days closing below safety stock."""

    def finish(totals: DataFrame) -> DataFrame:
        ledger = ledger_from_flows(daily_flow_rows(totals).drop("n_movements"), warehouses, products)
        return ledger.where(F.col("reorder_flag")).select(
            "warehouse_id", "product_id", "date", "closing_stock", F.col("safety_stock").cast("long")
        )

    return finish


def hourly_rows(totals: DataFrame) -> DataFrame:
    """Hourly shipment totals in their published shape."""
    start = F.timestamp_micros("hour_us").cast("timestamp_ntz")
    return totals.select(
        "warehouse_id",
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "units_shipped",
        "n_movements",
    )


__all__ = [
    "movement_stream",
    "on_time",
    "flow_contributions",
    "shipment_contributions",
    "version_changes",
    "deltas_from_changes",
    "fold_deltas",
    "run_deltas",
    "read_result",
    "daily_flow_rows",
    "reorder_alert_rows",
    "hourly_rows",
]
