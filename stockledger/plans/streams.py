"""Streaming queries over the movement log, each run until the available log is processed.

State, checkpoints and published results live under the session's output
folder, keyed by the input folder, so a rerun resumes where the last run
stopped instead of counting again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockledger.plans.io import data_key
from stockledger.session import output_dir
from stockledger.sources.tables import read_input
from stockledger.streaming import movements as S


def _source(data_dir: str) -> str:
    # A glob matching exactly the log's data set, so it may be a file or a folder.
    return f"{data_dir.rstrip('/')}/stock_movement[s].parquet"


# Layout version of the stream state; a change of state layout starts new checkpoints.
STATE_LAYOUT = "v2"


def _locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    root = f"{output_dir(spark)}/streams/{STATE_LAYOUT}/{name}/{data_key(data_dir)}"
    return f"{root}/result", f"{root}/checkpoint"


def daily_flows_stream(
    spark: SparkSession, data_dir: str, source: str, location: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the daily-flow stream over ``source``: late rows (over 7 days after their event date) are dropped."""
    sites, kinds = read_input(spark, data_dir, "warehouses"), read_input(spark, data_dir, "products")
    stream = S.on_time(S.movement_stream(spark, source, files_per_batch))
    changes = S.version_changes(S.flow_contributions(stream, sites, kinds), S.FLOW_KEYS, S.FLOW_VALUES)
    apply = S.fold_deltas(spark, location, S.FLOW_KEYS, S.FLOW_VALUES, S.daily_flow_rows)
    return S.run_deltas(changes, apply, checkpoint)


def reorder_alerts_stream(
    spark: SparkSession, data_dir: str, source: str, location: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the reorder-alert stream over ``source``: late rows revise their quarter's alerts."""
    sites, kinds = read_input(spark, data_dir, "warehouses"), read_input(spark, data_dir, "products")
    stream = S.movement_stream(spark, source, files_per_batch)
    changes = S.version_changes(S.flow_contributions(stream, sites, kinds), S.FLOW_KEYS, S.FLOW_VALUES)
    apply = S.fold_deltas(spark, location, S.FLOW_KEYS, S.FLOW_VALUES, S.reorder_alert_rows(sites, kinds))
    return S.run_deltas(changes, apply, checkpoint)


def hourly_shipments_stream(
    spark: SparkSession, source: str, location: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the hourly site-shipment stream over ``source``."""
    rows = S.shipment_contributions(S.movement_stream(spark, source, files_per_batch))
    changes = S.version_changes(rows, S.HOURLY_KEYS, ["units_shipped"])
    apply = S.fold_deltas(spark, location, S.HOURLY_KEYS, ["units_shipped"], S.hourly_rows)
    return S.run_deltas(changes, apply, checkpoint)


def stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shipped, produced and received totals per site and product, kept by a stream."""
    location, checkpoint = _locations(spark, "daily_flows", data_dir)
    daily_flows_stream(spark, data_dir, _source(data_dir), location, checkpoint).awaitTermination()
    return S.read_result(spark, location)


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-product days closing below seven days of mean shipments, kept by a stream."""
    location, checkpoint = _locations(spark, "reorder_alerts", data_dir)
    reorder_alerts_stream(spark, data_dir, _source(data_dir), location, checkpoint).awaitTermination()
    return S.read_result(spark, location)


def stream_hourly_site_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped per site and event-time hour, dropping rows recorded over a day after their hour."""
    location, checkpoint = _locations(spark, "hourly_site_shipments", data_dir)
    hourly_shipments_stream(spark, _source(data_dir), location, checkpoint).awaitTermination()
    return S.read_result(spark, location)
