"""Streams give the batch answer, and a restart from the checkpoint does not count twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockledger.plans import streams
from stockledger.plans.movements_sql import (
    STREAM_DAILY_FLOWS_SQL,
    STREAM_HOURLY_SITE_SHIPMENTS_SQL,
    STREAM_REORDER_ALERTS_SQL,
)
from stockledger.schemas import STOCK_MOVEMENTS
from stockledger.streaming import movements as S
from tests.compare import same_rows
from tests.conftest import data_root, duck


def _split_log(spark, parts: int, upto: int | None = None, src: str | None = None) -> str:
    """Write the dirty log as several files in recorded order, so the stream sees several batches.

    Only parts ``1..upto`` are written (all by default); call again with the
    same ``src`` to append the rest.
    """
    src = src or tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    log = spark.read.schema(STOCK_MOVEMENTS).parquet(f"{data_root()}/odd/stock_movements.parquet")
    # A small test table: one global ordering is fine here.
    ranked = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("recorded_at", "movement_id")))
    for i in range(1, (upto or parts) + 1):
        if not os.path.exists(f"{src}/part={i}"):
            ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part={i}")
    return src


def _out():
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    return f"{out}/result", f"{out}/checkpoint"


def test_daily_flows_stream_restarts_without_double_counting(spark):
    data_dir = f"{data_root()}/odd"
    src = _split_log(spark, 4, upto=2)
    location, checkpoint = _out()

    def run():
        streams.daily_flows_stream(spark, data_dir, f"{src}/part=*", location, checkpoint, 1).awaitTermination()

    run()  # stops after the first half of the log
    _split_log(spark, 4, src=src)  # the rest of the log arrives
    run()  # restart from the checkpoint: only the new files are read
    run()  # restart with nothing new: the result stays the same
    ok, why = same_rows(S.read_result(spark, location), duck(data_dir).sql(STREAM_DAILY_FLOWS_SQL))
    assert ok, why


def test_reorder_alerts_stream(spark):
    data_dir = f"{data_root()}/odd"
    src = _split_log(spark, 3)
    location, checkpoint = _out()
    streams.reorder_alerts_stream(spark, data_dir, f"{src}/part=*", location, checkpoint, 1).awaitTermination()
    ok, why = same_rows(S.read_result(spark, location), duck(data_dir).sql(STREAM_REORDER_ALERTS_SQL))
    assert ok, why


def test_hourly_shipments_stream(spark):
    src = _split_log(spark, 3)
    location, checkpoint = _out()
    streams.hourly_shipments_stream(spark, f"{src}/part=*", location, checkpoint, 1).awaitTermination()
    ok, why = same_rows(S.read_result(spark, location), duck(f"{data_root()}/odd").sql(STREAM_HOURLY_SITE_SHIPMENTS_SQL))
    assert ok, why
