"""CSV round trip and header checks, versioned publishing, and the current-version merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stockledger.operators import merge
from stockledger.schemas import DAILY_INVENTORY, STOCK_MOVEMENTS
from stockledger.sources.csv import csv_scan, csv_sink
from stockledger.sources.store import publish_tables, read_published
from tests.conftest import data_root


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_everything(spark):
    rows = [
        ("2024-01-01", "Q1 2024", " WH-1 ", "P1", 1, None, 3, 4, True, 44.44),
        ("2024-01-01", "Q1 2024", " WH-1 ", "P1", 1, None, 3, 4, True, 44.44),
        ("", "q,1 \"x\"", None, "line\nbreak", None, 2, 0, -1, None, 12345.678),
        ("2024-02-29", "Q1 2024", "wh-2", "", 0, 0, 0, 0, False, 0.1 + 0.2),
    ]
    df = spark.createDataFrame(rows, DAILY_INVENTORY)
    path = _scratch() + "/ledger"
    csv_sink(df, path)
    back = csv_scan(spark, path, DAILY_INVENTORY)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_rejects_reordered_or_missing_header(spark):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    path = _scratch() + "/t"
    csv_sink(df.select("y", "x"), path)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.IntegerType())])
    with pytest.raises(Exception):
        csv_scan(spark, path, schema).collect()
    csv_sink(df.select("x"), path)
    with pytest.raises(Exception):
        csv_scan(spark, path, schema).collect()


def test_publish_reads_latest_complete_version(spark):
    root = _scratch() + "/star"
    v1 = publish_tables({"a": spark.range(3), "b": spark.range(1)}, root)
    v2 = publish_tables({"a": spark.range(5), "b": spark.range(2)}, root)
    assert read_published(spark, root, "a").count() == 5
    assert read_published(spark, root, "b", v1).count() == 1 and v1 != v2


def _log(spark):
    return spark.read.schema(STOCK_MOVEMENTS).parquet(f"{data_root()}/odd/stock_movements.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.select("movement_id", "recorded_at", "quantity", "movement_type").collect())


def test_upsert_is_idempotent_and_order_independent(spark):
    log = _log(spark)
    cut = F.col("recorded_at") < F.lit(dt.datetime(2025, 1, 1))
    early, late = log.where(cut), log.where(~cut)
    one = merge.upsert_current(spark, _scratch() + "/a", log)
    loc = _scratch() + "/b"
    merge.upsert_current(spark, loc, late)
    merge.upsert_current(spark, loc, early)
    two = merge.upsert_current(spark, loc, early)  # applied again: no change
    assert _rows(one) == _rows(two)
    assert one.count() == log.select("movement_id").distinct().count()


def test_inputs_read_by_name_and_missing_columns_fail(spark):
    from stockledger.sources.tables import read_input

    root = _scratch()
    good = spark.createDataFrame([("PRD-01", "grid", 0.7)], "product_id string, line string, share double")
    good.select("share", "line", "product_id").write.parquet(f"{root}/product_mix.parquet")
    df = read_input(spark, root, "product_mix")
    assert df.columns == ["product_id", "line", "share"] and df.schema["share"].dataType.simpleString() == "decimal(5,4)"
    assert df.first().product_id == "PRD-01"
    good.drop("share").write.parquet(f"{root}/bad/product_mix.parquet")
    with pytest.raises(ValueError):
        read_input(spark, f"{root}/bad", "product_mix")
