"""Declared-schema readers for the input tables (one Parquet data set each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.schemas import INPUTS


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types.

    A missing column raises instead of turning into nulls; extra columns are
    dropped (and pruned from the scan).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{source}: missing column(s) {missing}; found {df.columns}")
    found = {f.name: f.dataType for f in df.schema.fields}

    def column(f: T.StructField):
        c = F.col(f"`{f.name}`")
        return c if found[f.name] == f.dataType else c.cast(f.dataType).alias(f.name)

    return df.select([column(f) for f in schema.fields])


def read_input(spark: SparkSession, data_dir: str, name: str, in_order: bool = False) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` under its declared schema.

    With ``in_order``, a table whose declared columns come in another order is
    rejected as well.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table, columns = spark.read.parquet(path), INPUTS[name].names
    if in_order and (found := [c for c in table.columns if c in columns]) != columns:
        raise ValueError(f"{path}: expected columns {columns}; found {found}")
    return conform(table, INPUTS[name], path)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables; see :func:`read_input`."""
    return [read_input(spark, data_dir, n) for n in names]
