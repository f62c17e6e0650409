"""Published tables of which a new version rewrites only the parts that changed.

A table is split into parts by its ``part`` column.  Every version lists, for
each part, the version that wrote its files.  A job writes the parts it
changed and takes over the others as they are, so an update costs what it
touches, and readers still see either the old or the new set of tables.

Part names go into folder names, so they hold only letters, digits, ``_`` and
``-``.  Parts are meant to be few (buckets, or quarters times buckets): their
names are listed by the job that publishes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sources.store import commit_version, current_version, has_published, new_version

LISTING = "_parts"
_LISTING_SCHEMA = "name string, columns string, parts map<string,string>"


def bucket(*keys: str, buckets: int) -> Column:
    """Bucket of a row by the hash of its keys, as a part name."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


def part_names(rows: DataFrame) -> list[str]:
    """The distinct parts of some rows."""
    return sorted(r.part for r in rows.select("part").distinct().collect())


def _listing(spark: SparkSession, location: str, version: str | None) -> dict[str, tuple[T.StructType, dict[str, str]]]:
    """Columns of every table, and the version that wrote each of its parts."""
    if version is None and not has_published(spark, location):
        return {}
    rows = spark.read.schema(_LISTING_SCHEMA).parquet(f"{location}/{version or current_version(spark, location)}/{LISTING}").collect()
    return {r.name: (T.StructType.fromJson(json.loads(r.columns)), r.parts) for r in rows}


def publish_parts(
    spark: SparkSession, location: str, changes: dict[str, tuple[DataFrame, list[str]]], sort: dict[str, list[str]] | None = None
) -> str:
    """Publish a version in which some parts of some tables are replaced; returns the version.

    ``changes`` gives, for each table, the rows with a ``part`` column and the
    names of the parts that they replace.  A part without rows goes away.
    Tables that aren't named stay as they are.
    """
    listing, version = _listing(spark, location, None), new_version()
    for name, (rows, replaced) in changes.items():
        columns = T.StructType([f for f in rows.schema.fields if f.name != "part"])
        path = f"{location}/{version}/{name}"
        # A part's rows stay together, so it gets few files; Spark splits only parts that are too large for one task.
        spread = rows.hint("rebalance", F.col("part")).sortWithinPartitions("part", *(sort or {}).get(name, []))
        spread.write.partitionBy("part").parquet(path)
        written = part_names(spark.read.schema(T.StructType([*columns.fields, T.StructField("part", T.StringType())])).parquet(path))
        if extra := set(written) - set(replaced):
            raise ValueError(f"{name}: rows for parts that are not replaced: {sorted(extra)}")
        kept = {p: v for p, v in listing.get(name, (columns, {}))[1].items() if p not in replaced}
        listing[name] = (columns, kept | {p: version for p in written})
    entries = [(name, columns.json(), parts) for name, (columns, parts) in listing.items()]
    spark.createDataFrame(entries, _LISTING_SCHEMA).coalesce(1).write.parquet(f"{location}/{version}/{LISTING}")
    commit_version(spark, location, version, sorted(listing))
    return version


def read_parts(
    spark: SparkSession, location: str, name: str, parts: list[str] | None = None, version: str | None = None
) -> DataFrame:
    """Rows of a table, of all its parts or of some, without the ``part`` column."""
    columns, written = _listing(spark, location, version)[name]
    paths = [f"{location}/{v}/{name}/part={p}" for p, v in sorted(written.items()) if parts is None or p in parts]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def list_parts(spark: SparkSession, location: str, name: str, version: str | None = None) -> dict[str, str]:
    """The version that wrote each part of a table; empty when there is no such table."""
    return _listing(spark, location, version).get(name, (None, {}))[1]
