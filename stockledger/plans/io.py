"""Source and sink jobs: CSV round trip, current-version merge and report refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import merge
from stockledger.operators.dashboard import dashboard_rows
from stockledger.operators.star import calendar_sort_keys
from stockledger.plans.reports import report_inputs, standard_reports
from stockledger.plans.star import split_fact_rows
from stockledger.schemas import DAILY_INVENTORY
from stockledger.session import output_dir
from stockledger.sources.csv import csv_scan, csv_sink
from stockledger.sources.store import publish_tables, read_published
from stockledger.sources.tables import read_input


def data_key(data_dir: str) -> str:
    """Short stable name for an input folder, so persistent outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported ledger as a header CSV file set and read it back under its schema."""
    path = f"{output_dir(spark)}/ledger_csv_round_trip/{data_key(data_dir)}"
    csv_sink(read_input(spark, data_dir, "daily_inventory"), path)
    return csv_scan(spark, path, DAILY_INVENTORY)


def upsert_current_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the movement log into the persistent table of current movement versions."""
    location = f"{output_dir(spark)}/current_movements/{data_key(data_dir)}"
    return merge.upsert_current(spark, location, read_input(spark, data_dir, "stock_movements"))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine standard reports, write each to its own output, and count their rows."""
    root = f"{output_dir(spark)}/reports/{data_key(data_dir)}"
    counts = []
    for name, report in standard_reports(*report_inputs(spark, data_dir)).items():
        report.write.mode("overwrite").parquet(f"{root}/{name}")
        counts.append(
            spark.read.parquet(f"{root}/{name}")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("report_name"), "n_rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's figures and its calendar together, in place of the previous ones."""
    ledger, sites, products, targets = report_inputs(spark, data_dir)
    facts, _ = split_fact_rows(ledger, sites, products)
    location = f"{output_dir(spark)}/dashboard/{data_key(data_dir)}"
    tables = {"figures": dashboard_rows(facts, products, targets), "calendar": calendar_sort_keys(ledger)}
    return read_published(spark, location, "figures", publish_tables(tables, location))
