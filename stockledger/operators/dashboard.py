"""Figures behind the dashboard pages, with every subtotal ready to be shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import label_from_parts, parse_date_text
from stockledger.functions.numeric import exact
from stockledger.operators.reports import MILLION, energy_kwh, known_products


def dashboard_rows(facts: DataFrame, products: DataFrame, targets: DataFrame, cost_per_kwh: int = 290) -> DataFrame:
    """Energy, alerts, utilization and frozen capital per quarter, site and product.

    ``facts`` are loadable ledger rows, each with a quarter.  A null quarter, site or product stands
    for all of them, up to the grand total; targets appear only where neither a
    site nor a product is chosen.  Stock isn't summed over time: each site's
    product counts with its latest date in the quarter, or over all quarters,
    and with the largest stock if that date is repeated.

    The facts are read once and summed per quarter, site and product.  All
    subtotals come from those few rows.
    """
    used = F.col("capacity_utilization_pct").try_cast("decimal(6,2)")
    produced = F.col("units_produced").cast("decimal(38,0)") * exact(F.col("capacity_kwh"))
    sums = {
        "_shipped": energy_kwh(), "_produced": produced, "_alerts": F.col("reorder_flag").cast("long"),
        "_used": used, "_n": F.lit(1),
    }
    last = F.struct(parse_date_text("date").alias("date"), "closing_stock", exact(F.col("capacity_kwh")).alias("kwh"))
    by_quarter = (
        known_products(facts, products)
        .groupBy(F.col("quarter").alias("quarter_label"), "warehouse_id", "product_id")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()), F.max(last).alias("_last"))
    )
    again = [F.sum(name).alias(name) for name in sums]
    overall = by_quarter.groupBy("warehouse_id", "product_id").agg(*again, F.max("_last").alias("_last"))
    series = by_quarter.unionByName(overall, allowMissingColumns=True).withColumn(
        "_stock", F.col("_last.closing_stock").cast("decimal(38,0)") * F.col("_last.kwh")
    )
    site, kind = "warehouse_id", "product_id"
    sets = [["quarter_label", site, kind], ["quarter_label", site], ["quarter_label", kind], ["quarter_label"]]
    totals = series.groupingSets(sets, "quarter_label", site, kind).agg(*again, F.sum("_stock").alias("_stock"))

    goals = targets.distinct().groupBy(label_from_parts("quarter", "year").alias("_quarter")).agg(F.sum("GWh").alias("_gwh"))
    goals = goals.join(by_quarter.select(F.col("quarter_label").alias("_quarter")).distinct(), "_quarter", "left_semi")
    goals = goals.unionByName(goals.agg(F.sum("_gwh").alias("_gwh")), allowMissingColumns=True)
    target = F.when(F.col(site).isNull() & F.col(kind).isNull(), F.col("_gwh").cast("double"))
    return totals.join(goals, F.col("quarter_label").eqNullSafe(F.col("_quarter")), "left").select(
        "quarter_label",
        site,
        kind,
        (F.col("_shipped").cast("double") / MILLION).alias("shipped_gwh"),
        (F.col("_produced").cast("double") / MILLION).alias("produced_gwh"),
        target.alias("target_gwh"),
        F.col("_alerts").alias("alert_days"),
        (F.col("_used").cast("double") / F.col("_n")).alias("avg_utilization_pct"),
        (F.col("_stock").cast("double") * cost_per_kwh).alias("stock_usd"),
    )
