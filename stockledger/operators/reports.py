"""Inventory reports over the daily ledger and its dimensions.

Each report takes the exported daily ledger (``date`` and ``quarter`` as text,
the six measures, site and product IDs) plus the dimensions it needs, and
returns one small DataFrame.  Repeated ledger rows count as they come; a row
joins a dimension only when its ID exists there by exact text.

Two habits keep these cheap at scale:

* aggregate by ``warehouse_id`` first, then attach site names and aggregate
  again by name -- the name join sees one row per group, not per fact row, and
  sites sharing a name still merge;
* compute every mean and percentage from exact integer or decimal sums with
  :func:`~stockledger.functions.numeric.round_ratio`, never ``avg`` on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import (
    label_from_parts,
    parse_date_text,
    quarter_index,
    quarter_label,
    quarter_label_index,
)
from stockledger.functions.numeric import exact, mean_parts, round_half_up, round_ratio, rounded_mean

MILLION = 10**6


def site_names(warehouses: DataFrame) -> DataFrame:
    return warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse_name"))


def product_names(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("capacity_kWh").alias("capacity_kwh"),
    )


def known_products(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger rows whose product exists, with ``product_name`` and ``capacity_kwh``.

    The product table is small, so Spark's size check broadcasts it.
    """
    return ledger.join(product_names(products), "product_id")


def energy_kwh(units: str = "units_shipped") -> Column:
    """Exact ``units * kWh per unit`` for one row (null when units is null)."""
    return F.col(units).cast("decimal(38,0)") * exact(F.col("capacity_kwh"))


def _sum_sums(cols: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in cols]


def by_site_name(
    partial: DataFrame,
    warehouses: DataFrame,
    keys: list[str],
    sums: list[str],
    maxes: tuple[str, ...] = (),
    mins: tuple[str, ...] = (),
) -> DataFrame:
    """Attach site names to an aggregate keyed by ``warehouse_id`` + ``keys`` and re-aggregate by name.

    ``sums`` are additive partial results; ``maxes`` and ``mins`` combine by
    max and min.  Rows of unknown sites drop out at the (inner) join.
    """
    named = partial.join(site_names(warehouses), "warehouse_id")
    aggs = _sum_sums(sums) + [F.max(c).alias(c) for c in maxes] + [F.min(c).alias(c) for c in mins]
    return named.groupBy("warehouse_name", *keys).agg(*aggs)


def _count_nonnull(c: str) -> Column:
    return F.count(F.col(c))


def target_attainment(ledger: DataFrame, products: DataFrame, targets: DataFrame) -> DataFrame:
    """Shipped energy per quarter label against the summed regional targets.

    ``actual_gwh`` = sum(units * kWh) / 10^6 to 2 places; ``pct_achieved`` uses the
    unrounded energy, 1 place, null for a zero target.  Only labels present in
    both the ledger's quarter text and the targets give a row.
    """
    actual = (
        known_products(ledger, products)
        .groupBy(F.col("quarter").alias("quarter_label"))
        .agg(F.sum(energy_kwh()).alias("_kwh"))
    )
    goal = (
        targets.distinct()
        .groupBy(label_from_parts("quarter", "year").alias("quarter_label"))
        .agg(F.sum("GWh").alias("_target"))
    )
    return actual.join(goal, "quarter_label").select(
        "quarter_label",
        F.col("_target").cast("double").alias("target_gwh"),
        round_ratio(F.col("_kwh"), F.lit(MILLION), 2).alias("actual_gwh"),
        round_ratio(F.col("_kwh"), F.col("_target") * F.lit(10_000), 1).alias("pct_achieved"),
    )


def monthly_shipments(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units shipped per calendar month and site name, with the mean per non-null row."""
    dated = ledger.withColumn("_d", parse_date_text("date")).where(F.col("_d").isNotNull())
    keys = ["year", "month", "month_name"]
    partial = dated.groupBy(
        "warehouse_id",
        F.year("_d").alias("year"),
        F.month("_d").alias("month"),
        F.date_format("_d", "MMMM").alias("month_name"),
    ).agg(F.sum("units_shipped").alias("_s"), _count_nonnull("units_shipped").alias("_n"))
    out = by_site_name(partial, warehouses, keys, ["_s", "_n"])
    return out.select(
        *keys,
        "warehouse_name",
        F.col("_s").cast("long").alias("total_shipped"),
        round_ratio(F.col("_s"), F.col("_n"), 1).alias("avg_daily_shipped"),
    )


def utilization_summary(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Mean, peak and lowest capacity utilization per site name and quarter text."""
    u = F.col("capacity_utilization_pct")
    mean = ["_s", "_n", "_s_double", "_n_all"]
    partial = ledger.groupBy("warehouse_id", F.col("quarter").alias("quarter_label")).agg(
        *(part.alias(name) for part, name in zip(mean_parts(u), mean, strict=True)), F.max(u).alias("_max"), F.min(u).alias("_min")
    )
    out = by_site_name(partial, warehouses, ["quarter_label"], mean, ("_max",), ("_min",))
    return out.select(
        "warehouse_name",
        "quarter_label",
        rounded_mean(*map(F.col, mean), 2).alias("avg_utilization"),
        round_half_up(F.col("_max"), 2).alias("peak_utilization"),
        round_half_up(F.col("_min"), 2).alias("min_utilization"),
    )


def reorder_frequency(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Rows and reorder-flagged rows per site name and quarter text, with their share."""
    partial = ledger.groupBy("warehouse_id", F.col("quarter").alias("quarter_label")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("reorder_flag")).alias("_flagged")
    )
    out = by_site_name(partial, warehouses, ["quarter_label"], ["_rows", "_flagged"])
    return out.select(
        "warehouse_name",
        "quarter_label",
        F.col("_rows").cast("long").alias("total_days"),
        F.col("_flagged").cast("long").alias("reorder_days"),
        round_ratio(F.col("_flagged") * 100, F.col("_rows"), 1).alias("reorder_pct"),
    )


def production_gap(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units produced against shipped per site name and quarter text, with the surplus."""
    partial = ledger.groupBy("warehouse_id", F.col("quarter").alias("quarter_label")).agg(
        F.sum("units_produced").alias("_p"), F.sum("units_shipped").alias("_s")
    )
    out = by_site_name(partial, warehouses, ["quarter_label"], ["_p", "_s"])
    surplus = F.col("_p") - F.col("_s")
    return out.select(
        "warehouse_name",
        "quarter_label",
        F.col("_p").cast("long").alias("total_produced"),
        F.col("_s").cast("long").alias("total_shipped"),
        surplus.cast("long").alias("surplus"),
        round_ratio(surplus * 100, F.col("_s"), 1).alias("surplus_pct"),
    )


def receipts_vs_production(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Units received against produced per site name and quarter text.

    Receipts never enter the stock balance, so a large excess shows deliveries
    that the ledger doesn't account for.
    """
    partial = ledger.groupBy("warehouse_id", F.col("quarter").alias("quarter_label")).agg(
        F.sum("units_received").alias("_r"), F.sum("units_produced").alias("_p")
    )
    out = by_site_name(partial, warehouses, ["quarter_label"], ["_r", "_p"])
    excess = F.col("_r") - F.col("_p")
    return out.select(
        "warehouse_name",
        "quarter_label",
        F.col("_r").cast("long").alias("total_received"),
        F.col("_p").cast("long").alias("total_produced"),
        excess.cast("long").alias("excess"),
        round_ratio(excess * 100, F.col("_p"), 1).alias("excess_pct"),
    )


def weekday_weekend(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Mean shipped and produced on weekdays and weekends per site name, over days with shipments."""
    d = parse_date_text("date")
    rows = ledger.where((F.col("units_shipped") > 0) & d.isNotNull())
    day_type = F.when(F.weekday(parse_date_text("date")) >= 5, "Weekend").otherwise("Weekday")
    partial = rows.groupBy("warehouse_id", day_type.alias("day_type")).agg(
        F.sum("units_shipped").alias("_s"),
        _count_nonnull("units_shipped").alias("_ns"),
        F.sum("units_produced").alias("_p"),
        _count_nonnull("units_produced").alias("_np"),
    )
    out = by_site_name(partial, warehouses, ["day_type"], ["_s", "_ns", "_p", "_np"])
    return out.select(
        "warehouse_name",
        "day_type",
        round_ratio(F.col("_s"), F.col("_ns"), 1).alias("avg_shipped"),
        round_ratio(F.col("_p"), F.col("_np"), 1).alias("avg_produced"),
    )


def top_shipment_days(ledger: DataFrame, warehouses: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ledger rows with the most units shipped (ties: date, site, product).

    Candidates must ship something and reference a known site and product.
    The top-k runs as a per-partition bounded heap (``TakeOrderedAndProject``)
    before the names are attached to the k survivors.
    """
    sites = site_names(warehouses)
    kinds = product_names(products)
    candidates = (
        ledger.where(F.col("units_shipped") > 0)
        .join(sites.select("warehouse_id"), "warehouse_id", "left_semi")
        .join(kinds.select("product_id"), "product_id", "left_semi")
    )
    top = candidates.orderBy(
        F.col("units_shipped").desc(), F.col("date").asc(), F.col("warehouse_id").asc(), F.col("product_id").asc()
    ).limit(k)
    named = top.join(sites, "warehouse_id").join(kinds, "product_id")
    return named.select(
        F.col("date").alias("date_key"),
        "warehouse_name",
        "product_name",
        "units_shipped",
        "closing_stock",
        "capacity_utilization_pct",
    )


def target_quarter_labels(targets: DataFrame) -> DataFrame:
    """Distinct ``Qn yyyy`` labels of the targets, with their time index."""
    labels = targets.select(label_from_parts("quarter", "year").alias("quarter_label")).distinct()
    return labels.withColumn("quarter_index", quarter_label_index("quarter_label"))


def qoq_growth(ledger: DataFrame, products: DataFrame, targets: DataFrame) -> DataFrame:
    """Each product's units shipped per known quarter against the calendar quarter before.

    Quarters must be target labels, and the previous quarter must be exactly
    one calendar quarter earlier (an equi-join on ``quarter_index - 1``), so a
    product's first quarter or a quarter after a gap gives no row.
    """
    totals = (
        known_products(ledger, products)
        .groupBy(F.col("quarter").alias("quarter_label"), "product_id", "product_name")
        .agg(F.sum("units_shipped").alias("_s"))
        .join(target_quarter_labels(targets), "quarter_label")
    )
    prev = totals.select(
        "product_id",
        (F.col("quarter_index") + 1).alias("quarter_index"),
        F.col("_s").alias("_prev"),
    )
    joined = totals.join(prev, ["product_id", "quarter_index"])
    return joined.select(
        F.col("quarter_label").alias("current_quarter"),
        "product_name",
        F.col("_s").cast("long").alias("current_shipped"),
        F.col("_prev").cast("long").alias("prev_shipped"),
        round_ratio((F.col("_s") - F.col("_prev")) * 100, F.col("_prev"), 1).alias("qoq_growth_pct"),
    )


def health_scorecard(
    ledger: DataFrame, warehouses: DataFrame, products: DataFrame, quarter: str | None = None
) -> DataFrame:
    """Stock, utilization, alert days and shipments per site and product for one quarter.

    ``quarter`` is a label such as ``'Q1 2026'``; by default the latest label by
    calendar time among the known-site, known-product ledger rows.
    """
    rows = ledger.join(site_names(warehouses), "warehouse_id").join(
        product_names(products), "product_id"
    )
    if quarter is None:
        latest = rows.agg(F.max(quarter_label_index("quarter")).alias("_latest"))
        rows = rows.join(latest, quarter_label_index("quarter") == F.col("_latest")).drop("_latest")
    else:
        rows = rows.where(F.col("quarter") == F.lit(quarter))
    mean = ["_util", "_nutil", "_util_double", "_nutil_all"]
    out = rows.groupBy("warehouse_name", "product_name").agg(
        F.sum("closing_stock").alias("_stock"),
        _count_nonnull("closing_stock").alias("_nstock"),
        *(part.alias(name) for part, name in zip(mean_parts(F.col("capacity_utilization_pct")), mean, strict=True)),
        F.count_if(F.col("reorder_flag")).alias("days_below_safety"),
        F.sum("units_shipped").alias("_ship"),
        _count_nonnull("units_shipped").alias("_nship"),
    )
    return out.select(
        "warehouse_name",
        "product_name",
        round_ratio(F.col("_stock"), F.col("_nstock"), 0).alias("avg_stock"),
        rounded_mean(*map(F.col, mean), 1).alias("avg_util_pct"),
        F.col("days_below_safety").cast("long").alias("days_below_safety"),
        round_ratio(F.col("_ship"), F.col("_nship"), 1).alias("avg_daily_shipments"),
    )


# ---------------------------------------------------------------- measures


def site_throughput(ledger: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Total units and GWh shipped per site name over the whole ledger."""
    partial = (
        known_products(ledger, products)
        .groupBy("warehouse_id")
        .agg(F.sum("units_shipped").alias("_u"), F.sum(energy_kwh()).alias("_kwh"))
    )
    out = by_site_name(partial, warehouses, [], ["_u", "_kwh"])
    return out.select(
        "warehouse_name",
        F.col("_u").cast("long").alias("units_shipped"),
        round_ratio(F.col("_kwh"), F.lit(MILLION), 1).alias("gwh_shipped"),
    )


def inventory_value(
    ledger: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    cost_per_kwh: str = "290",
    as_of: str | None = None,
) -> DataFrame:
    """Stock on each series' last recorded date, valued at ``cost_per_kwh``, per site name.

    On a date with several rows the largest stock counts.  ``as_of`` (a
    ``yyyy-MM-dd`` date) ignores later rows.
    """
    d = parse_date_text("date")
    rows = ledger.where(d.isNotNull() & F.col("closing_stock").isNotNull()).withColumn("_d", d)
    if as_of is not None:
        rows = rows.where(F.col("_d") <= F.to_date(F.lit(as_of)))
    last = (
        rows.join(product_names(products).select("product_id", "capacity_kwh"), "product_id")
        .groupBy("warehouse_id", "product_id", "capacity_kwh")
        .agg(F.max(F.struct("_d", "closing_stock")).alias("_last"))
        .select(
            "warehouse_id",
            F.col("_last.closing_stock").cast("long").alias("_stock"),
            (F.col("_last.closing_stock").cast("decimal(38,0)") * exact(F.col("capacity_kwh"))).alias("_kwh"),
        )
    )
    out = by_site_name(last, warehouses, [], ["_stock", "_kwh"])
    value = F.col("_kwh") * F.lit(cost_per_kwh).cast("decimal(20,6)")
    return out.select(
        "warehouse_name",
        F.col("_stock").cast("long").alias("stock_units"),
        round_ratio(value, F.lit(1), 2).alias("value_usd"),
    )


def alert_share(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Reorder alerts per site name and each name's share of all alerts."""
    from pyspark.sql import Window

    partial = ledger.groupBy("warehouse_id").agg(F.count_if(F.col("reorder_flag")).alias("_a"))
    out = by_site_name(partial, warehouses, [], ["_a"])
    # One row per site name here, so a global window over the aggregate is small.
    total = F.sum("_a").over(Window.partitionBy())
    return out.select(
        "warehouse_name",
        F.col("_a").cast("long").alias("alerts"),
        round_ratio(F.col("_a") * 100, total, 1).alias("alert_share_pct"),
    )


def qoq_energy_growth(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Energy shipped per calendar quarter (from the date) against the quarter before."""
    d = parse_date_text("date")
    per_q = (
        known_products(ledger.where(d.isNotNull()).withColumn("_d", d), products)
        .groupBy(quarter_label("_d").alias("quarter_label"), quarter_index("_d").alias("quarter_index"))
        .agg(F.sum(energy_kwh()).alias("_kwh"))
    )
    prev = per_q.select((F.col("quarter_index") + 1).alias("quarter_index"), F.col("_kwh").alias("_prev"))
    joined = per_q.join(prev, "quarter_index", "left")
    return joined.select(
        "quarter_label",
        round_ratio(F.col("_kwh"), F.lit(MILLION), 2).alias("gwh"),
        round_ratio(F.col("_prev"), F.lit(MILLION), 2).alias("prev_gwh"),
        round_ratio((F.col("_kwh") - F.col("_prev")) * 100, F.col("_prev"), 1).alias("qoq_growth_pct"),
    )
