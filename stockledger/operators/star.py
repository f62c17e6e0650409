"""Star-schema operators: dimensions, the fact, surrogate keys and key merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import (
    date_attributes,
    label_from_parts,
    parse_date_text,
    quarter_label_index,
)
from stockledger.functions.numeric import exact, idiv, round_half_up
from stockledger.operators.params import pair_with_parameters
from stockledger.operators.planning import mix_products
from stockledger.session import keep_rows

# Product lines that the target dimension has columns for.
MIX_LINES = ("grid", "commercial", "home")


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    """Site dimension: renamed, typed copy of the site reference file (all rows)."""
    return warehouses.select(
        F.col("id").alias("warehouse_id"),
        F.col("name").alias("warehouse_name"),
        "state",
        "country",
        F.col("Product").alias("primary_product"),
        F.trim("capacity_gwh").try_cast("decimal(10,2)").alias("capacity_gwh"),
        "status",
        "opened_year",
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: renamed, typed copy of the product reference file (all rows)."""
    return products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        F.col("type").alias("product_type"),
        F.col("capacity_kWh").try_cast("decimal(10,2)").alias("capacity_kwh"),
        F.col("unit_weight_tons").try_cast("decimal(10,3)").alias("unit_weight_tons"),
    )


def dim_quarterly_targets(targets: DataFrame, mix: DataFrame, products: DataFrame) -> DataFrame:
    """Target dimension: one row per distinct region and quarter.

    For every line of :data:`MIX_LINES`, ``<line>_gwh`` is ``GWh * share``
    rounded half up to 2 places and ``<line>_units`` is ``trunc(GWh * share *
    10^6 / kWh)`` from the unrounded energy.  The mix is brought into one row,
    so its lines become columns by projection rather than by a pivot shuffle.
    A line that the mix lacks gives nulls.
    """
    lines = mix_products(mix, products)
    of_line = lambda line, column: F.max(F.when(F.col("line") == line, F.col(column))).alias(f"_{line}_{column}")
    shares = lines.agg(*(of_line(line, column) for line in MIX_LINES for column in ("share", "capacity_kwh")))
    gwh = {line: F.col("GWh") * F.col(f"_{line}_share") for line in MIX_LINES}
    kwh = {line: exact(F.col(f"_{line}_capacity_kwh")) for line in MIX_LINES}
    micro = F.lit(10**6).cast("decimal(38,0)")
    return pair_with_parameters(targets.distinct(), shares).select(
        "region",
        label_from_parts("quarter", "year").alias("quarter_label"),
        "quarter",
        "year",
        F.col("GWh").cast("double").alias("total_gwh"),
        *(round_half_up(gwh[line], 2).alias(f"{line}_gwh") for line in MIX_LINES),
        *(F.when(kwh[line] > 0, idiv(gwh[line] * micro, kwh[line])).alias(f"{line}_units") for line in MIX_LINES),
    )


def dim_date(ledger: DataFrame) -> DataFrame:
    """Date dimension: one row per distinct ledger date text that parses as ``yyyy-MM-dd``."""
    dates = ledger.select(F.col("date").alias("date_key")).distinct()
    dates = dates.withColumn("full_date", parse_date_text("date_key")).where(F.col("full_date").isNotNull())
    attrs = date_attributes("full_date")
    return dates.select("date_key", "full_date", *[c.alias(n) for n, c in attrs.items()])


def calendar_sort_keys(ledger: DataFrame) -> DataFrame:
    """Date rows with keys that sort months and quarters in time order."""
    dates = ledger.select(F.col("date").alias("date_key")).distinct()
    d = F.col("full_date")
    dates = dates.withColumn("full_date", parse_date_text("date_key")).where(d.isNotNull())
    attrs = date_attributes(d)
    return dates.select(
        "date_key",
        "full_date",
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (F.year(d) * 100 + F.month(d)).alias("year_month_key"),
        attrs["quarter_label"].alias("quarter_label"),
        (F.year(d) * 4 + F.quarter(d)).alias("quarter_index"),
        attrs["month_name"].alias("month_name"),
        attrs["day_name"].alias("day_name"),
        attrs["day_of_week"].alias("day_of_week"),
        attrs["week_of_year"].alias("week_of_year"),
        attrs["is_weekend"].alias("is_weekend"),
        attrs["is_month_end"].alias("is_month_end"),
    )


def fact_daily_inventory(ledger: DataFrame) -> DataFrame:
    """Fact rows from ledger rows: renamed keys and typed measures (without ``id``)."""
    return ledger.select(
        F.col("date").alias("date_key"),
        F.col("quarter").alias("quarter_label"),
        "warehouse_id",
        "product_id",
        F.col("units_received").cast("int"),
        F.col("units_produced").cast("int"),
        F.col("units_shipped").cast("int"),
        F.col("closing_stock").cast("int"),
        F.col("reorder_flag").cast("boolean"),
        F.col("capacity_utilization_pct").try_cast("decimal(6,2)").alias("capacity_utilization_pct"),
    )


_POS_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def surrogate_key(df: DataFrame, order: list, id_col: str = "id") -> DataFrame:
    """Number rows 1..N, without gaps, in the order given by ``order`` columns.

    The rows are range-partitioned and sorted in parallel (no single-partition
    window); each row's position within its sorted partition plus the row
    count of all earlier partitions gives its number.  Rows that tie on the
    whole order are identical, so the order among them does not matter.  The sorted rows are
    written out first so the counts and the numbering see the same
    partitioning, even if a task is retried on another executor.
    """
    # A unique last tie-breaker lets the range partitioner split a large group of identical
    # rows across tasks; identical rows still get consecutive numbers.
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = spread.orderBy(*order, "_tie").drop("_tie").withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = keep_rows(sorted_rows)
    with_part = sorted_rows.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window over it is tiny and bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the offsets have a bounded size, so broadcast them rather than
    # shuffle the numbered rows.
    numbered = with_part.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + 1).alias(id_col), *[c for c in df.columns]
    )


def fact_load_order(fact: DataFrame) -> list:
    """Load order of fact rows: quarter label, site, date, product, then every other column."""
    first = ["quarter_label", "warehouse_id", "date_key", "product_id"]
    return [F.col(c).asc_nulls_first() for c in [*first, *(c for c in fact.columns if c not in first)]]


def ledger_load_order(ledger: DataFrame) -> list:
    """Load order of ledger rows: quarter by time, site, product, date, then every other column."""
    idx = quarter_label_index("quarter")
    rest = [c for c in ledger.columns if c not in ("quarter", "warehouse_id", "product_id", "date")]
    return [
        idx.asc_nulls_first(),
        F.col("quarter").asc_nulls_first(),
        F.col("warehouse_id").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("date").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]
