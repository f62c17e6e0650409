"""Data-quality checks: the star schema's constraints as jobs that return violations.

Spark does not enforce primary keys, foreign keys, NOT NULL or column limits
on files, so each constraint is a query that lists what breaks it.  Running
them before a publish keeps bad input out of the published tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import label_from_parts, parse_date_text
from stockledger.functions.numeric import exact, typed_number
from stockledger.operators.params import pair_with_parameters
from stockledger.schemas import DECIMAL_LIMITS, TEXT_LIMITS


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def _missing(values: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Counted values of ``column`` that are absent from ``members`` (null never matches)."""
    return (
        values.join(members, values["value"] == members["_member"], "left_anti")
        .select(F.lit(column).alias("column_name"), "value", "n_rows")
    )


def check_foreign_keys(
    ledger: DataFrame, warehouses: DataFrame, products: DataFrame, targets: DataFrame
) -> DataFrame:
    """Ledger references with no matching dimension member, per column and value.

    Checks site and product IDs by exact text, the date as a ``yyyy-MM-dd``
    date, and the quarter text against the target labels.  Values are counted
    first (a partial aggregate), so the anti-joins see distinct values only.
    """

    def counted(column: str) -> DataFrame:
        return ledger.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))

    sites = warehouses.select(F.col("id").alias("_member")).distinct()
    kinds = products.select(F.col("id").alias("_member")).distinct()
    labels = targets.select(label_from_parts("quarter", "year").alias("_member")).distinct()
    bad_dates = counted("date").where(parse_date_text("value").isNull()).select(
        F.lit("date").alias("column_name"), "value", "n_rows"
    )
    parts = [
        _missing(counted("warehouse_id"), sites, "warehouse_id"),
        _missing(counted("product_id"), kinds, "product_id"),
        bad_dates,
        _missing(counted("quarter"), labels, "quarter"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts for every column of every table, zero counts included.

    One aggregate pass per table; the counts are unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("n_rows"))
                        for c in df.columns
                    ]
                )
            )
        )
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def overflows(value, precision: int, scale: int):
    """True when a non-null double, rounded half up to ``scale``, needs more than ``precision`` digits."""
    return value.isNotNull() & (F.isnan(value) | (F.abs(F.round(value, scale)) >= F.lit(float(10 ** (precision - scale)))))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that would not fit the star schema's column types, per table, column and rule.

    Rules: ``too_long`` (text over its length limit), ``uncastable`` (site
    capacity that is not a number after trimming; ledger date that is not a
    ``yyyy-MM-dd`` date) and ``overflow`` (a number whose half-up rounding
    does not fit its decimal type).  Nulls never count.  One aggregate pass
    per table; only rules with hits give a row.
    """
    parts = []
    for name, df in tables.items():
        checks = []
        for column, limit in TEXT_LIMITS.get(name, {}).items():
            checks.append((column, "too_long", F.length(F.col(column)) > limit))
        if name == "warehouses":
            gwh = F.col("capacity_gwh")
            checks.append(("capacity_gwh", "uncastable", gwh.isNotNull() & typed_number(gwh).isNull()))
        if name == "daily_inventory":
            checks.append(("date", "uncastable", F.col("date").isNotNull() & parse_date_text("date").isNull()))
        for column, (p, s) in DECIMAL_LIMITS.get(name, {}).items():
            value = F.col(column)
            if name == "warehouses":
                value = typed_number(value)
            checks.append((column, "overflow", overflows(value, p, s)))
        if not checks:
            continue
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(column).alias("column_name"),
                            F.lit(rule).alias("rule"),
                            F.col(f"c{i}").cast("long").alias("n_rows"),
                        )
                        for i, (column, rule, _) in enumerate(checks)
                    ]
                )
            )
        )
        parts.append(
            stacked.where(F.col("n_rows") > 0).select(F.lit(name).alias("table_name"), "column_name", "rule", "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows beyond the first of each key without nulls."""
    rows = df.dropna(subset=key).groupBy(*key).agg((F.count(F.lit(1)) - 1).alias("_more"))
    return rows.agg(F.coalesce(F.sum("_more"), F.lit(0)).alias("repeated_key"))


def _has_null(df: DataFrame) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def check_planning_inputs(
    targets: DataFrame, mix: DataFrame, routes: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Offending rows per planning table and rule, zeros included.

    Beside keys, nulls and references, the rules ask whether a plan can come
    out whole: shares that add up to exactly 1, unit counts that fit their
    column, and an open route for every product of a region with a target.
    A null breaks only the rule ``missing_value``.
    """
    known = products.select(F.col("id").alias("product_id")).distinct()
    sites = warehouses.select(F.col("id").alias("warehouse_id")).distinct()
    # The mix has a fixed size: all of it fits one row.
    energy = F.struct(F.col("share").alias("share"), exact("capacity_kwh").alias("kwh"))
    mixed = mix.join(products.select(F.col("id").alias("product_id"), F.col("capacity_kWh").alias("capacity_kwh")), "product_id", "left")
    whole_mix = mixed.agg(F.collect_list(energy).alias("_lines"), F.count_distinct("product_id").alias("_products"))
    opened = (
        routes.join(mix.select("product_id"), "product_id", "left_semi").where("active_from_year is not null")
        .groupBy("region", "product_id").agg(F.min("active_from_year").alias("_year"))
        .groupBy("region").agg(F.count(F.lit(1)).alias("_open"), F.max("_year").alias("_year"))
    )
    micro = F.col("GWh") * F.lit(10**6).cast("decimal(8,0)")
    too_many = F.exists("_lines", lambda line: (line["kwh"] > 0) & (micro * line["share"] >= line["kwh"] * F.lit(2**31).cast("decimal(10,0)")))
    closed = F.coalesce((F.col("_open") < F.col("_products")) | (F.col("_year") > F.col("year")), F.col("_products") > 0)
    asks = (F.col("GWh") > 0) & F.col("region").isNotNull() & F.col("year").isNotNull()
    of_targets = pair_with_parameters(targets.withColumn("_null", _has_null(targets)), whole_mix).join(opened, "region", "left").agg(
        F.count_if("_null").alias("missing_value"),
        F.count_if(~F.col("quarter").isin("Q1", "Q2", "Q3", "Q4")).alias("bad_quarter"),
        F.count_if(too_many).alias("too_many_units"),
        F.count_if(asks & closed).alias("no_open_route"),
    )
    rows = F.count(F.lit(1))
    of_mix = mix.withColumn("_null", _has_null(mix)).agg(
        F.count_if("_null").alias("missing_value"), F.when(F.sum("share") != 1, rows).otherwise(0).alias("bad_shares")
    )
    split = routes.dropna(subset=["region", "product_id"]).groupBy("region", "product_id").agg(rows.alias("_rows"), F.sum("share").alias("_share"))
    unknown = lambda df, members, column, rule: df.dropna(subset=[column]).join(members, column, "left_anti").agg(rows.alias(rule))
    counts = [
        ("warehouses", _repeats(warehouses, ["id"])),
        ("products", _repeats(products, ["id"])),
        ("quarterly_deployments", _repeats(targets, ["region", "quarter", "year"])),
        ("quarterly_deployments", of_targets),
        ("product_mix", _repeats(mix, ["product_id"])),
        ("product_mix", of_mix),
        ("product_mix", unknown(mix, known, "product_id", "unknown_product")),
        ("routes", unknown(routes, known, "product_id", "unknown_product")),
        ("routes", unknown(routes, sites, "warehouse_id", "unknown_site")),
        ("routes", split.where("_share <> 1").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("bad_shares"))),
    ]
    parts = [
        df.select(F.inline(F.array(*(F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("rule"), F.col(c).cast("long").alias("n_rows")) for c in df.columns))))
        for name, df in counts
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """One row: row count, first and last parseable date, distinct site IDs."""
    d = parse_date_text("date")
    return ledger.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(F.col("warehouse_id")).alias("n_sites"),
    )


def ledger_preview(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ledger rows by date, site and product."""
    return ledger.orderBy("date", "warehouse_id", "product_id").limit(n)


def shipped_control_totals(ledger: DataFrame) -> DataFrame:
    """Units shipped per quarter text and site ID, to reconcile against the plan."""
    return ledger.groupBy("quarter", "warehouse_id").agg(F.sum("units_shipped").cast("long").alias("units_shipped"))


def load_verification(ledger: DataFrame, warehouses: DataFrame, n: int = 10) -> DataFrame:
    """Units shipped per quarter text and site name; the first ``n`` in label, then name, order."""
    partial = ledger.groupBy("warehouse_id", "quarter").agg(F.sum("units_shipped").alias("_s"))
    named = partial.join(
        warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse_name")), "warehouse_id"
    )
    out = named.groupBy(F.col("quarter").alias("quarter_label"), "warehouse_name").agg(
        F.sum("_s").cast("long").alias("units_shipped")
    )
    return out.orderBy("quarter_label", "warehouse_name").limit(n)
