"""Star-schema queries: dimensions, data-quality checks and the validated publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.calendar import parse_date_text
from stockledger.operators import quality as Q
from stockledger.operators import star as S
from stockledger.schemas import INPUTS
from stockledger.session import cut_lineage, new_run_dir, output_dir
from stockledger.sources.parts import part_names, publish_parts, read_parts
from stockledger.sources.store import current_version, publish_tables, read_published
from stockledger.sources.tables import read_input

MEASURES = ["units_received", "units_produced", "units_shipped", "closing_stock", "reorder_flag",
            "capacity_utilization_pct"]
STAR_TABLES = ("dim_warehouse", "dim_product", "dim_date", "dim_quarterly_targets", "fact_daily_inventory")
STAR_ORDER = {"fact_daily_inventory": ["warehouse_id", "product_id", "date_key"]}


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the distinct parseable dates of the exported ledger."""
    return S.dim_date(read_input(spark, data_dir, "daily_inventory"))


def calendar_sort_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows with keys that sort months and quarters in time order."""
    return S.calendar_sort_keys(read_input(spark, data_dir, "daily_inventory"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported ledger row numbered 1..N in load order."""
    ledger = read_input(spark, data_dir, "daily_inventory")
    return S.surrogate_key(ledger, S.ledger_load_order(ledger))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys (date, site, product) of the exported ledger held by more than one row."""
    return Q.check_primary_key(read_input(spark, data_dir, "daily_inventory"), ["date", "warehouse_id", "product_id"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger site, product, date and quarter values with no dimension member."""
    return Q.check_foreign_keys(*_read(spark, data_dir, "daily_inventory", "warehouses", "products", "quarterly_deployments"))


def _checked_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ("warehouses", "products", "daily_inventory")
    return dict(zip(names, _read(spark, data_dir, *names)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts in every required column of the site, product and ledger inputs."""
    return Q.check_not_null(_checked_tables(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that would not fit the star schema's column types."""
    return Q.check_domains(_checked_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the nine input tables."""
    return Q.table_row_counts({n: read_input(spark, data_dir, n) for n in INPUTS})


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, first and last date and distinct sites of the exported ledger."""
    return Q.ledger_profile(read_input(spark, data_dir, "daily_inventory"))


def shipped_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped per quarter text and site ID."""
    return Q.shipped_control_totals(read_input(spark, data_dir, "daily_inventory"))


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units shipped per quarter label and site name; the first ten."""
    return Q.load_verification(*_read(spark, data_dir, "daily_inventory", "warehouses"))


def split_fact_rows(
    ledger: DataFrame, warehouses: DataFrame, products: DataFrame, required: list[str] = MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Split ledger rows into loadable rows and quarantined rows (with ``reason``).

    A row loads when its date parses as ``yyyy-MM-dd``, its site and product
    exist by exact text, no ``required`` measure is null and its utilization
    fits ``decimal(6,2)``.  Repeated rows load as they come.
    """
    sites = warehouses.select(F.col("id").alias("_site")).distinct()
    kinds = products.select(F.col("id").alias("_product")).distinct()
    df = ledger.join(sites, F.col("warehouse_id") == F.col("_site"), "left").join(
        kinds, F.col("product_id") == F.col("_product"), "left"
    )
    null_measure = F.lit(False)
    for m in required:
        null_measure = null_measure | F.col(m).isNull()
    reason = (
        F.when(parse_date_text("date").isNull(), "bad_date")
        .when(F.col("_site").isNull(), "unknown_site")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(null_measure, "null_measure")
        .when(Q.overflows(F.col("capacity_utilization_pct"), 6, 2), "utilization_overflow")
    )
    tagged = df.withColumn("reason", reason).drop("_site", "_product")
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def build_star(
    ledger: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    targets: DataFrame,
    mix: DataFrame,
    required: list[str] = MEASURES,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five star tables and the quarantined ledger rows."""
    good, bad = split_fact_rows(ledger, warehouses, products, required)
    fact = S.fact_daily_inventory(good)
    fact = S.surrogate_key(fact, S.fact_load_order(fact))
    tables = {
        "dim_warehouse": S.dim_warehouse(warehouses),
        "dim_product": S.dim_product(products),
        "dim_quarterly_targets": S.dim_quarterly_targets(targets, mix, products),
        "dim_date": S.dim_date(good),
        "fact_daily_inventory": fact,
    }
    return tables, bad


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw inputs, build and publish the star schema, and count what was written.

    Violations of key, foreign-key, not-null and domain rules are written to
    a ``checks`` output before publishing; bad ledger rows go to
    ``quarantine``.  The five tables are published as one version, so readers
    see the old set or the new one.  Returns ``table_name, n_rows`` per
    written table.
    """
    ledger, warehouses, products, targets, mix = _read(
        spark, data_dir, "daily_inventory", "warehouses", "products", "quarterly_deployments", "product_mix"
    )
    root = f"{output_dir(spark)}/load_star_schema"
    inputs = {
        "warehouses": warehouses, "products": products, "quarterly_deployments": targets, "product_mix": mix,
        "daily_inventory": ledger,
    }
    keys = {
        "warehouses": ["id"], "products": ["id"], "quarterly_deployments": ["region", "quarter", "year"],
        "product_mix": ["product_id"], "daily_inventory": ["date", "warehouse_id", "product_id"],
    }
    checks = {f"primary_key/{name}": Q.check_primary_key(df, keys[name]) for name, df in inputs.items()} | {
        "mix_products": mix.join(products, mix["product_id"] == products["id"], "left_anti"),
        "foreign_keys": Q.check_foreign_keys(ledger, warehouses, products, targets),
        "not_null": Q.check_not_null(inputs),
        "domains": Q.check_domains(inputs),
    }
    for name, df in checks.items():
        df.write.mode("overwrite").parquet(f"{root}/checks/{name}")
    tables, quarantine = build_star(ledger, warehouses, products, targets, mix)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    star = f"{root}/star"
    version = publish_tables(
        tables,
        star,
        partition_by={"fact_daily_inventory": ["quarter_label"]},
        sort_within={"fact_daily_inventory": ["warehouse_id", "product_id", "date_key"]},
    )
    counts = [
        read_published(spark, star, n, version).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in tables
    ]
    counts.append(
        spark.read.parquet(f"{root}/quarantine").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("quarantine").alias("table_name"), "n_rows"
        )
    )
    fact = read_published(spark, star, "fact_daily_inventory", version)
    rollup = Q.load_verification(
        fact.select(F.col("quarter_label").alias("quarter"), "warehouse_id", "units_shipped"), warehouses
    )
    for row in rollup.collect():
        print(f"loaded {row['quarter_label']} {row['warehouse_name']}: {row['units_shipped']} units shipped")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarter_part(quarter: Column) -> Column:
    """Part that holds a quarter's rows, such as ``Q1_2026``."""
    return F.regexp_replace(F.coalesce(quarter, F.lit("none")), "[^A-Za-z0-9]", "_")


def publish_star_by_quarter(
    spark: SparkSession, location: str, ledger: DataFrame, warehouses: DataFrame, products: DataFrame, targets: DataFrame, mix: DataFrame
) -> str:
    """Publish a star schema, and its quarantine, whose quarters can be replaced one by one."""
    tables, quarantine = build_star(ledger, warehouses, products, targets, mix)
    parts = {"fact_daily_inventory": quarter_part(F.col("quarter_label")), "quarantine": quarter_part(F.col("quarter"))}
    split = {name: df.withColumn("part", parts.get(name, F.lit("all"))) for name, df in (tables | {"quarantine": quarantine}).items()}
    return publish_parts(spark, location, {name: (df, part_names(df)) for name, df in split.items()}, sort=STAR_ORDER)


def deliver_quarter(
    spark: SparkSession, location: str, quarter: str, delivered: DataFrame, warehouses: DataFrame, products: DataFrame, targets: DataFrame
) -> DataFrame:
    """Put one quarter's ledger rows into a published star schema.

    Violations among the delivered rows are written below ``location`` and
    counted on the console first.  The quarter's rows replace those of an
    earlier delivery; new fact rows are numbered on from the largest id, and
    only dates that are missing are added.  Files of other quarters are shared
    with the version before.  A delivery that was loaded already changes
    nothing.  Returns the rows of every table before, added and after.
    """
    part = spark.range(1).select(quarter_part(F.lit(quarter)).alias("part")).first().part
    checks = {
        "primary_key": Q.check_primary_key(delivered, ["date", "warehouse_id", "product_id"]),
        "foreign_keys": Q.check_foreign_keys(delivered, warehouses, products, targets),
        "not_null": Q.check_not_null({"daily_inventory": delivered}).where("n_rows > 0"),
        "domains": Q.check_domains({"daily_inventory": delivered}),
    }
    for name, df in checks.items():
        path = f"{location}/checks/{part}/{name}"
        df.write.mode("overwrite").parquet(path)
        print(f"{quarter}: {spark.read.schema(df.schema).parquet(path).count()} violations of {name}")

    before = current_version(spark, location)
    good, bad = split_fact_rows(delivered, warehouses, products)
    fact = cut_lineage(S.fact_daily_inventory(good))
    held, rejected = (read_parts(spark, location, name, [part]) for name in ("fact_daily_inventory", "quarantine"))
    is_quarter = F.col("quarter_label") == quarter
    known = held.where(is_quarter).drop("id")
    was_bad = rejected.where(F.col("quarter") == quarter)
    bad = cut_lineage(bad)
    equal = lambda a, b: a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()
    if not (equal(fact, known) and equal(bad, was_bad)):
        last = read_parts(spark, location, "fact_daily_inventory").agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
        numbered = S.surrogate_key(fact, S.fact_load_order(fact)).crossJoin(F.broadcast(last))
        facts = held.where(~is_quarter).unionByName(numbered.withColumn("id", F.col("id") + F.col("_last")).drop("_last"))
        dates = read_parts(spark, location, "dim_date")
        new_dates = S.dim_date(good).join(dates, "date_key", "left_anti").select(dates.columns)
        changes = {
            "fact_daily_inventory": facts,
            "dim_date": read_parts(spark, location, "dim_date", [part]).unionByName(new_dates),
            "quarantine": rejected.where(F.col("quarter") != quarter).unionByName(bad),
        }
        publish_parts(spark, location, {name: (df.withColumn("part", F.lit(part)), [part]) for name, df in changes.items()}, sort=STAR_ORDER)

    after = current_version(spark, location)
    size = lambda name, version, alias: read_parts(spark, location, name, version=version).agg(F.count(F.lit(1)).alias(alias))
    counts = [
        size(name, before, "rows_before").crossJoin(size(name, after, "rows_after")).select(
            F.lit(name).alias("table_name"), "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_after"
        )
        for name in (*STAR_TABLES, "quarantine")
    ]
    return reduce(DataFrame.unionByName, counts)


def add_quarter_to_star(spark: SparkSession, data_dir: str, quarter: str = "Q1 2026") -> DataFrame:
    """Load one quarter of the exported ledger into a star schema that holds all the others."""
    ledger, warehouses, products, targets, mix = _read(
        spark, data_dir, "daily_inventory", "warehouses", "products", "quarterly_deployments", "product_mix"
    )
    location = new_run_dir(spark, "star_by_quarter")
    is_new = F.col("quarter").eqNullSafe(quarter)
    publish_star_by_quarter(spark, location, ledger.where(~is_new), warehouses, products, targets, mix)
    return deliver_quarter(spark, location, quarter, ledger.where(is_new), warehouses, products, targets)


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site dimension: every site row, renamed and typed for the star schema."""
    return S.dim_warehouse(read_input(spark, data_dir, "warehouses"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every product row, renamed and typed for the star schema."""
    return S.dim_product(read_input(spark, data_dir, "products"))


def fact_daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table: loadable ledger rows, numbered 1..N in load order, with typed measures."""
    ledger, warehouses, products = _read(spark, data_dir, "daily_inventory", "warehouses", "products")
    good, _ = split_fact_rows(ledger, warehouses, products)
    fact = S.fact_daily_inventory(good)
    return S.surrogate_key(fact, S.fact_load_order(fact))
