"""Reference SQL (DuckDB) for the star-schema and data-quality queries."""

from stockledger.plans.sqltext import KWH100, label_index, parsed_date, ratio
from stockledger.schemas import DAILY_INVENTORY, DECIMAL_LIMITS, INPUTS, PRODUCTS, TEXT_LIMITS, WAREHOUSES

_DATE_OK = f"{parsed_date('date')} IS NOT NULL"

CHECK_PRIMARY_KEY_SQL = """
SELECT date, warehouse_id, product_id, COUNT(*) AS n_rows
FROM daily_inventory GROUP BY ALL HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'warehouse_id' AS column_name, warehouse_id AS value, COUNT(*) AS n_rows FROM daily_inventory
WHERE warehouse_id IS NULL OR warehouse_id NOT IN (SELECT id FROM warehouses WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'product_id', product_id, COUNT(*) FROM daily_inventory
WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'date', date, COUNT(*) FROM daily_inventory WHERE NOT coalesce({_DATE_OK}, FALSE) GROUP BY 2
UNION ALL
SELECT 'quarter', quarter, COUNT(*) FROM daily_inventory
WHERE quarter IS NULL OR quarter NOT IN (
  SELECT quarter || ' ' || CAST(year AS VARCHAR) FROM quarterly_deployments
  WHERE quarter IS NOT NULL AND year IS NOT NULL) GROUP BY 2
"""

_CHECKED = {"warehouses": WAREHOUSES, "products": PRODUCTS, "daily_inventory": DAILY_INVENTORY}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) FILTER (WHERE \"{f.name}\" IS NULL) AS n_rows FROM {t}"
    for t, schema in _CHECKED.items()
    for f in schema.fields
)


def _domain_checks() -> list[str]:
    parts = []
    for table in _CHECKED:
        for column, limit in TEXT_LIMITS.get(table, {}).items():
            parts.append((table, column, "too_long", f'length("{column}") > {limit}'))
        if table == "warehouses":
            parts.append((table, "capacity_gwh", "uncastable",
                          "trim(capacity_gwh) IS NOT NULL AND TRY_CAST(trim(capacity_gwh) AS DECIMAL(38,6)) IS NULL"))
        if table == "daily_inventory":
            parts.append((table, "date", "uncastable", f"date IS NOT NULL AND {parsed_date('date')} IS NULL"))
        for column, (p, s) in DECIMAL_LIMITS.get(table, {}).items():
            value = f"TRY_CAST(trim({column}) AS DECIMAL(38,6))" if table == "warehouses" else f'"{column}"'
            exact = value if table == "warehouses" else f"TRY_CAST({value} AS DECIMAL(38,6))"
            cond = f"{value} IS NOT NULL AND ({exact} IS NULL OR abs(round({exact}, {s})) >= {10 ** (p - s)})"
            parts.append((table, column, "overflow", cond))
    return [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, COUNT(*) FILTER (WHERE {cond}) AS n_rows FROM {t}"
        for t, c, r, cond in parts
    ]


CHECK_DOMAINS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(_domain_checks()) + "\n) WHERE n_rows > 0"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM {name}" for name in INPUTS
)

LEDGER_PROFILE_SQL = f"""
SELECT COUNT(*) AS n_rows, MIN(dt) AS first_date, MAX(dt) AS last_date, COUNT(DISTINCT warehouse_id) AS n_sites
FROM (SELECT *, {parsed_date('date')} AS dt FROM daily_inventory)
"""

SHIPPED_CONTROL_TOTALS_SQL = """
SELECT quarter, warehouse_id, SUM(units_shipped) AS units_shipped FROM daily_inventory GROUP BY ALL
"""

LOAD_VERIFICATION_SQL = """
SELECT d.quarter AS quarter_label, w.name AS warehouse_name, SUM(d.units_shipped) AS units_shipped
FROM daily_inventory d JOIN warehouses w ON d.warehouse_id = w.id
GROUP BY ALL ORDER BY quarter_label, warehouse_name LIMIT 10
"""

_DATES = f"""
WITH d AS (SELECT date_key, {parsed_date('date_key')} AS dt FROM (SELECT DISTINCT date AS date_key FROM daily_inventory))
"""

DIM_DATE_SQL = _DATES + """
SELECT date_key, dt AS full_date, year(dt) AS year, 'Q' || quarter(dt) AS quarter,
       'Q' || quarter(dt) || ' ' || year(dt) AS quarter_label, month(dt) AS month, monthname(dt) AS month_name,
       weekofyear(dt) AS week_of_year, isodow(dt) - 1 AS day_of_week, dayname(dt) AS day_name,
       isodow(dt) >= 6 AS is_weekend, dt = last_day(dt) AS is_month_end
FROM d WHERE dt IS NOT NULL
"""

CALENDAR_SORT_KEYS_SQL = _DATES + """
SELECT date_key, dt AS full_date, strftime(dt, '%Y-%m') AS year_month, year(dt) * 100 + month(dt) AS year_month_key,
       'Q' || quarter(dt) || ' ' || year(dt) AS quarter_label, year(dt) * 4 + quarter(dt) AS quarter_index,
       monthname(dt) AS month_name, dayname(dt) AS day_name, isodow(dt) - 1 AS day_of_week,
       weekofyear(dt) AS week_of_year, isodow(dt) >= 6 AS is_weekend, dt = last_day(dt) AS is_month_end
FROM d WHERE dt IS NOT NULL
"""

SURROGATE_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY {label_index('quarter')} NULLS FIRST, quarter NULLS FIRST,
         warehouse_id NULLS FIRST, product_id NULLS FIRST, date NULLS FIRST, units_received NULLS FIRST,
         units_produced NULLS FIRST, units_shipped NULLS FIRST, closing_stock NULLS FIRST,
         reorder_flag NULLS FIRST, capacity_utilization_pct NULLS FIRST) AS id, *
FROM daily_inventory
"""

_LOADED = f"""
WITH f AS (
  SELECT *, {parsed_date('date')} IS NOT NULL
            AND warehouse_id IN (SELECT id FROM warehouses WHERE id IS NOT NULL)
            AND product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
            AND units_received IS NOT NULL AND units_produced IS NOT NULL AND units_shipped IS NOT NULL
            AND closing_stock IS NOT NULL AND reorder_flag IS NOT NULL AND capacity_utilization_pct IS NOT NULL
            AND abs(round(TRY_CAST(capacity_utilization_pct AS DECIMAL(38,6)), 2)) < 10000 AS loaded
  FROM daily_inventory
)
"""

LOAD_STAR_SCHEMA_SQL = _LOADED + """
SELECT 'dim_warehouse' AS table_name, (SELECT COUNT(*) FROM warehouses) AS n_rows
UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM products)
UNION ALL SELECT 'dim_quarterly_targets', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM quarterly_deployments))
UNION ALL SELECT 'dim_date', (SELECT COUNT(DISTINCT date) FROM f WHERE loaded)
UNION ALL SELECT 'fact_daily_inventory', (SELECT COUNT(*) FROM f WHERE loaded)
UNION ALL SELECT 'quarantine', (SELECT COUNT(*) FROM f WHERE NOT coalesce(loaded, FALSE))
"""

LEDGER_CSV_ROUND_TRIP_SQL = "SELECT * FROM daily_inventory"

DIM_QUARTERLY_TARGETS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM quarterly_deployments),
m AS (
  SELECT x.line, CAST(round(x.share * 10000) AS BIGINT) AS s, CAST(round(p.capacity_kWh * 100) AS BIGINT) AS k100
  FROM product_mix x JOIN products p ON x.product_id = p.id
),
j AS (SELECT t.*, m.line, CAST(round(t.GWh * 100) AS BIGINT) * m.s AS e, m.k100 FROM t CROSS JOIN m)
SELECT region, quarter || ' ' || CAST(year AS VARCHAR) AS quarter_label, quarter, year,
       CAST(ANY_VALUE(GWh) AS DOUBLE) AS total_gwh,
       MAX(CASE WHEN line = 'grid' THEN {ratio('e', '1000000', 2)} END) AS grid_gwh,
       MAX(CASE WHEN line = 'commercial' THEN {ratio('e', '1000000', 2)} END) AS commercial_gwh,
       MAX(CASE WHEN line = 'home' THEN {ratio('e', '1000000', 2)} END) AS home_gwh,
       MAX(CASE WHEN line = 'grid' THEN (e * 100) // k100 END) AS grid_units,
       MAX(CASE WHEN line = 'commercial' THEN (e * 100) // k100 END) AS commercial_units,
       MAX(CASE WHEN line = 'home' THEN (e * 100) // k100 END) AS home_units
FROM j GROUP BY region, quarter, year
"""

DIM_WAREHOUSE_SQL = """
SELECT id AS warehouse_id, name AS warehouse_name, state, country, Product AS primary_product,
       TRY_CAST(trim(capacity_gwh) AS DECIMAL(10,2)) AS capacity_gwh, status, opened_year
FROM warehouses
"""

DIM_PRODUCT_SQL = """
SELECT id AS product_id, name AS product_name, type AS product_type,
       TRY_CAST(capacity_kWh AS DECIMAL(10,2)) AS capacity_kwh, TRY_CAST(unit_weight_tons AS DECIMAL(10,3)) AS unit_weight_tons
FROM products
"""

FACT_DAILY_INVENTORY_SQL = _LOADED + f"""
SELECT row_number() OVER (ORDER BY quarter NULLS FIRST,
         warehouse_id NULLS FIRST, date NULLS FIRST, product_id NULLS FIRST, units_received NULLS FIRST,
         units_produced NULLS FIRST, units_shipped NULLS FIRST, closing_stock NULLS FIRST,
         reorder_flag NULLS FIRST, capacity_utilization_pct NULLS FIRST) AS id,
       date AS date_key, quarter AS quarter_label, warehouse_id, product_id, units_received, units_produced,
       units_shipped, closing_stock, reorder_flag, CAST(capacity_utilization_pct AS DECIMAL(6,2)) AS capacity_utilization_pct
FROM f WHERE loaded
"""

REFRESH_DASHBOARD_SQL = _LOADED + f""", g AS (
  SELECT f.*, {KWH100} AS k100,
         row_number() OVER (PARTITION BY quarter, warehouse_id, product_id ORDER BY date DESC, closing_stock DESC) AS in_quarter,
         row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY date DESC, closing_stock DESC) AS in_all
  FROM f JOIN products p ON p.id = f.product_id WHERE loaded
), t AS (
  SELECT quarter || ' ' || CAST(year AS VARCHAR) AS label, SUM(GWh) AS gwh
  FROM (SELECT DISTINCT * FROM quarterly_deployments) GROUP BY 1
  HAVING label IN (SELECT quarter FROM g)
), c AS (
  SELECT quarter AS quarter_label, warehouse_id, product_id,
         SUM(CAST(units_shipped AS HUGEINT) * k100) / 1e8 AS shipped_gwh,
         SUM(CAST(units_produced AS HUGEINT) * k100) / 1e8 AS produced_gwh,
         COUNT(*) FILTER (WHERE reorder_flag) AS alert_days,
         CAST(SUM(CAST(capacity_utilization_pct AS DECIMAL(6,2))) AS DOUBLE) / COUNT(*) AS avg_utilization_pct,
         2.9 * CASE WHEN GROUPING(quarter) = 0 THEN SUM(CAST(closing_stock AS HUGEINT) * k100) FILTER (WHERE in_quarter = 1)
                    ELSE SUM(CAST(closing_stock AS HUGEINT) * k100) FILTER (WHERE in_all = 1) END AS stock_usd
  FROM g GROUP BY CUBE (quarter, warehouse_id, product_id)
)
SELECT c.*, CAST(CASE WHEN warehouse_id IS NULL AND product_id IS NULL THEN
         (SELECT SUM(gwh) FROM t WHERE c.quarter_label IS NULL OR label = c.quarter_label) END AS DOUBLE) AS target_gwh
FROM c
"""
