"""Reference SQL (DuckDB) for the inventory reports and dashboard measures."""

from stockledger.plans.sqltext import KWH100, U1000, label_index, parsed_date, ratio

_SITE_ROWS = "daily_inventory d JOIN warehouses w ON d.warehouse_id = w.id"

TARGET_ATTAINMENT_SQL = f"""
WITH a AS (
  SELECT d.quarter AS quarter_label, SUM(CAST(d.units_shipped AS HUGEINT) * {KWH100}) AS e
  FROM daily_inventory d JOIN products p ON d.product_id = p.id GROUP BY 1
), t AS (
  SELECT quarter || ' ' || CAST(year AS VARCHAR) AS quarter_label, SUM(CAST(round(GWh * 100) AS BIGINT)) AS g100
  FROM (SELECT DISTINCT * FROM quarterly_deployments) GROUP BY 1
)
SELECT a.quarter_label, t.g100 / 100.0 AS target_gwh,
       {ratio("a.e", "100000000", 2)} AS actual_gwh,
       {ratio("a.e", "t.g100 * 10000", 1)} AS pct_achieved
FROM a JOIN t USING (quarter_label)
"""

MONTHLY_SHIPMENTS_SQL = f"""
WITH f AS (
  SELECT {parsed_date("d.date")} AS dt, w.name AS warehouse_name, d.units_shipped FROM {_SITE_ROWS}
)
SELECT year(dt) AS year, month(dt) AS month, monthname(dt) AS month_name, warehouse_name,
       SUM(units_shipped) AS total_shipped,
       {ratio("SUM(units_shipped)", "COUNT(units_shipped)", 1)} AS avg_daily_shipped
FROM f WHERE dt IS NOT NULL GROUP BY ALL
"""

UTILIZATION_SUMMARY_SQL = f"""
SELECT w.name AS warehouse_name, d.quarter AS quarter_label,
       {ratio(f"SUM({U1000})", f"COUNT({U1000}) * 1000", 2)} AS avg_utilization,
       {ratio(f"MAX({U1000})", "1000", 2)} AS peak_utilization,
       {ratio(f"MIN({U1000})", "1000", 2)} AS min_utilization
FROM {_SITE_ROWS} GROUP BY ALL
"""

REORDER_FREQUENCY_SQL = f"""
SELECT w.name AS warehouse_name, d.quarter AS quarter_label, COUNT(*) AS total_days,
       COUNT(*) FILTER (WHERE d.reorder_flag) AS reorder_days,
       {ratio("COUNT(*) FILTER (WHERE d.reorder_flag) * 100", "COUNT(*)", 1)} AS reorder_pct
FROM {_SITE_ROWS} GROUP BY ALL
"""

PRODUCTION_GAP_SQL = f"""
SELECT w.name AS warehouse_name, d.quarter AS quarter_label,
       SUM(d.units_produced) AS total_produced, SUM(d.units_shipped) AS total_shipped,
       SUM(d.units_produced) - SUM(d.units_shipped) AS surplus,
       {ratio("(SUM(d.units_produced) - SUM(d.units_shipped)) * 100", "SUM(d.units_shipped)", 1)} AS surplus_pct
FROM {_SITE_ROWS} GROUP BY ALL
"""

WEEKDAY_WEEKEND_SQL = f"""
WITH f AS (
  SELECT w.name AS warehouse_name, {parsed_date("d.date")} AS dt, d.units_shipped, d.units_produced
  FROM {_SITE_ROWS} WHERE d.units_shipped > 0
)
SELECT warehouse_name, CASE WHEN isodow(dt) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       {ratio("SUM(units_shipped)", "COUNT(units_shipped)", 1)} AS avg_shipped,
       {ratio("SUM(units_produced)", "COUNT(units_produced)", 1)} AS avg_produced
FROM f WHERE dt IS NOT NULL GROUP BY ALL
"""

TOP_SHIPMENT_DAYS_SQL = """
SELECT d.date AS date_key, w.name AS warehouse_name, p.name AS product_name, d.units_shipped,
       d.closing_stock, d.capacity_utilization_pct
FROM daily_inventory d JOIN warehouses w ON d.warehouse_id = w.id JOIN products p ON d.product_id = p.id
WHERE d.units_shipped > 0
ORDER BY d.units_shipped DESC, d.date, d.warehouse_id, d.product_id
LIMIT 10
"""

QOQ_GROWTH_SQL = f"""
WITH labels AS (SELECT DISTINCT quarter || ' ' || CAST(year AS VARCHAR) AS ql FROM quarterly_deployments),
t AS (
  SELECT d.quarter AS ql, d.product_id, p.name AS product_name, SUM(d.units_shipped) AS s
  FROM daily_inventory d JOIN products p ON d.product_id = p.id GROUP BY ALL
),
k AS (SELECT t.*, {label_index("t.ql")} AS qi FROM t JOIN labels USING (ql))
SELECT c.ql AS current_quarter, c.product_name, c.s AS current_shipped, pr.s AS prev_shipped,
       {ratio("(c.s - pr.s) * 100", "pr.s", 1)} AS qoq_growth_pct
FROM k c JOIN k pr ON c.product_id = pr.product_id AND pr.qi = c.qi - 1
"""

HEALTH_SCORECARD_SQL = f"""
WITH f AS (
  SELECT d.*, w.name AS warehouse_name, p.name AS product_name, {label_index("d.quarter")} AS qi
  FROM daily_inventory d JOIN warehouses w ON d.warehouse_id = w.id JOIN products p ON d.product_id = p.id
), l AS (SELECT max(qi) AS qi FROM f)
SELECT warehouse_name, product_name,
       {ratio("SUM(closing_stock)", "COUNT(closing_stock)", 0)} AS avg_stock,
       {ratio(f"SUM({U1000})", f"COUNT({U1000}) * 1000", 1)} AS avg_util_pct,
       COUNT(*) FILTER (WHERE reorder_flag) AS days_below_safety,
       {ratio("SUM(units_shipped)", "COUNT(units_shipped)", 1)} AS avg_daily_shipments
FROM f JOIN l USING (qi) GROUP BY ALL
"""

SITE_THROUGHPUT_SQL = f"""
SELECT w.name AS warehouse_name, SUM(d.units_shipped) AS units_shipped,
       {ratio(f"SUM(CAST(d.units_shipped AS HUGEINT) * {KWH100})", "100000000", 1)} AS gwh_shipped
FROM daily_inventory d JOIN warehouses w ON d.warehouse_id = w.id JOIN products p ON d.product_id = p.id
GROUP BY 1
"""

INVENTORY_VALUE_SQL = f"""
WITH f AS (
  SELECT d.warehouse_id, d.product_id, {parsed_date("d.date")} AS dt, d.closing_stock
  FROM daily_inventory d WHERE d.closing_stock IS NOT NULL
), l AS (
  SELECT warehouse_id, product_id, closing_stock,
         row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY dt DESC, closing_stock DESC) AS rn
  FROM f WHERE dt IS NOT NULL
)
SELECT w.name AS warehouse_name, SUM(l.closing_stock) AS stock_units,
       {ratio(f"SUM(CAST(l.closing_stock AS HUGEINT) * {KWH100} * 290)", "100", 2)} AS value_usd
FROM l JOIN warehouses w ON l.warehouse_id = w.id JOIN products p ON l.product_id = p.id
WHERE l.rn = 1 GROUP BY 1
"""

ALERT_SHARE_SQL = f"""
WITH a AS (
  SELECT w.name AS warehouse_name, COUNT(*) FILTER (WHERE d.reorder_flag) AS alerts FROM {_SITE_ROWS} GROUP BY 1
)
SELECT warehouse_name, alerts, {ratio("alerts * 100", "SUM(alerts) OVER ()", 1)} AS alert_share_pct FROM a
"""

QOQ_ENERGY_GROWTH_SQL = f"""
WITH f AS (
  SELECT {parsed_date("d.date")} AS dt, d.units_shipped, {KWH100} AS k100
  FROM daily_inventory d JOIN products p ON d.product_id = p.id
), q AS (
  SELECT 'Q' || quarter(dt) || ' ' || year(dt) AS quarter_label, year(dt) * 4 + quarter(dt) AS qi,
         SUM(CAST(units_shipped AS HUGEINT) * k100) AS e
  FROM f WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT c.quarter_label, {ratio("c.e", "100000000", 2)} AS gwh, {ratio("p.e", "100000000", 2)} AS prev_gwh,
       {ratio("(c.e - p.e) * 100", "p.e", 1)} AS qoq_growth_pct
FROM q c LEFT JOIN q p ON p.qi = c.qi - 1
"""

STANDARD_REPORTS_SQL = {
    "target_attainment": TARGET_ATTAINMENT_SQL,
    "monthly_shipments": MONTHLY_SHIPMENTS_SQL,
    "utilization_summary": UTILIZATION_SUMMARY_SQL,
    "reorder_frequency": REORDER_FREQUENCY_SQL,
    "production_gap": PRODUCTION_GAP_SQL,
    "weekday_weekend": WEEKDAY_WEEKEND_SQL,
    "top_shipment_days": TOP_SHIPMENT_DAYS_SQL,
    "qoq_growth": QOQ_GROWTH_SQL,
    "health_scorecard": HEALTH_SCORECARD_SQL,
}

REFRESH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS n_rows FROM ({sql})" for name, sql in STANDARD_REPORTS_SQL.items()
)
