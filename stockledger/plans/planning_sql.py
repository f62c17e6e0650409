"""Reference SQL (DuckDB) for the planning queries.

The plan ledger's floored stock is a sequential fold (a recursive CTE), an
independent check on the window formulation used by the queries.
"""

from stockledger.plans.sqltext import ratio

_UNITS = """
t AS (SELECT DISTINCT * FROM quarterly_deployments),
m AS (
  SELECT x.product_id, x.share, CAST(round(x.share * 10000) AS BIGINT) AS s,
         CAST(round(p.capacity_kWh * 100) AS BIGINT) AS k100
  FROM product_mix x LEFT JOIN products p ON x.product_id = p.id
),
u AS (
  SELECT t.region, t.quarter, t.year, t.quarter || ' ' || CAST(t.year AS VARCHAR) AS quarter_label, m.product_id,
         CAST(t.GWh * m.share AS DOUBLE) AS gwh,
         CASE WHEN m.k100 > 0 THEN (CAST(round(t.GWh * 100) AS BIGINT) * m.s * 100) // m.k100 END AS units
  FROM t CROSS JOIN m
)"""

SPLIT_TARGETS_SQL = "WITH " + _UNITS + "\nSELECT region, quarter_label, product_id, gwh, units FROM u"

_ALLOCATION = _UNITS + """,
r AS (SELECT DISTINCT * FROM routes),
j AS (
  SELECT u.region, u.quarter, u.year, u.quarter_label, u.product_id, u.units, r.warehouse_id, r.priority,
         r.active_from_year <= u.year AS is_open,
         CASE WHEN r.active_from_year <= u.year
              THEN (u.units * CAST(round(r.share * 10000) AS BIGINT)) // 10000 ELSE 0 END AS base
  FROM u JOIN r ON r.region = u.region AND r.product_id = u.product_id
),
k AS (
  SELECT *, is_open AND row_number() OVER (PARTITION BY region, quarter_label, product_id
                                           ORDER BY is_open DESC, priority DESC, warehouse_id DESC) = 1 AS is_last,
         SUM(base) OVER (PARTITION BY region, quarter_label, product_id) AS all_base
  FROM j
),
alloc AS (
  SELECT region, quarter, year, quarter_label, product_id, warehouse_id,
         CAST(CASE WHEN is_last THEN units - (all_base - base) ELSE base END AS BIGINT) AS units_shipped
  FROM k
)"""

ALLOCATE_TO_SITES_SQL = "WITH " + _ALLOCATION + """
SELECT region, quarter_label, product_id, warehouse_id, units_shipped FROM alloc"""


def _raw(total: str, weight: str, out: str) -> str:
    w = f"greatest(coalesce({weight}, 0.1), 0.1)"
    return f"CAST(greatest(round_even({w} / SUM({w}) OVER run * {total}, 0), 0) AS BIGINT) AS {out}"


def _spread(total: str, raw: str, out: str) -> str:
    return f"CASE WHEN day_no = 1 THEN {total} - (SUM({raw}) OVER run - {raw}) ELSE {raw} END AS {out}"


_PLAN = _ALLOCATION + """,
runs AS (
  SELECT *, make_date(year, (CAST(substr(quarter, 2, 1) AS INT) - 1) * 3 + 1, 1) AS qstart,
         units_shipped AS total_shipped, (units_shipped * 105) // 100 AS total_produced,
         (units_shipped * 110) // 100 AS total_received
  FROM alloc
),
days AS (
  SELECT r.* EXCLUDE (units_shipped),
         CAST(unnest(generate_series(qstart, CAST(qstart + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM runs r
),
wd AS (
  SELECT d.*, w.w_shipped, w.w_produced, w.w_received,
         row_number() OVER (PARTITION BY d.region, d.warehouse_id, d.product_id, d.quarter_label ORDER BY d.dt) AS day_no
  FROM days d LEFT JOIN (SELECT DISTINCT * FROM daily_weights) w
    ON w.date = d.dt AND w.warehouse_id = d.warehouse_id AND w.product_id = d.product_id
),
raw AS (
  SELECT *,
         """ + _raw("total_shipped", "w_shipped", "raw_shipped") + """,
         """ + _raw("total_produced", "w_produced", "raw_produced") + """,
         """ + _raw("total_received", "w_received", "raw_received") + """
  FROM wd
  WINDOW run AS (PARTITION BY region, warehouse_id, product_id, quarter_label)
),
plan AS (
  SELECT region, dt, quarter_label, warehouse_id, product_id, day_no, total_shipped,
         """ + _spread("total_shipped", "raw_shipped", "units_shipped") + """,
         """ + _spread("total_produced", "raw_produced", "units_produced") + """,
         """ + _spread("total_received", "raw_received", "units_received") + """
  FROM raw
  WINDOW run AS (PARTITION BY region, warehouse_id, product_id, quarter_label)
)"""

PLAN_TO_DAILY_SQL = "WITH " + _PLAN + """
SELECT region, dt AS date, warehouse_id, product_id, units_shipped, units_produced, units_received FROM plan"""

PLAN_TARGETS_TO_LEDGER_SQL = "WITH RECURSIVE " + _PLAN + """,
pr AS (
  SELECT *, (7 * SUM(units_shipped) OVER run) // COUNT(*) OVER run AS safety_stock,
            (9 * SUM(units_shipped) OVER run) // COUNT(*) OVER run AS opening_stock
  FROM plan WINDOW run AS (PARTITION BY region, warehouse_id, product_id, quarter_label)
),
fold AS (
  SELECT region, warehouse_id, product_id, quarter_label, day_no,
         CAST(greatest(0, opening_stock + units_produced - units_shipped) AS BIGINT) AS closing_stock
  FROM pr WHERE day_no = 1
  UNION ALL
  SELECT p.region, p.warehouse_id, p.product_id, p.quarter_label, p.day_no,
         CAST(greatest(0, f.closing_stock + p.units_produced - p.units_shipped) AS BIGINT)
  FROM fold f JOIN pr p ON p.region = f.region AND p.warehouse_id = f.warehouse_id
   AND p.product_id = f.product_id AND p.quarter_label = f.quarter_label AND p.day_no = f.day_no + 1
),
cap AS (
  SELECT g.id AS warehouse_id, k.id AS product_id,
         CASE WHEN g.c6 IS NULL OR k.k100 IS NULL OR k.k100 <= 0 THEN NULL
              ELSE greatest(1, (4 * g.c6) // k.k100) END AS max_storage
  FROM (SELECT id, CAST(TRY_CAST(trim(capacity_gwh) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS c6 FROM warehouses) g
  CROSS JOIN (SELECT id, CAST(round(capacity_kWh * 100) AS BIGINT) AS k100 FROM products) k
)
SELECT p.region, p.dt AS date, p.quarter_label AS quarter, p.warehouse_id, p.product_id,
       p.units_received, p.units_produced, p.units_shipped, f.closing_stock,
       f.closing_stock < p.safety_stock AS reorder_flag,
       least(100.0, """ + ratio("f.closing_stock * 100", "c.max_storage", 2) + """)
         + CASE WHEN c.max_storage IS NULL THEN NULL ELSE 0 END AS capacity_utilization_pct
FROM pr p
JOIN fold f ON f.region = p.region AND f.warehouse_id = p.warehouse_id AND f.product_id = p.product_id
 AND f.quarter_label = p.quarter_label AND f.day_no = p.day_no
LEFT JOIN cap c ON c.warehouse_id = p.warehouse_id AND c.product_id = p.product_id"""
