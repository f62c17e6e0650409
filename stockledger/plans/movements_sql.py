"""Reference SQL (DuckDB) for the movement-log queries."""

from stockledger.plans.sqltext import (
    CURRENT_MOVEMENTS,
    FLOWS,
    LEDGER,
    VALID_MOVEMENTS,
    ratio,
    with_ctes,
)

_RUN_KEYS = "warehouse_id, product_id, quarter"

MOVEMENTS_TO_DAILY_LEDGER_SQL = with_ctes(LEDGER, """
SELECT dt AS date, quarter, warehouse_id, product_id, received AS units_received, produced AS units_produced,
       shipped AS units_shipped, closing_stock, reorder_flag, capacity_utilization_pct
FROM ledger""")

DAILY_MOVEMENT_FLOWS_SQL = with_ctes(CURRENT_MOVEMENTS + """,
va AS (
  SELECT * FROM cur
  WHERE type IN ('SHIP', 'PROD', 'RECV', 'ADJ') AND quantity IS NOT NULL AND (type = 'ADJ' OR quantity > 0)
    AND warehouse_id IN (SELECT id FROM warehouses WHERE id IS NOT NULL)
    AND product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
    AND dt BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
)""", """
SELECT warehouse_id, product_id, dt AS date,
       coalesce(SUM(quantity) FILTER (WHERE type = 'SHIP'), 0) AS units_shipped,
       coalesce(SUM(quantity) FILTER (WHERE type = 'PROD'), 0) AS units_produced,
       coalesce(SUM(quantity) FILTER (WHERE type = 'RECV'), 0) AS units_received,
       coalesce(SUM(quantity) FILTER (WHERE type = 'ADJ'), 0) AS units_adjusted,
       COUNT(*) AS n_movements
FROM va GROUP BY ALL""")

QUARANTINE_BAD_MOVEMENTS_SQL = with_ctes(CURRENT_MOVEMENTS, """
SELECT movement_id, recorded_at, reason FROM (
  SELECT movement_id, recorded_at,
    CASE WHEN type IS NULL OR type NOT IN ('SHIP', 'PROD', 'RECV', 'ADJ') THEN 'unknown_type'
         WHEN quantity IS NULL THEN 'null_quantity'
         WHEN type <> 'ADJ' AND quantity <= 0 THEN 'bad_quantity'
         WHEN product_id IS NULL THEN 'null_product'
         WHEN warehouse_id IS NULL OR warehouse_id NOT IN (SELECT id FROM warehouses WHERE id IS NOT NULL)
           THEN 'unknown_site'
         WHEN product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL) THEN 'unknown_product'
         WHEN dt NOT BETWEEN DATE '2024-01-01' AND DATE '2026-03-31' THEN 'out_of_period'
    END AS reason
  FROM cur
) WHERE reason IS NOT NULL""")

LATE_MOVEMENT_AUDIT_SQL = """
SELECT warehouse_id, strftime(event_time, '%Y-%m') AS event_month, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(event_time) > 24 * 3600000000) AS n_late,
       CAST(floor(MAX(epoch_us(recorded_at) - epoch_us(event_time)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY ALL
"""

DUPLICATE_MOVEMENT_AUDIT_SQL = """
WITH r AS (SELECT source, COUNT(*) AS n_rows FROM stock_movements GROUP BY 1),
d AS (SELECT source, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY 1),
g AS (SELECT movement_id, COUNT(DISTINCT recorded_at) AS nv FROM stock_movements GROUP BY 1),
v AS (
  SELECT s.source, COUNT(*) AS n_movements, COUNT(*) FILTER (WHERE g.nv >= 2) AS n_corrected
  FROM (SELECT DISTINCT source, movement_id FROM stock_movements) s JOIN g USING (movement_id)
  GROUP BY 1
)
SELECT r.source, r.n_rows, r.n_rows - d.n_distinct AS n_resent, v.n_movements, v.n_corrected
FROM r JOIN d USING (source) JOIN v USING (source)
"""

LEDGER_SNAPSHOT_RECONCILIATION_SQL = with_ctes(VALID_MOVEMENTS + """,
s AS (SELECT warehouse_id, product_id, quarter AS quarter_label, SUM(units_shipped) AS snap
      FROM daily_inventory GROUP BY ALL),
m AS (SELECT warehouse_id, product_id, 'Q' || quarter(dt) || ' ' || year(dt) AS quarter_label, SUM(quantity) AS mov
      FROM v WHERE type = 'SHIP' GROUP BY ALL)""", """
SELECT coalesce(s.warehouse_id, m.warehouse_id) AS warehouse_id, coalesce(s.product_id, m.product_id) AS product_id,
       coalesce(s.quarter_label, m.quarter_label) AS quarter_label,
       CASE WHEN s.warehouse_id IS NULL AND s.product_id IS NULL AND s.quarter_label IS NULL AND s.snap IS NULL
            THEN 0 ELSE s.snap END AS snapshot_shipped,
       coalesce(m.mov, 0) AS movement_shipped,
       (CASE WHEN s.warehouse_id IS NULL AND s.product_id IS NULL AND s.quarter_label IS NULL AND s.snap IS NULL
             THEN 0 ELSE s.snap END) - coalesce(m.mov, 0) AS diff
FROM s FULL OUTER JOIN m
  ON s.warehouse_id IS NOT DISTINCT FROM m.warehouse_id AND s.product_id IS NOT DISTINCT FROM m.product_id
 AND s.quarter_label IS NOT DISTINCT FROM m.quarter_label""")

STOCKOUT_SHORTFALL_SQL = with_ctes(LEDGER, """
SELECT warehouse_id, product_id, quarter AS quarter_label,
       COUNT(*) FILTER (WHERE raw < 0) AS floor_days, coalesce(SUM(-raw) FILTER (WHERE raw < 0), 0) AS short_units
FROM (
  SELECT *, coalesce(lag(closing_stock) OVER (PARTITION BY warehouse_id, product_id, quarter ORDER BY dt),
                     opening_stock) + produced - shipped AS raw
  FROM ledger
) GROUP BY ALL""")

REORDER_STREAKS_SQL = with_ctes(LEDGER + """,
isl AS (
  SELECT warehouse_id, product_id, dt,
         dt - CAST(row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY dt) AS INT) AS island
  FROM ledger WHERE reorder_flag
),
st AS (SELECT warehouse_id, product_id, island, COUNT(*) AS len, MIN(dt) AS start FROM isl GROUP BY ALL),
best AS (
  SELECT warehouse_id, product_id, COUNT(*) AS n_streaks, MAX(len) AS longest,
         arg_min(start, (-len, start)) AS longest_start
  FROM st GROUP BY ALL
)""", """
SELECT s.warehouse_id, s.product_id, coalesce(b.n_streaks, 0) AS n_streaks, coalesce(b.longest, 0) AS longest_streak,
       b.longest_start
FROM series s LEFT JOIN best b USING (warehouse_id, product_id)""")

ROLLING_SAFETY_STOCK_ALERTS_SQL = with_ctes(LEDGER, """
SELECT warehouse_id, product_id,
       COUNT(*) FILTER (WHERE reorder_flag) AS fixed_alert_days,
       COUNT(*) FILTER (WHERE rolling) AS rolling_alert_days,
       COUNT(*) FILTER (WHERE reorder_flag AND rolling) AS both_alert_days
FROM (
  SELECT *, closing_stock < (7 * SUM(shipped) OVER (PARTITION BY warehouse_id, product_id ORDER BY dt
                                                   ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)) // 28 AS rolling
  FROM ledger
) GROUP BY ALL""")

INVENTORY_TURNOVER_SQL = with_ctes(LEDGER, f"""
SELECT warehouse_id, product_id, quarter AS quarter_label, SUM(shipped) AS shipped,
       {ratio("SUM(closing_stock)", "COUNT(*)", 2)} AS avg_stock,
       {ratio("SUM(shipped) * COUNT(*)", "SUM(closing_stock)", 2)} AS turnover,
       COUNT(*) FILTER (WHERE capacity_utilization_pct = 100) AS at_capacity_days
FROM ledger GROUP BY ALL""")

QUARTER_END_INVENTORY_VALUE_SQL = with_ctes(LEDGER, f"""
SELECT l.quarter AS quarter_label, SUM(l.closing_stock) AS stock_units,
       {ratio("SUM(CAST(l.closing_stock AS HUGEINT) * CAST(round(p.capacity_kWh * 100) AS BIGINT) * 290)", "100", 2)} AS value_usd,
       {ratio("SUM(CAST(l.closing_stock AS HUGEINT) * CAST(round(p.capacity_kWh * 100) AS BIGINT))", "100000000", 3)} AS stock_gwh
FROM ledger l LEFT JOIN products p ON l.product_id = p.id
WHERE l.dt = CAST(date_trunc('quarter', l.dt) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
GROUP BY 1""")

MINIMUM_OPENING_STOCK_SQL = with_ctes(LEDGER, """
SELECT warehouse_id, product_id, quarter AS quarter_label, min_opening, planned_opening,
       greatest(0, min_opening - planned_opening) AS shortfall
FROM (
  SELECT warehouse_id, product_id, quarter, greatest(0, -MIN(cum)) AS min_opening, ANY_VALUE(opening_stock) AS planned_opening
  FROM (SELECT *, SUM(produced - shipped) OVER (PARTITION BY warehouse_id, product_id, quarter ORDER BY dt
                                                ROWS UNBOUNDED PRECEDING) AS cum FROM ledger)
  GROUP BY ALL
)""")

SAFETY_DAYS_SEARCH_SQL = with_ctes(LEDGER + """,
ks AS (SELECT range AS k FROM range(0, 31)),
counts AS (
  SELECT l.warehouse_id, l.product_id, ks.k, COUNT(*) AS days,
         COUNT(*) FILTER (WHERE l.closing_stock < (ks.k * l.run_shipped) // l.run_days) AS alert_days
  FROM ledger l CROSS JOIN ks GROUP BY ALL
),
ok AS (SELECT * FROM counts WHERE alert_days * 100 <= days * 5),
best AS (SELECT warehouse_id, product_id, MAX(k) AS k FROM ok GROUP BY ALL)""", f"""
SELECT c.warehouse_id, c.product_id, CAST(c.k AS INT) AS safety_days, c.alert_days,
       {ratio("c.alert_days * 100", "c.days", 1)} AS alert_pct
FROM counts c JOIN best b ON b.warehouse_id = c.warehouse_id AND b.product_id = c.product_id AND b.k = c.k""")

ALERT_RULE_COMPARISON_SQL = with_ctes(FLOWS + """,
runs AS (
  SELECT *, SUM(shipped) OVER r AS run_shipped, COUNT(*) OVER r AS run_days,
         row_number() OVER (PARTITION BY warehouse_id, product_id, quarter ORDER BY dt) AS day_no
  FROM flows WINDOW r AS (PARTITION BY warehouse_id, product_id, quarter)
),
rr AS (
  SELECT r.*, a.rule,
         CASE WHEN a.basis = 'days' THEN CAST(floor(a.opening * run_shipped / run_days) AS BIGINT)
              ELSE CAST(floor(a.opening * run_shipped) AS BIGINT) END AS opening_stock,
         CASE WHEN a.basis = 'days' THEN CAST(floor(a.safety * run_shipped / run_days) AS BIGINT)
              ELSE CAST(floor(a.safety * run_shipped) AS BIGINT) END AS threshold
  FROM runs r CROSS JOIN alert_rules a
),
fold AS (
  SELECT rule, warehouse_id, product_id, quarter, day_no,
         CAST(greatest(0, opening_stock + produced - shipped) AS BIGINT) AS closing_stock
  FROM rr WHERE day_no = 1
  UNION ALL
  SELECT p.rule, p.warehouse_id, p.product_id, p.quarter, p.day_no,
         CAST(greatest(0, f.closing_stock + p.produced - p.shipped) AS BIGINT)
  FROM fold f JOIN rr p ON p.rule = f.rule AND p.warehouse_id = f.warehouse_id AND p.product_id = f.product_id
   AND p.quarter = f.quarter AND p.day_no = f.day_no + 1
)""", f"""
SELECT p.rule, COUNT(*) FILTER (WHERE f.closing_stock < p.threshold) AS alert_days,
       {ratio("COUNT(*) FILTER (WHERE f.closing_stock < p.threshold) * 100", "COUNT(*)", 1)} AS alert_pct
FROM rr p JOIN fold f ON f.rule = p.rule AND f.warehouse_id = p.warehouse_id AND f.product_id = p.product_id
 AND f.quarter = p.quarter AND f.day_no = p.day_no
GROUP BY 1""")

UNUSUAL_SHIPMENT_DAYS_SQL = with_ctes(FLOWS + """,
st AS (
  SELECT *, CAST(COUNT(*) OVER s AS HUGEINT) AS n, CAST(SUM(shipped) OVER s AS HUGEINT) AS sx,
         CAST(SUM(shipped * shipped) OVER s AS HUGEINT) AS sxx
  FROM flows WINDOW s AS (PARTITION BY warehouse_id, product_id)
)""", """
SELECT warehouse_id, product_id, dt AS date, shipped,
       (shipped - sx / n) / (sqrt(CAST(n * sxx - sx * sx AS DOUBLE)) / n) AS z
FROM st
WHERE n * sxx - sx * sx > 0 AND n * shipped - sx > 0
  AND (n * shipped - sx) * (n * shipped - sx) > 9 * (n * sxx - sx * sx)""")

WEEKDAY_PROFILE_SQL = with_ctes(VALID_MOVEMENTS + """,
sites AS (SELECT DISTINCT warehouse_id FROM v),
cal AS (SELECT CAST(range AS DATE) AS dt FROM range(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
nd AS (SELECT isodow(dt) - 1 AS day_of_week, COUNT(*) AS n_days FROM cal GROUP BY 1),
tot AS (SELECT warehouse_id, isodow(dt) - 1 AS day_of_week, SUM(quantity) AS s FROM v WHERE type = 'SHIP' GROUP BY ALL)""",
f"""
SELECT s.warehouse_id, CAST(nd.day_of_week AS INT) AS day_of_week, nd.n_days,
       {ratio("coalesce(t.s, 0)", "nd.n_days", 2)} AS avg_shipped
FROM sites s CROSS JOIN nd LEFT JOIN tot t ON t.warehouse_id = s.warehouse_id AND t.day_of_week = nd.day_of_week""")

PRODUCT_MIX_DRIFT_SQL = with_ctes(VALID_MOVEMENTS + """,
q AS (SELECT DISTINCT 'Q' || quarter(CAST(range AS DATE)) || ' ' || year(CAST(range AS DATE)) AS quarter_label
      FROM range(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
e AS (
  SELECT 'Q' || quarter(v.dt) || ' ' || year(v.dt) AS quarter_label, v.product_id,
         SUM(CAST(v.quantity AS HUGEINT) * CAST(round(p.capacity_kWh * 100) AS BIGINT)) AS e
  FROM v JOIN products p ON v.product_id = p.id WHERE v.type = 'SHIP' GROUP BY ALL
),
g AS (
  SELECT q.quarter_label, x.line, CAST(round(x.share * 10000) AS BIGINT) AS s, coalesce(e.e, 0) AS e
  FROM q CROSS JOIN product_mix x LEFT JOIN e ON e.quarter_label = q.quarter_label AND e.product_id = x.product_id
),
t AS (SELECT *, SUM(e) OVER (PARTITION BY quarter_label) AS total FROM g)""", f"""
SELECT quarter_label, line, {ratio("e * 100", "total", 2)} AS actual_share_pct, {ratio("s", "100", 2)} AS planned_share_pct,
       {ratio("e * 10000 - s * total", "total * 100", 2)} AS drift_pp
FROM t""")

PLAN_VS_ACTUAL_SHIPMENTS_SQL_BODY = """
SELECT coalesce(p.warehouse_id, a.warehouse_id) AS warehouse_id, coalesce(p.product_id, a.product_id) AS product_id,
       coalesce(p.quarter_label, a.quarter_label) AS quarter_label,
       coalesce(p.planned, 0) AS planned, coalesce(a.actual, 0) AS actual,
       coalesce(a.actual, 0) - coalesce(p.planned, 0) AS gap,
       {attain} AS attainment_pct
FROM (SELECT warehouse_id, product_id, quarter_label, SUM(units_shipped) AS planned FROM alloc GROUP BY ALL) p
FULL OUTER JOIN (
  SELECT warehouse_id, product_id, 'Q' || quarter(dt) || ' ' || year(dt) AS quarter_label, SUM(quantity) AS actual
  FROM v WHERE type = 'SHIP' GROUP BY ALL) a
  ON p.warehouse_id = a.warehouse_id AND p.product_id = a.product_id AND p.quarter_label = a.quarter_label
""".replace("{attain}", ratio("coalesce(a.actual, 0) * 100", "coalesce(p.planned, 0)", 1))

STREAM_DAILY_FLOWS_SQL = """
WITH ontime AS (
  SELECT * FROM stock_movements
  WHERE recorded_at <= CAST(CAST(event_time AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)
),
cur AS (
  SELECT * EXCLUDE (rn), upper(trim(movement_type)) AS type, CAST(event_time AS DATE) AS dt
  FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY recorded_at DESC) AS rn FROM ontime)
  WHERE rn = 1
)
SELECT warehouse_id, product_id, dt AS date,
       coalesce(SUM(quantity) FILTER (WHERE type = 'SHIP'), 0) AS units_shipped,
       coalesce(SUM(quantity) FILTER (WHERE type = 'PROD'), 0) AS units_produced,
       coalesce(SUM(quantity) FILTER (WHERE type = 'RECV'), 0) AS units_received,
       COUNT(*) AS n_movements
FROM cur
WHERE type IN ('SHIP', 'PROD', 'RECV') AND quantity > 0
  AND warehouse_id IN (SELECT id FROM warehouses WHERE id IS NOT NULL)
  AND product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
  AND dt BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
GROUP BY ALL
"""

STREAM_REORDER_ALERTS_SQL = with_ctes(LEDGER, """
SELECT warehouse_id, product_id, dt AS date, closing_stock, safety_stock FROM ledger WHERE reorder_flag""")

STREAM_HOURLY_SITE_SHIPMENTS_SQL = """
WITH counted AS (
  SELECT * FROM stock_movements
  WHERE upper(trim(movement_type)) = 'SHIP' AND quantity > 0
    AND recorded_at <= date_trunc('hour', event_time) + INTERVAL 25 HOUR
),
cur AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY recorded_at DESC) AS rn FROM counted)
  WHERE rn = 1
)
SELECT warehouse_id, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       SUM(quantity) AS units_shipped, COUNT(*) AS n_movements
FROM cur GROUP BY ALL
"""

UPSERT_CURRENT_MOVEMENTS_SQL = """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY recorded_at DESC) AS rn FROM stock_movements)
WHERE rn = 1
"""

STORAGE_CAPACITY_SQL = """
SELECT r.warehouse_id, r.product_id,
       CASE WHEN g.c6 IS NULL OR k.k100 IS NULL OR k.k100 <= 0 THEN NULL
            ELSE greatest(1, (4 * g.c6) // k.k100) END AS max_storage
FROM (SELECT DISTINCT warehouse_id, product_id FROM routes) r
LEFT JOIN (SELECT id, CAST(TRY_CAST(trim(capacity_gwh) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS c6 FROM warehouses) g
  ON g.id = r.warehouse_id
LEFT JOIN (SELECT id, CAST(round(capacity_kWh * 100) AS BIGINT) AS k100 FROM products) k ON k.id = r.product_id
"""

DAYS_OF_COVER_SQL = with_ctes(FLOWS, """
SELECT warehouse_id, product_id, quarter AS quarter_label, SUM(shipped) AS run_shipped, COUNT(*) AS run_days,
       (7 * SUM(shipped)) // COUNT(*) AS safety_stock, (9 * SUM(shipped)) // COUNT(*) AS opening_stock
FROM flows GROUP BY ALL""")
