"""Building blocks for the reference SQL (DuckDB dialect) that tests compare queries with.

Every mean and percentage is an exact integer ratio rounded half away from
zero; decimal inputs are scaled to integers first (kWh per unit by 100,
utilization by 1000, GWh by 100, shares by 10 000).
"""

from __future__ import annotations


def ratio(n: str, d: str, k: int) -> str:
    """``n / d`` rounded half away from zero to ``k`` places; null when ``d`` is 0 or null."""
    n = f"CAST(({n}) AS HUGEINT)"
    d = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {10**k} + abs({d})) // (2 * abs({d}))) / {float(10**k)} END)"
    )


def parsed_date(col: str) -> str:
    """Strict ``yyyy-MM-dd`` parse of a text column, else null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def label_index(col: str) -> str:
    """``year * 4 + quarter`` of a ``Qn yyyy`` label, else null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, 'Q[1-4] [0-9]{{4}}') "
        f"THEN CAST(substr({col}, 4, 4) AS INT) * 4 + CAST(substr({col}, 2, 1) AS INT) END)"
    )


KWH100 = "CAST(round(p.capacity_kWh * 100) AS BIGINT)"
U1000 = "CAST(round(capacity_utilization_pct * 1000) AS BIGINT)"

# Current version per movement, normalised type and event date.
CURRENT_MOVEMENTS = """
cur AS (
  SELECT * EXCLUDE (rn), upper(trim(movement_type)) AS type, CAST(event_time AS DATE) AS dt
  FROM (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY recorded_at DESC) AS rn
        FROM stock_movements)
  WHERE rn = 1
)"""

# Valid flow movements (SHIP, PROD, RECV) among the current versions.
VALID_MOVEMENTS = CURRENT_MOVEMENTS + """,
v AS (
  SELECT * FROM cur
  WHERE type IN ('SHIP', 'PROD', 'RECV') AND quantity > 0
    AND warehouse_id IN (SELECT id FROM warehouses WHERE id IS NOT NULL)
    AND product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
    AND dt BETWEEN DATE '2024-01-01' AND DATE '2026-03-31'
)"""

# Zero-filled daily flows per series over the period.
FLOWS = VALID_MOVEMENTS + """,
daily AS (
  SELECT warehouse_id, product_id, dt,
         coalesce(SUM(quantity) FILTER (WHERE type = 'SHIP'), 0) AS shipped,
         coalesce(SUM(quantity) FILTER (WHERE type = 'PROD'), 0) AS produced,
         coalesce(SUM(quantity) FILTER (WHERE type = 'RECV'), 0) AS received
  FROM v GROUP BY ALL
),
series AS (SELECT DISTINCT warehouse_id, product_id FROM daily),
cal AS (SELECT CAST(range AS DATE) AS dt FROM range(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
flows AS (
  SELECT s.warehouse_id, s.product_id, c.dt,
         CAST(coalesce(d.shipped, 0) AS BIGINT) AS shipped,
         CAST(coalesce(d.produced, 0) AS BIGINT) AS produced,
         CAST(coalesce(d.received, 0) AS BIGINT) AS received,
         'Q' || quarter(c.dt) || ' ' || year(c.dt) AS quarter
  FROM series s CROSS JOIN cal c
  LEFT JOIN daily d ON d.warehouse_id = s.warehouse_id AND d.product_id = s.product_id AND d.dt = c.dt
)"""

# Floored ledger by a sequential fold (a recursive CTE), independent of any closed form.
LEDGER = FLOWS + """,
runs AS (
  SELECT *,
         SUM(shipped) OVER r AS run_shipped,
         COUNT(*) OVER r AS run_days,
         row_number() OVER (PARTITION BY warehouse_id, product_id, quarter ORDER BY dt) AS day_no
  FROM flows
  WINDOW r AS (PARTITION BY warehouse_id, product_id, quarter)
),
planned AS (
  SELECT *, (7 * run_shipped) // run_days AS safety_stock, (9 * run_shipped) // run_days AS opening_stock
  FROM runs
),
fold AS (
  SELECT warehouse_id, product_id, quarter, day_no,
         CAST(greatest(0, opening_stock + produced - shipped) AS BIGINT) AS closing_stock
  FROM planned WHERE day_no = 1
  UNION ALL
  SELECT p.warehouse_id, p.product_id, p.quarter, p.day_no,
         CAST(greatest(0, f.closing_stock + p.produced - p.shipped) AS BIGINT)
  FROM fold f JOIN planned p
    ON p.warehouse_id = f.warehouse_id AND p.product_id = f.product_id
   AND p.quarter = f.quarter AND p.day_no = f.day_no + 1
),
cap AS (
  SELECT s.warehouse_id, s.product_id,
         CASE WHEN g.c6 IS NULL OR k.k100 IS NULL OR k.k100 <= 0 THEN NULL
              ELSE greatest(1, (4 * g.c6) // k.k100) END AS max_storage
  FROM series s
  LEFT JOIN (SELECT id, CAST(TRY_CAST(trim(capacity_gwh) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS c6
             FROM warehouses) g ON g.id = s.warehouse_id
  LEFT JOIN (SELECT id, CAST(round(capacity_kWh * 100) AS BIGINT) AS k100 FROM products) k ON k.id = s.product_id
),
ledger AS (
  SELECT p.*, f.closing_stock, c.max_storage,
         f.closing_stock < p.safety_stock AS reorder_flag,
         least(100.0, """ + ratio("f.closing_stock * 100", "c.max_storage", 2) + """)
         + CASE WHEN c.max_storage IS NULL THEN NULL ELSE 0 END AS capacity_utilization_pct
  FROM planned p
  JOIN fold f ON f.warehouse_id = p.warehouse_id AND f.product_id = p.product_id
             AND f.quarter = p.quarter AND f.day_no = p.day_no
  LEFT JOIN cap c ON c.warehouse_id = p.warehouse_id AND c.product_id = p.product_id
)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH RECURSIVE " + ctes.strip() + "\n" + body
