"""Declared schemas of the raw inputs and of the published star schema.

Inputs are read by column name under these schemas; a missing column is an
error rather than a column of nulls.  The star-schema specs carry the length
and decimal limits that the data-quality checks enforce.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, DT, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs, as the sites and planners deliver them.
WAREHOUSES = _struct(
    ("id", S), ("name", S), ("state", S), ("country", S), ("Product", S),
    ("capacity_gwh", S), ("status", S), ("opened_year", I),
)
PRODUCTS = _struct(
    ("id", S), ("name", S), ("type", S), ("capacity_kWh", D), ("unit_weight_tons", D),
)
QUARTERLY_DEPLOYMENTS = _struct(
    ("region", S), ("quarter", S), ("year", I), ("GWh", T.DecimalType(10, 2)),
)
PRODUCT_MIX = _struct(("product_id", S), ("line", S), ("share", T.DecimalType(5, 4)))
ROUTES = _struct(
    ("region", S), ("product_id", S), ("warehouse_id", S), ("priority", I),
    ("share", T.DecimalType(5, 4)), ("active_from_year", I),
)
DAILY_WEIGHTS = _struct(
    ("date", DT), ("warehouse_id", S), ("product_id", S),
    ("w_shipped", D), ("w_produced", D), ("w_received", D),
)
ALERT_RULES = _struct(
    ("rule", S), ("basis", S), ("opening", T.DecimalType(6, 2)), ("safety", T.DecimalType(6, 2)),
)
DAILY_INVENTORY = _struct(
    ("date", S), ("quarter", S), ("warehouse_id", S), ("product_id", S),
    ("units_received", I), ("units_produced", I), ("units_shipped", I),
    ("closing_stock", I), ("reorder_flag", B), ("capacity_utilization_pct", D),
)
STOCK_MOVEMENTS = _struct(
    ("movement_id", L), ("warehouse_id", S), ("product_id", S), ("movement_type", S),
    ("quantity", I), ("event_time", TS), ("recorded_at", TS), ("source", S),
    ("reference", S), ("note", S),
)

INPUTS: dict[str, T.StructType] = {
    "warehouses": WAREHOUSES,
    "products": PRODUCTS,
    "quarterly_deployments": QUARTERLY_DEPLOYMENTS,
    "product_mix": PRODUCT_MIX,
    "routes": ROUTES,
    "daily_weights": DAILY_WEIGHTS,
    "alert_rules": ALERT_RULES,
    "daily_inventory": DAILY_INVENTORY,
    "stock_movements": STOCK_MOVEMENTS,
}

# Star-schema column limits: text length, or decimal (precision, scale).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "warehouses": {"id": 10, "name": 100, "state": 50, "country": 50, "Product": 50, "status": 20},
    "products": {"id": 10, "name": 50, "type": 20},
    "daily_inventory": {"warehouse_id": 10, "product_id": 10, "date": 10, "quarter": 10},
    "quarterly_deployments": {"quarter": 5},
    "product_mix": {"product_id": 10},
}
DECIMAL_LIMITS: dict[str, dict[str, tuple[int, int]]] = {
    "warehouses": {"capacity_gwh": (10, 2)},
    "products": {"capacity_kWh": (10, 2), "unit_weight_tons": (10, 3)},
    "daily_inventory": {"capacity_utilization_pct": (6, 2)},
}

# Published star schema (column, type); every column is required.
DIM_WAREHOUSE = _struct(
    ("warehouse_id", S), ("warehouse_name", S), ("state", S), ("country", S),
    ("primary_product", S), ("capacity_gwh", T.DecimalType(10, 2)), ("status", S), ("opened_year", I),
)
DIM_PRODUCT = _struct(
    ("product_id", S), ("product_name", S), ("product_type", S),
    ("capacity_kwh", T.DecimalType(10, 2)), ("unit_weight_tons", T.DecimalType(10, 3)),
)
FACT_DAILY_INVENTORY = _struct(
    ("id", L), ("date_key", S), ("quarter_label", S), ("warehouse_id", S), ("product_id", S),
    ("units_received", I), ("units_produced", I), ("units_shipped", I), ("closing_stock", I),
    ("reorder_flag", B), ("capacity_utilization_pct", T.DecimalType(6, 2)),
)
