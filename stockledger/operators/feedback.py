"""What the movement log says about plans: weights for the next quarter and drift from the route shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END, PERIOD_START, quarter_label
from stockledger.functions.numeric import round_ratio
from stockledger.operators.analytics import SERIES

FLOWS = ("shipped", "produced", "received")


def weekday_weights(
    flows: DataFrame, routes: DataFrame, first: dt.date, last: dt.date, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Daily plan weights for ``first`` to ``last`` from the weekday pattern of the daily flows since ``start``.

    A weight is the mean on days of that weekday over the mean on all days,
    days without movements included; a flow that never happened weighs 1.
    """
    n_days = (end - start).days + 1
    on_weekday = [(n_days - (k - start.weekday()) % 7 + 6) // 7 for k in range(7)]
    by_weekday = lambda flow: F.array(*(F.sum(F.when(F.weekday("date") == k, F.col(f"units_{flow}")).otherwise(0)) for k in range(7)))
    pattern = flows.groupBy(*SERIES).agg(*(by_weekday(f).alias(f) for f in FLOWS), *(F.sum(f"units_{f}").alias(f"all_{f}") for f in FLOWS))
    days = routes.select(*SERIES).distinct().join(pattern, SERIES, "left").withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    nth = F.weekday("date")
    weight = lambda flow: F.when(
        F.col(f"all_{flow}") > 0, F.col(flow)[nth] * n_days / (F.col(f"all_{flow}") * F.array(*map(F.lit, on_weekday))[nth])
    ).otherwise(1.0)
    return days.select("date", *SERIES, *(weight(f).alias(f"w_{f}") for f in FLOWS))


def route_share_drift(shipments: DataFrame, routes: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each route's share of its region's shipments of a product per quarter, against its planned share.

    Of the routes open in a year, the last by priority plans what the others leave.
    """
    quarters = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 3 months")))
    rows = routes.select("region", *SERIES, "priority", "share", "active_from_year").distinct().withColumn("quarter_start", quarters)
    shipped = shipments.groupBy(*SERIES, quarter_label("date").alias("quarter_label")).agg(F.sum("quantity").alias("moved"))
    rows = rows.withColumn("quarter_label", quarter_label("quarter_start")).join(shipped, [*SERIES, "quarter_label"], "left")
    group = Window.partitionBy("region", "product_id", "quarter_label")
    is_open = F.coalesce(F.col("active_from_year") <= F.year("quarter_start"), F.lit(False))
    place = F.struct("priority", "warehouse_id")
    is_last = is_open & (place == F.max(F.when(is_open, place)).over(group))
    open_share = F.when(is_open, F.col("share")).otherwise(0).cast("decimal(5,4)")
    planned = F.when(is_last, 1 - F.sum(open_share).over(group) + open_share).otherwise(open_share).cast("decimal(10,4)")
    units = F.coalesce("moved", F.lit(0)).cast("long")
    shares = rows.withColumn("units_shipped", units).withColumn("planned", planned).withColumn("total", F.sum("units_shipped").over(group))
    total = F.col("total").cast("decimal(20,0)")
    return shares.select(
        "region", "product_id", "warehouse_id", "quarter_label", "units_shipped",
        round_ratio(F.col("units_shipped") * 100, total, 2).alias("actual_share_pct"),
        round_ratio(F.col("planned") * 100, F.lit(1), 2).alias("planned_share_pct"),
        round_ratio((F.col("units_shipped") - F.col("planned") * total) * 100, total, 2).alias("drift_pp"),
    )
