"""Planning operators: quarterly targets to exact daily plans.

Steps, each a DataFrame transformation:

1. :func:`split_targets` -- a region's quarterly GWh target split across the
   product lines of the mix and converted to whole units,
   ``trunc(GWh * share * 10^6 / kWh per unit)`` in exact decimals.
2. :func:`allocate_to_sites` -- units split over the routed sites by route
   share; the last open route takes the remainder so totals are conserved.
3. :func:`quarter_days` -- each run expanded to all days of its quarter.
4. :func:`plan_totals` -- produced and received totals from shipped.
5. :func:`distribute_total` -- a run total spread over its days by weight so
   the days sum exactly to the total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import label_from_parts, quarter_end, quarter_start
from stockledger.functions.numeric import exact, idiv
from stockledger.operators.params import pair_with_parameters

WEIGHT_FLOOR = 0.1


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Targets with identical resent rows counted once, labelled ``Qn yyyy``."""
    return targets.distinct().withColumn("quarter_label", label_from_parts("quarter", "year"))


def mix_products(mix: DataFrame, products: DataFrame) -> DataFrame:
    """The mix lines with their product's energy per unit (``capacity_kwh``)."""
    kinds = products.select(F.col("id").alias("product_id"), F.col("capacity_kWh").alias("capacity_kwh"))
    return mix.join(kinds, "product_id", "left")


def split_targets(targets: DataFrame, mix: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct target and mix line: ``gwh = GWh * share`` and whole ``units``.

    Output adds ``product_id, line, share, capacity_kwh, line_gwh`` (exact
    decimal) and ``units`` to the target columns.  A zero target gives zero
    units.
    """
    lines = mix_products(mix, products)
    paired = pair_with_parameters(distinct_targets(targets), lines.select("product_id", "line", "share", "capacity_kwh"))
    gwh = F.col("GWh") * F.col("share")
    kwh = exact(F.col("capacity_kwh"))
    units = F.when(kwh > 0, idiv(gwh * F.lit(10**6).cast("decimal(38,0)"), kwh))
    return paired.withColumn("units", units).withColumn("line_gwh", gwh)


def allocate_to_sites(units: DataFrame, routes: DataFrame) -> DataFrame:
    """Split each region-quarter-product's ``units`` over its routes.

    A route is open when ``active_from_year <= year``.  Open routes in priority
    order each get ``trunc(units * share)``, except the last open one, which
    gets what is left, so open routes sum to ``units``.  Routes not yet open get
    0 and still give a row.  Output adds ``warehouse_id, priority,
    route_share`` and ``units_shipped``.
    """
    r = routes.distinct().select(
        "region", "product_id", "warehouse_id", "priority",
        F.col("share").alias("route_share"), "active_from_year",
    )
    df = units.join(r, ["region", "product_id"])
    is_open = F.col("active_from_year") <= F.col("year")
    plan = ["region", "quarter_label", "product_id"]
    w = Window.partitionBy(*plan)
    base = F.when(is_open, (F.col("units") * F.col("route_share")).cast("long")).otherwise(F.lit(0).cast("long"))
    last_open = F.max(F.when(is_open, F.struct("priority", "warehouse_id"))).over(w)
    df = df.withColumn("_base", base).withColumn(
        "_is_last", is_open & (F.struct("priority", "warehouse_id") == last_open)
    )
    others = F.sum("_base").over(w) - F.col("_base")
    return df.withColumn(
        "units_shipped", F.when(F.col("_is_last"), F.col("units") - others).otherwise(F.col("_base"))
    ).drop("_base", "_is_last")


def quarter_days(runs: DataFrame) -> DataFrame:
    """Expand each run (with ``year`` and ``quarter`` 'Qn') to every day of its quarter."""
    q = F.substring("quarter", 2, 1).cast("int")
    start = quarter_start(F.col("year"), q)
    return runs.withColumn("date", F.explode(F.sequence(start, quarter_end(F.col("year"), q))))


def plan_totals(runs: DataFrame, produce: str = "1.05", receive: str = "1.10") -> DataFrame:
    """Add ``total_produced = trunc(produce * shipped)`` and ``total_received = trunc(receive * shipped)``."""
    shipped = F.col("units_shipped").cast("decimal(38,0)")
    return runs.withColumn(
        "total_produced", idiv(shipped * F.lit(produce).cast("decimal(10,4)"), F.lit(1))
    ).withColumn("total_received", idiv(shipped * F.lit(receive).cast("decimal(10,4)"), F.lit(1)))


def distribute_total(
    df: DataFrame,
    run: Sequence[str],
    total: str,
    weight: str,
    output: str,
    order: str = "date",
    min_weight: float = WEIGHT_FLOOR,
) -> DataFrame:
    """Spread the integer ``total`` of each run over its rows by ``weight``.

    Missing weights count as ``min_weight`` and smaller ones are raised to it.
    Each row gets ``round_half_even(w / sum(w) * total)`` clamped at 0; the
    first row (by ``order``) then takes ``total`` minus all the others, so the
    run sums exactly to ``total`` (that first row may go negative).  A zero
    total gives zeros.
    """
    w_all = Window.partitionBy(*run).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_first = Window.partitionBy(*run).orderBy(order)
    wt = F.greatest(F.coalesce(F.col(weight), F.lit(min_weight)), F.lit(min_weight))
    share = F.col("_w") / F.sum("_w").over(w_all)
    raw = F.greatest(F.rint(share * F.col(total).cast("double")), F.lit(0.0)).cast("long")
    df = df.withColumn("_w", wt).withColumn("_d", raw)
    first = F.row_number().over(w_first) == 1
    rest = F.sum("_d").over(w_all) - F.col("_d")
    return df.withColumn(output, F.when(first, F.col(total) - rest).otherwise(F.col("_d"))).drop("_w", "_d")
