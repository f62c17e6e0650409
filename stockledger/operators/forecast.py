"""Shipment forecasting and demand-driven re-planning.

The forecast is deliberately simple and fully declarative, so it runs as a
handful of aggregates per series at any scale:

* the level is a least-squares line through the series' quarterly mean daily
  shipments, evaluated at the forecast quarter and clamped at 0;
* each day of the forecast quarter scales that level by the series' weekday
  profile (mean shipments on that weekday over the mean of all days).

Re-planning then splits each region's product units over its open routes in
proportion to each site's forecast demand net of the stock it already holds,
instead of the fixed route shares; when no site needs anything, the route
shares apply.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END, PERIOD_START, quarter_index, quarter_label
from stockledger.functions.numeric import idiv

SERIES = ["warehouse_id", "product_id"]


def next_quarter(after: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter following the one holding ``after``."""
    q = (after.month - 1) // 3
    year, q = (after.year + 1, 0) if q == 3 else (after.year, q + 1)
    first = dt.date(year, q * 3 + 1, 1)
    nxt = dt.date(year + (q == 3), (q * 3 + 3) % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def trend_level(flows: DataFrame, target: dt.date) -> DataFrame:
    """Per series: least-squares level of quarterly mean daily shipments at ``target``'s quarter.

    Quarters are numbered ``year * 4 + quarter`` and centred on the target
    quarter, so the level is the fitted intercept.  A series with one quarter
    of history gets that quarter's mean.
    """
    tq = target.year * 4 + (target.month - 1) // 3 + 1
    per_q = flows.groupBy(*SERIES, (quarter_index("date") - F.lit(tq)).alias("x")).agg(
        (F.sum("units_shipped") / F.count(F.lit(1))).alias("y")
    )
    fit = per_q.groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").cast("double").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).cast("double").alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return fit.select(*SERIES, F.greatest(intercept, F.lit(0.0)).alias("level"), slope.alias("trend"))


def weekday_factors(flows: DataFrame) -> DataFrame:
    """Per series and weekday (Monday 0): mean shipments that weekday over the mean of all days."""
    per_day = flows.groupBy(*SERIES, F.weekday("date").alias("day_of_week")).agg(
        F.sum("units_shipped").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*SERIES)
    overall = F.sum("_s").over(w) / F.sum("_n").over(w)
    mean = F.col("_s") / F.col("_n")
    return per_day.select(
        *SERIES, "day_of_week", F.when(overall > 0, mean / overall).otherwise(F.lit(1.0)).alias("factor")
    )


def shipment_forecast(flows: DataFrame, history_end: dt.date = PERIOD_END) -> DataFrame:
    """Daily units shipped forecast for the quarter after ``history_end``, per series.

    ``flows`` are zero-filled daily flows (``warehouse_id, product_id, date,
    units_shipped``) up to ``history_end``.
    """
    first, last = next_quarter(history_end)
    history = flows.where(F.col("date") <= F.lit(history_end))
    level = trend_level(history, first)
    factors = weekday_factors(history)
    days = level.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    out = days.withColumn("day_of_week", F.weekday("date")).join(factors, [*SERIES, "day_of_week"], "left")
    forecast = F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))
    return out.select(
        *SERIES,
        quarter_label("date").alias("quarter_label"),
        "date",
        F.col("day_of_week").cast("int"),
        F.round(forecast, 2).alias("forecast_units"),
        F.round("level", 4).alias("level"),
        F.round("trend", 4).alias("trend"),
    )


def quarterly_outlook(flows: DataFrame, start: dt.date = PERIOD_START) -> DataFrame:
    """Per series and quarter: units shipped, and the forecast made at the quarter's end.

    ``flows`` are zero-filled daily flows.  ``next_units`` is what the method
    of :func:`shipment_forecast` expects for the following quarter, from this
    quarter and the ones before it only.  The trend and the weekday profile
    need nothing but running sums over a series' quarters, so the forecasts of
    all quarters come from one pass.  Other columns: ``x``, the quarter's number
    from ``start``, and ``next_days``.
    """
    day, shipped = F.weekday("date"), F.col("units_shipped")
    quarters = flows.groupBy(*SERIES, quarter_label("date").alias("quarter_label"), quarter_index("date").alias("_index")).agg(
        F.sum(shipped).alias("units"),
        F.count(F.lit(1)).alias("_days"),
        *(F.sum(F.when(day == k, shipped).otherwise(0)).alias(f"_s{k}") for k in range(7)),
        *(F.count_if(day == k).alias(f"_n{k}") for k in range(7)),
    )
    x = F.col("_index") - (start.year * 4 + (start.month - 1) // 3 + 1)
    quarters = quarters.withColumn("x", x.cast("double")).withColumn("_y", F.col("units") / F.col("_days"))
    so_far = Window.partitionBy(*SERIES).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda value: F.sum(value).over(so_far)
    n, sx, sy = F.count(F.lit(1)).over(so_far).cast("double"), total("x"), total("_y")
    sxx, sxy = total(F.col("x") * F.col("x")), total(F.col("x") * F.col("_y"))
    spread = n * sxx - sx * sx
    slope = F.when(spread != 0, (n * sxy - sx * sy) / spread).otherwise(0.0)
    level = F.greatest((sy + slope * (n * (F.col("x") + 1) - sx)) / n, F.lit(0.0))
    first = F.make_date(F.floor(F.col("_index") / 4).cast("int"), (F.col("_index") % 4 * 3 + 1).cast("int"), F.lit(1))
    days = F.date_diff(F.add_months(first, 3), first)
    overall = total("units") / total("_days")

    def weight(k: int) -> Column:
        """Days of one weekday in the next quarter, times that weekday's share of the mean."""
        count = F.floor((days - 1 - F.pmod(F.lit(k) - F.weekday(first), F.lit(7))) / 7) + 1
        mean = F.when(total(f"_n{k}") > 0, total(f"_s{k}") / total(f"_n{k}"))
        return count * F.coalesce(F.when(overall > 0, mean / overall), F.lit(1.0))

    expected = level * reduce(lambda a, b: a + b, map(weight, range(7)))
    return quarters.select(*SERIES, "quarter_label", "x", F.col("units").cast("long").alias("units"), days.alias("next_days"), expected.alias("next_units"))


def forecast_backtest(flows: DataFrame) -> DataFrame:
    """Each quarter's shipments against the forecast made when it began, from the second quarter on."""
    before = Window.partitionBy(*SERIES).orderBy("x")
    seen = quarterly_outlook(flows).select(
        *SERIES, "quarter_label", F.col("units").alias("actual_units"),
        F.lag("units").over(before).alias("previous_units"), F.lag("next_units").over(before).alias("forecast_units"),
    )
    return seen.where("previous_units is not null").withColumn("forecast_error", F.col("forecast_units") - F.col("actual_units"))


def quarter_end_cover(ledger: DataFrame) -> DataFrame:
    """Days that the stock at each quarter's end lasts at the next quarter's forecast shipments."""
    closing = ledger.groupBy(*SERIES, F.col("quarter").alias("quarter_label")).agg(F.max_by("closing_stock", "date").alias("closing_stock"))
    daily = F.col("next_units") / F.col("next_days")
    return quarterly_outlook(ledger).join(closing, [*SERIES, "quarter_label"]).select(
        *SERIES, "quarter_label", F.col("closing_stock").cast("long").alias("closing_stock"), daily.alias("forecast_daily"),
        F.when(daily > 0, F.col("closing_stock") / daily).alias("cover_days"),
    )


def demand_driven_replan(
    units: DataFrame, routes: DataFrame, forecast: DataFrame, stock: DataFrame
) -> DataFrame:
    """Split each region-quarter-product's ``units`` over its open routes by net forecast demand.

    ``units``: ``region, quarter_label, year, product_id, units``.
    ``forecast``: ``warehouse_id, product_id, forecast_units`` (quarter total).
    ``stock``: ``warehouse_id, product_id, current_stock``.
    A site's need is ``max(0, forecast - stock)``; a site routed from several
    regions splits its need over them by route share.  Open routes get
    ``trunc(units * need / total need)`` and the last open route (by priority)
    the remainder; with no need anywhere the route shares apply.
    """
    r = routes.distinct().select(
        "region", "product_id", "warehouse_id", "priority", F.col("share").alias("route_share"), "active_from_year"
    )
    df = units.join(r, ["region", "product_id"]).where(F.col("active_from_year") <= F.col("year"))
    df = df.join(forecast, SERIES, "left").join(stock, SERIES, "left")
    fc = F.coalesce(F.col("forecast_units"), F.lit(0)).cast("long")
    st = F.coalesce(F.col("current_stock"), F.lit(0)).cast("long")
    df = df.withColumn("forecast_units", fc).withColumn("current_stock", st).withColumn(
        "site_need", F.greatest(fc - st, F.lit(0)).cast("long")
    )
    site_regions = Window.partitionBy("quarter_label", *SERIES)
    region_share = F.col("route_share") / F.sum("route_share").over(site_regions)
    df = df.withColumn("need", (F.col("site_need") * region_share).cast("long"))
    plan = Window.partitionBy("region", "quarter_label", "product_id")
    total_need = F.sum("need").over(plan)
    by_need = F.when(total_need > 0, idiv(F.col("units").cast("decimal(18,0)") * F.col("need").cast("decimal(18,0)"), total_need))
    by_share = (F.col("units") * F.col("route_share")).cast("long")
    base = F.when(total_need > 0, by_need).otherwise(by_share)
    last = F.max(F.struct("priority", "warehouse_id")).over(plan)
    df = df.withColumn("_base", base).withColumn("_last", F.struct("priority", "warehouse_id") == last)
    share_last = F.max(F.struct("priority", "warehouse_id")).over(plan)
    df = df.withColumn("_share", by_share).withColumn("_share_last", F.struct("priority", "warehouse_id") == share_last)
    replanned = F.when(F.col("_last"), F.col("units") - (F.sum("_base").over(plan) - F.col("_base"))).otherwise(F.col("_base"))
    share_units = F.when(
        F.col("_share_last"), F.col("units") - (F.sum("_share").over(plan) - F.col("_share"))
    ).otherwise(F.col("_share"))
    return df.select(
        "region",
        "quarter_label",
        "product_id",
        "warehouse_id",
        F.col("units").cast("long").alias("units"),
        "forecast_units",
        "current_stock",
        "need",
        share_units.cast("long").alias("route_share_units"),
        replanned.cast("long").alias("replanned_units"),
    )
