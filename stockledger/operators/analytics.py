"""Analytics over the floored stock ledger and the daily flows.

All of these take the ledger built by :func:`movement_ledger` (or zero-filled
daily flows) and reduce it per run or per series.  They reuse the ledger's
run partitioning: windows partition by series or run, so every window
partition is bounded by the number of days in the period.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END, PERIOD_START, quarter_end, quarter_label
from stockledger.functions.numeric import exact, idiv, round_ratio
from stockledger.operators import ledger as L
from stockledger.operators import movements as M
from stockledger.operators.params import pair_with_parameters

SERIES = ["warehouse_id", "product_id"]
RUN = ["warehouse_id", "product_id", "quarter"]


def movement_flows(
    log: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Zero-filled daily flows per site and product from the current valid movements."""
    current = M.current_movements(log.select(*M.FLOW_INPUTS))
    return flows_from_current(current, warehouses, products, start, end)


def flows_from_current(
    current: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Zero-filled daily flows from movements already reduced to one current version each."""
    valid = M.valid_movements(current, warehouses, products, start=start, end=end)
    tasks = L.series_tasks(warehouses, products)
    return L.zero_fill(M.daily_flows(valid, tasks=tasks), start=start, end=end, tasks=tasks)


def ledger_from_current(
    current: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    safety_days: int = 7,
    opening_days: int = 9,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Floored daily ledger from movements already reduced to one current version each."""
    valid = M.valid_movements(current, warehouses, products, start=start, end=end)
    daily = M.daily_flows(valid, tasks=L.series_tasks(warehouses, products))
    return ledger_from_flows(daily, warehouses, products, safety_days, opening_days, start, end)


def ledger_from_flows(
    daily: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    safety_days: int = 7,
    opening_days: int = 9,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Floored daily ledger from the recorded days of each site and product.

    Storage limits are looked up for the recorded days.  These are then dealt
    out by series once, to so many tasks that each sorts a bounded number of
    filled days, and the run windows reuse that partitioning.
    """
    with_limit = L.storage_capacity(daily, warehouses, products)
    tasks = L.series_tasks(warehouses, products)
    flows = L.zero_fill(with_limit, start=start, end=end, constant=["max_storage"], tasks=tasks)
    return L.daily_ledger(flows, safety_days=safety_days, opening_days=opening_days)


def movement_ledger(
    log: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    safety_days: int = 7,
    opening_days: int = 9,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Daily stock ledger from the movement log (flows, floored stock, utilization, flags).

    Keeps the working columns (``safety_stock``, ``opening_stock``,
    ``net_cum``, ``net_cum_min``, ``run_shipped``, ``run_days``,
    ``max_storage``) for the analytics below.
    """
    current = M.current_movements(log.select(*M.FLOW_INPUTS))
    return ledger_from_current(current, warehouses, products, safety_days, opening_days, start, end)


LEDGER_COLUMNS = [
    "date", "quarter", "warehouse_id", "product_id", "units_received", "units_produced",
    "units_shipped", "closing_stock", "reorder_flag", "capacity_utilization_pct",
]


def stockout_shortfall(ledger: DataFrame) -> DataFrame:
    """Per run: days the stock would have gone negative, and the units short.

    ``raw = previous closing (opening on day one) + produced - shipped``; a
    floor day has ``raw < 0`` and is short by ``-raw``.
    """
    w = Window.partitionBy(*RUN).orderBy("date")
    prev = F.coalesce(F.lag("closing_stock").over(w), F.col("opening_stock"))
    raw = prev + F.col("units_produced") - F.col("units_shipped")
    df = ledger.withColumn("_raw", raw)
    return df.groupBy(*SERIES, F.col("quarter").alias("quarter_label")).agg(
        F.count_if(F.col("_raw") < 0).cast("long").alias("floor_days"),
        F.coalesce(F.sum(F.when(F.col("_raw") < 0, -F.col("_raw"))), F.lit(0)).cast("long").alias("short_units"),
    )


def reorder_streaks(ledger: DataFrame) -> DataFrame:
    """Per series: number of reorder-alert streaks, the longest, and when it started.

    A streak is a maximal run of consecutive flagged dates, across quarter
    boundaries.  Gaps-and-islands: on flagged days, ``date - row_number``
    is constant within a streak.
    """
    flagged = ledger.where(F.col("reorder_flag"))
    w = Window.partitionBy(*SERIES).orderBy("date")
    islands = flagged.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy(*SERIES, "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start")
    )
    per_series = streaks.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_streaks"),
        # Longest first, then earliest start.
        F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"), F.col("_start"))).alias("_best"),
    )
    all_series = ledger.select(*SERIES).distinct()
    out = all_series.join(per_series, SERIES, "left")
    return out.select(
        *SERIES,
        F.coalesce(F.col("n_streaks"), F.lit(0)).cast("long").alias("n_streaks"),
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_best._start").alias("longest_start"),
    )


def rolling_safety_stock_alerts(ledger: DataFrame, window_days: int = 28, cover_days: int = 7) -> DataFrame:
    """Per series: fixed-rule alert days, trailing-mean-rule alert days, and days both alert.

    The trailing rule's threshold on day t is ``trunc(cover_days * sum(shipped
    over t-window_days+1..t) / window_days)``; days before the period count 0.
    """
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(-(window_days - 1), Window.currentRow)
    threshold = idiv(F.sum("units_shipped").over(w) * cover_days, F.lit(window_days))
    df = ledger.withColumn("_rolling", F.col("closing_stock") < threshold)
    return df.groupBy(*SERIES).agg(
        F.count_if(F.col("reorder_flag")).cast("long").alias("fixed_alert_days"),
        F.count_if(F.col("_rolling")).cast("long").alias("rolling_alert_days"),
        F.count_if(F.col("reorder_flag") & F.col("_rolling")).cast("long").alias("both_alert_days"),
    )


def inventory_turnover(ledger: DataFrame) -> DataFrame:
    """Per run: units shipped, mean closing stock, turnover and days at full capacity."""
    out = ledger.groupBy(*SERIES, F.col("quarter").alias("quarter_label")).agg(
        F.sum("units_shipped").alias("_s"),
        F.sum("closing_stock").alias("_stock"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("capacity_utilization_pct") == 100).alias("at_capacity_days"),
    )
    return out.select(
        *SERIES,
        "quarter_label",
        F.col("_s").cast("long").alias("shipped"),
        round_ratio(F.col("_stock"), F.col("_n"), 2).alias("avg_stock"),
        round_ratio(F.col("_s") * F.col("_n"), F.col("_stock"), 2).alias("turnover"),
        F.col("at_capacity_days").cast("long"),
    )


def quarter_end_inventory_value(ledger: DataFrame, products: DataFrame, cost_per_kwh: str = "290") -> DataFrame:
    """Stock held on each quarter's last day across all series, in units, dollars and GWh."""
    q = F.quarter("date")
    last_days = ledger.where(F.col("date") == quarter_end(F.year("date"), q))
    kinds = products.select(F.col("id").alias("product_id"), F.col("capacity_kWh").alias("_kwh"))
    kwh = F.col("closing_stock").cast("decimal(38,0)") * exact(F.col("_kwh"))
    out = last_days.join(kinds, "product_id", "left").groupBy(
        F.col("quarter").alias("quarter_label")
    ).agg(F.sum("closing_stock").alias("_units"), F.sum(kwh).alias("_kwh_total"))
    return out.select(
        "quarter_label",
        F.col("_units").cast("long").alias("stock_units"),
        round_ratio(F.col("_kwh_total") * F.lit(cost_per_kwh).cast("decimal(20,6)"), F.lit(1), 2).alias("value_usd"),
        round_ratio(F.col("_kwh_total"), F.lit(10**6), 3).alias("stock_gwh"),
    )


def minimum_opening_stock(ledger: DataFrame) -> DataFrame:
    """Per run: least opening stock that never touches the floor, against the planned opening."""
    out = ledger.groupBy(*SERIES, F.col("quarter").alias("quarter_label")).agg(
        F.greatest(F.lit(0), -F.min("net_cum")).cast("long").alias("min_opening"),
        F.first("opening_stock").cast("long").alias("planned_opening"),
    )
    return out.withColumn(
        "shortfall", F.greatest(F.lit(0), F.col("min_opening") - F.col("planned_opening")).cast("long")
    )


def safety_days_search(ledger: DataFrame, max_days: int = 30, max_alert_share: tuple[int, int] = (5, 100)) -> DataFrame:
    """Per series: the largest safety setting, in whole days of cover, with alerts on at most 5% of days.

    Every candidate ``k = 0..max_days`` is evaluated in the same pass (one
    conditional count per k), so the search costs one aggregation.
    """
    ks = range(max_days + 1)
    thr = {k: idiv(F.col("run_shipped") * k, F.col("run_days")) for k in ks}
    counts = ledger.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_days"),
        *[F.count_if(F.col("closing_stock") < thr[k]).alias(f"_a{k}") for k in ks],
    )
    num, den = max_alert_share
    ok = {k: F.col(f"_a{k}") * den <= F.col("_days") * num for k in ks}
    best = F.greatest(*[F.when(ok[k], F.lit(k)) for k in ks])
    alerts = F.element_at(F.array(*[F.col(f"_a{k}") for k in ks]), best + 1)
    out = counts.select(*SERIES, "_days", best.cast("int").alias("safety_days"), alerts.cast("long").alias("alert_days"))
    return out.select(
        *SERIES,
        "safety_days",
        "alert_days",
        round_ratio(F.col("alert_days") * 100, F.col("_days"), 1).alias("alert_pct"),
    )


def alert_rule_comparison(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert days and rate under each stock-alert rule.

    Rule basis ``days``: opening and threshold are that many days of the run's
    mean shipments; basis ``volume_share``: that share of the run's total.  The
    floored stock for any opening level follows from the run's cumulative net
    flow and its running minimum, so every ledger row is set against every
    rule in place, and only counts are shuffled.
    """
    # Rule levels have two decimals: as whole hundredths the per-row work stays in longs.
    hundredths = lambda level: (F.col(level) * 100).cast("long").alias(level)
    levels = rules.select("rule", "basis", hundredths("opening"), hundredths("safety"))
    runs = ledger.select("net_cum", "net_cum_min", F.col("run_shipped").cast("long").alias("_s"), F.col("run_days").cast("long").alias("_n"))

    def units(level: str) -> Column:
        total = F.col("_s") * F.col(level)
        unknown = F.raise_error(F.concat(F.lit("unknown alert basis "), F.col("basis"))).cast("long")
        by_share = F.when(F.col("basis") == "volume_share", idiv(total, F.lit(100))).otherwise(unknown)
        return F.when(F.col("basis") == "days", idiv(total, F.col("_n") * 100)).otherwise(by_share)

    closing = L.floored_stock(units("opening"))
    counts = pair_with_parameters(runs, levels).groupBy("rule").agg(
        F.count(F.lit(1)).alias("_days"), F.count_if(closing < units("safety")).alias("alert_days")
    )
    return rules.select("rule").join(counts, "rule", "left").select(
        "rule",
        F.coalesce("alert_days", F.lit(0)).cast("long").alias("alert_days"),
        round_ratio(F.col("alert_days") * 100, F.col("_days"), 1).alias("alert_pct"),
    )


def unusual_shipment_days(flows: DataFrame, sigmas: int = 3) -> DataFrame:
    """Series-days shipping more than ``sigmas`` population standard deviations above the mean.

    The test ``x > mean + k*sd`` is evaluated exactly in integers:
    ``n*x - sum > 0`` and ``(n*x - sum)^2 > k^2 * (n*sum(x^2) - sum^2)``.
    """
    w = Window.partitionBy(*SERIES)
    x = F.col("units_shipped").cast("decimal(38,0)")
    df = (
        flows.withColumn("_n", F.count(F.lit(1)).over(w).cast("decimal(38,0)"))
        .withColumn("_sx", F.sum(x).over(w))
        .withColumn("_sxx", F.sum(x * x).over(w))
    )
    dev = F.col("_n") * x - F.col("_sx")
    spread = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    hits = df.where((spread > 0) & (dev > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread))
    sd = F.sqrt(spread.cast("double")) / F.col("_n").cast("double")
    mean = F.col("_sx").cast("double") / F.col("_n").cast("double")
    return hits.select(
        *SERIES,
        "date",
        F.col("units_shipped").cast("long").alias("shipped"),
        ((F.col("units_shipped").cast("double") - mean) / sd).alias("z"),
    )


def shipment_quantiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of daily units shipped per series.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group size), merged map-side before the shuffle.
    """
    q = F.percentile_approx("units_shipped", [0.5, 0.95, 0.99], accuracy)
    out = flows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    return out.select(
        *SERIES,
        F.col("n_days").cast("long"),
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def weekday_profile(
    daily: DataFrame, sites: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Mean units shipped per day of week (Monday 0) for each site over every day of the period.

    ``daily`` holds shipped units per site and date (days without movements
    may be absent); ``sites`` lists the sites to report.
    """
    calendar = (
        daily.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
        .groupBy(F.weekday("date").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("n_days"))
    )
    totals = daily.groupBy("warehouse_id", F.weekday("date").alias("day_of_week")).agg(
        F.sum("units_shipped").alias("_s")
    )
    grid = sites.select("warehouse_id").distinct().withColumn("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(6))))
    out = grid.join(calendar, "day_of_week").join(totals, ["warehouse_id", "day_of_week"], "left")
    return out.select(
        "warehouse_id",
        F.col("day_of_week").cast("int"),
        F.col("n_days").cast("long"),
        round_ratio(F.coalesce(F.col("_s"), F.lit(0)), F.col("n_days"), 2).alias("avg_shipped"),
    )


def period_quarters(spark, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """One row per calendar quarter touching the period, with ``quarter_label``."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 3 MONTHS"))).alias("qstart")
    )
    return months.select(quarter_label("qstart").alias("quarter_label")).distinct()


def product_mix_drift(
    shipments: DataFrame, products: DataFrame, mix: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Actual share of shipped energy per product line each quarter, against the planned share.

    ``shipments`` holds valid SHIP movements with ``product_id``, ``date`` and
    ``quantity``.  Products outside the mix are left out; a quarter with no
    mix energy gives null shares.
    """
    kinds = products.select(F.col("id").alias("product_id"), F.col("capacity_kWh").alias("_kwh"))
    energy = (
        shipments.join(mix.select("product_id"), "product_id", "left_semi")
        .join(kinds, "product_id")
        .groupBy(quarter_label("date").alias("quarter_label"), "product_id")
        .agg(F.sum(F.col("quantity").cast("decimal(38,0)") * exact(F.col("_kwh"))).alias("_e"))
    )
    quarters = period_quarters(shipments.sparkSession, start, end)
    grid = pair_with_parameters(quarters, mix.select("product_id", "line", "share"))
    df = grid.join(energy, ["quarter_label", "product_id"], "left").withColumn("_e", F.coalesce("_e", F.lit(0)))
    total = F.sum("_e").over(Window.partitionBy("quarter_label"))
    df = df.withColumn("_t", total)
    planned_exact = F.col("share") * F.lit(100)
    return df.select(
        "quarter_label",
        "line",
        round_ratio(F.col("_e") * 100, F.col("_t"), 2).alias("actual_share_pct"),
        round_ratio(planned_exact, F.lit(1), 2).alias("planned_share_pct"),
        round_ratio(F.col("_e") * 100 - planned_exact * F.col("_t"), F.col("_t"), 2).alias("drift_pp"),
    )
