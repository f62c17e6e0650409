"""Stock-ledger operators: zero-filled series, days of cover, floored stock.

A *run* is one series (site x product, plus the plan region when there is
one) within one calendar quarter.  Stock opens each quarter at nine days of
that quarter's mean demand and follows

    closing[t] = max(0, closing[t-1] + produced[t] - shipped[t])

with receipts recorded but not entering the balance.  The floor makes this
Lindley's recursion, which has a closed form: with
``S[t] = opening + sum(produced - shipped)`` up to day ``t``,

    closing[t] = S[t] - least(0, min(S[1..t]))

so the whole ledger is two cumulative window aggregates over one partitioning
(run) and one sort (date) -- no sequential fold, no Python.  A run holds at
most 92 rows, so these windows cannot skew; their number grows with sites x
products x quarters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END, PERIOD_START, quarter_label
from stockledger.functions.numeric import exact, idiv, round_ratio_int, typed_number
from stockledger.session import tasks_for

FLOW_COLUMNS = ("units_shipped", "units_produced", "units_received")
SERIES = ("warehouse_id", "product_id")
# Series that one task fills and sorts: some 200,000 rows over the whole period.
SERIES_EACH = 256
MOST_SERIES_TASKS = 4096
# Largest storage limit that is told apart from larger ones.
MOST_UNITS = 10**18


def series_tasks(warehouses: DataFrame, products: DataFrame) -> int:
    """Number of tasks for the series of these sites and products, counted as if each site had each product."""
    pairs = warehouses.count() * products.count()
    return tasks_for(warehouses.sparkSession, min(pairs, SERIES_EACH * MOST_SERIES_TASKS), SERIES_EACH)


def zero_fill(
    daily: DataFrame,
    series: Sequence[str] = SERIES,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    flows: Sequence[str] = FLOW_COLUMNS,
    constant: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Give every series in ``daily`` a row for each day of ``start..end``; missing flows are 0.

    ``daily`` holds at most one row per series and date, all within the
    period.  Each recorded day is expanded in place to itself plus the
    unrecorded days up to the next recorded one (and, for a series' first
    recorded day, the days since ``start``), using a ``lead``/``lag`` window
    over the series.  No self-join and no lookup: one shuffle of the daily
    aggregates by series, and the output stays partitioned by series, so run
    windows on (series, quarter) need no further shuffle.

    ``constant`` columns have one value per series, which every day gets.
    ``tasks`` is the number of tasks that the series are dealt to; see
    :func:`series_tasks`.
    """
    keys = list(series)
    if tasks:
        daily = daily.repartition(tasks, *keys)
    w = Window.partitionBy(*keys).orderBy("date")
    d = F.col("date")
    nxt = F.coalesce(F.lead("date").over(w), F.date_add(F.lit(end), 1))
    first = F.lag("date").over(w).isNull()
    empty = F.array().cast("array<date>")
    before = F.when(first & (d > F.lit(start)), F.sequence(F.lit(start), F.date_sub(d, 1))).otherwise(empty)
    after = F.when(F.date_sub(nxt, 1) > d, F.sequence(F.date_add(d, 1), F.date_sub(nxt, 1))).otherwise(empty)
    spread = daily.select(*keys, *constant, d.alias("_recorded"), *flows, F.concat(before, F.array(d), after).alias("_dates"))
    days = spread.select(*keys, *constant, "_recorded", *flows, F.explode("_dates").alias("date"))
    on_day = F.col("date") == F.col("_recorded")
    return days.select(
        *keys, *constant, "date", *[F.when(on_day, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in flows]
    )


def with_quarter(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the calendar quarter label of ``date_col`` as ``quarter``."""
    return df.withColumn("quarter", quarter_label(date_col))


def run_window(run: Sequence[str]) -> Window:
    return Window.partitionBy(*run)


def days_of_cover(
    flows: DataFrame,
    run: Sequence[str],
    safety_days: int = 7,
    opening_days: int = 9,
    shipped: str = "units_shipped",
) -> DataFrame:
    """Add ``run_shipped``, ``run_days``, ``safety_stock`` and ``opening_stock``.

    ``safety = trunc(safety_days * S / n)`` and ``opening = trunc(opening_days
    * S / n)`` over the whole run (S shipped, n days), in exact integer
    arithmetic.  The thresholds look at the whole quarter, not a trailing mean.
    """
    w = run_window(run)
    s = F.sum(F.col(shipped)).over(w)
    n = F.count(F.lit(1)).over(w)
    return (
        flows.withColumn("run_shipped", s.cast("long"))
        .withColumn("run_days", n)
        .withColumn("safety_stock", idiv(F.col("run_shipped") * safety_days, F.col("run_days")))
        .withColumn("opening_stock", idiv(F.col("run_shipped") * opening_days, F.col("run_days")))
    )


def running_balance(
    flows: DataFrame,
    run: Sequence[str],
    order: str = "date",
    produced: str = "units_produced",
    shipped: str = "units_shipped",
) -> DataFrame:
    """Add ``net_cum`` = cumulative (produced - shipped) and ``net_cum_min`` = its running minimum.

    These two columns determine the floored stock for *any* opening level:
    ``closing = opening + net_cum - least(0, opening + net_cum_min)``.
    """
    upto = Window.partitionBy(*run).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flows.withColumn("net_cum", F.sum(F.col(produced) - F.col(shipped)).over(upto)).withColumn(
        "net_cum_min", F.min("net_cum").over(upto)
    )


def floored_stock(opening: Column, net_cum: Column | None = None, net_cum_min: Column | None = None) -> Column:
    """Closing stock of the floored recurrence for an opening level (see module doc)."""
    nc = F.col("net_cum") if net_cum is None else net_cum
    ncm = F.col("net_cum_min") if net_cum_min is None else net_cum_min
    return opening + nc - F.least(F.lit(0), opening + ncm)


def running_stock(
    flows: DataFrame,
    run: Sequence[str],
    opening: str = "opening_stock",
    order: str = "date",
) -> DataFrame:
    """Add ``closing_stock`` = floored running stock from ``opening``, restarting each run."""
    return running_balance(flows, run, order).withColumn(
        "closing_stock", floored_stock(F.col(opening)).cast("long")
    )


def storage_capacity(
    pairs: DataFrame, warehouses: DataFrame, products: DataFrame, fraction: str = "0.04"
) -> DataFrame:
    """Add ``max_storage``, the storage limit in units, to rows keyed by site and product.

    ``trunc(capacity_gwh * 10^6 / capacity_kWh * fraction)``, at least 1, in
    exact arithmetic.  The site capacity is typed text: it is trimmed, and a
    value that is not a number gives a null limit.  Limits from 10^18 units on
    are set to that many, which no stock comes near.  The decimals are scaled
    to integers once per site (micro-GWh) and product (micro-kWh).
    """
    gwh = F.trim(F.col("capacity_gwh")).try_cast("decimal(26,6)")
    sites = warehouses.select(
        F.col("id").alias("warehouse_id"),
        (gwh * F.lit(10**6)).cast("decimal(32,0)").alias("_gwh_u"),
        typed_number(F.col("capacity_gwh")).alias("_gwh"),
    )
    kinds = products.select(
        F.col("id").alias("product_id"), (exact(F.col("capacity_kWh")) * F.lit(10**6)).cast("long").alias("_kwh_u")
    )
    # fraction * 10^6 as an exact integer ratio num / den (0.04 -> 40000 / 1).
    num, den = _as_ratio(fraction)
    about = F.col("_gwh") * (10.0**6 * num / den) / F.col("_kwh_u")
    raw = F.when(
        F.col("_kwh_u") > 0,
        F.when(about >= MOST_UNITS, F.lit(MOST_UNITS)).when(about < 1, F.lit(1)).otherwise(idiv(F.col("_gwh_u") * num, F.col("_kwh_u") * den)),
    )
    return (
        pairs.join(sites, "warehouse_id", "left")
        .join(kinds, "product_id", "left")
        .withColumn("max_storage", F.when(F.col("_gwh").isNotNull(), F.greatest(raw, F.lit(1).cast("long"))))
        .drop("_gwh_u", "_gwh", "_kwh_u")
    )


def _as_ratio(fraction: str) -> tuple[int, int]:
    """``fraction * 10**6`` as integers (numerator, denominator), exactly."""
    from fractions import Fraction

    f = Fraction(fraction) * 10**6
    return f.numerator, f.denominator


def capacity_utilization(closing: Column, max_storage: Column) -> Column:
    """``min(100, closing / max_storage * 100)`` rounded half up to 2 places; null without a limit.

    ``least`` skips nulls, so the missing-limit case is kept null explicitly.
    """
    pct = round_ratio_int(closing * 100, max_storage, 2)
    return F.when(pct.isNotNull(), F.least(F.lit(100.0), pct))


def reorder_flag(closing: Column, safety: Column) -> Column:
    """True when stock closes strictly below the safety stock."""
    return closing < safety


def daily_ledger(
    flows: DataFrame,
    capacity: DataFrame | None = None,
    series: Sequence[str] = SERIES,
    safety_days: int = 7,
    opening_days: int = 9,
) -> DataFrame:
    """Build the daily stock ledger from zero-filled daily flows.

    ``flows`` has ``series`` columns, ``date`` and the three flow columns, and
    either a ``max_storage`` column or a ``capacity`` table with
    ``warehouse_id, product_id, max_storage``.  Adds ``quarter`` (unless
    present), ``closing_stock``, ``safety_stock``, ``reorder_flag`` and
    ``capacity_utilization_pct``.
    """
    run = [*series, "quarter"]
    df = flows
    if capacity is not None:
        df = df.join(capacity.select("warehouse_id", "product_id", "max_storage"), ["warehouse_id", "product_id"], "left")
    if "quarter" not in df.columns:
        df = with_quarter(df)
    # The running balance sorts each run by date; the totals of the run are then taken in that order too.
    df = days_of_cover(running_balance(df, run), run, safety_days, opening_days)
    df = df.withColumn("closing_stock", floored_stock(F.col("opening_stock")).cast("long"))
    return df.withColumn("reorder_flag", reorder_flag(F.col("closing_stock"), F.col("safety_stock"))).withColumn(
        "capacity_utilization_pct", capacity_utilization(F.col("closing_stock"), F.col("max_storage"))
    )
