"""Stock positions: how stock stands on a day, how old it is, how long it lasts, and who can help out.

All of these take the daily ledger of :func:`stockledger.operators.analytics.movement_ledger`.
Windows go over one series or over the sites of one product, and always from
the first row to the current one, so their work grows with their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import PERIOD_END
from stockledger.functions.numeric import exact, round_ratio
from stockledger.operators.analytics import RUN, SERIES


def _on(as_of: dt.date, column: str) -> Column:
    return F.max(F.when(F.col("date") == F.lit(as_of), F.col(column)))


def operations_board(ledger: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Stock, alert, length of the running alert and last week's flows of every series on one day."""
    day, week = F.lit(as_of), F.date_sub(F.lit(as_of), 7)
    last_calm = F.max(F.when(~F.col("reorder_flag"), F.col("date")))
    recent = lambda column: F.sum(F.when(F.col("date") > week, F.col(column)).otherwise(0)).cast("long")
    board = ledger.where(F.col("date") <= day).groupBy(*SERIES).agg(
        *(_on(as_of, c).alias(c) for c in ("closing_stock", "safety_stock", "reorder_flag")),
        F.date_diff(day, F.coalesce(last_calm, F.date_sub(F.min("date"), 1))).cast("long").alias("alert_days_running"),
        recent("units_shipped").alias("shipped_7d"),
        recent("units_produced").alias("produced_7d"),
    )
    return board.withColumn("pace_gap", F.col("produced_7d") - F.col("shipped_7d"))


def stock_age(ledger: DataFrame, products: DataFrame, as_of: dt.date = PERIOD_END, cost_per_kwh: int = 290) -> DataFrame:
    """Age and value of every series' stock on one day, when the oldest units ship first.

    The stock then consists of the units produced last.  What exceeds all
    recorded production has no date.
    """
    newest_first = Window.partitionBy(*SERIES).orderBy(F.col("date").desc())
    stock = F.first("closing_stock").over(newest_first)
    later = F.sum("units_produced").over(newest_first) - F.col("units_produced")
    days = ledger.where(F.col("date") <= F.lit(as_of)).select(*SERIES, "date", "units_produced", stock.alias("stock"), later.alias("later"))
    held = F.greatest(F.least(F.col("stock") - F.col("later"), F.col("units_produced")), F.lit(0))
    dated = days.withColumn("held", held).groupBy(*SERIES).agg(
        F.max("stock").alias("closing_stock"),
        F.sum("held").alias("_dated"),
        F.min(F.when(F.col("held") > 0, F.col("date"))).alias("oldest_date"),
        F.sum(F.col("held") * F.date_diff(F.lit(as_of), "date")).alias("_age"),
    )
    energy = products.select(F.col("id").alias("product_id"), exact("capacity_kWh").alias("_kwh"))
    return dated.join(energy, "product_id", "left").select(
        *SERIES,
        "closing_stock",
        (F.col("closing_stock") - F.col("_dated")).alias("undated_units"),
        "oldest_date",
        F.when(F.col("_dated") > 0, F.col("_age") / F.col("_dated")).alias("mean_age_days"),
        round_ratio(F.col("closing_stock") * F.col("_kwh") * cost_per_kwh, F.lit(1), 2).alias("value_usd"),
    )


def production_stop_cover(ledger: DataFrame, warning_days: int = 7) -> DataFrame:
    """Per run, the fewest days that stock would have lasted without production, and days short of a week.

    A day's stock lasts until the shipments added up since the series began
    exceed those of the day plus its stock.  Both numbers are sorted together,
    largest first, so the day that ends the stock is the last one passed.
    """
    so_far = F.sum("units_shipped").over(Window.partitionBy(*SERIES).orderBy("date"))
    days = ledger.select(*RUN, "date", "closing_stock", "reorder_flag", so_far.alias("shipped"))
    # A limit comes before the shipments that just reach it: those are still covered.
    marks = F.array(
        F.struct((F.col("shipped") + F.col("closing_stock")).alias("level"), F.lit(0).alias("kind"), F.lit(None).cast("date").alias("ends")),
        F.struct(F.col("shipped").alias("level"), F.lit(1).alias("kind"), F.col("date").alias("ends")),
    )
    largest_first = Window.partitionBy(*SERIES).orderBy(F.desc("level"), "kind", F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    ended = days.select("*", F.inline(marks)).withColumn("ended", F.last("ends", ignorenulls=True).over(largest_first))
    lasting = ended.where("kind = 0").withColumn("lasting", F.date_diff("ended", "date").cast("long") - 1)
    short = F.col("lasting") < warning_days
    # Days that stock lasted and the date in one number: its least value is the first of the shortest.
    shortest = F.min(F.shiftleft("lasting", 32) + F.unix_date("date"))
    return lasting.groupBy(*SERIES, F.col("quarter").alias("quarter_label")).agg(
        F.min("lasting").alias("shortest_days"),
        F.date_from_unix_date(shortest.bitwiseAND(F.lit(2**32 - 1)).cast("int")).alias("shortest_date"),
        F.count_if(short & F.col("reorder_flag")).alias("warned_days"),
        F.count_if(short & ~F.col("reorder_flag")).alias("unwarned_days"),
    )


def stock_transfers(ledger: DataFrame, as_of: dt.date = PERIOD_END) -> DataFrame:
    """Units that sites above their safety stock send to sites below theirs, per product.

    What is lacking and what can be spared are each laid end to end, the
    largest amount first.  Where both lines are covered, every stretch between
    two ends belongs to one sender and one receiver.  No pairs of sites are
    formed beyond these.
    """
    stock = ledger.where(F.col("date") == F.lit(as_of)).select(
        "product_id", "warehouse_id", (F.col("closing_stock") - F.col("safety_stock")).alias("over")
    )
    largest_first = Window.partitionBy("product_id", F.col("over") > 0).orderBy(F.abs("over").desc(), "warehouse_id")
    ends = stock.where("over <> 0").withColumn("end", F.sum(F.abs("over")).over(largest_first.rowsBetween(Window.unboundedPreceding, 0)))
    backwards = Window.partitionBy("product_id").orderBy(F.desc("end"), F.desc("over"))
    owner = lambda side: F.last(F.when(side, F.col("warehouse_id")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    stretches = ends.select(
        "product_id",
        owner(F.col("over") > 0).alias("from_warehouse_id"),
        owner(F.col("over") < 0).alias("to_warehouse_id"),
        (F.col("end") - F.lead("end", 1, 0).over(backwards)).alias("units"),
    )
    return stretches.where("units > 0 and from_warehouse_id is not null and to_warehouse_id is not null")
