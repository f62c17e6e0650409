"""The standard inventory reports and dashboard measures over the exported ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import reports as R
from stockledger.sources.tables import read_input


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_inventory")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "warehouses")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "products")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "quarterly_deployments")


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped energy per quarter against the summed regional targets."""
    return R.target_attainment(_ledger(spark, data_dir), _products(spark, data_dir), _targets(spark, data_dir)).orderBy(
        "quarter_label"
    )


def monthly_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units shipped and mean per ledger row, per site name."""
    return R.monthly_shipments(_ledger(spark, data_dir), _sites(spark, data_dir)).orderBy(
        "year", "month", "warehouse_name"
    )


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, peak and lowest utilization per site name and quarter."""
    return R.utilization_summary(_ledger(spark, data_dir), _sites(spark, data_dir)).orderBy(
        "warehouse_name", "quarter_label"
    )


def reorder_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder-flagged rows and their share per site name and quarter."""
    return R.reorder_frequency(_ledger(spark, data_dir), _sites(spark, data_dir)).orderBy(
        "warehouse_name", "quarter_label"
    )


def production_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units produced against shipped per site name and quarter."""
    return R.production_gap(_ledger(spark, data_dir), _sites(spark, data_dir)).orderBy(
        "warehouse_name", "quarter_label"
    )


def receipts_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units received against produced per site name and quarter."""
    return R.receipts_vs_production(_ledger(spark, data_dir), _sites(spark, data_dir))


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shipped and produced on weekdays and weekends per site name."""
    return R.weekday_weekend(_ledger(spark, data_dir), _sites(spark, data_dir)).orderBy("warehouse_name", "day_type")


def top_shipment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ledger rows with the most units shipped."""
    return R.top_shipment_days(_ledger(spark, data_dir), _sites(spark, data_dir), _products(spark, data_dir))


def qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's shipments against the calendar quarter before."""
    return R.qoq_growth(_ledger(spark, data_dir), _products(spark, data_dir), _targets(spark, data_dir)).orderBy(
        "current_quarter", "product_name"
    )


def health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, utilization, alerts and shipments per site and product for the latest quarter."""
    return R.health_scorecard(_ledger(spark, data_dir), _sites(spark, data_dir), _products(spark, data_dir)).orderBy(
        "warehouse_name", "product_name"
    )


def site_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and GWh shipped per site name."""
    return R.site_throughput(_ledger(spark, data_dir), _sites(spark, data_dir), _products(spark, data_dir))


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of stock on each series' last recorded date, per site name, at $290 per kWh."""
    return R.inventory_value(_ledger(spark, data_dir), _sites(spark, data_dir), _products(spark, data_dir))


def alert_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder alerts per site name and each site's share of all alerts."""
    return R.alert_share(_ledger(spark, data_dir), _sites(spark, data_dir))


def qoq_energy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy shipped per calendar quarter against the quarter before, in time order."""
    from stockledger.functions.calendar import quarter_label_index

    out = R.qoq_energy_growth(_ledger(spark, data_dir), _products(spark, data_dir))
    return out.orderBy(quarter_label_index("quarter_label"))


def standard_reports(ledger: DataFrame, sites: DataFrame, products: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """The nine standard reports over one set of inputs, by name, each in its usual order."""
    return {
        "target_attainment": R.target_attainment(ledger, products, targets).orderBy("quarter_label"),
        "monthly_shipments": R.monthly_shipments(ledger, sites).orderBy("year", "month", "warehouse_name"),
        "utilization_summary": R.utilization_summary(ledger, sites).orderBy("warehouse_name", "quarter_label"),
        "reorder_frequency": R.reorder_frequency(ledger, sites).orderBy("warehouse_name", "quarter_label"),
        "production_gap": R.production_gap(ledger, sites).orderBy("warehouse_name", "quarter_label"),
        "weekday_weekend": R.weekday_weekend(ledger, sites).orderBy("warehouse_name", "day_type"),
        "top_shipment_days": R.top_shipment_days(ledger, sites, products),
        "qoq_growth": R.qoq_growth(ledger, products, targets).orderBy("current_quarter", "product_name"),
        "health_scorecard": R.health_scorecard(ledger, sites, products).orderBy("warehouse_name", "product_name"),
    }


def report_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The exported ledger, sites, products and targets, each read once."""
    return _ledger(spark, data_dir), _sites(spark, data_dir), _products(spark, data_dir), _targets(spark, data_dir)


# The nine standard reports, by name.
STANDARD_REPORTS = {
    "target_attainment": target_attainment,
    "monthly_shipments": monthly_shipments,
    "utilization_summary": utilization_summary,
    "reorder_frequency": reorder_frequency,
    "production_gap": production_gap,
    "weekday_weekend": weekday_weekend,
    "top_shipment_days": top_shipment_days,
    "qoq_growth": qoq_growth,
    "health_scorecard": health_scorecard,
}
