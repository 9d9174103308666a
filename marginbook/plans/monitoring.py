"""Data quality monitoring jobs for feeds and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import anomalies, deliveries, monitors
from marginbook.operators.staging import stage_orders, stage_tax_transactions
from marginbook.plans.extracts import stored_revenue_mart
from marginbook.plans.models import Models, get_or_build_marts
from marginbook.schemas import REVENUE_MART, AGGREGATED_ORDER_VIEW
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse

QUALITY_REPORT = "quality_report"


def report_on(models: Models) -> DataFrame:
    """Run the five monitors on the built models and save the report as JSON."""
    report_df = monitors.quality_report(models.warehouse.spark, models)
    models.warehouse.write_report(report_df, QUALITY_REPORT)
    return report_df


def quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save and return a quality report with all monitor alerts and an overall status.

    If ``warehouse_dir`` is given, read its published models and raise ``NotBuiltError`` if there are none.
    Otherwise, build the revenue mart in a new warehouse first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        Models(warehouse, data_dir).build(REVENUE_MART)
    return report_on(Models.published(warehouse))


def monitor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the revenue mart has enough rows and days for analysis."""
    return monitors.check_mart_completeness(_load_order_counts(spark, data_dir))


def monitor_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at most 10% of days have a severe drop or spike in order volume."""
    return monitors.check_anomaly_rate(_load_order_counts(spark, data_dir))


def monitor_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the combined null rate of the order country and channel columns is at most 1%."""
    return monitors.check_null_rate(stage_orders(InputTables(spark, data_dir).orders))


def monitor_revenue_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile gross revenue between the stored mart and the order view."""
    models = get_or_build_marts(spark, data_dir, warehouse_dir, REVENUE_MART)
    return monitors.check_revenue_totals(
        models[REVENUE_MART], models[AGGREGATED_ORDER_VIEW]
    )


def monitor_tax_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every completed order has tax records, including VAT."""
    inputs = InputTables(spark, data_dir)
    return monitors.check_tax_coverage(
        stage_orders(inputs.orders), stage_tax_transactions(inputs.taxes)
    )


def monitor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed received any rows on each day."""
    return deliveries.monitor_freshness(InputTables(spark, data_dir).feeds)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per feed, which determine how long month-end close must wait for late data."""
    return deliveries.delivery_delays(InputTables(spark, data_dir).feeds)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which causes duplicate records to be loaded."""
    return deliveries.resent_files(InputTables(spark, data_dir).table("feed_files"))


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds for nulls, distinct values and maximum string length."""
    return deliveries.profile_feeds(InputTables(spark, data_dir).feeds)


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per date."""
    return anomalies.daily_order_volume(_load_order_counts(spark, data_dir))


def trailing_order_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts with their trailing average over the previous seven dates."""
    return anomalies.trailing_order_average(daily_order_volume(spark, data_dir))


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with a severe drop or spike in order volume relative to the previous seven dates."""
    return anomalies.order_volume_anomalies(_load_order_counts(spark, data_dir))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three channel and country segments that contributed most to each severe anomaly."""
    return anomalies.anomaly_drivers(_load_order_counts(spark, data_dir))


def segment_revenue_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find severe revenue drops and spikes per channel and country, including days without sales."""
    return anomalies.segment_revenue_anomalies(
        stored_revenue_mart(spark, data_dir, warehouse_dir)
    )


def _load_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.segment_order_counts(
        stage_orders(InputTables(spark, data_dir).orders)
    )
