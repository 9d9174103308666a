"""Reports on revenue, margins, refunds and shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.frames import sort_for_report
from marginbook.operators import after_sales, profitability, revenue
from marginbook.operators.staging import (
    stage_feeds,
    stage_fulfillment_costs,
    stage_refunds,
)
from marginbook.operators.versions import latest_orders
from marginbook.plans.extracts import stored_revenue_mart
from marginbook.sources.inputs import InputTables


def channel_revenue_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return net revenue and average margin per day and channel from the stored mart, newest date first."""
    trend_df = profitability.channel_revenue_trend(
        stored_revenue_mart(spark, data_dir, warehouse_dir)
    )
    return sort_for_report(trend_df, ["-order_date", "channel"])


def channel_profitability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare channels by revenue, fees, logistics cost and net margin, using the stored mart."""
    return profitability.channel_profitability(
        stored_revenue_mart(spark, data_dir, warehouse_dir)
    )


def revenue_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute month-over-month growth, year-to-date net revenue and rank per channel and country."""
    return profitability.revenue_growth(
        stored_revenue_mart(spark, data_dir, warehouse_dir)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly bridge from gross sales to net revenue per channel and currency."""
    return profitability.revenue_bridge(_load_order_totals(spark, data_dir))


def revenue_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue in USD per channel and country, using the exchange rate as of each order date."""
    inputs = InputTables(spark, data_dir)
    orders_df = revenue.weighted_revenue(stage_feeds(inputs.feeds))
    return profitability.revenue_in_usd(orders_df, inputs.table("exchange_rates"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and margin by month, channel and country, including all subtotals."""
    return profitability.revenue_cube(_load_order_totals(spark, data_dir))


def worst_loss_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the largest losses per month and currency."""
    return profitability.worst_loss_orders(_load_order_totals(spark, data_dir))


def discount_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize margin and refunds by channel and discount band."""
    return profitability.discount_margins(_load_order_totals(spark, data_dir))


def refund_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative refunds by days since purchase for each order month and channel."""
    inputs = InputTables(spark, data_dir)
    return after_sales.refund_cohorts(
        latest_orders(inputs.orders), stage_refunds(inputs.refunds)
    )


def refund_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future refunds on each month's sales so that recent revenue is not overstated."""
    inputs = InputTables(spark, data_dir)
    return after_sales.refund_provision(
        latest_orders(inputs.orders), stage_refunds(inputs.refunds)
    )


def refund_reason_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize refund amounts and average days to refund by reason, channel and currency."""
    inputs = InputTables(spark, data_dir)
    return after_sales.refund_reason_impact(
        latest_orders(inputs.orders), stage_refunds(inputs.refunds)
    )


def fulfillment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure days from order to first shipment per month and country against a three-day target."""
    inputs = InputTables(spark, data_dir)
    return after_sales.fulfillment_lead_times(
        latest_orders(inputs.orders), stage_fulfillment_costs(inputs.fulfillment)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of completed but unshipped orders per day and country."""
    inputs = InputTables(spark, data_dir)
    return after_sales.open_order_backlog(
        latest_orders(inputs.orders), stage_fulfillment_costs(inputs.fulfillment)
    )


def _load_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_totals(stage_feeds(InputTables(spark, data_dir).feeds))
