"""Intermediate calculations between the feeds and the marts, exposed for tracing a metric to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import revenue, tax
from marginbook.operators.staging import (
    stage_feeds,
    stage_orders,
    stage_tax_transactions,
)
from marginbook.sources.inputs import InputTables

SALE_COLUMNS = ("order_id", "order_status", "net_sale_amount", "shipping_revenue")
COST_COLUMNS = ("channel_fee", "total_tax_amount", "fulfillment_cost")


def order_tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum VAT, duty and total tax per order ID, including IDs with no matching order."""
    return revenue.order_tax_totals(
        stage_tax_transactions(InputTables(spark, data_dir).taxes)
    )


def reportable_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax rows included in filings, enriched with each order's channel."""
    inputs = InputTables(spark, data_dir)
    return tax.reportable_taxes(
        stage_tax_transactions(inputs.taxes), stage_orders(inputs.orders)
    )


def gross_revenue_workings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue and its input amounts for each row of the order view."""
    return revenue.with_gross_revenue(
        _load_orders_with_costs(spark, data_dir).select(*SALE_COLUMNS)
    )


def net_revenue_workings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and its input amounts for each row of the order view."""
    return revenue.with_net_revenue(
        _load_orders_with_costs(spark, data_dir).select(
            *SALE_COLUMNS, *COST_COLUMNS, "refund_amount"
        )
    )


def margin_workings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin and its input amounts for each row of the order view."""
    return revenue.with_margin(
        _load_orders_with_costs(spark, data_dir).select(*SALE_COLUMNS, *COST_COLUMNS)
    )


def _load_orders_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.join_order_costs(stage_feeds(InputTables(spark, data_dir).feeds))
