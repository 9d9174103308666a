"""Record-level audit jobs for orders and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import audits, duplicates
from marginbook.operators.staging import (
    stage_feeds,
    stage_fulfillment_costs,
    stage_refunds,
    stage_tax_transactions,
)
from marginbook.operators.versions import latest_orders
from marginbook.sources.inputs import InputTables


def channel_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose channel fee does not match the channel's agreed rate."""
    inputs = InputTables(spark, data_dir)
    return audits.channel_fee_audit(
        latest_orders(inputs.orders), inputs.table("channel_rates")
    )


def vat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose booked VAT does not match the destination country's rate."""
    inputs = InputTables(spark, data_dir)
    taxes = stage_tax_transactions(inputs.taxes)
    return audits.vat_audit(
        latest_orders(inputs.orders), taxes, inputs.table("country_rates")
    )


def duty_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose booked import duty does not match the rate in effect for their destination and goods."""
    inputs = InputTables(spark, data_dir)
    tariff_tables = inputs.table("order_goods"), inputs.table("duty_rates")
    return audits.duty_audit(
        latest_orders(inputs.orders),
        stage_tax_transactions(inputs.taxes),
        *tariff_tables,
    )


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds with orders in both directions."""
    inputs = InputTables(spark, data_dir)
    return audits.refund_audit(
        latest_orders(inputs.orders), stage_refunds(inputs.refunds)
    )


def fulfillment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fulfillment bills against their own cost items and their orders."""
    inputs = InputTables(spark, data_dir)
    return audits.fulfillment_audit(
        latest_orders(inputs.orders), stage_fulfillment_costs(inputs.fulfillment)
    )


def tax_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tax row's arithmetic, and its country, currency and date against its order."""
    inputs = InputTables(spark, data_dir)
    return audits.tax_row_audit(
        latest_orders(inputs.orders), stage_tax_transactions(inputs.taxes)
    )


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the matching order for orphaned tax, fulfillment and refund rows with a malformed order id."""
    return audits.orphan_repairs(stage_feeds(InputTables(spark, data_dir).feeds))


def order_revenue_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates, split shipments and refund instalments distort each order's revenue."""
    return duplicates.order_revenue_deduplicated(InputTables(spark, data_dir).feeds)


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that appear to be the same purchase resubmitted under new ids."""
    return duplicates.resubmitted_orders(
        latest_orders(InputTables(spark, data_dir).orders)
    )
