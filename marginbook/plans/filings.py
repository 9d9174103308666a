"""Jobs for tax filings, amendments and audit exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from marginbook.functions.dates import format_year_month
from marginbook.functions.frames import sort_for_report
from marginbook.operators import tax
from marginbook.operators.staging import (
    stage_orders,
    stage_refunds,
    stage_tax_transactions,
)
from marginbook.operators.versions import latest_orders
from marginbook.plans.models import get_or_build_marts
from marginbook.schemas import REVENUE_MART, TAX_MART
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse


def monthly_tax_liability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return tax liability by month, country and type from the tax mart, sorted by month and amount descending."""
    mart = get_or_build_marts(spark, data_dir, warehouse_dir, TAX_MART)[TAX_MART]
    return sort_for_report(
        tax.monthly_tax_liability(mart), ["-tax_month", "-tax_liability"]
    )


def order_tax_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tax, VAT and duty records for each completed order."""
    inputs = InputTables(spark, data_dir)
    return tax.order_tax_coverage(
        stage_orders(inputs.orders), stage_tax_transactions(inputs.taxes)
    )


def tax_filing_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that need amending because of late-arriving tax records or orders."""
    inputs = InputTables(spark, data_dir)
    return tax.filing_amendments(inputs.taxes, inputs.orders)


def tax_mart_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile VAT and duty between the revenue and tax marts by month and country."""
    marts = get_or_build_marts(spark, data_dir, warehouse_dir, REVENUE_MART, TAX_MART)
    return tax.mart_reconciliation(marts[REVENUE_MART], marts[TAX_MART])


def tax_on_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax still reported in filings for refunded orders, so it can be reclaimed."""
    inputs = InputTables(spark, data_dir)
    taxes = stage_tax_transactions(inputs.taxes)
    refunds = stage_refunds(inputs.refunds)
    return tax.tax_on_refunded_orders(latest_orders(inputs.orders), taxes, refunds)


def tax_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic audit sample of tax transactions, weighted by amount."""
    return tax.audit_sample(stage_tax_transactions(InputTables(spark, data_dir).taxes))


def export_tax_audit_trail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each filing's numbered line items as CSV, partitioned by month and country.

    Reading a partition's files in file name order yields the lines in order. Overwrites any
    previous export.
    """
    inputs = InputTables(spark, data_dir)
    lines = tax.audit_trail(
        stage_tax_transactions(inputs.taxes), stage_orders(inputs.orders)
    )
    partition_cols = {
        "month": format_year_month("tax_month"),
        "country": _country_partition_value(col("destination_country")),
    }
    sorted_lines = lines.withColumns(partition_cols).sortWithinPartitions(
        *partition_cols, "line_number"
    )
    Warehouse(spark, warehouse_dir).export_csv(
        sorted_lines, "tax_audit_trail", list(partition_cols)
    )
    return lines


def _country_partition_value(country: Column) -> Column:
    """Return a path-safe partition value: the country code, "unknown" for null, or a hash of any other text."""
    digest = concat(lit("other-"), md5(country))
    return (
        when(country.isNull(), "unknown")
        .when(country.rlike(r"\A[A-Z]{2}\z"), country)
        .otherwise(digest)
    )
