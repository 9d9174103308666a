"""Tax filings and the reports that support them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    to_date,
    when,
)

from marginbook.functions.dates import month_start, run_timestamp_literal
from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import fan_out_join, skew_aware_lookup
from marginbook.functions.money import (
    TOTAL_TOLERANCE,
    exact,
    from_cents,
    round_money,
    coalesce_zero,
    rounded_quotient,
    to_cents,
    total,
    sum_or_zero,
    integer_divide,
)
from marginbook.functions.sequences import with_row_numbers, with_running_total
from marginbook.functions.sizing import SizedFrame
from marginbook.operators.staging import drop_null_ids
from marginbook.schemas import (
    CANCELLED,
    COMPLETED,
    DUTY,
    ORDERS,
    RATE,
    REFUNDED,
    TAX_TYPES,
    TAXES,
    VAT,
)

JURISDICTION_MONTH = ("tax_month", "destination_country")
LIABILITY_KEY = (*JURISDICTION_MONTH, "tax_type")
FILING_KEY = (*LIABILITY_KEY, "currency")
LINE_SORT_COLUMNS = (
    "transaction_date",
    "tax_transaction_id",
    "order_id",
    "tax_type",
    "channel",
    "currency",
    "taxable_amount",
    "tax_rate",
    "tax_amount",
)


def with_tax_month(taxes: DataFrame) -> DataFrame:
    return taxes.withColumn("tax_month", month_start("transaction_date"))


def filter_reportable_orders(orders: DataFrame) -> DataFrame:
    """Keep the order rows whose tax is filed. Refunded orders are included; cancelled and null-status ones are not."""
    return orders.filter(col("order_status") != CANCELLED)


def count_reportable_order_rows(
    orders: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Count reportable rows by order id and ``group_columns``. Tax counts once per row, so ``copies`` is its weight."""
    return (
        filter_reportable_orders(orders)
        .groupBy("order_id", *group_columns)
        .agg(count("*").alias("copies"))
    )


def reportable_taxes(taxes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the filing detail lines: each tax row joined to the channel of each of its reportable order rows."""
    order_channels = filter_reportable_orders(orders).select("order_id", "channel")
    joined = fan_out_join(
        order_channels, "order_id", [taxes.select(*TAXES.columns)], how="inner"
    )
    return with_tax_month(joined.select(*TAXES.columns, "channel"))


def tax_filing_summary(
    taxes: DataFrame, orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the tax mart, grouped by month, country, tax type, channel and currency.

    Country and currency come from the tax row, and channel from the order. Tax rows without an order are excluded.
    """
    tax_lines = skew_aware_lookup(
        with_tax_month(taxes),
        count_reportable_order_rows(orders, "channel"),
        ["order_id"],
        "inner",
    )
    weight, rate = col("copies"), col("tax_rate")
    mean_rate = rounded_quotient(
        F.sum(to_cents(rate, RATE) * weight), F.sum(when(rate.isNotNull(), weight))
    )
    metrics = {
        "tax_transaction_count": count_distinct("tax_transaction_id"),
        "unique_order_count": count_distinct("order_id"),
        "total_taxable_amount": total("taxable_amount", weight),
        "avg_tax_rate": from_cents(mean_rate, RATE),
        "total_tax_collected": total("tax_amount", weight),
    }
    date_bounds = {
        "first_transaction_date": F.min("transaction_date"),
        "last_transaction_date": F.max("transaction_date"),
    }
    return (
        tax_lines.groupBy(*FILING_KEY, "channel")
        .agg(*(expr.alias(name) for name, expr in (metrics | date_bounds).items()))
        .select(
            *LIABILITY_KEY,
            "channel",
            *metrics,
            "currency",
            *date_bounds,
            run_timestamp_literal(as_of).alias("report_generated_at"),
        )
    )


def aggregate_filing_totals(
    taxes: DataFrame, order_row_counts: DataFrame | SizedFrame
) -> DataFrame:
    """Sum lines, taxable amount and tax per filing, weighted by ``count_reportable_order_rows``. Totals are additive across tax rows."""
    weight = col("copies")
    return (
        skew_aware_lookup(
            with_tax_month(taxes), order_row_counts, ["order_id"], "inner"
        )
        .groupBy(*FILING_KEY)
        .agg(
            F.sum(weight).alias("tax_rows"),
            total("taxable_amount", weight).alias("taxable_amount"),
            total("tax_amount", weight).alias("tax_liability"),
        )
    )


def monthly_tax_liability(tax_mart: DataFrame) -> DataFrame:
    """Sum the tax owed per month, country and type. Currencies are added without conversion."""
    return tax_mart.groupBy(*LIABILITY_KEY).agg(
        total("total_tax_collected").alias("tax_liability")
    )


def order_tax_coverage(orders: DataFrame, taxes: DataFrame) -> DataFrame:
    """Count each completed order's distinct tax records, and its VAT and duty rows weighted by its order row count."""
    tax_counts = taxes.groupBy("order_id").agg(
        count_distinct("tax_transaction_id").alias("records"),
        count_if(col("tax_type") == VAT).alias("vat_rows"),
        count_if(col("tax_type") == DUTY).alias("duty_rows"),
    )
    grain = ("order_id", "order_status", "destination_country")
    completed = (
        orders.filter(col("order_status") == COMPLETED)
        .groupBy(*grain)
        .agg(count("*").alias("copies"))
    )
    return completed.join(tax_counts, "order_id", "left").select(
        *grain,
        coalesce_zero("records").alias("tax_record_count"),
        (coalesce_zero("vat_rows") * col("copies")).alias("has_vat"),
        (coalesce_zero("duty_rows") * col("copies")).alias("has_duty"),
    )


def audit_trail(taxes: DataFrame, orders: DataFrame) -> DataFrame:
    """Number the reportable lines from 1 in sort order within each month and country."""
    sort_order = [asc_nulls_last(name) for name in LINE_SORT_COLUMNS]
    numbered = with_row_numbers(
        reportable_taxes(taxes, orders), JURISDICTION_MONTH, sort_order, "line_number"
    )
    return numbered.select(*JURISDICTION_MONTH, "line_number", *LINE_SORT_COLUMNS)


def audit_sample(
    taxes: DataFrame,
    interval: float | Decimal = 1000,
    first_point: float | Decimal = 500,
) -> DataFrame:
    """Draw a monetary-unit sample: the transactions at which a currency's running total crosses a sampling point.

    The selection probability is proportional to the amount, and a transaction of at least one interval
    is always selected. Transactions are ordered by id, so the sample is deterministic.
    """
    if not 0 < first_point <= interval:
        raise ValueError("The first sampling point must lie within the first interval.")
    interval_cents, first_point_cents = (
        int(exact(amount) * 100) for amount in (interval, first_point)
    )
    transactions = (
        taxes.filter(col("tax_amount") > 0)
        .groupBy("currency", "tax_transaction_id")
        .agg(F.sum(to_cents("tax_amount")).alias("cents"))
    )
    running_totals = with_running_total(
        transactions, ["currency"], ["tax_transaction_id"], "cents", "reached"
    )
    shifted_total = col("reached") + (interval_cents - first_point_cents)
    return running_totals.select(
        "currency",
        "tax_transaction_id",
        from_cents("cents").alias("tax_amount"),
        from_cents("reached").alias("running_total"),
        (
            integer_divide(shifted_total, interval_cents)
            - integer_divide(shifted_total - col("cents"), interval_cents)
        ).alias("hits"),
    ).filter(col("hits") > 0)


def filing_amendments(
    raw_taxes: DataFrame, raw_orders: DataFrame, filing_day: int = 5
) -> DataFrame:
    """Find filings that are missing lines because the tax row or its order arrived after the month was filed.

    A month is filed at the start of ``filing_day`` of the next month, UTC.
    """
    oldest_unfiled_month = month_start(date_sub(to_date("received_at"), filing_day - 1))
    taxes = with_tax_month(
        drop_null_ids(TAXES, raw_taxes).filter(col("transaction_date").isNotNull())
    )
    order_row_counts = count_reportable_order_rows(
        drop_null_ids(ORDERS, raw_orders),
        oldest_unfiled_month.alias("order_in_time_for"),
    )
    is_late = greatest(oldest_unfiled_month, "order_in_time_for") > col("tax_month")
    tax_amount = col("tax_amount")
    weight = col("copies")
    return (
        skew_aware_lookup(taxes, order_row_counts, ["order_id"], "inner")
        .groupBy(*FILING_KEY)
        .agg(
            F.sum(when(is_late, weight)).alias("late_rows"),
            sum_or_zero(when(~is_late, tax_amount), weight).alias("filed_tax"),
            sum_or_zero(when(is_late, tax_amount), weight).alias("late_tax"),
            sum_or_zero(tax_amount, weight).alias("amended_tax"),
        )
        .filter(col("late_rows") > 0)
    )


def mart_reconciliation(
    revenue_mart: DataFrame,
    tax_mart: DataFrame,
    tolerance: float | Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Compare VAT and duty between the revenue and tax marts, by month and country.

    Differences can be legitimate: the revenue mart uses the order's date and country and includes
    cancelled orders, while the tax mart uses the tax row's date and country.
    """
    revenue_mart_tax = revenue_mart.select(
        month_start("order_date").alias("tax_month"),
        "destination_country",
        col("total_vat").alias(VAT),
        col("total_duties").alias(DUTY),
    ).unpivot(JURISDICTION_MONTH, TAX_TYPES, "tax_type", "revenue_mart_tax")
    filed_tax = tax_mart.filter(col("tax_type").isin(*TAX_TYPES)).select(
        *LIABILITY_KEY, col("total_tax_collected").alias("filing_mart_tax")
    )
    return (
        union_by_name([revenue_mart_tax, filed_tax])
        .groupBy(*LIABILITY_KEY)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("revenue_mart_tax", "filing_mart_tax")
            )
        )
        .withColumn(
            "difference", round_money(col("revenue_mart_tax") - col("filing_mart_tax"))
        )
        .withColumn("passed", F.abs("difference") <= exact(tolerance))
    )


def tax_on_refunded_orders(
    latest_orders: DataFrame, taxes: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Sum the tax still filed for refunded orders, by tax month and month of first refund."""
    first_refunds = refunds.groupBy("order_id").agg(
        month_start(F.min("refund_date")).alias("refund_month")
    )
    refunded_orders = (
        latest_orders.filter(col("order_status") == REFUNDED)
        .select("order_id")
        .join(first_refunds, "order_id", "left")
    )
    return (
        skew_aware_lookup(with_tax_month(taxes), refunded_orders, ["order_id"], "inner")
        .groupBy(
            "tax_month", "refund_month", "destination_country", "tax_type", "currency"
        )
        .agg(
            count_distinct("order_id").alias("refunded_orders"),
            sum_or_zero("taxable_amount").alias("taxable_amount"),
            sum_or_zero("tax_amount").alias("tax_amount"),
        )
    )
