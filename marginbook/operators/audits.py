"""Reconcile booked fees, taxes, refunds and bills against the values expected from the orders.

``latest_orders`` has one row per order, as returned by ``versions.latest_orders``; the other feeds are staged.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    trim,
    upper,
    when,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.money import RECORD_TOLERANCE, round_money, total, sum_or_zero
from marginbook.functions.sizing import broadcast_if_small, checkpoint_and_measure
from marginbook.operators.ledgers import itemised_cost
from marginbook.operators.staging import amount_paid, net_sale
from marginbook.operators.versions import get_max_row_per_key
from marginbook.schemas import (
    CANCELLED,
    DUTY,
    FEEDS,
    HOME_COUNTRY,
    RATE,
    REFUNDED,
    VAT,
    Feeds,
)


def channel_fee_audit(
    latest_orders: DataFrame,
    channel_rates: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
) -> DataFrame:
    """Return orders whose channel fee differs from the fee expected at the agreed rate."""
    difference = col("difference")
    comparison = (
        latest_orders.join(broadcast_if_small(channel_rates), "channel", "left")
        .withColumn("expected_fee", round_money(net_sale() * col("fee_rate")))
        .withColumn("difference", round_money(col("channel_fee") - col("expected_fee")))
    )
    findings = {
        "no_rate": col("fee_rate").isNull(),
        "incomplete": difference.isNull(),
        "overcharged": difference > tolerance,
        "undercharged": difference < -tolerance,
    }
    return _select_first_finding(comparison, findings).select(
        "order_id",
        "channel",
        "currency",
        "channel_fee",
        "expected_fee",
        "difference",
        "finding",
    )


def vat_audit(
    latest_orders: DataFrame,
    taxes: DataFrame,
    country_rates: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
) -> DataFrame:
    """Return orders whose booked VAT does not match the destination country's rate. Cancelled orders owe no VAT."""
    booked_vat = (
        taxes.filter(col("tax_type") == VAT)
        .groupBy("order_id")
        .agg(count("*").alias("vat_rows"), total("tax_amount").alias("booked_vat"))
    )
    is_cancelled = col("order_status").eqNullSafe(CANCELLED)
    difference = col("difference")
    comparison = (
        latest_orders.join(booked_vat, "order_id", "left")
        .fillna(0, ["vat_rows", "booked_vat"])
        .join(
            broadcast_if_small(country_rates.drop("currency")),
            "destination_country",
            "left",
        )
        .withColumn(
            "expected_vat",
            round_money(when(is_cancelled, 0).otherwise(net_sale() * col("vat_rate"))),
        )
        .withColumn("difference", round_money(col("booked_vat") - col("expected_vat")))
    )
    findings = {
        "not_assessable": col("expected_vat").isNull(),
        "missing": ~is_cancelled & (col("vat_rows") == 0),
        "overbooked": difference > tolerance,
        "underbooked": difference < -tolerance,
    }
    return _select_first_finding(comparison, findings).select(
        "order_id",
        "destination_country",
        "vat_rows",
        "booked_vat",
        "expected_vat",
        "difference",
        "finding",
    )


def duty_audit(
    latest_orders: DataFrame,
    taxes: DataFrame,
    declarations: DataFrame,
    duty_rates: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return orders whose booked duty does not match the effective rate for their latest declared ``goods_kind``."""
    tariff_keys = ["destination_country", "goods_kind"]
    schedules = duty_rates.groupBy(*tariff_keys).agg(
        collect_set(struct("valid_from", "duty_rate")).alias("schedule")
    )
    effective_rate = array_max(
        F.filter("schedule", lambda rate: rate.valid_from <= col("order_date"))
    )["duty_rate"]
    booked_duty = (
        taxes.filter(col("tax_type") == DUTY)
        .groupBy("order_id")
        .agg(count("*").alias("duty_rows"), total("tax_amount").alias("booked_duty"))
    )
    latest_declarations = get_max_row_per_key(
        declarations, "order_id", ["declaration_id", "goods_kind"]
    )
    orders = latest_orders.join(latest_declarations, "order_id", "left").join(
        booked_duty, "order_id", "left"
    )
    rate = col("duty_rate")
    expected = col("expected_duty")
    difference = col("difference")
    is_exempt = (col("order_status") == CANCELLED) | (rate == 0)
    comparison = (
        skew_aware_lookup(
            orders.fillna(0, ["duty_rows", "booked_duty"]),
            checkpoint_and_measure(schedules),
            tariff_keys,
        )
        .withColumn(
            "duty_rate",
            when(col("destination_country") == home_country, 0)
            .otherwise(effective_rate)
            .cast(RATE),
        )
        .withColumn(
            "expected_duty",
            round_money(when(is_exempt, 0).otherwise(net_sale() * rate)),
        )
        .withColumn("difference", round_money(col("booked_duty") - expected))
    )
    findings = {
        "not_assessable": expected.isNull(),
        "missing": (col("duty_rows") == 0) & (expected != 0),
        "overbooked": difference > tolerance,
        "underbooked": difference < -tolerance,
    }
    return _select_first_finding(comparison, findings).select(
        "order_id",
        *tariff_keys,
        "duty_rate",
        "duty_rows",
        "booked_duty",
        "expected_duty",
        "difference",
        "finding",
    )


def refund_audit(
    latest_orders: DataFrame, refunds: DataFrame, tolerance: Decimal = RECORD_TOLERANCE
) -> DataFrame:
    """Return order ids whose refunds and order do not reconcile, including records missing from either side."""
    refund_totals = (
        refunds.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("refund_rows"),
            total("refund_amount").alias("refunded_amount"),
            F.min("refund_date").alias("first_refund_date"),
            F.min("currency").alias("least_currency"),
            F.max("currency").alias("greatest_currency"),
        )
    )
    comparison = (
        latest_orders.withColumns({"is_known": lit(True), "paid_amount": amount_paid()})
        .join(refund_totals, "order_id", "full")
        .fillna(0, ["refund_rows", "refunded_amount"])
    )
    has_refunds = col("refund_rows") > 0
    is_refunded = col("order_status").eqNullSafe(REFUNDED)
    currency = col("currency")
    findings = {
        "no_order": col("is_known").isNull(),
        "no_refund": is_refunded & ~has_refunds,
        "wrong_status": has_refunds & ~is_refunded,
        "wrong_currency": (col("least_currency") != currency)
        | (col("greatest_currency") != currency),
        "before_order": col("first_refund_date") < col("order_date"),
        "wrong_amount": has_refunds
        & (F.abs(col("refunded_amount") - col("paid_amount")) > tolerance),
    }
    return _select_first_finding(comparison, findings).select(
        "order_id", "refund_rows", "refunded_amount", "paid_amount", "finding"
    )


def fulfillment_audit(
    latest_orders: DataFrame,
    fulfillment: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Validate each fulfillment bill against its line items and its order, and return all findings."""
    orders = latest_orders.selectExpr(
        "order_id",
        "order_date",
        "destination_country",
        "order_status",
        "true AS is_known",
    )
    cost_difference = col("total_fulfillment_cost") - itemised_cost()
    findings = {
        "no_order": col("is_known").isNull(),
        "wrong_total": F.abs(cost_difference) > tolerance,
        "missing_cost": cost_difference.isNull(),
        "customs_at_home": (col("destination_country") == home_country)
        & (col("customs_clearance_cost") > 0),
        "before_order": col("fulfillment_date") < col("order_date"),
        "cancelled_order": col("order_status") == CANCELLED,
    }
    return (
        _explode_findings(
            skew_aware_lookup(fulfillment, orders, ["order_id"]), findings
        )
        .groupBy("fulfillment_id", "finding")
        .agg(
            count("*").alias("row_count"),
            sum_or_zero("total_fulfillment_cost").alias("billed_amount"),
        )
    )


def tax_row_audit(
    latest_orders: DataFrame,
    taxes: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
    home_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return all findings that would put a tax row in the wrong filing or misstate its amount."""
    orders = latest_orders.select(
        "order_id",
        struct("order_date", "destination_country", "currency").alias("sale"),
    )
    tax_difference = col("tax_amount") - round_money(
        col("taxable_amount") * col("tax_rate")
    )
    findings = {
        "miscalculated": F.abs(tax_difference) > tolerance,
        "wrong_country": col("destination_country") != col("sale.destination_country"),
        "wrong_currency": col("currency") != col("sale.currency"),
        "before_order": col("transaction_date") < col("sale.order_date"),
        "duty_at_home": (col("tax_type") == DUTY)
        & (col("destination_country") == home_country),
    }
    return (
        _explode_findings(skew_aware_lookup(taxes, orders, ["order_id"]), findings)
        .groupBy("tax_transaction_id", "order_id", "finding")
        .agg(
            count("*").alias("row_count"), sum_or_zero("tax_amount").alias("tax_amount")
        )
    )


def orphan_repairs(staged_feeds: Feeds) -> DataFrame:
    """Find orphaned order ids that match exactly one order after trimming and case normalization.

    The marts exclude orphaned rows, so ``amount`` is the value that correcting the id would recover.
    """
    normalized_id = upper(trim("order_id")).alias("tidied_id")
    unambiguous_ids = (
        staged_feeds.orders.groupBy(normalized_id)
        .agg(
            F.min("order_id").alias("repaired_order_id"),
            F.max("order_id").alias("rival"),
        )
        .filter(col("repaired_order_id") == col("rival"))
    )
    order_references = union_by_name(
        df.select(
            lit(feed.name).alias("feed"),
            "order_id",
            col(feed.amount_column).alias("amount"),
        )
        for feed, df in zip(FEEDS[1:], staged_feeds[1:])
    )
    return (
        skew_aware_lookup(
            order_references.select("*", normalized_id),
            unambiguous_ids,
            ["tidied_id"],
            "inner",
        )
        .filter(col("order_id") != col("repaired_order_id"))
        .groupBy("feed", "order_id", "repaired_order_id")
        .agg(count("*").alias("row_count"), sum_or_zero("amount").alias("amount"))
    )


def _finding_labels(findings: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in findings.items()]


def _explode_findings(df: DataFrame, findings: Mapping[str, Column]) -> DataFrame:
    return df.withColumn("finding", explode(array(*_finding_labels(findings)))).filter(
        col("finding").isNotNull()
    )


def _select_first_finding(df: DataFrame, findings: Mapping[str, Column]) -> DataFrame:
    return df.withColumn("finding", coalesce(*_finding_labels(findings))).filter(
        col("finding").isNotNull()
    )
