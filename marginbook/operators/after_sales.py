"""After-sales metrics: fulfillment lead times, order backlog, and refund timing and reasons.

``latest_orders`` has one row per order, as returned by ``versions.latest_orders``; the other feeds are staged.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from marginbook.functions.dates import explode_date_range, month_start
from marginbook.functions.frames import sum_by_keys, union_by_name
from marginbook.functions.histograms import histogram, percentile
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import (
    from_cents,
    round_money,
    coalesce_zero,
    to_cents,
    sum_or_zero,
)
from marginbook.operators.staging import amount_paid
from marginbook.schemas import CANCELLED, COMPLETED, REFUND_REASONS


def refund_cohorts(
    latest_orders: DataFrame,
    refunds: DataFrame,
    horizons: Sequence[int] = (7, 14, 30, 60, 90),
) -> DataFrame:
    """Aggregate refunds by order month and channel for each horizon, measured in days since purchase."""
    daily_refunds = refunds.groupBy("order_id", "refund_date").agg(
        F.sum(to_cents("refund_amount")).alias("cents")
    )
    age = datediff("refund_date", "order_date")
    per_order = (
        _filter_refundable_orders(latest_orders)
        .join(daily_refunds, "order_id", "left")
        .groupBy("order_id", month_start("order_date").alias("order_month"), "channel")
        .agg(
            F.min(when(age >= 0, age)).alias("first_age"),
            *(
                F.sum(when(age.between(0, days), col("cents"))).alias(f"within_{days}")
                for days in horizons
            ),
        )
    )
    horizon_metrics = [
        struct(
            lit(days).alias("horizon_days"),
            count("*").alias("cohort_orders"),
            count_if(col("first_age") <= days).alias("refunded_orders"),
            from_cents(coalesce_zero(F.sum(f"within_{days}"))).alias("refunded_amount"),
        )
        for days in horizons
    ]
    return (
        per_order.groupBy("order_month", "channel")
        .agg(array(*horizon_metrics).alias("horizons"))
        .select("order_month", "channel", inline("horizons"))
        .withColumn("refund_rate", col("refunded_orders") * 100 / col("cohort_orders"))
    )


def refund_provision(latest_orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Estimate future refunds per order month and channel, as of the latest order date.

    Recent months overstate profit because their refunds have not arrived. For each channel and age in days,
    the refund rate is the historical refunds at that age divided by the sales at least that old. Each day's
    expected refunds are its sales multiplied by the sum of the rates for all later ages.
    """
    orders = checkpoint(
        _filter_refundable_orders(latest_orders).select(
            "order_id", "order_date", "channel", amount_paid().alias("paid")
        )
    )
    as_of = orders.agg(F.max("order_date")).scalar()
    sales = orders.select(
        "order_date",
        "channel",
        datediff(as_of, "order_date").alias("age"),
        to_cents("paid").alias("sold"),
    )
    matched_refunds = (
        skew_aware_lookup(refunds, orders, ["order_id"], "inner")
        .filter(col("refund_date").between(col("order_date"), as_of))
        .withColumns(
            {
                "age": datediff("refund_date", "order_date"),
                "refunded": to_cents("refund_amount"),
            }
        )
        .select("order_date", "channel", "age", "refunded")
    )
    totals_by_age = sum_by_keys(
        [sales, matched_refunds], ["order_date", "channel", "age"]
    )
    age_desc_window = Window.partitionBy("channel").orderBy(desc("age"))
    later_ages_window = age_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        totals_by_age.withColumn(
            "share", try_divide("refunded", F.sum("sold").over(age_desc_window))
        )
        .withColumn("share_to_come", F.sum("share").over(later_ages_window))
        .groupBy(month_start("order_date").alias("order_month"), "channel")
        .agg(
            from_cents(coalesce_zero(F.sum("sold"))).alias("sales"),
            from_cents(coalesce_zero(F.sum("refunded"))).alias("refunded_amount"),
            coalesce_zero(F.sum(col("sold") * col("share_to_come")) / 100).alias(
                "expected_refunds"
            ),
        )
    )


def refund_reason_impact(latest_orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate refund counts, amounts and average days to refund by reason, channel and currency."""
    normalized = translate(trim("refund_reason"), ascii_uppercase, ascii_lowercase)
    reason = (
        when(normalized.isin(*REFUND_REASONS), normalized)
        .when(normalized != "", "other")
        .otherwise("missing")
    )
    # Categorize reasons before the join to avoid shuffling free text.
    classified = refunds.select(
        "order_id", "refund_date", "refund_amount", "currency", reason.alias("reason")
    )
    return (
        skew_aware_lookup(
            classified,
            latest_orders.select("order_id", "order_date", "channel"),
            ["order_id"],
        )
        .groupBy("reason", "channel", "currency")
        .agg(
            count("*").alias("refund_rows"),
            count_distinct("order_id").alias("refunded_orders"),
            sum_or_zero("refund_amount").alias("refunded_amount"),
            avg(datediff("refund_date", "order_date")).alias("avg_days_to_refund"),
        )
    )


def fulfillment_lead_times(
    latest_orders: DataFrame,
    fulfillment: DataFrame,
    target_days: int = 3,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Summarize days from order to first shipment per month and country, with exact percentiles."""
    group_keys = ("order_month", "destination_country")
    days, order_count = col("days"), col("count")
    lead_times = _get_first_shipments(latest_orders, fulfillment).withColumns(
        {
            "order_month": month_start("order_date"),
            "days": datediff("shipped_on", "order_date"),
        }
    )
    return (
        histogram(lead_times, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum(order_count).alias("completed_orders"),
            coalesce_zero(F.sum(when(days.isNotNull(), order_count))).alias(
                "shipped_orders"
            ),
            coalesce_zero(F.sum(when(days <= target_days, order_count))).alias(
                "on_time_orders"
            ),
            *(
                percentile("days", percent).alias(f"p{percent}_days")
                for percent in percentiles
            ),
        )
    )


def open_order_backlog(latest_orders: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Compute the backlog of completed orders placed but not yet shipped, per day and country.

    A running sum adds each order on its order date and subtracts it on its ship date, however long it stays open.
    """
    intervals = checkpoint(
        _get_first_shipments(latest_orders, fulfillment)
        .groupBy("destination_country", "order_date", "shipped_on")
        .agg(count("*").alias("orders"), sum_or_zero(amount_paid()).alias("amount"))
    )
    first_day, last_day = (
        intervals.agg(agg_func("order_date")).scalar() for agg_func in (F.min, F.max)
    )
    backlogged = intervals.filter(
        col("shipped_on").isNull() | (col("shipped_on") > col("order_date"))
    )
    countries = (
        intervals.select("destination_country")
        .distinct()
        .withColumns({"first": first_day, "last": last_day})
    )
    deltas = union_by_name(
        [
            countries.select(
                "destination_country",
                explode_date_range("first", "last").alias("backlog_date"),
            ),
            backlogged.selectExpr(
                "destination_country", "order_date AS backlog_date", "orders", "amount"
            ),
            backlogged.selectExpr(
                "destination_country",
                "shipped_on AS backlog_date",
                "-orders AS orders",
                "-amount AS amount",
            ),
        ]
    )
    running_window = Window.partitionBy("destination_country").orderBy("backlog_date")
    return (
        deltas.filter(col("backlog_date") <= last_day)
        .groupBy("backlog_date", "destination_country")
        .agg(
            coalesce_zero(F.sum(F.sum("orders")).over(running_window)).alias(
                "open_orders"
            ),
            coalesce_zero(
                round_money(F.sum(F.sum("amount")).over(running_window))
            ).alias("open_amount"),
        )
    )


def _filter_refundable_orders(latest_orders: DataFrame) -> DataFrame:
    return latest_orders.filter(
        col("order_date").isNotNull() & ~col("order_status").eqNullSafe(CANCELLED)
    )


def _get_first_shipments(latest_orders: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Return dated, completed orders with their first ship date, which is null for unshipped orders."""
    orders = latest_orders.filter(
        (col("order_status") == COMPLETED) & col("order_date").isNotNull()
    )
    shipments = fulfillment.groupBy("order_id").agg(
        F.min("fulfillment_date").alias("shipped_on")
    )
    return orders.join(shipments, "order_id", "left")
