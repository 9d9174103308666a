"""Measure the revenue impact of duplicate records and detect orders resubmitted under new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, min_by

from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import from_cents, round_money, total
from marginbook.operators.revenue import (
    order_totals,
    with_gross_revenue,
    with_net_revenue,
)
from marginbook.operators.staging import drop_null_ids, stage_feeds, stage_orders
from marginbook.operators.versions import get_max_row_per_key, latest_orders
from marginbook.schemas import FULFILLMENT, REFUNDS, SEGMENT, TAXES, Feed, Feeds

BASKET_COLUMNS = (*SEGMENT, "gross_sale_amount", "discount_amount", "shipping_fee")


def order_revenue_deduplicated(raw_feeds: Feeds) -> DataFrame:
    """Compute each order's revenue from deduplicated records and compare it with the order view."""
    cost_columns = ["total_tax_amount", "fulfillment_cost", "refund_amount"]
    deduplicated = (
        stage_orders(latest_orders(raw_feeds.orders))
        .withColumnRenamed("shipping_fee", "shipping_revenue")
        .join(
            sum_deduplicated_records(TAXES, raw_feeds.taxes, "total_tax_amount"),
            "order_id",
            "left",
        )
        .join(
            sum_deduplicated_records(
                FULFILLMENT, raw_feeds.fulfillment, "fulfillment_cost"
            ),
            "order_id",
            "left",
        )
        .join(
            sum_deduplicated_records(REFUNDS, raw_feeds.refunds, "refund_amount"),
            "order_id",
            "left",
        )
        .fillna(0, cost_columns)
    )
    reported = (
        order_totals(stage_feeds(raw_feeds))
        .groupBy("order_id")
        .agg(
            F.sum("revenue_rows").alias("reported_rows"),
            from_cents(F.sum("net_revenue")).alias("reported_net_revenue"),
        )
    )
    return (
        with_net_revenue(with_gross_revenue(deduplicated))
        .select("order_id", *cost_columns, "gross_revenue", "net_revenue")
        .join(reported, "order_id")
        .withColumn(
            "overstatement",
            round_money(col("reported_net_revenue") - col("net_revenue")),
        )
    )


def resubmitted_orders(latest_orders: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Find groups of orders with the same basket and at most ``max_gap_days`` between consecutive orders.

    To avoid a self-join, orders are counted per basket and day, and each basket's days are sessionized
    by gap. Even a basket that is sold millions of times has only one row per day.
    """
    basket_day_keys = [*BASKET_COLUMNS, "order_date"]
    orders = checkpoint(latest_orders.select("order_id", *basket_day_keys).dropna())
    daily_counts = orders.groupBy(*basket_day_keys).agg(
        count("*").alias("orders"), F.min("order_id").alias("least_id")
    )
    basket_window = Window.partitionBy(*BASKET_COLUMNS).orderBy("order_date")
    exceeds_max_gap = (
        datediff("order_date", lag("order_date").over(basket_window)) > max_gap_days
    )
    session_window = Window.partitionBy(*BASKET_COLUMNS, "chain")
    groups = (
        daily_counts.withColumn("breaks_chain", exceeds_max_gap)
        .withColumn("chain", count_if("breaks_chain").over(basket_window))
        .select(
            *basket_day_keys,
            min_by("least_id", "order_date")
            .over(session_window)
            .alias("first_order_id"),
            F.sum("orders").over(session_window).alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return skew_aware_lookup(orders, groups, basket_day_keys, "inner").select(
        "order_id", "order_date", "first_order_id", "group_size"
    )


def sum_deduplicated_records(
    feed: Feed, raw_df: DataFrame, output_column: str
) -> DataFrame:
    """Sum the feed's amount per order, using only the latest received version of each record."""
    latest_records = get_max_row_per_key(
        drop_null_ids(feed, raw_df),
        feed.id_column,
        ["received_at", feed.amount_column, "order_id"],
    )
    return latest_records.groupBy("order_id").agg(
        total(feed.amount_column).alias(output_column)
    )
