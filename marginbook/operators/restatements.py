"""Restatements of previously reported revenue caused by late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from marginbook.functions.dates import month_start
from marginbook.functions.frames import sum_by_keys, union_by_name
from marginbook.functions.joins import null_safe_join, skew_aware_lookup
from marginbook.functions.money import from_cents, round_money, coalesce_zero
from marginbook.operators.revenue import (
    cost_items,
    aggregate_order_costs,
    compute_fanout_totals,
)
from marginbook.operators.staging import drop_null_ids, net_sale, stage_feeds
from marginbook.operators.versions import deciding_changes, latest_orders
from marginbook.schemas import SEGMENT_DAY, Feeds


def with_refresh_action(
    refreshed_mart: DataFrame, previous_mart: DataFrame
) -> DataFrame:
    """Mark each row of a refreshed mart as inserted, updated or unchanged."""
    metrics = struct(
        *(name for name in refreshed_mart.columns if name not in SEGMENT_DAY)
    )
    action = when(col("earlier").isNull(), "inserted").when(
        col("earlier") == metrics, "unchanged"
    )
    joined = null_safe_join(
        refreshed_mart,
        previous_mart.select(*SEGMENT_DAY, metrics.alias("earlier")),
        SEGMENT_DAY,
        "left",
    )
    return joined.select(
        *refreshed_mart.columns, action.otherwise("updated").alias("refresh_action")
    )


def revenue_restatements(raw_feeds: Feeds, changes: DataFrame) -> DataFrame:
    """Return the revenue mart groups whose totals change when the change log is applied to the latest orders.

    Old and new order versions are flagged as ``before``, ``after`` or both and go through the revenue
    rules in a single pass, so taxes, costs and refunds are read once.
    """
    effective_changes = deciding_changes(changes)
    old_versions = (
        latest_orders(raw_feeds.orders)
        .join(effective_changes.select("order_id", "change_id"), "order_id", "left")
        .withColumns({"before": lit(True), "after": col("change_id").isNull()})
    )
    new_versions = effective_changes.filter(~col("is_deleted")).withColumns(
        {"before": lit(False), "after": lit(True)}
    )
    versions = union_by_name([old_versions, new_versions]).withColumn(
        "net_sale_amount", net_sale()
    )
    snapshots = ("before", "after")
    return (
        compute_fanout_totals(
            versions.join(
                aggregate_order_costs(stage_feeds(raw_feeds)), "order_id", "left"
            )
        )
        .groupBy(*SEGMENT_DAY)
        .agg(
            *(count_if(snapshot).alias(f"orders_{snapshot}") for snapshot in snapshots),
            *(
                from_cents(
                    coalesce_zero(F.sum(when(col(snapshot), col(f"{metric}_revenue"))))
                ).alias(f"{metric}_{snapshot}")
                for metric in ("gross", "net")
                for snapshot in snapshots
            ),
        )
        .filter(
            "orders_before != orders_after OR gross_before != gross_after OR net_before != net_after"
        )
        .withColumn("net_change", round_money(col("net_after") - col("net_before")))
    )


def revenue_as_reported(raw_feeds: Feeds) -> DataFrame:
    """Return each order month's revenue as of every month-end close.

    Instead of rebuilding the order view for each close, this computes per-order deltas at each close and
    accumulates them by order month. The cost scales with feed size, not feed size times the number of closes.
    """
    close_date = add_months(month_start("received_at"), 1).alias("close_date")
    close_dates = union_by_name(df.select(close_date) for df in raw_feeds).distinct()
    feeds = raw_feeds.map(
        lambda feed, df: drop_null_ids(feed, df).select("*", close_date)
    )
    orders = feeds.orders.withColumn("order_month", month_start("order_date"))
    first_seen = orders.groupBy("order_id", "order_month").agg(
        F.min("close_date").alias("close_date")
    )
    metric_columns = ("total_orders", "gross_revenue", "net_revenue")
    deltas = (
        union_by_name(
            [
                _revenue_deltas(feeds._replace(orders=orders)),
                first_seen.withColumn("total_orders", lit(1)),
            ]
        )
        .groupBy("order_month", col("close_date").alias("changed_at"))
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    close_date_array = close_dates.agg(collect_list("close_date")).scalar()
    reported = (
        deltas.withColumn("closes", close_date_array)
        .withColumn("close_date", explode("closes"))
        .filter(col("close_date") >= col("changed_at"))
        .groupBy("close_date", "order_month")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in metric_columns))
        .withColumns(
            {name: from_cents(name) for name in ("gross_revenue", "net_revenue")}
        )
    )
    previous_net = lag("net_revenue").over(
        Window.partitionBy("order_month").orderBy("close_date")
    )
    return reported.withColumn(
        "net_change", round_money(col("net_revenue") - previous_net)
    )


def _revenue_deltas(feeds: Feeds) -> DataFrame:
    """Return signed deltas that book each order row with the costs known at a close and reverse it when they change."""
    keys = ["order_id", "close_date"]
    costs_per_close = sum_by_keys(
        [*cost_items(feeds, "close_date"), feeds.orders.select(*keys)], keys
    )
    order_window = Window.partitionBy("order_id").orderBy("close_date")
    cumulative_costs = costs_per_close.select(
        "order_id",
        col("close_date").alias("known_from"),
        lead("close_date").over(order_window).alias("known_until"),
        *(
            F.sum(name).over(order_window).alias(name)
            for name in costs_per_close.columns
            if name not in keys
        ),
    )
    orders_with_costs = skew_aware_lookup(
        feeds.orders, cumulative_costs, ["order_id"], "inner"
    ).filter(col("known_from") >= col("close_date"))
    revenue = compute_fanout_totals(
        orders_with_costs.withColumn("net_sale_amount", net_sale())
    )
    return (
        revenue.selectExpr(
            "*", "stack(2, known_from, 1, known_until, -1) AS (booked_at, sign)"
        )
        .filter(col("booked_at").isNotNull())
        .selectExpr(
            "order_month",
            "booked_at AS close_date",
            "sign * gross_revenue AS gross_revenue",
            "sign * net_revenue AS net_revenue",
        )
    )
