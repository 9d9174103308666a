"""Incrementally update aggregates with deltas for the orders affected by new rows.

In a large shop, late-arriving rows affect almost every day and segment but only a few orders.
Recomputing the affected groups would amount to a full rebuild, so only the affected orders are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from marginbook.functions.frames import union_by_name
from marginbook.functions.key_sets import KeySet
from marginbook.functions.money import total, sum_or_zero
from marginbook.operators.revenue import aggregate_daily_sums
from marginbook.operators.staging import net_sale, stage_feed
from marginbook.operators.versions import deciding_changes
from marginbook.schemas import (
    FEEDS,
    FULFILLMENT,
    ORDERS,
    REFUNDS,
    SEGMENT_DAY,
    TAXES,
    Feeds,
)

# Columns that the revenue mart requires from each feed.
REVENUE_COLUMNS = {
    ORDERS.name: (*ORDERS.columns, "net_sale_amount"),
    TAXES.name: ("order_id", "tax_type", "tax_amount"),
    FULFILLMENT.name: ("order_id", "total_fulfillment_cost"),
    REFUNDS.name: ("order_id", "refund_amount"),
}
STATUS_GROUP = ("channel", "currency", "order_status")


class Rollup(NamedTuple):
    """An additive aggregate by ``keys`` to which each order contributes independently.

    ``summarise`` computes the aggregate. ``condense`` compacts its input into fewer rows with the same result.
    """

    keys: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]
    condense: Callable[[DataFrame], DataFrame]

    def corrections(
        self,
        history: DataFrame,
        new_rows: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the deltas to add to the aggregate of ``history`` so that it includes ``new_rows``.

        The deltas retract the previous contributions of the affected orders and add their updated ones.
        ``materialize`` writes those orders' rows and reads them back. Unlike a checkpoint, this gives Spark
        accurate size statistics, so it does not plan for the size of the whole history.
        """
        order_ids = KeySet(new_rows, "order_id")
        existing_rows = self.condense(
            order_ids.matching(history.filter(order_ids.scan_filter()))
        )
        affected_rows = materialize(
            union_by_name([existing_rows.withColumn("is_counted", lit(True)), new_rows])
        )
        previous_totals = self.summarise(affected_rows.filter("is_counted"))
        retraction_exprs = [
            name if name in self.keys else f"-{name} AS {name}"
            for name in previous_totals.columns
        ]
        return self.summarise(affected_rows).unionByName(
            previous_totals.selectExpr(*retraction_exprs)
        )


def revenue_events(raw_feeds: Feeds) -> DataFrame:
    """Union the four batch or streaming feeds, keeping only the rows and columns that affect revenue."""
    events = union_by_name(
        stage_feed(feed, df).selectExpr(
            f"'{feed.name}' AS feed", *REVENUE_COLUMNS[feed.name]
        )
        for feed, df in zip(FEEDS, raw_feeds)
    )
    return events.filter(col("order_id").isNotNull())


def _aggregate_revenue(events: DataFrame) -> DataFrame:
    staged_feeds = (
        events.filter(col("feed") == name).selectExpr(*columns)
        for name, columns in REVENUE_COLUMNS.items()
    )
    return aggregate_daily_sums(Feeds(*staged_feeds))


def _preaggregate_taxes(events: DataFrame) -> DataFrame:
    """Sum tax events per order and tax type.

    A standing order that accrues tax all year is affected by every update, but only its totals are needed.
    """
    is_tax = col("feed") == TAXES.name
    tax_totals = (
        events.filter(is_tax)
        .groupBy("feed", "order_id", "tax_type")
        .agg(total("tax_amount").alias("tax_amount"))
    )
    return union_by_name([events.filter(~is_tax), tax_totals])


def _aggregate_status_totals(changes: DataFrame) -> DataFrame:
    current_orders = deciding_changes(changes).filter(~col("is_deleted"))
    return current_orders.groupBy(*STATUS_GROUP).agg(
        count("*").alias("current_orders"),
        sum_or_zero(net_sale()).alias("net_sale_amount"),
    )


# ``revenue.aggregate_daily_sums`` over ``revenue_events``, and order counts and sales per status over the change log.
DAILY_REVENUE = Rollup(SEGMENT_DAY, _aggregate_revenue, _preaggregate_taxes)
STATUS_TOTALS = Rollup(STATUS_GROUP, _aggregate_status_totals, deciding_changes)
