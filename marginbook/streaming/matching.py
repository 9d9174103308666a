"""Streaming job that matches refunds to their orders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lit,
    to_date,
    unix_date,
    when,
)

from marginbook.functions.dates import format_year_month, utc_timestamp_literal
from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import fan_out_join, skew_aware_lookup
from marginbook.functions.key_sets import KeySet
from marginbook.functions.lineage import cached
from marginbook.operators.staging import drop_null_ids
from marginbook.schemas import ORDERS, REFUNDS
from marginbook.sources.inputs import InputTables
from marginbook.sources.journals import (
    append_batch,
    batch_part_name,
    list_earlier_parts,
    is_batch_applied,
    compact_old_batches,
)
from marginbook.sources.outputs import VersionedTable
from marginbook.sources.warehouse import LIVE, STATE, Warehouse
from marginbook.streaming.batches import run_stream

# Match window: how long before and after its refund an order may be received.
ORDER_LEADS = timedelta(days=90)
ORDER_LAGS = timedelta(days=7)

REFUND_COLUMNS = ("refund_id", "order_id", "refund_date", "refund_amount")
ORDER_COLUMNS = ("order_date", "channel", "order_status")
UNMATCHED_PART_PREFIX = "unmatched-"


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each refund to its order rows within the match window, and flag unmatched refunds.

    A stream-stream outer join would not emit an unmatched refund until the watermark passed it, which may
    never happen if the streams end. Instead, the refund is written as unmatched immediately and retracted when
    its order arrives. Matched pairs are append-only; unmatched refunds are partitioned by month received.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    journal = warehouse.table(STATE, "matching_journal")
    matches = warehouse.table(LIVE, "refund_matches")
    arrivals = union_by_name(
        [
            drop_null_ids(REFUNDS, inputs.stream(REFUNDS.name)).select(
                *REFUND_COLUMNS, "received_at"
            ),
            drop_null_ids(ORDERS, inputs.stream(ORDERS.name)).select(
                "order_id", *ORDER_COLUMNS, "received_at"
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(matches, batch_id):
            return
        batch_part = batch_part_name(batch_id)
        compact_old_batches(matches, batch_id)
        # Sort by received_at so that Parquet statistics let a batch skip data outside its match window.
        sorted_df = batch_df.sortWithinPartitions("received_at")
        new_df = append_batch(
            journal,
            sorted_df,
            batch_id,
            lambda merged_df: merged_df.orderBy("received_at"),
        )
        pairs = _join_refunds_to_orders(new_df, new_df)
        pending_refunds = _select_refunds(new_df)
        parts_to_rewrite = []
        if matches.exists() and not new_df.isEmpty():
            min_ts, max_ts = new_df.agg(
                F.min("received_at"), F.max("received_at")
            ).first()
            in_window = col("received_at").between(
                utc_timestamp_literal(min_ts - ORDER_LEADS),
                utc_timestamp_literal(max_ts + ORDER_LEADS),
            )
            recent_df = journal.read(list_earlier_parts(journal, batch_id)).filter(
                in_window
            )
            earlier_df = KeySet(new_df, "order_id").candidates(recent_df)
            pairs = union_by_name(
                [
                    pairs,
                    _join_refunds_to_orders(new_df, earlier_df),
                    _join_refunds_to_orders(earlier_df, new_df),
                ]
            )
            parts_to_rewrite = _list_unmatched_parts(
                matches, min_ts - ORDER_LAGS, max_ts + ORDER_LEADS
            )
            pending_refunds = pending_refunds.unionByName(
                _select_refunds(matches.read(parts_to_rewrite))
            )
        unmatched_part = concat(
            lit(UNMATCHED_PART_PREFIX), format_year_month("received_at")
        )
        with cached(pairs):
            batch_df = union_by_name(
                [pairs, _get_unmatched_refunds(pending_refunds, pairs)]
            )
            matches.replace_parts(
                parts_to_rewrite,
                batch_df,
                when(col("matched"), batch_part).otherwise(unmatched_part),
                batch_id=batch_id,
            )

    return run_stream(
        arrivals, process_batch, matches, warehouse.checkpoint("refund_matching"), every
    ).drop("received_at")


def _select_refunds(arrivals: DataFrame) -> DataFrame:
    return drop_null_ids(REFUNDS, arrivals).select(*REFUND_COLUMNS, "received_at")


def _join_refunds_to_orders(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Inner join the refunds in ``left_df`` to the orders in ``right_df`` received within the match window.

    The join key includes a time bucket as wide as the window, so a refund only joins to orders in two buckets.
    """
    received_at = col("received_at")
    orders = right_df.filter(col("refund_id").isNull()).select(
        _order_period_join_key(received_at).alias("meeting"),
        *ORDER_COLUMNS,
        received_at.alias("order_received_at"),
    )
    join_keys = array(
        _order_period_join_key(received_at - ORDER_LEADS),
        _order_period_join_key(received_at + ORDER_LAGS),
    )
    return (
        fan_out_join(
            orders,
            "meeting",
            [_select_refunds(left_df).withColumn("meeting", explode(join_keys))],
            how="inner",
        )
        .filter(
            col("order_received_at").between(
                received_at - ORDER_LEADS, received_at + ORDER_LAGS
            )
        )
        .select(
            *REFUND_COLUMNS, lit(True).alias("matched"), *ORDER_COLUMNS, "received_at"
        )
    )


def _order_period_join_key(timestamp: Column) -> Column:
    period = floor(unix_date(to_date(timestamp)) / (ORDER_LEADS + ORDER_LAGS).days)
    return concat(period, lit(":"), "order_id")


def _get_unmatched_refunds(refunds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return refunds with no matching order. A match depends only on ``order_id`` and ``received_at``."""
    join_keys = ["order_id", "received_at"]
    unmatched_df = skew_aware_lookup(
        refunds, pairs.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unmatched_df.withColumn("matched", lit(False))


def _list_unmatched_parts(
    matches: VersionedTable, since: datetime, until: datetime
) -> list[str]:
    return [
        name
        for name in matches.parts()
        if f"{UNMATCHED_PART_PREFIX}{since:%Y-%m}"
        <= name
        <= f"{UNMATCHED_PART_PREFIX}{until:%Y-%m}"
    ]
