"""Jobs for incremental order and revenue updates and point-in-time reporting."""

from __future__ import annotations

import json
from datetime import datetime
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.functions.dates import format_year_month, utc_timestamp_literal
from marginbook.functions.key_sets import KeySet
from marginbook.functions.lineage import checkpoint
from marginbook.operators import increments, restatements, revenue, versions
from marginbook.schemas import FEEDS, REVENUE_MART, Feeds
from marginbook.sources.folders import FileInfo, file_modification_time
from marginbook.sources.inputs import InputTables
from marginbook.sources.journals import IncrementalRollup
from marginbook.sources.warehouse import MARTS, QUARANTINE, Warehouse

ORDERS_LAYER = "orders"
FIRST_BUILD_CUTOFF = datetime(2025, 12, 1)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order feed, keeping the most recently received version of each order."""
    return versions.get_latest_orders_with_counts(InputTables(spark, data_dir).orders)


def merge_order_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored order table, initializing it from the latest orders if needed.

    The table is partitioned by order month, and only partitions with unapplied changes are rewritten.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(ORDERS_LAYER, "current_orders")
    changes = inputs.table("order_changes")
    month = format_year_month("order_date")
    if not table.exists():
        table.replace_parts(
            (),
            versions.build_initial_order_table(versions.latest_orders(inputs.orders)),
            month,
        )
    warehouse.publish_table(
        changes.filter(col("order_id").isNull()), QUARANTINE, "changes_without_order"
    )
    unapplied = checkpoint(versions.get_unapplied_changes(table.read(), changes))
    table.upsert(KeySet(unapplied, "order_id"), unapplied, month)
    return versions.get_active_orders(table.read())


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each order's status history with validity intervals (SCD Type 2)."""
    inputs = InputTables(spark, data_dir)
    history = versions.status_history(
        versions.latest_orders(inputs.orders), inputs.table("order_changes")
    )
    return Warehouse(spark, warehouse_dir).publish_table(
        history, ORDERS_LAYER, "status_history"
    )


def refresh_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = FIRST_BUILD_CUTOFF,
) -> DataFrame:
    """Refresh the revenue mart and flag the rows that were inserted or updated.

    If the mart does not exist, it is first built as of ``cutoff``.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    mart = warehouse.table(MARTS, REVENUE_MART)
    previous_mart = (
        mart.read()
        if mart.exists()
        else refresh_mart_incrementally(warehouse, inputs, cutoff)
    )
    return restatements.with_refresh_action(
        refresh_mart_incrementally(warehouse, inputs), previous_mart
    )


def refresh_mart_incrementally(
    warehouse: Warehouse, inputs: InputTables, until: datetime = datetime.max
) -> DataFrame:
    """Merge unprocessed rows received before ``until`` into the revenue mart.

    Progress is tracked by input file and committed atomically with the aggregates, so an interrupted or
    repeated refresh never double-counts. Processed files are not read again, and new files may contain rows
    for any date. The aggregates are fully rebuilt only if previously processed files have changed.
    """
    rollup = IncrementalRollup(warehouse, "refresh", increments.DAILY_REVENUE)
    feeds = Feeds(
        *(
            inputs.table(feed.name, [file_modification_time().alias("written")])
            for feed in FEEDS
        )
    )
    files = [
        file
        for feed in FEEDS
        for file in inputs.folder.files(inputs.entry(feed.name))
        if not file.is_hidden
    ]
    target = RefreshCheckpoint.over(files, until)
    metadata = rollup.sums.notes()
    committed = (
        RefreshCheckpoint(*metadata["progress"]) if "progress" in metadata else None
    )
    if not committed or not committed.holds_for(files):
        rollup.start_over()
        committed = RefreshCheckpoint.over([], until)
    if target != committed or not rollup.sums.notes():
        new_records = feeds.map(
            lambda _, df: df.filter(target.covers() & ~committed.covers())
        )
        batch_id = rollup.sums.notes().get("batch_id", -1) + 1
        rollup.take_in(
            increments.revenue_events(new_records), batch_id, progress=target
        )
    mart = revenue.finalize_daily_sums(rollup.sums.read())
    return warehouse.upsert_mart(mart, REVENUE_MART, feeds_dir=inputs.folder.location)


class RefreshCheckpoint(NamedTuple):
    """High-water mark covering rows received before ``until`` in files modified up to ``last_written``.

    ``digest`` is a hash of that file list, used to detect changes to already processed files.
    """

    last_written: int
    digest: str
    until: str

    @classmethod
    def over(cls, files: list[FileInfo], until: datetime) -> RefreshCheckpoint:
        return cls(
            max((file.written for file in files), default=-1),
            _hash_file_list(files),
            until.isoformat(),
        )

    def holds_for(self, files: list[FileInfo]) -> bool:
        return self.digest == _hash_file_list(
            [file for file in files if file.written <= self.last_written]
        )

    def covers(self) -> Column:
        """Return a predicate matching the rows covered by this checkpoint.

        If ``until`` is unbounded, the predicate uses only file metadata, so Spark can prune the other files.
        """
        file_filter = col("written") <= self.last_written
        until = datetime.fromisoformat(self.until)
        return (
            file_filter
            if until == datetime.max
            else file_filter & (col("received_at") < utc_timestamp_literal(until))
        )


def _hash_file_list(files: list[FileInfo]) -> str:
    return sha256(json.dumps(sorted(files)).encode()).hexdigest()


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily metrics change, and by how much, when the change log is applied."""
    inputs = InputTables(spark, data_dir)
    return restatements.revenue_restatements(
        inputs.feeds, inputs.table("order_changes")
    )


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct monthly revenue as of each month-end close."""
    return restatements.revenue_as_reported(InputTables(spark, data_dir).feeds)
