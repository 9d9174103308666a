"""Order versioning: deduplication to the latest version, change data capture (CDC) and status history.

The latest row is selected with ``max`` of a struct, which is partially aggregated before the shuffle, so an
order shuffles at most one row per input partition, however many versions it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.money import coalesce_zero
from marginbook.functions.sequences import (
    POSITION_COLUMN,
    RANGE_ID_COLUMN,
    sum_preceding_ranges,
    repartition_by_range_id,
    range_partition_and_sort,
)
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.operators.staging import drop_null_ids
from marginbook.schemas import ORDERS, TIME

ORDER_VALUE_COLUMNS = tuple(ORDERS.columns[1:])
CHANGE_RANK_COLUMNS = ("changed_at", "change_id")


def get_max_row_per_key(
    df: DataFrame, key: str, rank_columns: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``rank_columns`` in order. Nulls rank lowest."""
    return (
        df.groupBy(key)
        .agg(F.max(struct(*rank_columns)).alias("winner"))
        .select(key, "winner.*")
    )


def latest_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the last received row for each order, breaking ties by the greatest column values."""
    latest_orders = get_max_row_per_key(
        drop_null_ids(ORDERS, raw_orders),
        "order_id",
        ["received_at", *ORDER_VALUE_COLUMNS],
    )
    return latest_orders.select(*ORDERS.columns, "received_at")


def get_latest_orders_with_counts(raw_orders: DataFrame) -> DataFrame:
    """Return the rows of ``latest_orders`` with each order's row count and distinct version count."""
    versions = (
        drop_null_ids(ORDERS, raw_orders)
        .groupBy(*ORDERS.columns)
        .agg(F.max("received_at").alias("received_at"), count("*").alias("copies"))
    )
    orders = versions.groupBy("order_id").agg(
        F.max(struct("received_at", *ORDER_VALUE_COLUMNS)).alias("winner"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    return orders.select("*", "winner.*").select(
        *ORDERS.columns, "received_at", "copies", "versions"
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest change by event time, regardless of arrival time."""
    return get_max_row_per_key(
        drop_null_ids(ORDERS, changes),
        "order_id",
        [*CHANGE_RANK_COLUMNS, "is_deleted", *ORDER_VALUE_COLUMNS],
    )


def build_initial_order_table(latest_orders: DataFrame) -> DataFrame:
    """Build the initial snapshot of the order table. ``changed_at`` is null, so any change supersedes these rows."""
    return latest_orders.select(
        "order_id",
        lit(None).cast(TIME).alias("changed_at"),
        lit(None).cast("long").alias("change_id"),
        lit(False).alias("is_deleted"),
        *ORDER_VALUE_COLUMNS,
    )


def get_unapplied_changes(order_table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the order table: each order's latest change, if newer than the stored row.

    A deleted order stays in the table as a tombstone with its deletion time, so a late-arriving older
    change cannot restore it. Out-of-order and duplicate changes are therefore safe.
    """
    change_rank = struct(*CHANGE_RANK_COLUMNS)
    applied = order_table.filter(col("change_id").isNotNull()).select(
        "order_id", change_rank.alias("applied")
    )
    compared = deciding_changes(changes).join(applied, "order_id", "left")
    return compared.filter(
        col("applied").isNull() | (change_rank > col("applied"))
    ).drop("applied")


def get_active_orders(order_table: DataFrame) -> DataFrame:
    """Return the non-deleted orders, each with the id of its last applied change."""
    return order_table.filter(~col("is_deleted")).select(
        *ORDERS.columns, col("change_id").alias("last_change_id")
    )


def status_history(latest_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's status history (SCD Type 2) as numbered periods with validity timestamps.

    States are range-partitioned evenly to handle skew, so an order with many changes is split into chunks
    whose periods are computed independently. ``_range_boundary_corrections`` is then used to merge them.
    """
    state = struct(
        when(~col("is_deleted"), col("order_status")).alias("order_status"),
        "is_deleted",
    )
    states = union_by_name(
        [build_initial_order_table(latest_orders), drop_null_ids(ORDERS, changes)]
    )
    partitioned_states = range_partition_and_sort(
        states.select("order_id", *CHANGE_RANK_COLUMNS, state.alias("state")),
        ["order_id", *CHANGE_RANK_COLUMNS],
    )
    periods = (
        _periods_within_ranges(repartition_by_range_id(partitioned_states))
        .join(
            checkpoint_and_measure(
                _range_boundary_corrections(partitioned_states)
            ).rows,
            [RANGE_ID_COLUMN, "order_id"],
            "left",
        )
        .filter(col("number") > coalesce_zero("continued"))
        .withColumn("valid_to", coalesce("valid_to", "next_start"))
    )
    return periods.select(
        "order_id",
        (col("number") + coalesce_zero("shift")).alias("period_number"),
        "state.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def _periods_within_ranges(partitioned_states: DataFrame) -> DataFrame:
    chunk_window = Window.partitionBy(RANGE_ID_COLUMN, "order_id").orderBy(
        POSITION_COLUMN
    )
    period_starts = partitioned_states.withColumn(
        "before", lag("state").over(chunk_window)
    ).filter(~col("state").eqNullSafe(col("before")))
    return period_starts.select(
        RANGE_ID_COLUMN,
        "order_id",
        "state",
        row_number().over(chunk_window).alias("number"),
        col("changed_at").alias("valid_from"),
        lead("changed_at").over(chunk_window).alias("valid_to"),
    )


def _range_boundary_corrections(partitioned_states: DataFrame) -> DataFrame:
    """Compute per-chunk corrections for the first order of each range, as only those orders can span a boundary.

    ``continued`` is 1 if a chunk's first period continues from the previous chunk, ``shift`` is the offset from
    chunk-level to order-level period numbers, and ``next_start`` is when the chunk's last period ends.
    """
    boundary_orders = checkpoint_and_measure(
        partitioned_states.groupBy(RANGE_ID_COLUMN)
        .agg(F.min("order_id").alias("order_id"))
        .drop(RANGE_ID_COLUMN)
    ).rows
    chunks = (
        _periods_within_ranges(
            partitioned_states.join(boundary_orders, "order_id", "left_semi")
        )
        .groupBy(RANGE_ID_COLUMN, "order_id")
        .agg(
            count("*").alias("periods"),
            min_by("state", "number").alias("first_state"),
            max_by("state", "number").alias("last_state"),
            min_by("valid_from", "number").alias("first_start"),
            min_by("valid_to", "number").alias("second_start"),
        )
    )
    order_window = Window.partitionBy("order_id").orderBy(RANGE_ID_COLUMN)
    is_continuation = col("first_state").eqNullSafe(
        lag("last_state").over(order_window)
    )
    continued = col("continued")
    first_new_period_start = when(continued == 1, col("second_start")).otherwise(
        col("first_start")
    )
    later_chunks_window = (
        Window.partitionBy("order_id")
        .orderBy(desc(RANGE_ID_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.withColumn("continued", is_continuation.cast("int")).select(
        RANGE_ID_COLUMN,
        "order_id",
        "continued",
        (
            sum_preceding_ranges(col("periods") - continued, ["order_id"]) - continued
        ).alias("shift"),
        F.min(first_new_period_start).over(later_chunks_window).alias("next_start"),
    )
