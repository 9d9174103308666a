"""Row numbers and running totals over groups that may be too large for one task.

A window function sends each group to a single task. These helpers instead range-partition the rows
evenly, compute results within each range, and add offsets derived from one summary row per range
and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from marginbook.functions.joins import null_safe_join
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import coalesce_zero
from marginbook.functions.sizing import checkpoint_and_measure, get_shuffle_partitions

RANGE_ID_COLUMN = "_range"
POSITION_COLUMN = "_position"


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add ``RANGE_ID_COLUMN`` and a ``POSITION_COLUMN`` that is consecutive within each range.

    Range boundaries are sampled, so the result is checkpointed: all downstream readers, including
    retried tasks, must see the same boundaries. The source partition id breaks ties, which lets large
    numbers of identical rows span several ranges.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    return checkpoint(
        sorted_df.withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                POSITION_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition for a window over ``RANGE_ID_COLUMN``. Hash partitioning would give some tasks several ranges."""
    return ranged_df.repartitionById(get_shuffle_partitions(ranged_df), RANGE_ID_COLUMN)


def sum_preceding_ranges(value: Column, group_cols: Sequence[str]) -> Column:
    """Sum ``value`` over the group's preceding ranges. Expects one row per range and group."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(value).over(preceding_window))


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group. The result is sorted by group and row number."""
    ranged_df = range_partition_and_sort(df, [*group_cols, *order_by])
    range_stats_df = ranged_df.groupBy(RANGE_ID_COLUMN, *group_cols).agg(
        count("*").alias("_rows"), F.min(POSITION_COLUMN).alias("_first")
    )
    offset = sum_preceding_ranges(col("_rows"), group_cols) - col("_first") + start
    offsets = checkpoint_and_measure(
        range_stats_df.select(RANGE_ID_COLUMN, *group_cols, offset.alias("_shift"))
    )
    joined_df = null_safe_join(ranged_df, offsets.rows, [RANGE_ID_COLUMN, *group_cols])
    if not offsets.small:
        joined_df = joined_df.orderBy(POSITION_COLUMN)
    return joined_df.select(
        *df.columns, (col(POSITION_COLUMN) + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount_col`` within each group, including the current row."""
    ranged_df = range_partition_and_sort(df, [*group_cols, *order_by])
    range_totals_df = ranged_df.groupBy(RANGE_ID_COLUMN, *group_cols).agg(
        F.sum(amount_col).alias("_sum")
    )
    offsets = checkpoint_and_measure(
        range_totals_df.select(
            RANGE_ID_COLUMN,
            *group_cols,
            sum_preceding_ranges(col("_sum"), group_cols).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN, *group_cols)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = repartition_by_range_id(ranged_df).withColumn(
        "_within", coalesce_zero(F.sum(amount_col).over(running_window))
    )
    return null_safe_join(
        partial_sums_df, offsets.rows, [RANGE_ID_COLUMN, *group_cols]
    ).select(*df.columns, (col("_carried") + col("_within")).alias(output_col))
