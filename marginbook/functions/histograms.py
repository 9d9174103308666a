"""Exact percentiles of low-cardinality values, such as whole days, without sorting the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``count`` of each value per group, including nulls, as input for ``percentile``.

    Each row is weighted by the ``weight`` column if given, and otherwise counts once.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    group_window = Window.partitionBy(*group_cols)
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.sum(weight or lit(1)).alias("count")
    )
    return counts_df.withColumns(
        {
            "_up_to": non_null_count.over(group_window.orderBy(value_col)),
            "_all": non_null_count.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group's histogram to its nearest-rank percentile, ignoring nulls."""
    return F.min(when(col("_up_to") * 100 >= col("_all") * percent, col(value_col)))
