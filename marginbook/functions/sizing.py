"""DataFrame size estimation for broadcast and repartitioning decisions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marginbook.functions.lineage import checkpoint

BROADCAST_SETTING = "spark.marginbook.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20

# Conservative estimates of the in-memory overhead per value and of the file decompression ratio.
BYTES_PER_VALUE, UNPACKING_FACTOR = 16, 32
VARIABLE_WIDTH_TYPES = ("string", "binary", "struct", "array", "map")

# On-disk bytes: the minimum that justifies a separate task, and the default scan split size.
WORTH_A_TASK = 512 * 2**10
FILLS_A_TASK = 128 * 2**20


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame that has a broadcast hint if and only if ``small`` is true."""

    rows: DataFrame
    row_count: int
    small: bool


def checkpoint_and_measure(rows: DataFrame) -> SizedFrame:
    """Checkpoint one side of a join and measure its size. If it is too large to broadcast, the join shuffles."""
    length_exprs = [
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in rows.dtypes
        if dtype.startswith(VARIABLE_WIDTH_TYPES)
    ]
    row_size_expr = " + ".join(
        [f"{BYTES_PER_VALUE * len(rows.columns)}L", *length_exprs]
    )
    checkpointed_df = checkpoint(rows)
    ((row_count, size_bytes),) = checkpointed_df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_expr}), 0)"
    ).collect()
    can_broadcast = size_bytes <= get_int_conf(rows, BROADCAST_SETTING, BROADCAST_BYTES)
    return SizedFrame(
        broadcast(checkpointed_df) if can_broadcast else checkpointed_df,
        row_count,
        can_broadcast,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame read directly from files, if those files are small enough."""
    can_broadcast = estimated_bytes(df) * UNPACKING_FACTOR <= get_int_conf(
        df, BROADCAST_SETTING, BROADCAST_BYTES
    )
    return broadcast(df) if can_broadcast else df


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows that are expensive to process if the table is too small to use all cores otherwise.

    A table with a few large rows often has a single row group, which only one task can read.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    num_partitions = min(num_cores, size_bytes // WORTH_A_TASK)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * FILLS_A_TASK
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes and shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_int_conf(rows: DataFrame, name: str, default: int) -> int:
    return int(rows.sparkSession.conf.get(name, str(default)))
