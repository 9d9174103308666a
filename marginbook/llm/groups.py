"""Helpers for applying Python functions to Arrow batches or groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marginbook.functions.sizing import get_shuffle_partitions

GROUP_COLUMN = "group"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20 - 2**16


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` while limiting off-heap memory usage.

    Spark keeps several off-heap copies of each batch, and by default a batch of long texts can reach 64 MB.
    This function therefore sets ``BATCH_SETTING`` on the session, unless it is already set. Python workers
    are reused across tasks, so unused memory is released at the end of each task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def compute_group_count(total_size: int | None, group_size: int) -> int:
    """Return the number of groups (at least one) needed to keep their average size within ``group_size``."""
    return max(1, -(-(total_size or 0) // group_size))


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Assign a bucket by hashing ``keys``. Unlike a random salt, this is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).alias(GROUP_COLUMN)


def apply_per_group(
    df: DataFrame,
    num_groups: int,
    func: Callable[[pa.Table], dict | pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` per ``GROUP_COLUMN`` value (an integer below ``num_groups``), spreading groups evenly over tasks."""

    def process_group(group: pa.Table) -> pa.Table:
        _release_memory()
        return pa.table(func(group))

    num_partitions = min(num_groups, get_shuffle_partitions(df))
    partitioned_df = df.withColumn(
        "task", (col(GROUP_COLUMN) % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.groupBy("task", GROUP_COLUMN).applyInArrow(
        process_group, schema
    )


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
