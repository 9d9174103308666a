"""Helpers for running streaming queries in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from marginbook.functions.frames import create_summary_df
from marginbook.sources.journals import NO_BATCH_ID
from marginbook.sources.outputs import VersionedTable

# Use RocksDB because state has one entry per order or booking, which is too large for the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(
    stream_df: DataFrame,
    process_batch: BatchHandler,
    result_table: VersionedTable,
    checkpoint_location: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch and return the rows of ``result_table``, the last table it writes.

    ``process_batch`` must be idempotent, as the last batch may be replayed after a restart. To make its tables
    readable before any data arrives, it receives an empty batch when a long-running stream starts or a one-off
    run finds no input, unless ``result_table`` already exists.
    """
    spark = stream_df.sparkSession

    def ensure_tables_exist() -> None:
        if not result_table.exists():
            process_batch(
                create_summary_df(spark, [], stream_df.schema.toDDL()), NO_BATCH_ID
            )

    if trigger_interval:
        ensure_tables_exist()
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(spark, ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    ensure_tables_exist()
    return result_table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle, and a row is new if all its occurrences are in the current batch.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
