"""Jobs that load landed CSV files into typed tables and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.functions.frames import run_concurrently
from marginbook.functions.key_sets import KeySet
from marginbook.functions.lineage import cached
from marginbook.schemas import FEEDS, ORDERS
from marginbook.sources import landing
from marginbook.sources.inputs import InputTables
from marginbook.sources.outputs import VersionedTable
from marginbook.sources.warehouse import QUARANTINE, RAW, Warehouse

log = logging.getLogger(__name__)

# A landed file is assumed unchanged as long as these columns match.
DELIVERY_KEY = ["file_name", "feed", "received_at"]


def load_files(
    files: DataFrame, warehouse: Warehouse, withdraw_missing: bool = False
) -> DataFrame:
    """Load new files into the raw and quarantine tables, and return the manifest of all loaded files.

    A file redelivered under the same name replaces its own records; no other file is reparsed.
    A loaded file that is now missing is treated as archived and keeps its records, unless ``withdraw_missing`` is set.

    Each load writes one partition per table and commits by writing the manifest last. An interrupted load
    is therefore uncommitted: the next load reuses its number and overwrites any partial output.
    """
    manifest = warehouse.table(RAW, "loaded_files")
    quarantine = warehouse.table(QUARANTINE, "rejected_records")
    tables = [*(warehouse.table(RAW, feed.name) for feed in FEEDS), quarantine]
    if manifest.parts():
        unmatched = manifest.read().join(files, DELIVERY_KEY, "left_anti")
        stale_files = KeySet(
            (
                unmatched
                if withdraw_missing
                else unmatched.join(files, "file_name", "left_semi")
            ),
            "file_name",
        )
        if not stale_files.is_empty():
            _remove_file_records(stale_files, manifest, tables)
    if committed_loads := manifest.parts():
        new_files = KeySet(
            files.join(manifest.read(), "file_name", "left_anti"), "file_name"
        )
        if new_files.is_empty():
            return manifest.read()
        files = new_files.matching(files)

    def write_partition(table: VersionedTable, df: DataFrame) -> None:
        table.write_part(
            f"load-{len(committed_loads):06d}",
            df,
            outdated=set(table.parts()) - set(committed_loads),
        )

    with cached(landing.classify_lines(files)) as lines:
        records = [
            *(landing.get_accepted_records(lines, feed) for feed in FEEDS),
            landing.rejected_records(lines),
        ]
        run_concurrently(
            warehouse.spark,
            lambda output: write_partition(*output),
            zip(tables, records),
        )
        write_partition(
            manifest,
            landing.count_outcomes_by_file(lines).join(
                files.select(*DELIVERY_KEY), ["file_name", "feed"]
            ),
        )
    return manifest.read()


def load_feed_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    withdraw_missing: bool = False,
) -> DataFrame:
    """Load the landed files into one typed table per feed, and return record counts for each file.

    Records from archived files are retained unless ``withdraw_missing`` is set.
    """
    files = InputTables(spark, data_dir).table("feed_files")
    manifest = load_files(files, Warehouse(spark, warehouse_dir), withdraw_missing)
    return manifest.join(files, "file_name", "left_semi").drop("received_at")


def load_order_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order files into typed rows with their source file name and line number."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = (
        InputTables(spark, data_dir)
        .table("feed_files")
        .filter(col("feed") == ORDERS.name)
    )
    with cached(landing.classify_lines(files)) as lines:
        warehouse.publish_table(
            landing.rejected_records(lines), QUARANTINE, "rejected_order_records"
        )
        return warehouse.publish_table(
            landing.get_accepted_records(lines, ORDERS), RAW, "order_records"
        )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file, to read undeclared feeds and detect schema drift."""
    return landing.infer_column_types(InputTables(spark, data_dir).table("feed_files"))


def _remove_file_records(
    files: KeySet, manifest: VersionedTable, tables: list[VersionedTable]
) -> None:
    """Rewrite the affected load partitions without these files' records, updating the manifest last."""
    for partition in manifest.parts_holding(files):
        log.warning("Withdrawing replaced or missing files from %s.", partition)
        for table in (*tables, manifest):
            table.write_part(partition, files.others(table.read([partition])))
