"""Streaming ingestion of feed files and tax records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from marginbook.functions.frames import run_concurrently, union_by_name
from marginbook.functions.lineage import cached
from marginbook.functions.money import sum_or_zero
from marginbook.operators.staging import drop_null_ids, stage_feed
from marginbook.schemas import FEEDS, TAXES
from marginbook.sources import landing
from marginbook.sources.inputs import InputTables
from marginbook.sources.journals import append_batch
from marginbook.sources.landing_folder import get_skipped_files
from marginbook.sources.warehouse import LIVE, QUARANTINE, STAGING, Warehouse
from marginbook.streaming.batches import deduplicate_stream, run_stream


def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each landed file once into its feed's staging table and return a summary by feed and date.

    Files come from the ``feed_files`` table or, if it does not exist, from the data folder. Hidden files in
    that folder cannot be streamed, so each run first writes a notice for each of them to the quarantine layer.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    staging_tables = [
        (feed, warehouse.table(STAGING, feed.staged_as)) for feed in FEEDS
    ]
    quarantine_table = warehouse.table(QUARANTINE, "rejected_stream_records")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(landing.classify_lines(batch_df)) as lines_df:
            outputs = [
                (
                    table,
                    stage_feed(
                        feed,
                        landing.get_accepted_records(lines_df, feed),
                        keep=["file_name", "line_number"],
                    ),
                )
                for feed, table in staging_tables
            ]
            run_concurrently(
                spark, lambda output: append_batch(*output, batch_id), outputs
            )
            append_batch(quarantine_table, landing.rejected_records(lines_df), batch_id)

    files_df = inputs.stream("feed_files")
    source_name = "feed_files" if inputs.entry("feed_files") else "landing_folder"
    if source_name == "landing_folder":
        unread_files_df = landing.rejected_records(
            landing.classify_lines(get_skipped_files(spark, inputs.folder))
        )
        warehouse.publish_table(unread_files_df, QUARANTINE, "unread_stream_files")
    run_stream(
        files_df,
        process_batch,
        quarantine_table,
        warehouse.checkpoint(source_name),
        every,
    )
    records_df = union_by_name(
        table.read().selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.date_column} AS record_date",
            f"{feed.amount_column} AS amount",
            "file_name",
        )
        for feed, table in staging_tables
    )
    return records_df.groupBy("feed", "record_date").agg(
        count("*").alias("row_count"),
        count_distinct("file_name").alias("file_count"),
        sum_or_zero("amount").alias("total_amount"),
    )


def stream_dedup_taxes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and store tax bookings, however late duplicates arrive. Corrections are kept as separate rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings_table = warehouse.table(LIVE, "tax_bookings")
    bookings_df = drop_null_ids(
        TAXES, InputTables(spark, data_dir).stream(TAXES.name)
    ).select(*TAXES.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(bookings_table, batch_df, batch_id)

    return run_stream(
        deduplicate_stream(bookings_df),
        process_batch,
        bookings_table,
        warehouse.checkpoint("tax_bookings"),
        every,
        "update",
    )
