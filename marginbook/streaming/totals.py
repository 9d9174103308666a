"""Running totals of revenue, tax and order statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.functions.frames import create_summary_df
from marginbook.functions.key_sets import KeySet
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.operators import increments, revenue, tax
from marginbook.operators.staging import stage_orders, stage_tax_transactions
from marginbook.operators.versions import deciding_changes
from marginbook.schemas import FEEDS, ORDERS, REVENUE_MART, TAXES, Feeds
from marginbook.sources.inputs import InputTables
from marginbook.sources.journals import IncrementalRollup, upsert_totals
from marginbook.sources.warehouse import LIVE, MARTS, Warehouse
from marginbook.streaming.batches import run_stream


def stream_revenue_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the revenue mart as orders, taxes, costs and refunds arrive in any order."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events = increments.revenue_events(
        Feeds(*(inputs.stream(feed.name) for feed in FEEDS))
    )
    rollup = IncrementalRollup(warehouse, "revenue", increments.DAILY_REVENUE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart_df = revenue.finalize_daily_sums(rollup.take_in(batch_df, batch_id))
        warehouse.upsert_mart(mart_df, REVENUE_MART, feeds_dir=inputs.folder.location)

    mart_table = warehouse.table(MARTS, REVENUE_MART)
    return run_stream(
        events, process_batch, mart_table, warehouse.checkpoint("revenue_daily"), every
    )


def stream_tax_liability(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update tax liability by month, country, type and currency as tax rows arrive.

    Orders are read once, as a static snapshot, when the job starts.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    totals = warehouse.table(LIVE, "tax_liability")
    nothing_to_do = not (every or inputs.entry(TAXES.name))
    raw_orders = (
        create_summary_df(spark, [], ORDERS.schema.toDDL())
        if nothing_to_do
        else inputs.orders
    )
    orders = checkpoint_and_measure(
        tax.count_reportable_order_rows(stage_orders(raw_orders))
    )

    def process_batch(taxes: DataFrame, batch_id: int) -> None:
        # The first batch is the backlog. Later batches reference few orders, so prefilter to reduce the shuffle.
        candidate_orders = (
            orders
            if orders.small or batch_id <= 0
            else KeySet(taxes, "order_id").candidates(orders.rows)
        )
        upsert_totals(
            totals,
            tax.aggregate_filing_totals(taxes, candidate_orders),
            tax.FILING_KEY,
            batch_id,
        )

    tax_stream = stage_tax_transactions(inputs.stream(TAXES.name))
    return run_stream(
        tax_stream, process_batch, totals, warehouse.checkpoint("tax_liability"), every
    )


def stream_order_status_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update order counts and sales by status, moving orders between groups as they change."""
    warehouse = Warehouse(spark, warehouse_dir)
    totals = warehouse.table(LIVE, "order_status_totals")
    rollup = IncrementalRollup(warehouse, "status", increments.STATUS_TOTALS)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        totals_df = rollup.take_in(deciding_changes(changes), batch_id)
        totals.replace(totals_df.filter(col("current_orders") > 0))

    change_stream = InputTables(spark, data_dir).stream("order_changes")
    return run_stream(
        change_stream,
        process_batch,
        totals,
        warehouse.checkpoint("order_status_totals"),
        every,
    )
