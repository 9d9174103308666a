"""Streaming jobs that raise and clear alerts as data arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, window

from marginbook.functions.dates import format_year_month, utc_timestamp_literal
from marginbook.functions.frames import sum_by_keys, union_by_name
from marginbook.functions.key_sets import KeySet
from marginbook.functions.lineage import cached
from marginbook.operators import anomalies, monitors
from marginbook.operators.staging import drop_null_ids
from marginbook.schemas import COMPLETED, ORDERS, TAXES, VAT
from marginbook.sources.inputs import InputTables
from marginbook.sources.journals import upsert_totals
from marginbook.sources.warehouse import LIVE, STATE, Warehouse
from marginbook.streaming.batches import deduplicate_stream, run_stream

NULL_RATE_PERIOD = "24 hours"
NULL_RATE_STEP = "6 hours"
VAT_DEADLINE = "24 hours"


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the active alerts for severe drops and spikes in each channel's daily order volume.

    A late-arriving order also changes the baseline of subsequent days, so all days are re-evaluated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    volume_table = warehouse.table(STATE, "channel_volume")
    alerts_table = warehouse.table(LIVE, "volume_alerts")
    group_keys = ["channel", "order_date"]
    orders_df = (
        InputTables(spark, data_dir)
        .stream(ORDERS.name)
        .dropna(subset=["order_id", "order_date"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = batch_df.groupBy(*group_keys).agg(
            count("*").alias("daily_orders")
        )
        upsert_totals(volume_table, daily_counts_df, group_keys, batch_id)
        classified_df = anomalies.classify_order_volume(
            volume_table.read(), by=["channel"]
        )
        alerts_table.replace(
            classified_df.filter(col("anomaly_type") != anomalies.NORMAL)
        )

    new_orders_df = deduplicate_stream(orders_df.select("order_id", *group_keys))
    return run_stream(
        new_orders_df,
        process_batch,
        alerts_table,
        warehouse.checkpoint("volume_alerts"),
        every,
        "update",
    )


def stream_null_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor country and channel null rates over sliding 24-hour windows of delivery time.

    The stream counts rows in six-hour tumbling windows, which are then summed into the sliding windows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    null_rates_table = warehouse.table(LIVE, "null_rates")
    orders_df = drop_null_ids(ORDERS, InputTables(spark, data_dir).stream(ORDERS.name))
    counts_df = orders_df.groupBy(
        window("received_at", NULL_RATE_STEP).alias("step")
    ).agg(*monitors.null_dimension_counts())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sliding_window = window("step.start", NULL_RATE_PERIOD, NULL_RATE_STEP)
        window_counts_df = sum_by_keys(
            [batch_df.withColumn("period_start", sliding_window["start"]).drop("step")],
            ["period_start"],
        )
        null_rates_table.replace(
            monitors.evaluate_null_rate(window_counts_df).drop("message")
        )

    return run_stream(
        counts_df,
        process_batch,
        null_rates_table,
        warehouse.checkpoint("null_rates"),
        every,
        "complete",
    )


def stream_missing_vat_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one alert for each completed order whose VAT is late or missing.

    A missing-VAT alert is deferred until the latest delivery time in either feed passes the order's ``due_at``;
    at the end of a one-off run, all deadlines are treated as expired. The table is partitioned by month of
    ``due_at``, and only months with changed alerts are rewritten.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    deadlines_table = warehouse.table(STATE, "watched_vat_deadlines")
    alerts_table = warehouse.table(LIVE, "missing_vat_alerts")
    due_at = col("due_at")
    vat_received_at = col("vat_received_at")
    alert_state = when(due_at.isNotNull() & vat_received_at.isNull(), "open").when(
        vat_received_at > due_at, "resolved_late"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            previous_event_time = datetime.fromisoformat(
                deadlines_table.notes().get("clock", datetime.min.isoformat())
            )
            max_event_time = max(
                previous_event_time,
                batch_df.agg(F.max("last_delivery")).first()[0] or previous_event_time,
            )
            candidates_df = (
                batch_df.drop("last_delivery")
                .withColumn("alert_state", alert_state)
                .filter(alert_state.isNotNull())
            )
            deadlines_table.upsert(
                KeySet(batch_df, "order_id"),
                candidates_df,
                format_year_month(due_at),
                clock=max_event_time.isoformat(),
            )
        if every:
            alerts_table.create(candidates_df.schema)
            raised_df = alerts_table.read().select(
                "order_id", lit(True).alias("was_raised")
            )
            overdue_df = (
                deadlines_table.read()
                .join(raised_df, "order_id", "left")
                .filter(
                    (due_at < utc_timestamp_literal(max_event_time))
                    | raised_df.was_raised
                )
            )
            alerts_table.update(
                overdue_df.drop("was_raised"), format_year_month(due_at)
            )

    final_deadlines_df = run_stream(
        _compute_vat_deadlines(inputs),
        process_batch,
        deadlines_table,
        warehouse.checkpoint("vat_deadlines"),
        every,
        "update",
    )
    if not every:
        alerts_table.update(final_deadlines_df, format_year_month(due_at))
    return alerts_table.read()


def _compute_vat_deadlines(inputs: InputTables) -> DataFrame:
    """Return each order's VAT deadline, first VAT arrival time and latest delivery time in either feed."""
    received_at = col("received_at")
    deadline = when(
        col("order_status") == COMPLETED, received_at + expr(f"INTERVAL {VAT_DEADLINE}")
    )
    is_vat = col(TAXES.id_column).isNotNull() & (col("tax_type") == VAT)
    orders_df = drop_null_ids(ORDERS, inputs.stream(ORDERS.name)).select(
        "order_id", received_at, deadline.alias("due_at")
    )
    taxes_df = inputs.stream(TAXES.name).select(
        "order_id", received_at, when(is_vat, received_at).alias("vat_received_at")
    )
    min_exprs = (F.min(name).alias(name) for name in ("due_at", "vat_received_at"))
    return (
        union_by_name([orders_df, taxes_df])
        .groupBy("order_id")
        .agg(*min_exprs, F.max(received_at).alias("last_delivery"))
    )
