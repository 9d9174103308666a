"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import StreamingQuery
from marginbook.sources.warehouse import Warehouse
from marginbook.streaming import alerts, ingestion
from tests.tables import to_csv_lines, write_tables


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path):
    session = spark.newSession()
    warehouse_dir = str(tmp_path / "warehouse")
    table = Warehouse(spark, warehouse_dir).table("live", "tax_bookings")

    def write_transactions(*ids):
        return write_tables(
            tmp_path,
            {"tax_transactions": [{"tax_transaction_id": txn_id} for txn_id in ids]},
        )

    def await_batches(count):
        deadline = time.monotonic() + 120
        while len(table.parts()) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingestion.stream_dedup_taxes,
            session,
            write_transactions("A"),
            warehouse_dir,
            "1 second",
        )
        try:
            await_batches(1)
            write_transactions("A", "B")
            await_batches(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert sorted(row.tax_transaction_id for row in table.read().collect()) == [
        "A",
        "B",
    ]


def test_running_stream_emits_no_vat_alert_before_deadline(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StreamingQuery, "awaitTermination", StreamingQuery.processAllAvailable
    )

    def run_alert_stream(trigger_interval="1 second", **tables):
        alerts_df = alerts.stream_missing_vat_alerts(
            spark,
            write_tables(tmp_path, tables),
            str(tmp_path / "out"),
            trigger_interval,
        )
        return sorted(to_csv_lines(alerts_df.select("order_id", "alert_state")))

    def create_order_rows(ids, received_at):
        return [
            {
                "order_id": order_id,
                "order_status": "completed",
                "received_at": received_at,
            }
            for order_id in ids
        ]

    def create_vat_rows(order_id, received_at):
        return [
            {
                "tax_transaction_id": "T",
                "order_id": order_id,
                "tax_type": "VAT",
                "received_at": received_at,
            }
        ]

    assert run_alert_stream(shop_orders=create_order_rows("ABC", "2025-01-31")) == []
    assert run_alert_stream(tax_transactions=create_vat_rows("A", "2025-02-01")) == []
    assert run_alert_stream(
        tax_transactions=create_vat_rows("B", "2025-02-01 01:00")
    ) == ["B,resolved_late", "C,open"]
    assert run_alert_stream(shop_orders=create_order_rows("D", "2025-02-02")) == [
        "B,resolved_late",
        "C,open",
    ]
    assert run_alert_stream(trigger_interval=None) == [
        "B,resolved_late",
        "C,open",
        "D,open",
    ]
