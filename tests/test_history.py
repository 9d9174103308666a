"""Tests that incrementally updated tables match a full rebuild."""

import os
from datetime import datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from marginbook.operators import increments, versions
from marginbook.plans import history, history_sql, models_sql, nightly, nightly_sql
from marginbook.schemas import FEEDS
from marginbook.sources.warehouse import Warehouse
from marginbook.streaming import totals
from tests.comparing import assert_matches_sql
from tests.tables import (
    WORKED_EXAMPLE,
    to_csv_lines,
    generate_edge_case_tables,
    create_input_df,
    parse_csv_rows,
    write_tables,
)


def test_merge_result_is_independent_of_batching(spark, tmp_path):
    tables = generate_edge_case_tables()
    warehouse = str(tmp_path / "warehouse")
    changes = tables["order_changes"]
    for index, batch in enumerate(
        [changes[::3], changes[1::3], changes[2::3], changes[::3]]
    ):
        folder = write_tables(
            tmp_path / str(index),
            {"shop_orders": tables["shop_orders"], "order_changes": batch},
        )
        merged = history.merge_order_changes(spark, folder, warehouse)
    assert_matches_sql(
        merged, history_sql.MERGED_ORDERS, write_tables(tmp_path / "all", tables)
    )
    assert (
        not Warehouse(spark, warehouse)
        .read_published("quarantine", "changes_without_order")
        .isEmpty()
    )


@pytest.mark.parametrize("run_length", [1, 7, 150, 400])
def test_status_history_for_order_spanning_all_range_partitions(
    large_spark, run_length
):
    changes = [
        dict(
            order_id="A",
            change_id=n,
            changed_at="2025-01-01",
            is_deleted=False,
            order_status=str(n // run_length),
        )
        for n in range(400)
    ]
    empty_orders = create_input_df(large_spark, "shop_orders", [])
    periods = versions.status_history(
        empty_orders, create_input_df(large_spark, "order_changes", changes)
    )
    last_index = 399 // run_length
    actual = sorted(
        periods.select("period_number", "order_status", "is_current").collect()
    )
    assert actual == [(n + 1, str(n), n == last_index) for n in range(last_index + 1)]


def test_refresh_is_incremental_unless_processed_file_changes(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    warehouse = str(tmp_path / "warehouse")
    corrections_spy = Mock(wraps=increments.DAILY_REVENUE.corrections)
    monkeypatch.setattr(increments.Rollup, "corrections", corrections_spy)

    def refresh(*months):
        batch = {
            feed.name: [
                row for row in tables[feed.name] if row["received_at"].month in months
            ]
            for feed in FEEDS
        }
        corrections_spy.reset_mock()
        mart = history.refresh_revenue_daily(
            spark, write_tables(tmp_path, batch), warehouse, datetime(2025, 9, 26)
        )
        assert_matches_sql(mart, models_sql.REVENUE_DAILY, tmp_path, ["refresh_action"])
        return corrections_spy.called, {
            row.refresh_action for row in mart.collect()
        } == {"unchanged"}

    assert refresh(9) == (True, False)
    assert refresh(11, 12) == (True, False)
    assert refresh(10) == (True, False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "upsert_mart", Mock(side_effect=InterruptedError))
        refresh(2)
    assert refresh() == (True, False)
    assert refresh() == (True, True)
    largest_file = max(
        tmp_path.glob("refunds.parquet/*"), key=lambda file: file.stat().st_size
    )
    pq.write_table(pq.read_table(largest_file)[:1], largest_file)
    assert refresh() == (False, False)


@pytest.mark.parametrize(
    "job", [history.refresh_revenue_daily, totals.stream_revenue_daily]
)
def test_update_rewrites_only_affected_partitions_and_skips_processed_files(
    spark, tmp_path, job
):
    folder = write_tables(tmp_path / "in", WORKED_EXAMPLE)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    mart = warehouse.table("marts", "fct_revenue_daily")

    def run_and_list_partition_files():
        job(spark, folder, warehouse.folder.location).collect()
        return [mart.read([month]).inputFiles() for month in ("2024-10", "2024-11")]

    october_before, november_before = run_and_list_partition_files()
    paths_before = set(tmp_path.glob("out/[ms]*/**/*"))
    assert (
        run_and_list_partition_files() == [october_before, november_before]
        and set(tmp_path.glob("out/[ms]*/**/*")) == paths_before
    )

    for processed_file in tmp_path.glob("in/*/*.parquet"):
        original_stat = processed_file.stat()
        processed_file.write_bytes(bytes(original_stat.st_size))
        os.utime(
            processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )
    write_tables(
        tmp_path / "in",
        {"refunds": parse_csv_rows("refunds", "RF2,G5,2024-12-24,7.00")},
    )
    october_after, november_after = run_and_list_partition_files()
    assert october_after == october_before and november_after != november_before
    assert to_csv_lines(
        mart.read().filter("order_date = '2024-11-01'").select("total_refunds")
    ) == ["7.00"]


def test_interrupted_nightly_run_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    started_stages = []

    def fail_on_first_call(name):
        stage = getattr(nightly, name)

        def wrapper(*args):
            started_stages.append(name)
            if started_stages.count(name) == 1:
                raise InterruptedError
            return stage(*args)

        return wrapper

    stages = ["build_from_files", "check_models", "report_on"]
    for name in stages:
        monkeypatch.setattr(nightly, name, fail_on_first_call(name))
    for _ in stages:
        with pytest.raises(InterruptedError):
            nightly.nightly_run(spark, awkward_dir, str(tmp_path))
    log = nightly.nightly_run(spark, awkward_dir, str(tmp_path))
    assert assert_matches_sql(log, nightly_sql.NIGHTLY_LOG, awkward_dir) == 43
    assert started_stages == [name for name in stages for _ in range(2)]


def test_interrupted_nightly_run_restarts_when_new_files_arrive(
    spark, tmp_path, monkeypatch
):
    files = generate_edge_case_tables()["feed_files"]
    warehouse = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(nightly, "check_models", lambda models: 1 / 0)
        nightly.nightly_run(
            spark, write_tables(tmp_path, {"feed_files": files[::2]}), warehouse
        )
    folder = write_tables(tmp_path, {"feed_files": files[1::2]})
    assert_matches_sql(
        nightly.nightly_run(spark, folder, warehouse), nightly_sql.NIGHTLY_LOG, folder
    )
