"""Tests that journal tables stay efficient to read as batches are appended."""

from marginbook.functions.key_sets import KeySet
from marginbook.operators import increments
from marginbook.sources import journals
from marginbook.sources.outputs import VersionedTable
from marginbook.sources.warehouse import Warehouse
from tests.tables import generate_edge_case_tables, feeds


def test_append_batch_compacts_parts_and_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journals, "MERGED_AT_ONCE", 3)
    table = VersionedTable(spark, str(tmp_path))
    part_counts = []
    for batch_id in [*range(10), 9, 10]:
        stored_df = journals.append_batch(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
        part_counts.append(len(table.parts()))
    assert part_counts == [
        1,
        2,
        3,
        2,
        3,
        4,
        3,
        4,
        5,
        2,
        2,
        3,
    ] and stored_df.collect() == [(10,)]
    assert sorted(row.id for row in table.read().collect()) == list(range(11))


def test_incremental_rollup_matches_full_aggregation_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journals, "MERGED_AT_ONCE", 2)
    tables = generate_edge_case_tables()
    rollup = increments.DAILY_REVENUE
    incremental_rollup = journals.IncrementalRollup(
        Warehouse(spark, str(tmp_path)), "revenue", rollup
    )
    for batch_id in range(3):
        batch = feeds(spark, {name: rows[batch_id::3] for name, rows in tables.items()})
        totals_df = incremental_rollup.take_in(
            increments.revenue_events(batch), batch_id
        )
    assert len(incremental_rollup.journal.parts()) == 2
    assert set(totals_df.collect()) == set(
        rollup.summarise(increments.revenue_events(feeds(spark, tables))).collect()
    )


def test_scan_filter_skips_most_rows_of_sorted_journal(spark, tmp_path):
    orders_df = spark.range(1_000_000, 2_000_000, numPartitions=2).selectExpr(
        "concat('ORD-', id) AS order_id", "id"
    )
    journal_df = VersionedTable(spark, str(tmp_path)).replace(orders_df)
    affected_keys = KeySet(
        orders_df.filter("id IN (1000007, 1400000) OR id >= 1997000"), "order_id"
    )
    filtered_df = journal_df.filter(affected_keys.scan_filter())
    assert len(filtered_df.collect()) == 3_002
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
