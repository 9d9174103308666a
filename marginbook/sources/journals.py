"""Batch-appended journal tables and their incremental aggregates. Replaying the last batch is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from marginbook.functions.dates import format_year_month
from marginbook.functions.frames import sum_by_keys
from marginbook.functions.lineage import checkpoint
from marginbook.operators.increments import Rollup
from marginbook.sources.outputs import DEFAULT_PART, VersionedTable
from marginbook.sources.warehouse import STATE, Warehouse

BATCH, MERGED_AT_ONCE = "batch-", 8

# Sentinel ID for the empty batch that only initializes a job's tables.
NO_BATCH_ID = -1

LayoutTransform = Callable[[DataFrame], DataFrame]


def batch_part_name(batch_id: int) -> str:
    """Return the name of the table part a batch writes, zero-padded so names sort in batch order."""
    return f"{BATCH}{batch_id:010d}"


def list_earlier_parts(table: VersionedTable, batch_id: int) -> list[str]:
    return [name for name in table.parts() if BATCH < name < batch_part_name(batch_id)]


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table's ``batch_id`` note shows that this batch was already applied."""
    return table.notes().get("batch_id", batch_id - 1) >= batch_id


def append_batch(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    apply_layout: LayoutTransform | None = None,
) -> DataFrame:
    """Compact older parts, write the batch as its own part and return the stored rows."""
    if batch_id == NO_BATCH_ID:
        table.create(df.schema)
    else:
        compact_old_batches(table, batch_id, apply_layout)
        table.write_part(batch_part_name(batch_id), df)
    return table.read([batch_part_name(batch_id)])


def compact_old_batches(
    table: VersionedTable, batch_id: int, apply_layout: LayoutTransform | None = None
) -> None:
    """Compact each completed group of 8, 64, 512, ... batches into one part named after its last batch.

    Tiered compaction keeps the part count and write amplification logarithmic in the number of batches.
    """

    def get_group_start(name: str) -> int:
        part_batch_id = int(name.removeprefix(BATCH))
        group_size = 1
        while part_batch_id // (group_size * MERGED_AT_ONCE) < batch_id // (
            group_size * MERGED_AT_ONCE
        ):
            group_size *= MERGED_AT_ONCE
        return part_batch_id - part_batch_id % group_size

    for _, group in groupby(list_earlier_parts(table, batch_id), get_group_start):
        if len(part_names := list(group)) > 1:
            df = table.read(part_names)
            table.write_part(
                part_names[-1],
                apply_layout(df) if apply_layout else df,
                part_names,
                **table.notes(),
            )


def upsert_totals(
    table: VersionedTable,
    delta_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    **notes,
) -> None:
    """Add a batch's deltas to a totals table, unless the batch was already applied.

    If the first key is a date, the table is partitioned by month and only affected months are rewritten.
    """
    part_column = _totals_part_column(delta_df, keys[0])
    if is_batch_applied(table, batch_id):
        # Spark only commits a micro-batch's state when its rows are consumed.
        delta_df.write.format("noop").mode("append").save()
    elif table.parts():
        delta_df = checkpoint(delta_df)
        affected_parts = [
            DEFAULT_PART,
            *(name for (name,) in delta_df.select(part_column).distinct().collect()),
        ]
        table.replace_parts(
            affected_parts,
            sum_by_keys([table.read(affected_parts), delta_df], keys),
            part_column,
            batch_id=batch_id,
            **notes,
        )
    else:
        table.replace_parts(
            (), sum_by_keys([delta_df], keys), part_column, batch_id=batch_id, **notes
        )


class IncrementalRollup:
    """Incrementally maintained rollup totals, with a journal of all rows for recomputing affected orders.

    Journal files are sorted by order ID, so Parquet statistics let a batch skip unaffected orders.
    Parts are condensed during compaction.
    """

    def __init__(self, warehouse: Warehouse, name: str, rollup: Rollup):
        self._rollup = rollup
        self.journal, self._touched, self.sums = (
            warehouse.table(STATE, f"{name}_{suffix}")
            for suffix in ("journal", "touched", "sums")
        )

    def take_in(self, batch_df: DataFrame, batch_id: int, **notes) -> DataFrame:
        """Apply the next batch and return the totals. ``notes`` are committed atomically with the totals."""
        rollup = self._rollup
        if not is_batch_applied(self.sums, batch_id):
            appended_df = append_batch(
                self.journal,
                batch_df.sortWithinPartitions("order_id"),
                batch_id,
                self._condensed,
            )
            if earlier_parts := list_earlier_parts(self.journal, batch_id):
                delta_df = rollup.corrections(
                    self.journal.read(earlier_parts), appended_df, self._touched.replace
                )
            else:
                delta_df = rollup.summarise(appended_df)
            upsert_totals(self.sums, delta_df, rollup.keys, batch_id, **notes)
        return self.sums.read()

    def start_over(self) -> None:
        self.sums.clear()
        self.journal.clear()

    def _condensed(self, df: DataFrame) -> DataFrame:
        return self._rollup.condense(df).orderBy("order_id")


def _totals_part_column(sums: DataFrame, first_key: str) -> Column:
    return (
        format_year_month(first_key)
        if dict(sums.dtypes)[first_key] == "date"
        else lit(DEFAULT_PART)
    )
