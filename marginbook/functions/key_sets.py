"""Filter a large table by a much smaller set of order keys without shuffling that table."""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, left, length, lit

from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.sizing import SizedFrame, checkpoint_and_measure

# Numbers of trailing characters to trim from the keys, tried in order until the prefixes can be broadcast.
PREFIX_TRIM_LENGTHS = (3, 6)
# Trim lengths to try for the pushdown filter, and the maximum number of prefixes in that filter.
FILTER_CUTS, FILTER_STEMS = range(10), 64


class KeySet:
    """The lazily computed distinct values of a string column.

    Small key sets are broadcast directly. For large sets, only the prefixes are broadcast: sequential ids
    differ only in their last characters, so a day's orders have few prefixes, which filter out nearly
    all other rows before the exact join. Non-sequential ids are slower but give the same result.
    """

    def __init__(self, df: DataFrame, column: str):
        self._column = column
        self._values = df.select(column).distinct()

    def is_empty(self) -> bool:
        return not self._keys.row_count

    def scan_filter(self) -> Column:
        """Build a pushdown predicate covering all keys, so Parquet can skip most of a file sorted by the key."""
        keys_df = self._keys.rows.dropna()
        prefix_counts = keys_df.agg(
            *(
                approx_count_distinct(self._stem(trim_length))
                for trim_length in FILTER_CUTS
            )
        ).first()
        for trim_length, count in zip(FILTER_CUTS, prefix_counts):
            if count <= FILTER_STEMS:
                key_ranges = (
                    keys_df.groupBy(self._stem(trim_length))
                    .agg(F.min(self._column), F.max(self._column))
                    .collect()
                )
                return reduce(
                    or_,
                    (
                        col(self._column).between(low, high)
                        for _, low, high in key_ranges
                    ),
                    lit(False),
                )
        return lit(True)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by the key set without a shuffle. The result may include false positives."""
        if self._keys.small:
            return self._join_keys(df, "left_semi")
        return df.join(*self._stems, "left_semi") if self._stems else df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi-join)."""
        return self._join_keys(
            df if self._keys.small else self.candidates(df), "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti-join)."""
        if self._keys.small or not self._stems:
            return self._join_keys(df, "left_anti")
        return df.join(*self._stems, "left_anti").unionByName(
            self._join_keys(self.candidates(df), "left_anti")
        )

    def _stem(self, trim_length: int) -> Column:
        return left(self._column, length(self._column) - trim_length)

    def _join_keys(self, df: DataFrame, how: str) -> DataFrame:
        return skew_aware_lookup(df, self._keys, [self._column], how).select(
            *df.columns
        )

    @cached_property
    def _keys(self) -> SizedFrame:
        return checkpoint_and_measure(self._values)

    @cached_property
    def _stems(self) -> tuple[DataFrame, Column] | None:
        """The longest key prefixes that can be broadcast and their join condition, or None if none fit."""
        for trim_length in PREFIX_TRIM_LENGTHS:
            prefix = self._stem(trim_length)
            prefixes = checkpoint_and_measure(
                self._keys.rows.select(prefix.alias("_stem")).distinct()
            )
            if prefixes.small:
                return prefixes.rows, prefix == col("_stem")
        return None
