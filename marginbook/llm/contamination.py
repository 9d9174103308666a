"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes of text.
This spreads frequent terms across all segments, and the index is built without a shuffle. A phrase query
starts from the postings of its rarest term, then intersects the candidate positions with the postings of the
next rarest, shifted by their relative offset in the window, and so on. Words are compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    struct,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.lineage import checkpoint
from marginbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    contains,
    slice_by_budget,
    concat_ranges,
    group_records_by_row,
    offsets_to_row_indices,
)
from marginbook.llm.columns import sorted_distinct
from marginbook.llm.groups import compute_group_count, hash_bucket, map_batches
from marginbook.llm.texts import LETTERS_AND_DIGITS, map_texts, split_words

SEGMENT_SCHEMA = "doc_ids array<long>, word_counts array<long>, terms string, frequencies binary, positions binary"
SEGMENT_BYTES = 4 * 2**20
WINDOWS_AT_ONCE = 2**15
PLACES_AT_ONCE = 2**18
BYTES_PER_ITEM = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Flag ``doc_id, text`` documents that overlap with ``item_id, text`` benchmark items.

    Returns ``doc_id, n_words, matches``, ``n_hit`` (the number of words covered by any match) and
    ``contaminated`` (true if ``n_hit`` is nonzero and at least ``threshold_pct`` percent of ``n_words``).
    See ``match_phrases`` for tokenization and edge cases.
    """
    matches_df = match_phrases(
        checkpoint(build_index(documents)), benchmark, window_size
    )
    coverage_df = matches_df.withColumn("n_hit", _count_covered_words(col("matches")))
    return coverage_df.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_pct:d} * n_words"),
    )


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments from ``doc_id, text`` rows. They can be saved and reused for any benchmark.

    Each segment stores its documents, its distinct ``terms`` joined by spaces, and each term's frequency and
    ascending word ``positions`` within the segment, both encoded as 32-bit integers.
    """

    def build_segment(doc_ids: pa.Array, texts: pa.Array) -> dict:
        words = split_words(texts, LETTERS_AND_DIGITS)
        encoded = words.values.dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort((term_ids << 32) | np.arange(len(term_ids)))
        return {
            "doc_ids": to_list_array([0, len(doc_ids)], doc_ids),
            "word_counts": to_list_array([0, len(doc_ids)], np.diff(words.bounds)),
            "terms": pc.binary_join(
                to_list_array([0, len(encoded.dictionary)], encoded.dictionary), " "
            ),
            "frequencies": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }

    return map_texts(documents, build_segment, SEGMENT_SCHEMA, segment_bytes)


def match_phrases(
    index: DataFrame,
    items: DataFrame,
    window_size: int = 13,
    slop: int = 0,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each indexed document's ``doc_id``, ``n_words`` and ``matches`` against ``item_id, text`` rows.

    Each sliding window of ``window_size`` words in an item is a phrase query. A shorter item yields one window,
    and an item with no words yields none. A match has ``start`` and ``end`` word offsets, ``item_id`` and
    ``exact``; adjacent or overlapping matches for an item are merged. A nonzero ``slop`` also returns inexact
    matches, in which each word is at most ``slop`` positions from its expected position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null texts have no
    words, and long texts are not truncated. Items are deduplicated, and those with a null ID still match. Rows
    with the same ``doc_id`` (including null) are merged into one with all their matches and the maximum word
    count. If ``items`` is empty, there are no matches. Items are broadcast in blocks of about ``block_bytes``,
    and the index is scanned once per block.
    """
    items = checkpoint(
        items.select("item_id", col("text").cast("string"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + BYTES_PER_ITEM
    num_blocks = compute_group_count(
        items.agg(F.sum(item_bytes)).first()[0], block_bytes
    )
    block_id = hash_bucket(num_blocks, "item_id", "text")
    results_df = union_by_name(
        _search_index(index, items.filter(block_id == i), window_size, slop)
        for i in range(num_blocks)
    )
    matches = sorted_distinct(flatten(collect_set("matches")))
    return results_df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), matches.alias("matches")
    )


def _search_index(
    index: DataFrame, items: DataFrame, window_size: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = QueryWindows(broadcast_items.value, window_size)
        for batch in batches:
            for row in batch.to_struct_array():
                yield IndexSegment(row).search(windows, slop)

    match_schema = f"start: long, end: long, item_id: {items.schema['item_id'].dataType.simpleString()}, exact: boolean"
    return map_batches(
        index,
        search_partition,
        f"doc_id long, n_words long, matches array<struct<{match_schema}>>",
    )


class QueryWindows:
    """Sliding windows over dictionary-encoded items, each with an ``item`` index, ``first`` word and ``length``."""

    def __init__(self, items: pa.Table, window_size: int):
        words = split_words(items["text"], LETTERS_AND_DIGITS)
        encoded = words.values.dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.width = window_size
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item = offsets_to_row_indices(lengths_to_offsets(window_counts))
        self.first = concat_ranges(words.bounds[:-1], window_counts)
        self.length = np.minimum(word_counts, window_size)[self.item]


class IndexSegment:
    """A searchable segment deserialized from one row of the index."""

    def __init__(self, row: pa.StructScalar):
        self._doc_ids = row["doc_ids"].values
        self._bounds = lengths_to_offsets(row["word_counts"].values.to_numpy())
        self._terms = pc.split_pattern(row["terms"], " ").values
        self._frequencies = np.frombuffer(row["frequencies"].as_buffer(), "<u4").astype(
            np.int64
        )
        self._positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        self._starts = lengths_to_offsets(self._frequencies)
        self._postings = (offsets_to_row_indices(self._starts) << 32) | self._positions

    def search(self, windows: QueryWindows, slop: int) -> pa.RecordBatch:
        term_ids = (
            pc.index_in(windows.vocabulary, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[windows.words]
        )
        missing_cumsum = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            missing_cumsum[windows.first + windows.length]
            == missing_cumsum[windows.first]
        )
        occurrences = [np.zeros((5, 0), np.int64)]
        for batch_start in range(0, len(candidates), WINDOWS_AT_ONCE):
            for allowed_slop in {0, slop}:
                occurrences += self._occurrences(
                    windows,
                    candidates[batch_start : batch_start + WINDOWS_AT_ONCE],
                    term_ids,
                    allowed_slop,
                )
        doc_idx, item_idx, exact, start, end = _merge_occurrences(
            np.hstack(occurrences)
        )
        fields = {
            "start": start - self._bounds[doc_idx],
            "end": end - self._bounds[doc_idx],
        }
        fields |= {
            "item_id": windows.item_ids.take(item_idx),
            "exact": exact.astype(bool),
        }
        matches = group_records_by_row(doc_idx, len(self._doc_ids), **fields)
        return pa.record_batch(
            {
                "doc_id": self._doc_ids,
                "n_words": np.diff(self._bounds),
                "matches": matches,
            }
        )

    def _occurrences(
        self,
        windows: QueryWindows,
        candidates: np.ndarray,
        term_ids: np.ndarray,
        slop: int,
    ) -> Iterator[np.ndarray]:
        """Yield candidate windows' matches in bounded batches, as rows of document, item, exact flag, start and end."""
        lengths = windows.length[candidates]
        # Pad short windows to a uniform width by repeating their last word.
        offsets = np.minimum(np.arange(windows.width), lengths[:, None] - 1)
        query_terms = term_ids[windows.first[candidates, None] + offsets]
        frequency_order = np.argsort(self._frequencies[query_terms], axis=1)
        offsets, query_terms = (
            np.take_along_axis(matrix, frequency_order, axis=1)
            for matrix in (offsets, query_terms)
        )
        anchor_counts = self._frequencies[query_terms[:, 0]]
        shifts = np.arange(-slop, slop + 1)

        for batch in slice_by_budget(anchor_counts * len(shifts), PLACES_AT_ONCE):
            window_idx = np.repeat(
                np.arange(batch.start, batch.stop), anchor_counts[batch] * len(shifts)
            )
            anchors = self._positions[
                concat_ranges(self._starts[query_terms[batch, 0]], anchor_counts[batch])
            ]
            doc_idx = np.repeat(
                np.searchsorted(self._bounds, anchors, "right") - 1, len(shifts)
            )
            start = (anchors[:, None] + shifts).ravel() - offsets[window_idx, 0]
            for rank in range(1, windows.width):
                expected_pos = start + offsets[window_idx, rank]
                term_key = query_terms[window_idx, rank] << 32
                min_pos = np.maximum(expected_pos - slop, self._bounds[doc_idx])
                max_pos = np.minimum(expected_pos + slop, self._bounds[doc_idx + 1] - 1)
                is_match = contains(
                    self._postings, term_key + min_pos, term_key + max_pos
                )
                window_idx = window_idx[is_match]
                doc_idx = doc_idx[is_match]
                start = start[is_match]
            span = np.clip(
                [start, start + lengths[window_idx]],
                self._bounds[doc_idx],
                self._bounds[doc_idx + 1],
            )
            exact = np.full(len(start), slop == 0)
            yield _merge_occurrences(
                np.vstack([doc_idx, windows.item[candidates[window_idx]], exact, span])
            )


def _merge_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Sort occurrences and merge adjacent or overlapping spans with the same document, item and exact flag."""
    occurrences = occurrences[:, np.lexsort(occurrences[::-1])]
    group_key = np.cumsum(np.diff(occurrences[:3], prepend=-1).any(axis=0)) << 32
    max_end = np.maximum.accumulate(group_key + occurrences[4])
    run_starts = np.flatnonzero(
        group_key + occurrences[3] > np.concatenate([[-1], max_end])[:-1]
    )
    return np.vstack(
        [occurrences[:4, run_starts], np.maximum.reduceat(occurrences[4], run_starts)]
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def make_accumulator(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.end)
        return make_accumulator(
            acc.covered + max_end - greatest(acc.reach, match.start), max_end
        )

    return aggregate(
        matches, make_accumulator(lit(0), lit(0)), add_match, lambda acc: acc.covered
    )
