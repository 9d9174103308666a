"""T-occurrence search within one shard: find the sets that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, 2008) separates out the longest lists, merges the short ones with a heap while
skipping entries that cannot reach the threshold, and looks up the remaining candidates in the long lists by
binary search. Here, shingles that occur in exactly the same sets share one posting list, weighted by the
number of shingles, so a common passage collapses into a single list.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np

from marginbook.llm.arrays import (
    lengths_to_offsets,
    contains,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)

# Cost of a binary search probe relative to a heap operation. Determines how many lists are treated as long.
PROBE_COST = 0.002


def label_components(
    shingles: np.ndarray,
    offsets: np.ndarray,
    initial_labels: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Label each set with the smallest initial label in its connected component.

    Sets are connected if they meet the similarity threshold or share an initial label. Each set is removed
    from the index as soon as it joins the current component, so a thousand near-duplicates cost one search
    that returns them all and a thousand that return nothing.
    """
    index = InvertedIndex(shingles, offsets, threshold_pct)
    labels = initial_labels.tolist()
    rows_by_label = defaultdict(list)
    for row, label in enumerate(labels):
        rows_by_label[label].append(row)
    component_labels = initial_labels.copy()

    def pop_rows(label: int) -> list[int]:
        rows = rows_by_label.pop(label, [])
        for row in rows:
            index.remove(row)
        return rows

    for label in sorted(rows_by_label):
        frontier = pop_rows(label)
        while frontier:
            row = frontier.pop()
            component_labels[row] = label
            for neighbour in index.search(row):
                frontier += pop_rows(labels[neighbour])
    return component_labels


def count_similar_sets(
    shingles: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    threshold_pct: int,
    query_rows: np.ndarray | None = None,
) -> np.ndarray:
    """For each set, sum the ``copy_counts`` of the other sets that meet the similarity threshold.

    If ``query_rows`` is given, only pairs of one query row and one non-query row are counted.
    """
    index = InvertedIndex(shingles, offsets, threshold_pct)
    match_counts = np.zeros(len(copy_counts), np.int64)
    for query_batch in (
        np.arange(len(copy_counts))[:, None] if query_rows is None else [query_rows]
    ):
        for row in query_batch:
            index.remove(row)
        for row in query_batch:
            matches = index.search(row)
            match_counts[matches] += copy_counts[row]
            match_counts[row] += copy_counts[matches].sum()
    return match_counts


class InvertedIndex:
    """Weighted posting lists for shingles that occur in more than one set. Sets can be removed, but not added."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold_pct: int):
        self._sizes = np.diff(offsets)
        self._percent = threshold_pct
        num_rows = len(self._sizes)
        order = np.argsort(shingles, kind="stable")
        row_indices = offsets_to_row_indices(offsets)[order]
        run_offsets = find_run_offsets(shingles[order])
        shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
        fingerprints = np.add.reduceat(mix64(row_indices), run_offsets[:-1])[
            shared_runs
        ]
        _, first_indices, self._weights = np.unique(
            fingerprints, return_index=True, return_counts=True
        )

        self._lengths = np.diff(run_offsets)[shared_runs[first_indices]]
        self._bounds = lengths_to_offsets(self._lengths)
        self._holders, list_ids = row_indices[
            concat_ranges(run_offsets[shared_runs[first_indices]], self._lengths)
        ], offsets_to_row_indices(self._bounds)
        self._postings = list_ids * num_rows + self._holders
        set_offsets = lengths_to_offsets(np.bincount(self._holders, minlength=num_rows))
        self._lists_of = np.split(
            list_ids[np.argsort(self._holders, kind="stable")], set_offsets[1:-1]
        )

        min_set_sizes = np.minimum.reduceat(
            self._sizes[self._holders], self._bounds[:-1]
        )
        self._required = [
            self._required_overlap(row, min_set_sizes) for row in range(num_rows)
        ]
        self._present = np.ones(num_rows, bool)
        for row, min_overlap in enumerate(self._required):
            if min_overlap == math.inf:
                self.remove(row)

    def remove(self, row: int) -> None:
        if self._present[row]:
            self._present[row] = False
            self._lengths[self._lists_of[row]] -= 1

    def search(self, row: int) -> list[int]:
        """Return all other indexed sets whose Jaccard similarity to set ``row`` meets the threshold."""
        list_ids = self._lists_of[row]
        min_overlap = self._required[row]
        list_ids = list_ids[self._lengths[list_ids] > 0]
        if self._weights[list_ids].sum() < min_overlap:
            return []
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        prefix_weights = lengths_to_offsets(self._weights[list_ids])
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        split_idx = np.searchsorted(prefix_weights, max_long_weight, "right") - 1
        long_lists = list_ids[:split_idx]
        short_lists = list_ids[split_idx:]

        min_short_overlap = int(min_overlap - prefix_weights[split_idx])
        merged = merge_skip(
            [self._entries(list_id) for list_id in short_lists],
            self._weights[short_lists].tolist(),
            min_short_overlap,
        )
        candidates, overlap = np.array(merged, np.int64).reshape(-1, 2).T
        probes = long_lists[:, None] * len(self._sizes) + candidates
        overlap = overlap + self._weights[long_lists] @ contains(
            self._postings, probes, probes
        )
        is_similar = 100 * overlap >= self._percent * (
            self._sizes[row] + self._sizes[candidates] - overlap
        )
        return candidates[is_similar & (candidates != row)].tolist()

    def _entries(self, list_id: int) -> list[int]:
        rows = self._holders[self._bounds[list_id] : self._bounds[list_id + 1]]
        return rows[self._present[rows]].tolist()

    def _required_overlap(self, row: int, min_set_sizes: np.ndarray) -> float:
        """Return T, the overlap required for the smallest possible matching set, or infinity if none can match.

        A matching set can only appear in posting lists whose minimum set size is at most its own size.
        """
        list_ids = self._lists_of[row]
        size = self._sizes[row]
        list_ids = list_ids[np.argsort(min_set_sizes[list_ids])]
        pair_min_overlaps = -(
            -self._percent * (size + min_set_sizes[list_ids]) // (100 + self._percent)
        )
        min_overlaps = np.maximum(pair_min_overlaps, -(-self._percent * size // 100))
        feasible_overlaps = min_overlaps[
            np.cumsum(self._weights[list_ids]) >= min_overlaps
        ]
        return int(feasible_overlaps[0]) if len(feasible_overlaps) else math.inf


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], min_weight: int
) -> list[tuple[int, int]]:
    """Merge ascending posting lists and return the (entry, total list weight) pairs that reach ``min_weight``."""
    heap = [
        (entries[0], list_id)
        for list_id, entries in enumerate(posting_lists)
        if entries
    ]
    heapify(heap)
    matches = []
    while heap:
        min_entry, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_entry:
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            matches.append((min_entry, weight))
            target = min_entry + 1
        else:
            # Entries smaller than the heap top occur only in the popped lists, whose total weight is below min_weight.
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            if not heap:
                break
            target = heap[0][0]
        for list_id in popped:
            position = bisect_left(posting_lists[list_id], target)
            if position < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][position], list_id))
    return matches
