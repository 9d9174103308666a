"""Word shingle sets for texts, and a cheap lower bound on the number of shingles unique to each document."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from marginbook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)
from marginbook.llm.groups import GROUP_COLUMN, compute_group_count, apply_per_group
from marginbook.llm.texts import (
    NON_BLANKS,
    hash_byte_slices,
    map_texts,
    split_words,
    compute_text_checksums,
)

POSTINGS_PER_GROUP = 2**20
POSTED_SLICE_BYTES = 2 * 2**20


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, in a flat array with per-text offsets.

    Words are split on ASCII whitespace and A-Z is lowercased. Fewer than ``width`` words form a single shingle.
    """
    words = split_words(texts, NON_BLANKS)
    n_words = np.diff(words.bounds)
    padding = np.maximum(width - n_words, 0)
    hashes = np.insert(
        hash_byte_slices(*from_binary_array(words.values)),
        np.repeat(words.bounds[1:], padding),
        0,
    )
    rolling_hashes = hashes[: len(hashes) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[shift : shift + len(rolling_hashes)]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    run_offsets = find_run_offsets(shingles, offsets_to_row_indices(offsets))
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    def build_sets(ids: pa.Array, texts: pa.Array) -> dict:
        shingles, offsets = hashed_shingles(texts, width)
        return {
            "doc_id": ids,
            "shingles": to_list_array(offsets, shingles.view(np.int64)),
        }

    return map_texts(documents, build_sets, "doc_id long, shingles array<long>")


def set_digests(documents: DataFrame, width: int) -> DataFrame:
    """Return the size and 128-bit digest of each row's shingle set, with the text checksum as ``version``."""

    def compute_digests(ids: pa.Array, texts: pa.Array) -> dict:
        shingles, offsets = hashed_shingles(texts, width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return {
            "doc_id": ids,
            "version": compute_text_checksums(texts),
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }

    return map_texts(
        documents,
        compute_digests,
        "doc_id long, version long, n_shingles long, digest binary",
    )


def count_unique_shingles(
    documents: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``doc_id, private``: a lower bound on the number of shingles that occur only in that document.

    The bound always holds: only the lowest ``sample_fraction`` of the hash range is counted, and collisions between
    the 32-bit fingerprints in a group can only lower the count. Each slice emits at most two postings per shingle,
    enough to mark it as shared, so frequent shingles do not skew a group. Each posting takes six bytes.
    """
    n_groups = compute_group_count(
        int(total_shingles * sample_fraction), POSTINGS_PER_GROUP
    )

    def emit_postings(ids: pa.Array, texts: pa.Array) -> dict:
        shingles, offsets = hashed_shingles(texts, width)
        sampled = np.flatnonzero((shingles >> 32) < int(sample_fraction * 2**32))
        sampled = sampled[np.argsort(shingles[sampled])]
        sampled = np.delete(
            sampled, 2 + np.flatnonzero(shingles[sampled[2:]] == shingles[sampled[:-2]])
        )
        shingles = shingles[sampled]
        doc_ids = ids.to_numpy()[offsets_to_row_indices(offsets)[sampled]]
        return _batch_postings(
            (shingles >> 32).astype(np.int64) % n_groups,
            doc_ids,
            marks=shingles.astype(np.uint32),
        )

    def filter_unique(postings: pa.Table) -> dict:
        fingerprints, _ = from_binary_array(postings["marks"], np.uint32)
        order = np.argsort(fingerprints)
        run_offsets = find_run_offsets(fingerprints[order])
        doc_ids = np.sort(
            _holders(postings)[order[run_offsets[:-1][np.diff(run_offsets) == 1]]]
        )
        return _batch_postings((mix64(doc_ids) % n_groups).astype(np.int64), doc_ids)

    def count_per_doc(postings: pa.Table) -> dict:
        return dict(
            zip(
                ("doc_id", "private"), np.unique(_holders(postings), return_counts=True)
            )
        )

    schema = f"`{GROUP_COLUMN}` long, high long, lows binary"
    postings_df = map_texts(
        documents, emit_postings, f"{schema}, marks binary", POSTED_SLICE_BYTES
    )
    return apply_per_group(
        apply_per_group(postings_df, n_groups, filter_unique, schema),
        n_groups,
        count_per_doc,
        "doc_id long, private long",
    )


def _batch_postings(
    group_ids: np.ndarray, doc_ids: np.ndarray, **payloads: np.ndarray
) -> dict:
    """Pack postings into one row per group and document id prefix (all but the low 16 bits)."""
    high_bits = doc_ids >> 16
    order = np.lexsort((high_bits, group_ids))
    run_offsets = find_run_offsets(group_ids[order], high_bits[order])
    first_idx = order[run_offsets[:-1]]
    columns = {"lows": doc_ids.astype(np.uint16), **payloads}
    blobs = {
        name: to_binary_array(run_offsets, values[order])
        for name, values in columns.items()
    }
    return {GROUP_COLUMN: group_ids[first_idx], "high": high_bits[first_idx], **blobs}


def _holders(postings: pa.Table) -> np.ndarray:
    low_bits, offsets = from_binary_array(postings["lows"], np.uint16)
    return np.repeat(postings["high"].to_numpy() << 16, np.diff(offsets)) | low_bits
