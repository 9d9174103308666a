"""Cross-document passage deduplication using content-defined chunking.

Texts are split at the local minima of a gear rolling hash. Boundaries depend only on the surrounding
bytes, so a passage produces the same chunks wherever it occurs, and an insertion affects only the
adjacent chunks. Chunks are compared by digest, so the comparison shuffles only digests and offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from marginbook.functions.lineage import checkpoint
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.llm.arrays import from_binary_array, find_run_offsets, mix64
from marginbook.llm.columns import replace_spans
from marginbook.llm.texts import (
    hash_byte_slices,
    map_texts,
    text_checksum,
    compute_text_checksums,
)

CHUNK_SCHEMA = "doc_id long, version long, digest long, start int, end int"

# A byte is shifted out of a 16-bit gear hash after 16 more bytes, so the window size is 16.
GEAR = mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW = 16


def remove_repeated_passages(
    documents: DataFrame, min_chars: int = 128, radius: int = 16
) -> DataFrame:
    """Remove from each ``doc_id, text`` row the passages that also occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, the spans ``shared`` with any other document, the ``removed`` spans
    (both in code points of the original text), and their total lengths ``n_shared`` and ``n_removed``. A run of
    duplicate chunks must be at least ``min_chars`` long, so common phrases are kept. Roughly one chunk at each end
    of a passage is also kept, because its boundaries depend on the surrounding text.

    Duplicates within a document are kept. A run of one or two repeated words is removed however long it is, provided
    an earlier document contains ``min_chars`` of it. Rows with a null id or a null or empty text are unchanged.
    All rows are returned, including duplicates, and rows with the same id are not deduplicated against each other.
    """
    texts_df = documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), text_checksum()
    )
    passages = checkpoint_and_measure(
        find_repeated_passages(documents, min_chars, radius)
    ).rows
    spans = {name: coalesce(name, array()) for name in ("shared", "removed")}
    return texts_df.join(passages, ["doc_id", "version"], "left").select(
        "doc_id",
        replace_spans(col("text"), spans["removed"], "").alias("text"),
        *(column.alias(name) for name, column in spans.items()),
        *(_total_length(column).alias(f"n_{name}") for name, column in spans.items()),
    )


def find_repeated_passages(
    documents: DataFrame, min_chars: int = 128, radius: int = 16
) -> DataFrame:
    """Return ``doc_id, version, shared, removed`` for each text that shares a passage with another document."""
    chunks = chunk_by_content(
        documents.filter(col("doc_id").isNotNull()), min_chars, radius
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    # Checkpointing forces a new shuffle on this side of the join, so Spark can split a hot digest's skewed partition.
    shared_digests = checkpoint(doc_id_ranges.filter("keeper < last").drop("last"))
    span = struct("start", "end", (col("doc_id") > col("keeper")).alias("is_later"))
    repeats_df = (
        chunks.join(shared_digests, "digest")
        .groupBy("doc_id", "version")
        .agg(collect_list(span).alias("repeats"))
    )
    return repeats_df.select(
        "doc_id",
        "version",
        _find_long_runs(col("repeats"), min_chars).alias("shared"),
        _find_long_runs(
            F.filter("repeats", lambda chunk: chunk.is_later), min_chars
        ).alias("removed"),
    ).filter(size("shared") > 0)


def chunk_by_content(
    documents: DataFrame, min_chars: int = 128, radius: int = 16
) -> DataFrame:
    """Split each text into contiguous chunks of about ``2 * radius`` bytes, with offsets in code points.

    Consecutive identical chunks are merged. Once a run reaches ``min_chars``, its digest no longer depends on the
    number of chunks, since it contains every passage of that length that a longer run does.
    """
    if radius < 4:
        raise ValueError(
            "The reach must be at least 4 bytes, the length of the longest character."
        )

    def chunk_texts(ids: pa.Array, texts: pa.Array) -> dict:
        data, offsets = from_binary_array(texts)
        boundaries = np.union1d(find_chunk_boundaries(texts, radius), offsets)
        text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        continuations = np.flatnonzero((data & 0xC0) == 0x80)
        char_boundaries, char_offsets = (
            pos - np.searchsorted(continuations, pos) for pos in (boundaries, offsets)
        )
        digests = hash_byte_slices(data, boundaries)
        run_offsets = find_run_offsets(text_idx, digests)
        text_idx = text_idx[run_offsets[:-1]]
        digests = digests[run_offsets[:-1]]
        char_boundaries = char_boundaries[run_offsets]
        return {
            "doc_id": ids.take(text_idx),
            "version": compute_text_checksums(texts)[text_idx],
            "digest": (
                digests ^ mix64(np.minimum(np.diff(char_boundaries), min_chars))
            ).view(np.int64),
            "start": (char_boundaries[:-1] - char_offsets[text_idx]).astype(np.int32),
            "end": (char_boundaries[1:] - char_offsets[text_idx]).astype(np.int32),
        }

    return map_texts(documents, chunk_texts, CHUNK_SCHEMA)


def find_chunk_boundaries(texts: pa.Array, radius: int) -> np.ndarray:
    """Return the byte offsets at which the hash is the minimum within ``radius`` bytes on either side.

    Word starts have the highest priority and UTF-8 continuation bytes the lowest. All tied positions become
    boundaries, so periodic text is split at each period. Texts are padded with spaces so that their boundaries
    do not depend on adjacent texts.
    """
    padding = radius + GEAR_WINDOW
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(" " * padding, texts, " " * padding, "")
    )
    is_blank = data <= 0x20
    penalty = ((data & 0xC0) == 0x80).view(np.uint8) + 1
    penalty[1:] -= is_blank[:-1] & ~is_blank[1:]
    rank = (penalty.astype(np.uint32) << 16) | gear_hashes(data)

    window_min, width = rank, 1
    while width < radius:
        step = min(width, radius - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    centre = rank[radius:-radius]
    boundaries = radius + np.flatnonzero(
        (centre <= window_min[: -radius - 1]) & (centre <= window_min[radius + 1 :])
    )

    text_idx = np.searchsorted(offsets, boundaries, "right") - 1
    is_interior = (boundaries > offsets[text_idx] + padding) & (
        boundaries < offsets[text_idx + 1] - padding
    )
    return (boundaries - (2 * text_idx + 1) * padding)[is_interior]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by repeatedly doubling the window."""
    hashes, window = GEAR.take(data), 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _find_long_runs(chunks: Column, min_chars: int) -> Column:
    """Merge adjacent chunks by dropping their shared boundaries, and return the runs of at least ``min_chars``."""
    starts = chunks.getField("start")
    ends = chunks.getField("end")
    runs = zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(runs, lambda run: run.end - run.start >= min_chars)


def _total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
