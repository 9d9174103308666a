"""Reading whole texts inside tasks: in slices of bounded size, as bytes, as words and as hashes."""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from marginbook.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    slice_by_budget,
    mix64,
)
from marginbook.llm.groups import map_batches

SLICE_BYTES = 2**20
MAX_VECTORIZED_HASH_BYTES = 96
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(ascii_members: str) -> bytes:
    """A byte translation that lower-cases A-Z and blanks the ASCII characters that are not part of words."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if byte >= 0x80 or chr(byte) in ascii_members else 0x20 for byte in lowered
    )


NON_BLANKS = bytes(range(256)).lower()
LETTERS = build_translation_table(string.ascii_lowercase)
LETTERS_AND_DIGITS = build_translation_table(string.ascii_lowercase + string.digits)


class Words(NamedTuple):
    """The words of several texts end to end; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.StringArray
    bounds: np.ndarray


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, with a missing text as an empty one."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ids and texts of ``id_and_text`` rows, about ``budget`` bytes at a time. No text is ever cut."""
    for batch in batches:
        for portion in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), budget
        ):
            yield batch["doc_id"][portion], batch["text"][portion]


def map_texts(
    documents: DataFrame,
    work: Callable[[pa.Array, pa.Array], dict],
    schema: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work(ids, texts)``, which returns the schema's columns by name, to every slice of documents."""

    def over_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_slices(batches, budget):
            yield pa.record_batch(work(ids, texts))

    return map_batches(select_id_and_text(documents), over_slices, schema)


def to_string_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def text_checksum() -> Column:
    """A checksum that tells different texts under one ``doc_id`` apart; ``text_versions`` is the same in a task."""
    return crc32(coalesce(col("text").cast("string"), lit(""))).alias("version")


def compute_text_checksums(texts: pa.Array) -> np.ndarray:
    data, bounds = from_binary_array(texts)
    return np.array(
        [zlib.crc32(data[start:end]) for start, end in pairwise(bounds)], np.int64
    )


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Translate the texts by one of the rules above and split them at ASCII white space."""
    data, bounds = from_binary_array(texts)
    parts = pc.ascii_split_whitespace(
        to_string_array(data.tobytes().translate(rule), bounds)
    )
    letters, part_bounds = from_binary_array(parts.values)
    filled = part_bounds[1:] > part_bounds[:-1]
    words = to_string_array(letters, np.append(part_bounds[:-1][filled], len(letters)))
    return Words(words, lengths_to_offsets(filled)[parts.offsets.to_numpy()])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each position and the end, the next eight bytes as one number. ``LOW_BYTES[n]`` masks the first n."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_byte_slices(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each piece of the bytes. Short pieces are digested together, eight bytes a step."""
    eight_at = sliding_uint64_view(data)
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    digests = mix64(
        eight_at[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    unfinished = np.flatnonzero((lengths > 8) & (lengths <= MAX_VECTORIZED_HASH_BYTES))
    for done in range(8, MAX_VECTORIZED_HASH_BYTES, 8):
        left = lengths[unfinished] - done
        following = (
            eight_at[starts[unfinished] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        digests[unfinished] = mix64(mix64(digests[unfinished]) ^ following)
        unfinished = unfinished[left > 8]
    for piece in np.flatnonzero(lengths > MAX_VECTORIZED_HASH_BYTES):
        digests[piece] = xxhash.xxh3_64_intdigest(
            data[bounds[piece] : bounds[piece + 1]]
        )
    return digests
