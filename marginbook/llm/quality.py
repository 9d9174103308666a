"""Document quality classifier: a byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a hidden
layer. The probability is computed from the mean hidden activation across chunks, so each part of a text is
weighted by its length, and a text much longer than any training example scores like a similar short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    offsets_to_row_indices,
)
from marginbook.llm.texts import select_id_and_text, map_texts
from marginbook.llm.training import Adam, Sample, draw_stratified_sample

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_BYTES = 4
FILTERS, HIDDEN_UNITS = 32, 32
PADDING = 0xFF  # Never occurs in valid UTF-8.
CHUNKS_IN_CACHE = 24

TEXTS_PER_LABEL_AND_STEP = 12
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
    steps: int = 250,
) -> ByteNetwork:
    """Train a classifier on ``doc_id, text`` rows and their ``doc_id, quality`` labels (1 = good, 0 = bad).

    Training uses a sample of whole texts limited by ``max_rows`` and ``max_bytes``. Other label values, including
    null, and labels without a matching document are ignored; a text with both labels is used for both classes.
    If either class has no examples, every text gets the same score: the smoothed fraction of good examples.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    examples = select_id_and_text(documents).join(
        checkpoint_and_measure(valid_labels.distinct()).rows, "doc_id"
    )
    return ByteNetwork().fit(
        draw_stratified_sample(examples, max_rows, max_bytes), steps
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is good, for each ``doc_id, text`` row.

    Texts are never truncated, and a null text is scored as an empty string. Rows are scored independently
    without a shuffle, so null and duplicate ids are preserved. Empty input produces empty output.
    """
    return map_texts(
        documents,
        lambda ids, texts: {"doc_id": ids, "score": network.score(texts)},
        "doc_id long, score double",
    )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's row offsets into it.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    data, offsets = from_binary_array(texts)
    sizes = np.diff(offsets)
    max_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = 1 + -(-max_starts // CHUNK_STRIDE)
    chunk_offsets = lengths_to_offsets(counts)
    text_idx = offsets_to_row_indices(chunk_offsets)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        max_starts[text_idx],
    )
    padded = np.concatenate([data, np.full(CHUNK_BYTES, PADDING, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_idx, None]] = PADDING
    return chunks, chunk_offsets


class Activations(NamedTuple):
    """Activations after max pooling: ``centred`` and ``hidden`` per chunk, ``summary`` and ``probability`` per text."""

    centred: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probability: np.ndarray


class ByteNetwork:
    """Byte-level CNN. Convolution over one-hot bytes is computed as a sum of table lookups, one per filter tap."""

    def __init__(self, seed: int = 0):
        self._random = rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.5, (FILTER_BYTES, 256, FILTERS)).astype(
                np.float32
            ),
            "centre": np.zeros(FILTERS),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            "hidden_bias": np.zeros(HIDDEN_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = split_into_chunks(texts)
        pooled = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._convolve(chunks)]
        )
        return self._combine(pooled, offsets).probability

    def fit(self, sample: Sample, steps: int) -> ByteNetwork:
        """Minimize cross-entropy on class-balanced batches, then correct the output bias for the class prior."""
        labels = np.array(sample.labels)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            optimizer = Adam(self.weights)
            for step in range(steps):
                batch = np.concatenate(
                    [
                        self._random.choice(rows, TEXTS_PER_LABEL_AND_STEP)
                        for rows in class_indices
                    ]
                )
                gradients, centred = self.gradients(
                    sample.texts.take(batch), labels[batch]
                )
                for name in ("hidden", "output"):
                    gradients[name] += WEIGHT_DECAY * self.weights[name]
                optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
                self.weights["centre"] += centred.mean(axis=0) / min(step + 1, 20)
        n_bad, n_good = (sample.available.get(label, 0) + 1 for label in (0, 1))
        self.weights["output_bias"] += math.log(n_good / n_bad)
        return self

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean cross-entropy and each chunk's centred, max-pooled features."""
        chunks, offsets = split_into_chunks(texts)
        maxima = [
            (feature_maps.max(axis=0), feature_maps.argmax(axis=0))
            for feature_maps in self._convolve(chunks)
        ]
        pooled, max_idx = (np.concatenate(part) for part in zip(*maxima))
        centred, hidden, mean_hidden, probability = self._combine(pooled, offsets)

        grad_logit = (probability - labels) / len(labels)
        grad_hidden = np.outer(
            (grad_logit / np.diff(offsets))[offsets_to_row_indices(offsets)],
            self.weights["output"],
        ) * (hidden > 0)
        grad_pooled = grad_hidden @ self.weights["hidden"].T
        grad_taps = []
        for tap in range(FILTER_BYTES):
            flat_idx = np.take_along_axis(chunks, max_idx + tap, axis=1).astype(
                int
            ) * FILTERS + np.arange(FILTERS)
            grad_taps.append(
                np.bincount(
                    flat_idx.ravel(), grad_pooled.ravel(), 256 * FILTERS
                ).reshape(256, FILTERS)
            )
        gradients = {
            "filters": np.stack(grad_taps),
            "hidden": centred.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logit @ mean_hidden,
            "output_bias": grad_logit.sum(keepdims=True),
        }
        return gradients, centred

    def _convolve(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield feature maps of shape (position, chunk, filter), in blocks sized to fit the CPU cache."""
        filters = self.weights["filters"]
        n_positions = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), CHUNKS_IN_CACHE):
            block = np.ascontiguousarray(
                chunks[start : start + CHUNKS_IN_CACHE].T, np.intp
            )
            feature_maps = filters[0].take(block[:n_positions], axis=0)
            for tap in range(1, FILTER_BYTES):
                feature_maps += filters[tap].take(
                    block[tap : tap + n_positions], axis=0
                )
            yield feature_maps

    def _combine(self, pooled: np.ndarray, offsets: np.ndarray) -> Activations:
        weights = self.weights
        centred = pooled - weights["centre"]
        # Use einsum rather than matmul so a row's floating-point rounding does not depend on the rest of its batch.
        hidden = np.maximum(
            np.einsum("cf,fh->ch", centred, weights["hidden"]) + weights["hidden_bias"],
            0,
        )
        mean_hidden = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        logit = (mean_hidden * weights["output"]).sum(axis=1) + weights["output_bias"]
        return Activations(centred, hidden, mean_hidden, 0.5 + 0.5 * np.tanh(logit / 2))
