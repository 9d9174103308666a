"""Shared training utilities for the text models: holdout split, bounded stratified sampling and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from marginbook.functions.frames import create_summary_df
from marginbook.functions.lineage import checkpoint
from marginbook.llm.arrays import lengths_to_offsets

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


class Sample(NamedTuple):
    """Sampled texts and their labels, with the number of distinct examples per label before sampling."""

    texts: pa.Array
    labels: list
    available: dict


def draw_stratified_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a deterministic sample of whole texts from ``text, label`` rows, within ``max_rows`` and ``max_bytes``.

    Labels are sampled round-robin so that rare ones are represented. Examples are deduplicated and rows
    with a null label are dropped. The size limit is applied before any text is collected to the driver.
    """
    labeled_df = examples.filter(col("label").isNotNull()).select(
        coalesce("text", lit("")).alias("text"), "label"
    )
    labeled_df = labeled_df.withColumn("lot", xxhash64("text", "label"))
    keys_df = labeled_df.select("label", "lot", octet_length("text").alias("size"))
    keys_df = checkpoint(keys_df.filter(col("size") <= max_bytes).distinct())
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    selected = (
        _prefilter_by_sample_key(keys_df, max_rows)
        .withColumn("turn", rank)
        .orderBy("turn", "lot")
        .take(max_rows)
    )
    selected = selected[
        : np.searchsorted(
            lengths_to_offsets([row["size"] for row in selected]), max_bytes, "right"
        )
        - 1
    ]
    selected_keys_df = create_summary_df(
        labeled_df.sparkSession, [(row["lot"],) for row in selected], "lot long"
    )
    sample = (
        labeled_df.join(broadcast(selected_keys_df), "lot", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    label_counts = {row["label"]: row["count"] for row in selected}
    return Sample(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), label_counts
    )


def _prefilter_by_sample_key(keys_df: DataFrame, target_rows: int) -> DataFrame:
    """Keep about ``target_rows`` of each label's lowest keys to avoid large window partitions. Assumes uniform keys."""
    counts = (
        keys_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(target_rows)
    )
    quantile = col("lot") / 2.0**64 + 0.5
    return keys_df.join(broadcast(counts), "label").filter(
        quantile * col("count") <= target_rows
    )


class Adam:
    """Adam optimizer that updates named weight arrays in place."""

    MOMENTUM, SMOOTHING, GUARD = 0.9, 0.99, 1e-8

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate
            * (1 - self.SMOOTHING**self._steps) ** 0.5
            / (1 - self.MOMENTUM**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            weights = self._weights[name]
            first_moment += (1 - self.MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - self.SMOOTHING) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + self.GUARD)
