"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Learned rotations quantize each vector to a binary code. The code is split into substrings, each with its own
hash table. By the pigeonhole principle, two codes within Hamming distance r must nearly match in at least one
substring, so probing the tables retrieves all such codes. Candidates are reranked using the original vectors.

Vectors are hash-partitioned by id into shards and queries into blocks, both of bounded size, and each
(shard, block) pair is processed in one task. Duplicate vectors therefore cause no skew, and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from marginbook.functions.lineage import checkpoint
from marginbook.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from marginbook.llm.groups import (
    GROUP_COLUMN,
    compute_group_count,
    hash_bucket,
    apply_per_group,
)

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, distance long"
ROTATION_STEPS = 20


@dataclass(frozen=True)
class Codebook:
    """Binary quantization parameters, with the Hamming search ``radius`` and its ``recall`` on trial queries."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int
    radius: int
    recall: float = 1.0

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as binary codes, with one row per substring and one column per vector."""
        signs = (unit_vectors - self.centre) @ self.projection > 0
        substrings = signs.reshape(
            len(signs), self.bits // self.substring_bits, self.substring_bits
        )
        return np.ascontiguousarray(
            (substrings @ (1 << np.arange(self.substring_bits))).T, np.uint16
        )


def fit_codebook(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    num_substrings: int = 12,
    substring_bits: int = 12,
    sample_rows: int = 4_096,
    num_trials: int = 256,
) -> Codebook:
    """Fit a codebook on up to ``sample_rows`` of the ``vec_id, embedding`` rows and calibrate its search radius.

    For ``num_trials`` sampled rows, the ``k`` true neighbours in the full dataset are found by brute force.
    The smallest radius that achieves ``target_recall`` on those neighbours is selected.
    """
    if not 1 <= substring_bits <= 16:
        raise ValueError("A substring must have from 1 to 16 bits.")
    bits = num_substrings * substring_bits
    sample = (
        _filter_valid_vectors(vectors)
        .orderBy(xxhash64("vec_id"), "version")
        .limit(sample_rows)
        .toArrow()
    )
    if not sample.num_rows:
        return Codebook(np.zeros(0), np.zeros((0, bits)), substring_bits, bits)
    dimensions = pc.list_value_length(sample["embedding"]).to_numpy()
    sample = sample.filter(dimensions == np.bincount(dimensions).argmax())
    sample = sample.take(np.unique(sample["version"].to_numpy(), return_index=True)[1])
    unit_vectors = Vectors(sample).directions()
    centre = unit_vectors.mean(axis=0)
    codebook = Codebook(
        centre, learn_rotations(unit_vectors - centre, bits), substring_bits, bits
    )

    distances = _distances_to_true_neighbours(
        _filter_valid_vectors(vectors, len(centre)),
        Vectors(sample[:num_trials]),
        codebook,
        k,
    )
    if not len(distances):
        return codebook
    radius = int(np.quantile(distances, target_recall, method="higher"))
    return replace(codebook, radius=radius, recall=float(np.mean(distances <= radius)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    codebook: Codebook,
    k: int = 5,
    shard_rows: int = 2**14,
    block_rows: int = 2**12,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id, rank, vec_id`` and the exact cosine ``score``.

    Both inputs have ``vec_id, embedding`` columns. Self-matches by id are excluded, and ties go to the
    smaller id. Queries with fewer than ``k`` candidates within the radius are retried without a radius limit.
    Rows are dropped if the id is null, or if the vector is null, is all zeros, does not match the codebook's
    dimension, or contains a null or non-finite value. Rows are deduplicated by id. Empty input gives empty output.
    """
    valid_vectors, valid_queries = (
        _filter_valid_vectors(df, len(codebook.centre)) for df in (vectors, queries)
    )
    num_shards = compute_group_count(vectors.count(), shard_rows)

    def search(query_df: DataFrame, radius: int) -> DataFrame:
        num_blocks = compute_group_count(query_df.count(), block_rows)
        shard = hash_bucket(num_shards, "vec_id")
        block = hash_bucket(num_blocks, "vec_id")
        vector_groups = sequence(
            shard * num_blocks, shard * num_blocks + num_blocks - 1
        )
        query_groups = sequence(
            block, block + (num_shards - 1) * num_blocks, lit(num_blocks).cast("long")
        )
        replicated = valid_vectors.select(
            "*", lit(False).alias("asks"), explode(vector_groups).alias(GROUP_COLUMN)
        ).union(query_df.select("*", lit(True), explode(query_groups)))
        return _select_global_top_k(
            apply_per_group(
                replicated,
                num_shards * num_blocks,
                lambda group: _search_shard(group, codebook, radius, k),
                NEIGHBOUR_SCHEMA,
            ),
            k,
        )

    neighbours = checkpoint(search(valid_queries, codebook.radius))
    completed_ids = neighbours.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    retry_queries = checkpoint(valid_queries.join(completed_ids, "vec_id", "left_anti"))
    if not retry_queries.isEmpty():
        completed_results = neighbours.join(
            retry_queries.select(col("vec_id").alias("query_id")),
            "query_id",
            "left_anti",
        )
        neighbours = completed_results.unionByName(search(retry_queries, codebook.bits))
    return neighbours.select("query_id", "rank", "vec_id", "score")


def learn_rotations(centred: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Learn a projection by iterative quantization (ITQ), rotating the principal axes to reduce quantization error.

    If ``bits`` exceeds the vector dimension, several independently initialized rotations are concatenated.
    """
    rng = np.random.default_rng(seed)
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
    projected = centred @ axes
    num_components = axes.shape[1]
    rotations = []
    for _ in range(0, bits, num_components):
        rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotations.append(axes @ rotation)
    return np.hstack(rotations)[:, :bits]


class MultiIndex:
    """An index with one direct-address table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray, substring_bits: int, radius: int):
        self._codes, self._radius = codes, radius
        num_tables, num_rows = codes.shape
        self._table_starts = np.arange(num_tables) << substring_bits
        buckets = (codes + self._table_starts[:, None]).ravel()
        self._rows = np.argsort(buckets, kind="stable") % num_rows
        self._sizes = np.bincount(buckets, minlength=num_tables << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        # The thresholds sum to radius + 1, so a code whose substring distances all reach them is outside the radius.
        thresholds = (radius + 1 + np.arange(num_tables)) // num_tables
        flipped_bits = np.bitwise_count(np.arange(1 << substring_bits))
        self._probed_tables, self._flips = np.nonzero(
            flipped_bits < thresholds[:, None]
        )

    def within_radius(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return exactly the rows within the Hamming radius of ``code``, in row order, and their distances."""
        buckets = (code + self._table_starts)[self._probed_tables] ^ self._flips
        is_candidate = np.zeros(self._codes.shape[1], bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        rows = np.flatnonzero(is_candidate)
        distances = hamming_distance(self._codes.take(rows, axis=1), code)
        in_radius = distances <= self._radius
        return rows[in_radius], distances[in_radius]


def hamming_distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code[:, None]).sum(axis=0, dtype=np.int32)


class Vectors:
    """Double-precision vectors of equal dimension, deduplicated and sorted by id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("vec_id", "ascending"), ("version", "ascending")])
        ids = table["vec_id"].to_numpy()
        first_indices = find_run_offsets(ids)[:-1]
        values = (
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .reshape(len(ids), -1)[first_indices]
            .astype(float)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme values.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.ids, self.norms = ids[first_indices], np.linalg.norm(self.values, axis=1)

    def directions(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(self, rows: np.ndarray, queries: Vectors, query_idx: int) -> np.ndarray:
        """Compute cosine similarities to one query, summing per row so equal vectors score the same at any position."""
        return (self.values[rows] * queries.values[query_idx]).sum(axis=1) / (
            self.norms[rows] * queries.norms[query_idx]
        )


def _search_shard(
    group: pa.Table, codebook: Codebook, radius: int, k: int
) -> dict[str, np.ndarray]:
    """Index one shard and return its top ``k`` neighbours for each query in one block."""
    tables = (group.filter(pc.invert(group["asks"])), group.filter(group["asks"]))
    results = []
    if all(table.num_rows for table in tables):
        shard, block = map(Vectors, tables)
        index = MultiIndex(
            codebook.encode(shard.directions()), codebook.substring_bits, radius
        )
        for query_idx, code in enumerate(codebook.encode(block.directions()).T):
            rows, distances = index.within_radius(code)
            results.append(
                _select_local_top_k(
                    block.ids[query_idx],
                    shard.ids[rows],
                    shard.cosines(rows, block, query_idx),
                    distances,
                    k,
                )
            )
    return _concat_neighbour_columns(results)


def _distances_to_true_neighbours(
    vectors: DataFrame, queries: Vectors, codebook: Codebook, k: int
) -> np.ndarray:
    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            candidates = Vectors(pa.table(batch))
            codes, cosines = (
                codebook.encode(candidates.directions()),
                queries.directions() @ candidates.directions().T,
            )
            per_query = zip(
                queries.ids, cosines, codebook.encode(queries.directions()).T
            )
            results = [
                _select_local_top_k(
                    query_id, candidates.ids, scores, hamming_distance(codes, code), k
                )
                for query_id, scores, code in per_query
            ]
            yield pa.record_batch(_concat_neighbour_columns(results))

    return (
        _select_global_top_k(
            vectors.mapInArrow(brute_force_search, NEIGHBOUR_SCHEMA), k
        )
        .select("distance")
        .toArrow()["distance"]
        .to_numpy()
    )


def _select_local_top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` rows by score, excluding the query. Ids are sorted, so a stable sort breaks ties by id."""
    rows = np.flatnonzero(ids != query_id)
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
    return np.full(len(rows), query_id), ids[rows], scores[rows], distances[rows]


def _concat_neighbour_columns(
    results: list[tuple[np.ndarray, ...]],
) -> dict[str, np.ndarray]:
    empty_columns = (
        np.zeros(0, dtype) for dtype in (np.int64, np.int64, float, np.int64)
    )
    return dict(
        zip(
            ("query_id", "vec_id", "score", "distance"),
            map(np.concatenate, zip(empty_columns, *results)),
        )
    )


def _select_global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies the rank limit before the shuffle, so groups stay small."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero, null-free vector, of size ``dimensions`` if given.

    Spark sorts NaN above infinity, so checking a vector's minimum and maximum detects any non-finite value.
    """
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", xxhash64("embedding").alias("version")
    )
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = array_size(array_compact("embedding")) == array_size("embedding")
    df = df.filter(
        col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )
    return (
        df if dimensions is None else df.filter(array_size("embedding") == dimensions)
    )
