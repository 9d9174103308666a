from dataclasses import replace

import numpy as np
import pytest

from marginbook.llm import jobs, neighbours
from tests.llm.corpus import write_corpus_tables, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, queries, k=5):
    vectors = np.asarray(vectors, np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    neighbours_by_query = {}
    for query in queries:
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        neighbours_by_query[query] = {
            vec_id: scores[vec_id]
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query
        }
    return {
        query: dict(list(ranked.items())[:k])
        for query, ranked in neighbours_by_query.items()
    }


def collect_ranked_neighbours(df):
    neighbours_by_query = {}
    for row in sorted(df.collect()):
        neighbours_by_query.setdefault(row.query_id, {})[row.vec_id] = row.score
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 11, 24])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(radius):
    codes = np.random.default_rng(radius).integers(0, 64, (4, 3_000)).astype(np.uint16)
    index = neighbours.MultiIndex(codes, 6, radius)
    for code in codes.T[:25]:
        distances = np.unpackbits((codes ^ code[:, None]).astype(np.uint8), axis=0).sum(
            axis=0
        )
        rows, actual_distances = index.within_radius(code)
        assert (
            rows.tolist() == np.flatnonzero(distances <= radius).tolist()
            and (actual_distances == distances[rows]).all()
        )


def test_learned_rotations_are_orthogonal_and_quantize_better_than_principal_axes():
    points = np.random.default_rng(0).normal(size=(800, 8)) * np.geomspace(0.1, 3, 8)
    rotation = neighbours.learn_rotations(points, 8)
    assert rotation.T @ rotation == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_recall_against_brute_force_on_uniform_and_clustered_vectors(
    large_spark, spread
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(3_000, 32))
        + spread * rng.normal(size=(30, 32))[rng.integers(30, size=3_000)]
    )
    vectors = table(large_spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    codebook = neighbours.fit_codebook(vectors, sample_rows=500)
    actual = collect_ranked_neighbours(
        neighbours.nearest_neighbours(
            vectors, vectors.filter("vec_id % 25 = 0"), codebook, 5, 700, 50
        )
    )
    expected = brute_force_neighbours(points, range(0, 3_000, 25))
    hits = [
        (query, vec_id)
        for query in expected
        for vec_id in expected[query]
        if vec_id in actual[query]
    ]
    assert (
        len(hits) >= 0.93 * 5 * len(expected) and codebook.radius < 0.45 * codebook.bits
    )
    assert all(
        actual[query][vec_id] == pytest.approx(expected[query][vec_id], abs=1e-14)
        for query, vec_id in hits
    )


def test_retries_query_with_too_few_candidates_in_radius(spark):
    points = np.random.default_rng(2).normal(size=(60, 8))
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    zero_radius_codebook = replace(neighbours.fit_codebook(vectors), radius=0)
    actual = collect_ranked_neighbours(
        neighbours.nearest_neighbours(
            vectors, vectors.filter("vec_id = 3"), zero_radius_codebook
        )
    )
    assert list(actual[3]) == list(brute_force_neighbours(points, [3])[3])


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    points = [
        [1.0, 2.0, 3.0] if i % 3 == 0 else [float(i), -1.0, 0.5] for i in range(300)
    ]
    vectors = table(spark, enumerate(points), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id IN (0, 150)")
    codebook = neighbours.fit_codebook(vectors)
    actual = collect_ranked_neighbours(
        neighbours.nearest_neighbours(vectors, queries, codebook, shard_rows=70)
    )
    assert (list(actual[0]), list(actual[150])) == ([3, 6, 9, 12, 15], [0, 3, 6, 9, 12])


def test_ignores_invalid_vectors_and_deduplicates_rows(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e38, 3e38]),
        (1, [3e38, 3e38]),
        (2, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        (None, [1.0, 0.0]),
    ]
    actual = collect_ranked_neighbours(
        jobs.nearest_embeddings(
            spark,
            write_corpus_tables(
                tmp_path, embeddings=table(spark, rows, VECTORS_SCHEMA)
            ),
        )
    )
    assert actual == {0: {1: pytest.approx(0.5**0.5), 2: -1.0}}


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        jobs.nearest_embeddings(
            spark,
            write_corpus_tables(
                tmp_path, embeddings=table(spark, rows, VECTORS_SCHEMA)
            ),
        ).collect()
        == []
    )
