import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.functions.frames import create_summary_df
from marginbook.llm.arrays import lengths_to_offsets
from marginbook.llm.components import EDGE_SCHEMA, connected_components
from marginbook.llm.jaccard import find_similarity_components
from marginbook.llm.occurrence_search import (
    label_components,
    count_similar_sets,
    merge_skip,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    generate_text,
    words,
)


def shingles(text, width=5):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label != max_label
            else labels
        )
    return labels


def find_similar_pairs(sets, percent=75):
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def assert_matches_brute_force(spark, texts, width=5, percent=75, **options):
    sets = [shingles(text, width) for text in texts]
    pairs = find_similar_pairs(sets, percent)
    components = reference_connected_components(len(sets), pairs)
    degrees = Counter(itertools.chain(*pairs))
    result = find_similarity_components(
        create_documents_df(spark, texts), width, percent, count_links=True, **options
    )
    expected = [
        (doc_id, len(shingle_set), components[doc_id], degrees[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert sorted(map(tuple, result.collect())) == expected
    return components


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = words(
            rng.randrange(6), rng.randint(0, 2)
        )
    return edited


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 15)), st.integers(1, 4)), max_size=8),
    st.integers(1, 12),
)
@settings(deadline=None)
def test_merge_skip_matches_brute_force_counts(weighted_postings, min_count):
    counts = Counter(
        entry for entries, weight in weighted_postings for entry in [*entries] * weight
    )
    actual = merge_skip(
        [sorted(entries) for entries, _ in weighted_postings],
        [weight for _, weight in weighted_postings],
        min_count,
    )
    assert actual == sorted(item for item in counts.items() if item[1] >= min_count)


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([30, 75, 100]),
)
@settings(max_examples=300, deadline=None)
def test_label_components_matches_brute_force_with_initial_labels(sets, percent):
    initial_labels = np.array(
        [row - 3 if row % 4 == 3 else row for row in range(len(sets))]
    )
    values = np.array([value for shingle_set in sets for value in shingle_set])
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    expected = reference_connected_components(
        len(sets), [*find_similar_pairs(sets, percent), *enumerate(initial_labels)]
    )
    assert (
        label_components(values, offsets, initial_labels, percent).tolist() == expected
    )


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.booleans(),
)
@settings(max_examples=200, deadline=None)
def test_count_similar_sets_includes_duplicates_and_only_cross_pairs_when_bipartite(
    sets, is_bipartite
):
    values = np.array([value for shingle_set in sets for value in shingle_set])
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    copy_counts = np.arange(1, len(sets) + 1)
    expected = [0] * len(sets)
    for i, j in find_similar_pairs(sets, 50):
        if not is_bipartite or i % 2 != j % 2:
            expected[i] += copy_counts[j]
            expected[j] += copy_counts[i]
    probe_rows = np.arange(0, len(sets), 2) if is_bipartite else None
    assert (
        count_similar_sets(values, offsets, copy_counts, 50, probe_rows).tolist()
        == expected
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 85)])
def test_near_threshold_clusters_match_brute_force_across_shards(
    large_spark, width, percent
):
    rng = random.Random(width)
    passage = words(99, 40)
    texts = []
    for cluster_id in range(12):
        members = [words(cluster_id, rng.randint(8, 120)) + passage * (cluster_id % 2)]
        for _ in range(90 if cluster_id == 1 else rng.randint(0, 20)):
            members.append(
                apply_random_edits(rng, rng.choice(members), rng.randint(0, 4))
            )
        texts += map(" ".join, members)
    texts += [" ".join(passage + words(200 + i, i % 12)) for i in range(30)]
    rng.shuffle(texts)
    components = assert_matches_brute_force(
        large_spark, texts, width, percent, shard_shingles=400
    )
    assert 20 < len(set(components)) < len(texts) / 2


def test_handles_exact_threshold_and_edge_case_texts(spark):
    long_doc_words = words(5, 200_000)
    texts = [
        "a b c d e f g h",
        "A  B\tC\nD E F G",
        "q r s t u v w",
        "q r s t u v",
        "two words",
        "words two",
        "É",
        "é",
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        " ".join(long_doc_words),
        " ".join(long_doc_words[20_000:]),
        generate_text(5, 99_000),
    ]
    components = assert_matches_brute_force(spark, texts)
    assert components[:8] == [0, 0, 2, 3, 4, 5, 6, 7] and components[-3:] == [
        26,
        26,
        28,
    ]


def test_deduplicates_ids_and_drops_null_ids(spark):
    text = generate_text(1, 60)
    extra_rows = [(0, text), (1, generate_text(2, 50)), (None, text)]
    rows = find_similarity_components(
        create_documents_df(spark, [text, f"{text} more"], extra_rows)
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 56, 0), (1, 57, 0)]


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert (
        find_similarity_components(
            create_documents_df(spark, []), count_links=count_links
        ).collect()
        == []
    )


def test_connected_components_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(120), 120)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((nodes[40], leaf) for leaf in nodes[41:100]),
        (nodes[100], nodes[101]),
    ]
    labels = dict(
        connected_components(
            create_summary_df(spark, edges * 2, EDGE_SCHEMA), links_per_task=20
        ).collect()
    )
    assert [
        labels.get(node, node) for node in range(120)
    ] == reference_connected_components(120, edges)
