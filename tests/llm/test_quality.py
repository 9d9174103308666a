import zlib

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import jobs, quality
from marginbook.llm.training import draw_stratified_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    write_corpus_tables,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    text = generate_text(seed, 60)
    return (
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 80,
    )[seed % 3]


TEXTS = [
    (
        generate_corrupted_text(seed)
        if seed % 4 == 0
        else generate_text(seed, 20 + seed % 90)
    )
    for seed in range(400)
]
QUALITY_LABELS = [(seed, int(seed % 4 > 0)) for seed in range(400)]


@pytest.fixture(scope="module")
def network(spark):
    edge_case_labels = [(1, 1), (2, None), (3, 7), (None, 0), (9_999, 0)]
    return quality.fit_quality_model(
        create_documents_df(spark, TEXTS),
        table(spark, QUALITY_LABELS + edge_case_labels, LABELS_SCHEMA),
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, _ in QUALITY_LABELS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    results = []
    for labels in (
        QUALITY_LABELS,
        [
            (doc_id, 1 - label if doc_id in held_out_ids else label)
            for doc_id, label in QUALITY_LABELS
        ],
    ):
        input_dir = write_corpus_tables(
            tmp_path,
            documents=create_documents_df(spark, TEXTS),
            labels=table(spark, labels, LABELS_SCHEMA),
        )
        results.append(collect_by_id(jobs.quality_scores(spark, input_dir)))
    assert results[0] == results[1]
    assert {
        doc_id for doc_id, row in results[0].items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                results[0][doc_id].predicted == label
                for doc_id, label in QUALITY_LABELS
                if doc_id in held_out_ids
            ]
        )
        >= 0.97
    )


def test_gradients_match_finite_differences():
    network = quality.ByteNetwork()
    texts = pa.array([generate_text(1, 70), "short", ""])
    labels = np.array([1, 0, 1])
    network.weights["filters"] = network.weights["filters"].astype(float)
    network.weights["output"] += np.linspace(-0.1, 0.1, quality.HIDDEN_UNITS)

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).mean()

    for name, gradient in network.gradients(texts, labels)[0].items():
        loss_before = compute_loss()
        perturbation = 1e-7 * np.random.default_rng(0).normal(size=gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


@pytest.mark.parametrize("size", [0, 3, 127, 128, 129, 240, 241, 1000])
def test_chunks_cover_every_filter_window(size):
    text = generate_text(size, 300)[:size].encode()
    chunks, _ = quality.split_into_chunks(pa.array(["before", text.decode(), "after"]))
    text_chunks = [bytes(chunk).rstrip(b"\xff") for chunk in chunks[1:-1]]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(
            text[offset : offset + quality.FILTER_BYTES] in chunk
            for chunk in text_chunks
        )
        for offset in range(size)
    )


def test_end_of_long_text_affects_score(spark, network):
    clean_text = generate_text(7, 30_000)
    scores = collect_by_id(
        quality.score_quality(
            create_documents_df(
                spark, [clean_text, clean_text + generate_corrupted_text(3) * 2_000]
            ),
            network,
        )
    )
    assert scores[0].score > 0.7 > scores[1].score


def test_scores_edge_case_and_duplicate_rows(spark, network):
    rows = quality.score_quality(
        create_documents_df(spark, EDGE_CASE_TEXTS, [(0, None), (None, "")]), network
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (0, 1, None)}) == 1
    assert (
        quality.score_quality(create_documents_df(spark, []), network).collect() == []
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    network = quality.fit_quality_model(
        create_documents_df(spark, ["a", None]), table(spark, marks, LABELS_SCHEMA)
    )
    assert network.score(pa.array(["a", "other"])) == pytest.approx([score, score])


def test_stratified_sample_respects_row_and_byte_limits_and_keeps_rare_label(spark):
    rows = [
        (generate_text(seed, 20), "rare" if seed < 3 else "common")
        for seed in range(500)
    ] + [("copy", "common")] * 300
    examples_df = table(
        spark, [*rows, ("x" * 10**5, "rare")], "text string, label string"
    )
    row_limited = draw_stratified_sample(examples_df, 40, 10**4)
    byte_limited = draw_stratified_sample(examples_df, 400, 2_000)
    assert (
        20 <= len(row_limited.texts) <= 40
        and 1_800 <= sum(map(len, byte_limited.texts.to_pylist())) <= 2_000
    )
    assert row_limited.labels.count("rare") == 3 and row_limited.available == {
        "rare": 3,
        "common": 498,
    }
