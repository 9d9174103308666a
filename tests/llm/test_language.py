import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marginbook.llm import jobs, language
from marginbook.llm.chains import Posterior
from marginbook.llm.training import held_out
from tests.llm.corpus import create_documents_df, generate_text, table

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoudgnrßü", "cc": "eiouéçpqrs"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (seed, generate_text(seed, 60, ALPHABETS[lang]), lang)
    for seed, lang in enumerate([*ALPHABETS] * 40)
]


@pytest.fixture(scope="module")
def field(spark):
    edge_case_rows = [
        (200, None, "aa"),
        (201, "123", "digits"),
        (202, "unlabelled", None),
        EXAMPLES[0],
    ]
    return language.fit_language_model(
        table(spark, EXAMPLES + edge_case_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9])
def test_forward_backward_matches_sum_over_all_paths(length):
    rng = np.random.default_rng(length)
    factors = rng.random((length, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((length, 3))
    transition_counts = np.zeros((3, 3))
    for path in map(np.array, itertools.product(range(3), repeat=length)):
        weight = (
            factors[np.arange(length), path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        marginals[np.arange(length), path] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = Posterior(factors, transitions)
    total_weight = marginals[0].sum()
    assert posterior.marginals() == pytest.approx(marginals / total_weight)
    assert posterior.expected_steps() == pytest.approx(transition_counts / total_weight)


@pytest.mark.parametrize("length", [33, 500, 1001])
def test_blockwise_forward_backward_matches_sequential(length):
    rng = np.random.default_rng(length)
    factors = rng.random((length, 4))
    transitions = rng.random((4, 4)) + 30 * np.eye(4)
    forward = factors.copy()
    backward = np.ones_like(factors)
    for pos in range(1, length):
        forward[pos] *= forward[pos - 1] @ transitions / forward[pos - 1].sum()
        backward[-pos - 1] = (
            transitions @ (factors[-pos] * backward[-pos]) / backward[-pos].sum()
        )
    joint = forward * backward
    assert Posterior(factors, transitions).marginals() == pytest.approx(
        joint / joint.sum(axis=1, keepdims=True)
    )


def test_fitted_model_favours_self_transitions(field):
    assert field.languages == list(ALPHABETS)
    assert field.transitions[:3, :3].argmax(axis=1).tolist() == [0, 1, 2]


def test_code_switched_text_is_labelled_word_by_word(spark, field):
    segments = [("aa", 40), ("cc", 15), ("bb", 25)]
    text = " ".join(
        generate_text(900 + num_words, num_words, ALPHABETS[lang])
        for lang, num_words in segments
    )
    (row,) = language.identify_languages(
        create_documents_df(spark, [text]), field
    ).collect()
    assert [run.lang for run in row.runs] == ["aa", "cc", "bb"]
    assert [run.first_word for run in row.runs] == pytest.approx([0, 40, 55], abs=1)
    assert (row.lang, row.score) == ("aa", pytest.approx(0.5, abs=0.03))


def test_long_text_is_scored_without_truncation(spark, field):
    text = (
        generate_text(1, 100_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 300_000, ALPHABETS["bb"])
    )
    (row,) = language.identify_languages(
        create_documents_df(spark, [text]), field
    ).collect()
    assert (row.lang, row.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, field):
    non_alpha_texts = [None, "", " ", "12 + 3", "— … 😀 ²"]
    alpha_texts = ["x", "日本語", "É", "x" * 5_000]
    corpus = create_documents_df(
        spark, non_alpha_texts + alpha_texts, [(0, None), (None, "")]
    )
    rows = language.identify_languages(corpus, field).collect()
    assert len(rows) == 11
    for row in rows:
        if (row.doc_id or 0) < len(non_alpha_texts):
            assert (row.lang, row.score, row.runs) == ("und", 0, [])
        else:
            assert row.lang in ALPHABETS and 0.3 < row.score <= 1


def test_predicts_undetermined_without_training_data(spark):
    assert jobs.predict_languages(table(spark, [], LABELLED_SCHEMA)).collect() == []
    (row,) = jobs.predict_languages(
        table(spark, [(1, "some text", None)], LABELLED_SCHEMA)
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_classifies_held_out_documents_without_label_leakage(spark, larger_sample_dir):
    sample_df = jobs.read_table(spark, larger_sample_dir, "documents")
    mislabelled_df = sample_df.withColumn(
        "lang", when(held_out(), "leak").otherwise(col("lang"))
    )
    rows = (
        jobs.predict_languages(mislabelled_df)
        .filter("held_out")
        .join(sample_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )
