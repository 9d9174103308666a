"""All keys, tokens and passwords in this file are dummy test values."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marginbook.llm import jobs, randomness, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_physical_plan,
    generate_text,
    write_corpus_tables,
)

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "ſecret",
        "toKen",
        "token=",
        "secret: ",
    ),
    *("=", ":", " ", " ", '"', "'", "\n", "é", "😀", "abc", "x.y-z+1"),
    *("AKIA", "ABCDEFGH12", "0123456789ab", "deadbeef" * 2),
]
NON_SECRET_TEXTS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountSettingsFromDatabase",
    "AbstractSingletonProxyFactoryBean2",
    "the-quick-brown-fox-story-part-2",
    "MAXIMUM_NUMBER_OF_RETRIES_EXCEEDED",
    "/usr/local/share/applications/editor",
    "20250101120000123456789",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1b2A1b2A1b2A1b2A1b2A1b2A1b2A1b2",
    "-" * 60,
]


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        [
            match
            for match in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    sorted_spans = sorted(
        (match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )
    return list(map(len, matches_by_kind)), [
        f"{secret_scan.SECRET_KINDS[kind]}:{start}:{end}"
        for start, kind, end in sorted_spans
    ]


def random_key(seed, alphabet=randomness.BASE62, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_secret_patterns_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "token=12345",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
    ]
    texts += [
        generate_text(1, 200_000) + " é secret=at-the-end",
        "é token=abcdef " * 5_000,
    ]
    result_df = jobs.secret_findings(
        spark,
        write_corpus_tables(tmp_path, documents=create_documents_df(spark, texts)),
    )
    rows = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        counts, spans = reference_secret_spans(text or "")
        assert list(rows[doc_id][1:5]) == [
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span and not span.startswith("random")
        ] == spans
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_randomness_statistics_match_their_definitions(spark):
    alphabets = {encoding.alphabet: encoding.name for encoding in randomness.ENCODINGS}
    keys = [random_key(1, alphabet, 200) + alphabet for alphabet in alphabets]
    rows = collect_by_id(
        create_documents_df(spark, keys).select(
            "doc_id", randomness.run_randomness_tests(col("text")).alias("tested")
        )
    )
    for doc_id, (key, alphabet) in enumerate(zip(keys, alphabets)):
        size, n_pairs, stats = len(alphabet), len(key) - 1, rows[doc_id].tested
        chi_squared = sum(
            (Counter(key)[symbol] - len(key) / size) ** 2 / (len(key) / size)
            for symbol in alphabet
        )
        ranks = np.array([alphabet.index(symbol) for symbol in key]) - (size - 1) / 2
        n_runs = 1 + np.count_nonzero(np.diff(ranks > 0))
        assert stats.encoding["name"] == alphabets[alphabet]
        assert stats.uniformity == pytest.approx(
            (chi_squared - size + 1) / (2 * (size - 1) * n_pairs / len(key)) ** 0.5
        )
        assert stats.runs == pytest.approx(
            (n_runs - 1 - n_pairs / 2) / (n_pairs / 4) ** 0.5
        )
        assert stats.serial == pytest.approx(
            ranks[1:] @ ranks[:-1] / np.var(np.arange(size)) / n_pairs**0.5
        )


def test_detects_random_keys_and_ignores_ordinary_tokens(spark):
    alphabets = [
        encoding.alphabet for encoding in randomness.ENCODINGS if encoding.prior == 1
    ]
    keys = [random_key(seed, alphabet) for alphabet in alphabets for seed in range(40)]
    rows = collect_by_id(
        secret_scan.find_secrets(
            create_documents_df(
                spark, [f"é {token}." for token in keys + NON_SECRET_TEXTS]
            )
        )
    )
    detected_spans = [
        [span[1:] for span in rows[doc_id].spans] for doc_id in range(len(rows))
    ]
    assert detected_spans[: len(keys)].count([(2, 42)]) >= 0.95 * len(keys) and not any(
        detected_spans[len(keys) :]
    )


def test_p_value_decreases_with_key_length_and_threshold_corrects_for_multiple_testing(
    spark,
):
    keys_df = create_documents_df(
        spark, [random_key(3, length=length) for length in (20, 32, 64)]
    )
    p_values = collect_by_id(
        keys_df.select("doc_id", randomness.ordinary_text_p_value(col("text")))
    )
    assert 0.05 > p_values[0][1] > 10 * p_values[1][1] > 100 * p_values[2][1]
    families = ([0.008], [0.008, 0.9], [0.004, 0.006, 0.9])
    thresholds_df = spark.range(1).select(
        *(
            randomness.benjamini_hochberg_threshold(lit(family), 0.01)
            for family in families
        )
    )
    assert tuple(thresholds_df.first()) == (0.008, None, 0.006)


def test_redaction_merges_overlapping_spans_and_preserves_rows_and_columns(spark):
    text = f'😀 token = "{random_key(1, "0123456789abcdef")}" and {random_key(2)}, done'
    documents_df = create_documents_df(
        spark, [text, *EDGE_CASE_TEXTS], [(0, text), (None, "password: hunter22")]
    )
    redacted_df = secret_scan.redact_secrets(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = ["[SECRET]", *['😀 [SECRET]" and [SECRET], done'] * 2, *EDGE_CASE_TEXTS]
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == expected
    assert secret_scan.find_secrets(create_documents_df(spark, [])).collect() == []


def test_redacts_every_checksum_in_long_list(spark):
    line_numbers = range(30_000)
    text = "".join(
        f"{hashlib.md5(str(line).encode()).hexdigest()} é{line}\n"
        for line in line_numbers
    )
    (row,) = secret_scan.redact_secrets(create_documents_df(spark, [text])).collect()
    assert row.text.splitlines() == [f"[SECRET] é{line}" for line in line_numbers]
