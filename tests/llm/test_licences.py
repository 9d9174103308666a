import random

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import jobs, licences
from marginbook.llm.licence_templates import NOTICES, TEMPLATES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    plain_words,
    generate_text,
    write_corpus_tables,
)

LICENCE_IDS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FRAGMENTS = [
    "GNU General",
    *"public License license licenses Apache MIT CC by BY-NC émit x".split(),
]


def test_finds_all_occurrences_of_licence_family_names(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        rng.choice(" -_\n").join(rng.choices(FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000) + " GNU General Public License",
        "cc by " * 20_000,
    ]
    rows = collect_by_id(
        jobs.licence_findings(
            spark,
            write_corpus_tables(tmp_path, documents=create_documents_df(spark, texts)),
        )
    )
    for doc_id, text in enumerate(texts):
        words, row = plain_words(text), rows[doc_id]
        phrases = (
            (pos, " ".join(words[pos : pos + size]))
            for size in (2, 4)
            for pos in range(len(words) - size + 1)
        )
        labels_by_pos = {
            pos: LICENCE_IDS_BY_NAME[phrase]
            for pos, phrase in phrases
            if phrase in LICENCE_IDS_BY_NAME
        }
        labels = sorted(set(labels_by_pos.values()))
        expected = (
            len(words),
            len(labels_by_pos),
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
            ",".join(labels),
        )
        assert tuple(row[1:6]) == expected
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )


def test_every_template_matches_its_own_text(spark):
    rows = collect_by_id(
        licences.scan_licences(
            create_documents_df(spark, [template.text for template in TEMPLATES])
        )
    )
    for i, template in enumerate(TEMPLATES):
        assert [
            (match.label, match.score)
            for match in rows[i].matches
            if match.template == i
        ] == [(template.label, 1.0)]


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    texts = [
        "Notice: "
        + notice.replace("any person", "any natural or legal person").replace(
            "files", "pages"
        ),
        notice.replace("without restriction", "with restriction"),
        "hereby granted, free of charge "
        + generate_text(1, 19)
        + " without restriction",
    ]
    rows = collect_by_id(licences.scan_licences(create_documents_df(spark, texts)))
    ((label, _, word_pos, score),) = rows[0].matches
    assert (label, word_pos, score) == ("mit", 3, pytest.approx(28 / 29)) and rows[
        1
    ].matches == rows[2].matches == []


def test_idf_is_computed_over_all_documents(spark):
    corpus = create_documents_df(spark, ["by by", "by cc", "by", None])
    idf = licences.inverse_document_frequencies(corpus, pa.array(["by", "cc", "mit"]))
    assert idf == pytest.approx(np.log([5 / 4, 5 / 2, 5]))


def test_handles_duplicate_rows_empty_inputs_and_invalid_templates(spark):
    rows = licences.scan_licences(
        create_documents_df(spark, ["CC BY"], [(0, "CC BY"), (None, "CC BY")])
    ).collect()
    assert [[match.label for match in row.matches] for row in rows] == [["cc-by"]] * 3
    assert licences.scan_licences(create_documents_df(spark, [])).collect() == []
    assert (
        licences.scan_licences(create_documents_df(spark, [None]), []).first().matches
        == []
    )
    with pytest.raises(ValueError, match="does not hold"):
        licences.scan_licences(
            create_documents_df(spark, []),
            [Template("own", "some text", ("other words",))],
        )
