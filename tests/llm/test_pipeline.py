import pytest

import corpus_pipeline
from marginbook.llm import jobs, packing
from tests.llm.corpus import generate_text, write_corpus_tables, table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS = "item_id long, text string"
QUESTION = generate_text(500, 30)
CLEAN = {doc_id: generate_text(doc_id, 100) for doc_id in range(20)} | {
    20: generate_text(20, 150_000)
}

# The password is a dummy test value.
INJECTED_TEXTS = {
    30: None,
    31: "",
    32: "12 34 !!",
    40: CLEAN[1],
    41: CLEAN[2] + " and a little more",
    50: f"{generate_text(50, 60)} {QUESTION}",
    60: f"{generate_text(60, 40)} password = hunter22 end",
}


def make_document_rows(documents):
    return [
        (doc_id, text, "xx" if doc_id != 5 else None, None, text and len(text) or None)
        for doc_id, text in documents
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = make_document_rows(
        [
            *CLEAN.items(),
            *INJECTED_TEXTS.items(),
            (3, CLEAN[3]),
            (None, generate_text(70, 50)),
        ]
    )
    tables = {
        "documents": table(spark, rows, DOCUMENTS),
        "benchmark": table(spark, [(1, QUESTION)], ITEMS),
    }
    return write_corpus_tables(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("language_id", [30, 31, 32, None]),
        ("near_duplicates", [3, 40, 41]),
        ("decontamination", [50]),
        ("secret_scan", []),
    ],
)
def test_each_stage_handles_edge_cases_and_drops_only_expected_rows(
    large_spark, folder, stage, gone
):
    documents_df = jobs.read_table(large_spark, folder, "documents")
    result_df = dict(corpus_pipeline.STAGES)[stage](large_spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes
    before = documents_df.collect()
    after = result_df.collect()
    assert sorted([row.doc_id for row in after] + gone, key=str) == sorted(
        (row.doc_id for row in before), key=str
    )
    changed = {
        row.doc_id: (row.text, row.n_chars)
        for row in after
        if row.text and row not in before
    }
    redacted_text = f"{generate_text(60, 40)} [SECRET] end"
    assert changed == (
        {60: (redacted_text, len(redacted_text))} if stage == "secret_scan" else {}
    )


def test_pipeline_packs_documents_that_pass_all_stages(spark, folder):
    cleaned_df = table(
        spark,
        make_document_rows(
            [*CLEAN.items(), (60, f"{generate_text(60, 40)} [SECRET] end")]
        ),
        DOCUMENTS,
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        packing.pack_documents(cleaned_df).collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    input_dir = write_corpus_tables(
        tmp_path,
        documents=table(spark, [], DOCUMENTS),
        benchmark=table(spark, [], ITEMS),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
