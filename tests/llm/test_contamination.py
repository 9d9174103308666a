import random

import pytest

from marginbook.llm import contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    plain_words,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id string, text string"


def reference_coverage(text, item, window, slop):
    doc_words = plain_words(text)
    item_words = plain_words(item)
    covered = set()
    for phrase_start in range(max(len(item_words) - window + 1, bool(item_words))):
        phrase = item_words[phrase_start : phrase_start + window]
        for start in range(-slop, len(doc_words) + slop):
            slop_windows = (
                doc_words[max(pos - slop, 0) : pos + slop + 1]
                for pos in range(start, start + len(phrase))
            )
            if all(
                word in candidates for word, candidates in zip(phrase, slop_windows)
            ):
                covered |= set(
                    range(max(start, 0), min(start + len(phrase), len(doc_words)))
                )
    return covered


@pytest.mark.parametrize("slop", [0, 1])
def test_phrase_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)

    def generate_random_text(max_tokens):
        return " ".join(
            rng.choices(["a", "B", "c,", "é", "d-e"], k=rng.randint(0, max_tokens))
        )

    texts = [generate_random_text(50) for _ in range(60)] + EDGE_CASE_TEXTS
    items = [(f"item{i}", generate_random_text(9)) for i in range(20)]
    contamination.build_index(
        create_documents_df(spark, texts), segment_bytes=400
    ).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    rows = collect_by_id(
        contamination.match_phrases(
            index, table(spark, items, ITEMS_SCHEMA), 5, slop, block_bytes=400
        )
    )
    for doc_id, document in enumerate(texts):
        actual = {
            (match.item_id, match.exact, pos)
            for match in rows[doc_id].matches
            for pos in range(match.start, match.end)
        }
        assert rows[doc_id].n_words == len(plain_words(document))
        assert actual == {
            (item_id, allowed_slop == 0, pos)
            for item_id, item in items
            for allowed_slop in {0, slop}
            for pos in reference_coverage(document, item, 5, allowed_slop)
        }


def test_threshold_is_five_percent_and_windows_do_not_span_documents(spark):
    item_words = generate_text(1, 13).split()
    passage = " ".join(item_words)
    long_text = generate_text(4, 700_000)
    texts = [
        f"{generate_text(2, 247)} {passage}",
        f"{generate_text(3, 248)} {passage}",
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
    ]
    corpus = (
        create_documents_df(spark, [*texts, f"{long_text} {passage.upper()}!", None])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    rows = collect_by_id(
        contamination.find_contamination(
            corpus, table(spark, [("a", passage), ("b", passage)], ITEMS_SCHEMA)
        )
    )
    assert [(rows[doc_id].n_hit, rows[doc_id].contaminated) for doc_id in range(6)] == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
        (13, False),
        (0, False),
    ]


def test_handles_duplicates_and_null_ids_in_documents_and_items(spark):
    items = table(
        spark,
        [
            ("a", "one two"),
            ("a", "one two"),
            (None, "three"),
            ("b", None),
            ("c", "..."),
        ],
        ITEMS_SCHEMA,
    )
    corpus = create_documents_df(
        spark, ["one two three four"], [(0, "one two three four"), (None, "three")]
    )
    rows = collect_by_id(contamination.find_contamination(corpus, items))
    assert list(map(tuple, rows[0].matches)) == [(0, 2, "a", True), (2, 3, None, True)]
    assert (rows[0].n_words, rows[0].n_hit, rows[None].n_hit) == (4, 3, 1)


def test_deduplicates_large_match_list_for_duplicate_doc_id(spark):
    text = "yes no " * 60_000
    items = table(spark, [(None, "yes")], ITEMS_SCHEMA)
    (row,) = contamination.find_contamination(
        create_documents_df(spark, [text], [(0, text + "yes")]), items
    ).collect()
    assert [match.start for match in row.matches] == list(range(0, 120_001, 2))
    assert (row.n_words, row.n_hit) == (120_001, 60_001)


def test_no_documents_or_no_items(spark):
    assert (
        contamination.find_contamination(
            create_documents_df(spark, []), table(spark, [("a", "one")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    rows = contamination.find_contamination(
        create_documents_df(spark, ["one", ""]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, [], 0, False), (1, 0, [], 0, False)]
