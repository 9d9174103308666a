import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marginbook.llm import substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

ACCENTED_ALPHABET = "aeiouéßñ日😀klmnrst"


def split_into_chunks(text):
    data = (text or "").encode()
    boundaries = [
        0,
        *substrings.find_chunk_boundaries(pa.array([text or ""]), 16),
        len(data),
    ]
    pieces = [
        data[start:end].decode()
        for start, end in itertools.pairwise(boundaries)
        if start < end
    ]
    return [(period, "".join(run)) for period, run in itertools.groupby(pieces)]


def chunks_of(text):
    return [chunk for _, chunk in split_into_chunks(text)]


def brute_force_deduplicate(texts, min_chars=128):
    seen_keys = set()
    for text in texts:
        chunks = [
            ((period, min(len(chunk), min_chars)), chunk)
            for period, chunk in split_into_chunks(text)
        ]
        grouped_by_seen = itertools.groupby(
            chunks, lambda keyed_chunk: keyed_chunk[0] in seen_keys
        )
        runs = [
            (seen, "".join(chunk for _, chunk in run)) for seen, run in grouped_by_seen
        ]
        yield text and "".join(
            run for seen, run in runs if not (seen and len(run) >= min_chars)
        )
        seen_keys.update(key for key, _ in chunks)


def test_vectorized_gear_hashes_match_rolling_hash():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            ((rolling_hashes[-1] << 1) + int(substrings.GEAR[byte])) % 2**16
        )
    assert substrings.gear_hashes(data).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 2_000, ACCENTED_ALPHABET)
    before = chunks_of(text)
    after = chunks_of(f"A new start. {text[:5_000]}inserted{text[5_000:]}")
    assert (
        len(before) > 300
        and len({len(chunk) for chunk in before}) > 20
        and len(set(before) - set(after)) <= 6
    )


def test_chunks_cover_each_text_independently_of_adjacent_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, ACCENTED_ALPHABET) for seed in range(10)),
        generate_text(3, 200, "日本語の文章").replace(" ", ""),
    ]
    chunks_by_doc = defaultdict(list)
    for row in (
        substrings.chunk_by_content(create_documents_df(spark, texts))
        .orderBy("start")
        .collect()
    ):
        chunks_by_doc[row.doc_id].append(texts[row.doc_id][row.start : row.end])
    assert [chunks_by_doc[doc_id] for doc_id in range(len(texts))] == list(
        map(chunks_of, texts)
    )


def test_removes_duplicate_passages_from_all_but_first_document(large_spark):
    passages = [
        generate_text(1_000 + seed, 51, ACCENTED_ALPHABET) for seed in range(20)
    ]
    phrase = generate_text(7, 12)
    texts = [
        f"{generate_text(seed, seed % 70)} {passages[seed % 20]}\n{generate_text(-seed - 500, 30)}"
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(seed, 40)} {phrase} {generate_text(seed + 50, 40)}"
        for seed in range(2_000, 2_030)
    ]
    rows = collect_by_id(
        substrings.remove_repeated_passages(create_documents_df(large_spark, texts))
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == list(
        brute_force_deduplicate(texts)
    )
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id].removed] == list(
        range(20, 120)
    )
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id].n_shared] == list(
        range(120)
    )
    for doc_id in range(20, 120):
        ((start, end),) = rows[doc_id].removed
        assert (
            texts[doc_id][start:end].strip() in passages[doc_id % 20]
            and rows[doc_id].n_removed == end - start
        )


def test_handles_exact_duplicates_long_texts_and_within_document_repeats(spark):
    long_text = generate_text(1, 200_000)
    repeated_text = generate_text(2, 100)
    texts = [
        long_text,
        long_text,
        f"{generate_text(3, 50)} {long_text[-2_000:]}",
        f"{repeated_text} {repeated_text}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(
        substrings.remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [rows[doc_id].text for doc_id in range(len(texts))] == list(
        brute_force_deduplicate(texts)
    )
    assert (rows[0].n_removed, rows[1].text, rows[3].n_removed) == (0, "", 0) and rows[
        2
    ].n_removed > 1_800


@pytest.mark.parametrize("period", ["spam ", "buy now ", "é😀日本語", "-----"])
def test_deduplicates_periodic_passages_of_different_lengths(spark, period):
    texts = [
        f"{generate_text(n_repeats, 40)} {period * n_repeats} {generate_text(n_repeats + 1, 40)}"
        for n_repeats in (12, 80, 51, 20_000)
    ]
    rows = collect_by_id(
        substrings.remove_repeated_passages(create_documents_df(spark, texts))
    )
    assert [bool(rows[doc_id].shared) for doc_id in range(4)] == [
        False,
        True,
        True,
        True,
    ]
    assert [rows[doc_id].text for doc_id in (0, 1)] == texts[:2]
    assert all(rows[doc_id].text.count(period) <= 12 for doc_id in (2, 3))
    assert (
        substrings.chunk_by_content(
            create_documents_df(spark, [period * 100_000])
        ).count()
        < 10
    )


def test_preserves_rows_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    documents_df = create_documents_df(
        spark, [text, text], [(0, text), (1, text), (1, other_text), (None, text)]
    )
    rows = (
        substrings.remove_repeated_passages(documents_df)
        .select("doc_id", "text")
        .orderBy("doc_id", "text")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (None, text),
        (0, text),
        (0, text),
        (1, ""),
        (1, ""),
        (1, other_text),
    ]
    assert (
        substrings.remove_repeated_passages(create_documents_df(spark, [])).collect()
        == []
    )
