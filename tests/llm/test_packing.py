import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginbook.llm import jobs, packing
from marginbook.llm.tokenizing import Encoder, read_tokenizer_json
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "a",
    "The",
    "'s",
    "12",
    "é",
    "…",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_json())


def encode_per_text(encoder, texts):
    tokens, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(tokens, offsets[1:-1])]


def get_packing_layouts(lengths, capacity):
    layouts = defaultdict(list)
    for sequence, offset, length in sorted(
        zip(*packing.pack_lengths(np.array(lengths, int), capacity), lengths)
    ):
        assert offset == sum(layouts[sequence])
        layouts[sequence].append(length)
    return sorted(layouts.values())


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_per_text(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Some  Words here", "", " x"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_per_text(Encoder(tokenizer_json), texts) == expected


def test_exact_fills_pack_tighter_than_best_fit_decreasing():
    assert get_packing_layouts([7, 3, 10], 10) == [[7, 3], [10]]
    assert len(packing.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert get_packing_layouts([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3]] * 2
    assert get_packing_layouts([4, 4, 4] + [3] * 9, 13) == [[4, 3, 3, 3]] * 3


def test_exact_fills_respect_available_length_counts():
    length_index = packing.LengthIndex(np.array([5, 4, 3]), 10)
    assert list(length_index.exact_fills()) == [] and length_index.remaining() == [
        3,
        4,
        5,
    ]


@given(st.lists(st.integers(1, 24), max_size=60))
@settings(deadline=None)
def test_every_length_is_packed_once_and_no_exact_fill_is_missed(lengths):
    packed = get_packing_layouts(lengths, 24)
    assert sorted(length for layout in packed for length in layout) == sorted(lengths)
    assert (
        all(sum(layout) <= 24 for layout in packed)
        and sum(sum(layout) <= 12 for layout in packed) <= 1
    )

    length_index, subset_sums = packing.LengthIndex(np.array(lengths, int), 24), {
        (0, 0)
    }
    assert all(sum(fill) == 24 for fill in length_index.exact_fills())
    for length in length_index.remaining():
        subset_sums |= {
            (total + length, count + 1) for total, count in subset_sums if count < 4
        }
    assert 24 not in {total for total, _ in subset_sums}


def test_many_short_pieces_pack_close_to_lower_bound():
    lengths = np.random.default_rng(0).integers(20, 700, 20_000).tolist()
    assert len(get_packing_layouts(lengths, 1024)) <= 1.001 * sum(lengths) / 1024


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        " a" * 63,
        " a" * 64,
        *(generate_text(seed, seed % 40) for seed in range(200)),
    ]
    pieces = defaultdict(dict)
    for sequence in packing.pack_documents(
        create_documents_df(spark, texts), 64, pieces_per_shard=500
    ).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length <= 64
        for part in sequence.pieces:
            pieces[part.doc_id][part.piece] = token_ids[
                part.offset : part.offset + part.length
            ]
    for doc_id, text in enumerate(texts):
        first, *rest = (
            pieces[doc_id][piece_index] for piece_index in range(len(pieces[doc_id]))
        )
        assert all(len(piece) == 64 for piece in rest)
        assert sum(rest, first) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_sequence_plan_has_checksums_and_handles_duplicate_and_null_ids(
    spark, tokenizer
):
    long_text = " a" * 1500
    plan = jobs.plan_sequences(
        create_documents_df(spark, [None, long_text], [(0, None), (None, "")])
    ).collect()
    token_ids = np.array([*tokenizer.encode(long_text).ids, 2], "<u4")
    assert Counter(tuple(row[:5]) for row in plan) == {
        (0, 0, 0, 1, zlib.crc32(token_ids[-1:])): 2,
        (None, 0, 0, 1, zlib.crc32(token_ids[-1:])): 1,
        (1, 0, 0, 477, zlib.crc32(token_ids[:477])): 1,
        (1, 1, 477, 1024, zlib.crc32(token_ids[477:])): 1,
    }
    assert len({row.sequence_id for row in plan}) == 2 and sorted(
        row.offset for row in plan
    ) == [0, 0, 477, 478, 479]


def test_packs_rows_with_duplicate_and_null_ids(spark):
    (sequence,) = packing.pack_documents(
        create_documents_df(spark, [None], [(0, None), (None, "")])
    ).collect()
    assert [part.doc_id for part in sequence.pieces] == [
        0,
        0,
        None,
    ] and sequence.ids == b"\x02\0\0\0" * 3


def test_sequence_assignment_preserves_other_columns_and_overwrites_offsets(spark):
    pieces_df = table(
        spark,
        [(1, 0, 6, -1), (2, 0, 4, -1)],
        "doc_id long, piece int, length long, offset long",
    )
    assigned = collect_by_id(packing.assign_to_sequences(pieces_df, 10))
    assert (
        assigned[1].offset,
        assigned[2].offset,
        assigned[2].group,
        assigned[2].row,
    ) == (0, 6, "clash", "clash")


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_lengths(np.array([11]), 10)
