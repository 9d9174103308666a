import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.arrays import from_binary_array, slice_by_budget
from marginbook.llm.texts import (
    LETTERS_AND_DIGITS,
    NON_BLANKS,
    hash_byte_slices,
    split_words,
)
from tests.llm.corpus import ascii_lower, plain_words

TEXTS_STRATEGY = st.lists(
    st.text("aB zZ09_-\t\n\x0b\x0c\r\x00\x1c\x7f\x85\xa0Éß日😀", max_size=30),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    non_blanks = [re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts]
    for rule, expected in (
        (LETTERS_AND_DIGITS, list(map(plain_words, texts))),
        (NON_BLANKS, non_blanks),
    ):
        words, offsets = split_words(sliced, rule)
        assert [
            words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_digests_are_equal_iff_slices_are_equal():
    slices = [
        fill * size + suffix
        for size in range(130)
        for fill in "a\x00"
        for suffix in ("", "b", "\x00")
    ] * 2
    digests = hash_byte_slices(*from_binary_array(pa.array(slices))).tolist()
    assert len(set(digests)) == len(set(slices)) == len(set(zip(slices, digests)))


def test_slices_stay_within_budget_unless_single_item_exceeds_it():
    assert list(slice_by_budget(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
