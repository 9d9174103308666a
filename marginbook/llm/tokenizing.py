"""Tokenization of whole texts, with a cache so that repeated words are encoded only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from marginbook.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    slice_by_budget,
    concat_ranges,
)
from marginbook.llm.texts import to_string_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_CALL = 2**12
REMEMBERED_BYTES = 12 * 2**20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabularies map to themselves.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes up to this value encode only Latin script, which all Unicode versions classify identically.
MAX_LATIN_LEAD_BYTE = 0xC8


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges across a space that precedes a visible character, so texts are split
    there and each word's ids are stored in a bounded cache. Other tokenizers encode each text whole.
    Latin-script words use the faster ``tiktoken`` when the token ids follow the merge order.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._forget()
        self._opens_word = np.zeros(256, bool)
        self._ranked = None
        if _is_plain_byte_level(tokenizer):
            vocabulary = tokenizer.get_vocab()
            added = tokenizer.get_added_tokens_decoder()
            self._opens_word[0x21:] = True
            self._opens_word[
                [
                    *UNICODE_SPACE_LEAD_BYTES,
                    *(token.content.encode()[0] for token in added.values()),
                ]
            ] = False
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            self._token_bytes[list(added)] = [
                len(token.content.encode()) for token in added.values()
            ]
            self._added = [token.content for token in added.values()]
            self._ranked = _build_tiktoken_encoding(
                json.loads(tokenizer_json)["model"]["merges"], vocabulary
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        data, text_offsets = from_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & self._opens_word[
            data[1:]
        ]
        is_boundary[text_offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        parts = to_string_array(data, part_offsets).dictionary_encode()
        cache_idx = self._remember(parts.dictionary)[parts.indices.to_numpy()]
        counts = self._lengths[cache_idx]
        tokens = self._tokens[concat_ranges(self._starts[cache_idx], counts)]
        return (
            tokens,
            lengths_to_offsets(counts)[np.searchsorted(part_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._parts, self._tokens = pa.array([], pa.string()), np.zeros(0, "<u4")
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each of these distinct parts, encoding and caching any misses."""
        if self._parts.nbytes > REMEMBERED_BYTES:
            self._forget()
        hits = pc.index_in(self._parts, parts)
        cache_idx = np.full(len(parts), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._parts) + np.arange(len(misses))
        tokens, starts, lengths = self._encode_distinct(parts.take(misses))
        self._parts = pa.concat_arrays([self._parts, parts.take(misses)])
        self._starts = np.append(self._starts, starts + len(self._tokens))
        self._tokens, self._lengths = np.append(self._tokens, tokens), np.append(
            self._lengths, lengths
        )
        return cache_idx

    def _encode_distinct(
        self, parts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all parts as a flat array, with each part's start offset and token count."""
        data, offsets = from_binary_array(parts)
        sizes = np.diff(offsets)
        byte_starts = offsets[:-1]
        is_word = (
            (sizes > 1)
            & (data[byte_starts] == 0x20)
            & self._opens_word[data.take(byte_starts + 1, mode="clip")]
        )
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        starts = np.zeros(len(parts), np.int64)
        lengths = np.zeros(len(parts), np.int32)
        encoded = []

        word_bytes, word_offsets = from_binary_array(parts.take(word_idx))
        for batch in slice_by_budget(sizes[word_idx], BYTES_PER_CALL):
            batch_offsets = word_offsets[batch.start : batch.stop + 1]
            encoded.append(
                self._word_ids(word_bytes[batch_offsets[0] : batch_offsets[-1]])
            )
            lengths[word_idx[batch]] = np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[encoded[-1]]),
                    batch_offsets - batch_offsets[0],
                )
            )
        for i in other_idx:
            encoded.append(self._ids(parts[i].as_py()))
            lengths[i] = len(encoded[-1])

        order = np.concatenate([word_idx, other_idx])
        starts[order] = lengths_to_offsets(lengths[order])[:-1]
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), starts, lengths

    def _word_ids(self, word_bytes: np.ndarray) -> np.ndarray:
        text = word_bytes.tobytes().decode()
        if (
            self._ranked is None
            or word_bytes.max() > MAX_LATIN_LEAD_BYTE
            or any(token in text for token in self._added)
        ):
            return self._ids(text)
        return self._ranked.encode_to_numpy(text, disallowed_special=())

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _build_tiktoken_encoding(
    merges: list, vocabulary: dict[str, int]
) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding with token ids as merge ranks, or return None if the ids are not in merge order."""
    merged = ["".join(pair).replace(" ", "") for pair in merges]
    if (np.diff([vocabulary[token] for token in merged]) <= 0).any():
        return None
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in VISIBLE_BYTES), 256)
    )
    tokens = (*pre_tokenizers.ByteLevel.alphabet(), *merged)
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "merges", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens use one character per input byte and never cross the standard word pattern's boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
    )
