"""Licence detection using a positional index of rare terms.

A first pass computes the document frequency of each template term. Each template is then indexed by its
highest-IDF terms and their positions. Occurrences of those terms in a document vote for a template start
position, and candidates with enough votes are verified against the key phrases and the remaining text.
Only the document frequencies of the template terms are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marginbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    group_records_by_row,
)
from marginbook.llm.licence_templates import TEMPLATES, Template
from marginbook.llm.texts import LETTERS_AND_DIGITS, map_texts, split_words

LICENCE_SCAN_SCHEMA = "doc_id long, n_words long, matches array<struct<label: string, template: long, word: long, score: double>>"
INDEXED_WORDS, PLACES_AT_ONCE = 3, 2**13
UNKNOWN_TERM_ID = -1


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    slack: int = 3,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by word and template) for each ``doc_id, text`` row.

    Each match has a ``label``, the ``template`` index, the zero-based ``word`` position of its first key phrase,
    and a ``score``: the fraction of template words found within ``slack`` words of their expected positions.
    All occurrences are reported, and several templates may match at the same position. Words are runs of ASCII
    alphanumerics and characters from other scripts, with A-Z lowercased. Null or empty texts have no words, and
    long texts are not truncated. Null and duplicate ids are preserved. Empty input gives empty output.
    """
    vocabulary = _tokenize([template.text for template in templates]).unique()
    index = TemplateIndex(
        templates,
        vocabulary,
        inverse_document_frequencies(documents, vocabulary),
        slack,
        min_score,
    )
    return map_texts(
        documents,
        lambda ids, texts: {"doc_id": ids, **index.scan(texts)},
        LICENCE_SCAN_SCHEMA,
    )


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary term across all documents."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(_: pa.Array, texts: pa.Array) -> dict:
        terms, offsets = _terms(texts, vocabulary)
        positions = np.flatnonzero(terms != UNKNOWN_TERM_ID)
        doc_terms = (
            np.unique(
                (np.searchsorted(offsets, positions, "right") - 1) * vocab_size
                + terms[positions]
            )
            % vocab_size
        )
        return {
            "term": np.arange(vocab_size + 1),
            "holders": np.append(
                np.bincount(doc_terms, minlength=vocab_size), len(texts)
            ),
        }

    doc_freqs = np.zeros(vocab_size + 1)
    for term, total in (
        map_texts(documents, count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .collect()
    ):
        doc_freqs[term] = total
    return np.log((1 + doc_freqs[vocab_size]) / (1 + doc_freqs[:vocab_size]))


class CompiledTemplate(NamedTuple):
    """An encoded template: its term ids, key phrase spans, position tolerance and vote threshold."""

    terms: np.ndarray
    phrases: list[slice]
    slack: int
    votes_needed: int


class TemplateIndex:
    """A positional inverted index that maps each indexed term to its (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        idf: np.ndarray,
        slack: int,
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._min_score = min_score
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._patterns = [
            _compile_template(template, vocabulary, slack) for template in templates
        ]
        postings = sorted(
            (pattern.terms[position], template_id, position)
            for template_id, pattern in enumerate(self._patterns)
            for position in _select_index_positions(pattern, idf)
        )
        terms, self._templates, self._positions = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        # The extra trailing entry is the slot for UNKNOWN_TERM_ID (-1).
        self._counts = np.bincount(terms, minlength=len(vocabulary) + 1)
        self._starts = lengths_to_offsets(self._counts)

    def scan(self, texts: pa.Array) -> dict:
        terms, offsets = _terms(texts, self._vocabulary)
        hits = np.flatnonzero(self._counts[terms])
        counts = self._counts[terms[hits]]
        postings = concat_ranges(self._starts[terms[hits]], counts)
        hit_positions = np.repeat(hits, counts)
        voted_templates = self._templates[postings]
        starts = hit_positions - self._positions[postings]

        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for template_id in np.unique(voted_templates):
            pattern = self._patterns[template_id]
            candidates = _find_candidate_starts(
                starts[voted_templates == template_id], pattern
            )
            for batch_start in range(0, len(candidates), PLACES_AT_ONCE):
                positions, scores = _verify_candidates(
                    candidates[batch_start : batch_start + PLACES_AT_ONCE],
                    pattern,
                    terms,
                    offsets,
                )
                is_match = scores >= self._min_score
                matches.append(
                    (
                        positions[is_match],
                        np.full(is_match.sum(), template_id),
                        scores[is_match],
                    )
                )

        positions, template_ids, scores = map(np.concatenate, zip(*matches))
        order = np.lexsort((template_ids, positions))
        positions = positions[order]
        template_ids = template_ids[order]
        scores = scores[order]
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        fields = {
            "label": self._labels.take(template_ids),
            "template": template_ids,
            "word": positions - offsets[doc_indices],
        }
        return {
            "n_words": np.diff(offsets),
            "matches": group_records_by_row(
                doc_indices, len(texts), **fields, score=scores
            ),
        }


def _select_index_positions(pattern: CompiledTemplate, idf: np.ndarray) -> np.ndarray:
    """Return the positions of the rarest key phrase terms. Every match contains them, so IDF affects only speed."""
    required_positions = np.unique(np.r_[tuple(pattern.phrases)])
    return required_positions[
        np.argsort(-idf[pattern.terms[required_positions]], kind="stable")[
            : pattern.votes_needed
        ]
    ]


def _find_candidate_starts(votes: np.ndarray, pattern: CompiledTemplate) -> np.ndarray:
    """Return the start positions that have enough votes within ``pattern.slack`` words."""
    votes = np.sort(votes)
    starts = np.unique(votes[:, None] + np.arange(-pattern.slack, pattern.slack + 1))
    vote_counts = np.searchsorted(
        votes, starts + pattern.slack, "right"
    ) - np.searchsorted(votes, starts - pattern.slack)
    return starts[vote_counts >= pattern.votes_needed]


def _verify_candidates(
    starts: np.ndarray,
    pattern: CompiledTemplate,
    terms: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the first key phrase position and the score of each candidate that contains all key phrases.

    The first phrase must be at its exact expected position; the others may shift by up to ``pattern.slack`` words.
    """
    slack = pattern.slack
    first_phrase = pattern.phrases[0]
    phrase_starts = starts + first_phrase.start
    doc_indices = (
        np.searchsorted(offsets, phrase_starts.clip(0, len(terms) - 1), "right") - 1
    )
    positions = starts[:, None] + np.arange(-slack, len(pattern.terms) + slack)
    in_document = (positions >= offsets[doc_indices, None]) & (
        positions < offsets[doc_indices + 1, None]
    )
    context_terms = np.where(
        in_document, terms.take(positions, mode="clip"), UNKNOWN_TERM_ID
    )
    equal_by_shift = (
        sliding_window_view(context_terms, len(pattern.terms), axis=1) == pattern.terms
    )
    has_all_phrases = equal_by_shift[:, slack, first_phrase].all(axis=1)
    for phrase in pattern.phrases[1:]:
        has_all_phrases &= equal_by_shift[:, :, phrase].all(axis=2).any(axis=1)
    return phrase_starts[has_all_phrases], equal_by_shift[has_all_phrases].any(
        axis=1
    ).mean(axis=1)


def _compile_template(
    template: Template, vocabulary: pa.Array, slack: int
) -> CompiledTemplate:
    terms, _ = _terms(pa.array([template.text]), vocabulary)
    phrases = []
    for phrase in template.key_phrases or (template.text,):
        phrase_terms = _terms(pa.array([phrase]), vocabulary)[0].tolist()
        positions = [
            i
            for i in range(len(terms))
            if phrase_terms
            and terms[i : i + len(phrase_terms)].tolist() == phrase_terms
        ]
        if not positions:
            raise ValueError(
                f"The template for {template.label} does not hold the words {phrase!r}."
            )
        phrases.append(slice(positions[0], positions[0] + len(phrase_terms)))
    votes_needed = min(INDEXED_WORDS, len(np.unique(np.r_[tuple(phrases)])))
    return CompiledTemplate(
        terms, phrases, slack if template.key_phrases else 0, votes_needed
    )


def _tokenize(texts: list[str]) -> pa.Array:
    return split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS).values


def _terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's term id (``UNKNOWN_TERM_ID`` if out of vocabulary) and the per-text offsets."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    return (
        pc.index_in(words.values, vocabulary).fill_null(UNKNOWN_TERM_ID).to_numpy(),
        words.bounds,
    )
