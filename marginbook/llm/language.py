"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for each language is the sum of the weights of its affixes, its byte n-grams and the set
of lexicons that contain it. Learned transitions model dependencies between adjacent words, and
forward-backward computes each word's marginal probabilities given the whole document. Only document-level
labels are needed: the model is trained on synthetic code-switched texts spliced from the labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    group_records_by_row,
    offsets_to_row_indices,
    find_run_offsets,
    mix64,
)
from marginbook.llm.chains import Posterior
from marginbook.llm.texts import (
    LETTERS,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    map_texts,
    split_words,
)
from marginbook.llm.training import Adam, Sample, draw_stratified_sample

UNDETERMINED = "und"
LANGUAGE_SCHEMA = "doc_id long, lang string, score double, runs array<struct<lang: string, first_word: long, words: long>>"

GRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (1, 2, 3, 5)
FEATURE_BITS = 16
LEXICON_WORDS, LEXICON_MIN_COUNT = 2_000, 3
MIN_LOG_FACTOR = -25.0

RUNS_PER_STEP = 100
MEAN_RUN_WORDS = 25
SWITCH_CHANCE = 0.5
FEATURE_RATE, TRANSITION_RATE = 0.005, 0.2


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 8 * 2**20,
    num_steps: int = 150,
) -> LanguageCRF:
    """Train a CRF on a sample of untruncated ``text, lang`` rows, limited by ``max_rows`` and ``max_bytes``.

    Rows with no language or no letters are ignored. A model trained on no languages
    labels every text as undetermined.
    """
    examples = documents.select(
        col("text").cast("string"), col("lang").cast("string").alias("label")
    )
    return LanguageCRF(draw_stratified_sample(examples, max_rows, max_bytes), num_steps)


def identify_languages(documents: DataFrame, model: LanguageCRF) -> DataFrame:
    """Return ``doc_id``, the dominant ``lang``, ``score`` and single-language ``runs`` for each ``doc_id, text`` row.

    The score is the expected fraction of words in the dominant language; ties are broken alphabetically.
    A text that is null or has no letters is labelled ``und``, with score 0 and no runs. Texts are not truncated
    and there is no shuffle, so null and duplicate IDs are preserved. Empty input produces empty output.
    """
    return map_texts(
        documents,
        lambda doc_ids, texts: {"doc_id": doc_ids, **model.identify(texts)},
        LANGUAGE_SCHEMA,
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, the IDs of the words that contain a letter, and each text's offsets."""
    words = split_words(texts, LETTERS)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    return (
        pc.utf8_lower(encoded.dictionary),
        word_ids[has_letter],
        lengths_to_offsets(has_letter)[words.bounds],
    )


class LanguageCRF:
    """A fitted linear-chain CRF. An extra separator state lets a batch of texts be processed as a single chain."""

    def __init__(self, sample: Sample, num_steps: int, seed: int = 0):
        vocabulary, word_ids, offsets = dictionary_encode_words(sample.texts)
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        language_names, labels = np.unique(
            np.array(sample.labels, object)[nonempty_idx], return_inverse=True
        )
        offsets = np.append(offsets[nonempty_idx], offsets[-1])

        self.languages: list[str] = language_names.tolist()
        self.weights = np.zeros((len(language_names), 2**FEATURE_BITS), np.float32)
        self.transitions = np.zeros(
            (len(language_names) + 1, len(language_names) + 1), np.float32
        )
        self._lexicon, self._listed_by = _build_lexicons(
            vocabulary, word_ids, labels[offsets_to_row_indices(offsets)]
        )

        rng = np.random.default_rng(seed)
        weight_optimizer = Adam({"weights": self.weights})
        transition_optimizer = Adam({"transitions": self.transitions})
        for step in range(num_steps if self.languages else 0):
            positions, states, text_offsets = _generate_code_switched_texts(
                rng, offsets, labels
            )
            unique_ids, batch_word_ids = np.unique(
                word_ids[positions], return_inverse=True
            )
            weight_grad, transition_grad = self.gradients(
                vocabulary.take(unique_ids), batch_word_ids, text_offsets, states
            )
            weight_optimizer.step(
                {"weights": weight_grad}, FEATURE_RATE * (1 - step / num_steps)
            )
            transition_optimizer.step(
                {"transitions": transition_grad},
                TRANSITION_RATE * (1 - step / num_steps),
            )

    def identify(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        vocabulary, word_ids, offsets = dictionary_encode_words(
            texts if self.languages else pa.repeat("", len(texts))
        )
        posterior, word_positions = self._posterior(
            self._features(vocabulary), word_ids, offsets
        )
        marginals = posterior.marginals()[word_positions]
        text_idx = offsets_to_row_indices(offsets)
        word_counts = np.diff(offsets)
        mean_probs = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(word_counts, 1)

        language_names = pa.array([*self.languages, UNDETERMINED])
        states = marginals.argmax(axis=1)
        run_offsets = find_run_offsets(text_idx, states)
        run_starts = run_offsets[:-1]
        return {
            "lang": language_names.take(
                np.where(
                    word_counts > 0, mean_probs.argmax(axis=0), len(self.languages)
                )
            ),
            "score": np.minimum(mean_probs.max(axis=0), 1.0),
            "runs": group_records_by_row(
                text_idx[run_starts],
                len(texts),
                lang=language_names.take(states[run_starts]),
                first_word=run_starts - offsets[text_idx[run_starts]],
                words=np.diff(run_offsets),
            ),
        }

    def gradients(
        self,
        vocabulary: pa.Array,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature and transition counts."""
        vocab_ids, feature_ids = features = self._features(vocabulary)
        posterior, word_positions = self._posterior(features, word_ids, offsets)
        residuals = (
            posterior.marginals()[word_positions, :-1]
            - np.eye(len(self.languages))[states]
        )
        word_grads = [
            np.bincount(word_ids, residual, len(vocabulary)) for residual in residuals.T
        ]
        weight_grad = np.stack(
            [
                np.bincount(feature_ids, grad[vocab_ids], 2**FEATURE_BITS)
                for grad in word_grads
            ]
        )

        true_path = np.full(len(word_ids) + len(offsets), len(self.languages))
        true_path[word_positions] = states
        transition_grad = posterior.expected_steps()
        np.subtract.at(transition_grad, (true_path[:-1], true_path[1:]), 1)
        return weight_grad.astype(np.float32), transition_grad

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features as parallel arrays of vocabulary IDs and hashed feature IDs."""
        data, offsets = from_binary_array(vocabulary)
        byte_windows = sliding_uint64_view(data)
        starts = offsets[:-1]
        ends = offsets[1:]
        word_lengths = np.diff(offsets)
        byte_to_word = offsets_to_row_indices(offsets)
        masked_windows = (
            byte_windows[:-1]
            & LOW_BYTE_MASKS[np.minimum(ends[byte_to_word] - np.arange(len(data)), 8)]
        )
        ngrams = [masked_windows & LOW_BYTE_MASKS[size] for size in GRAM_BYTES]

        lexicon_idx = (
            pc.index_in(vocabulary, self._lexicon)
            .fill_null(len(self._lexicon))
            .to_numpy()
        )
        word_features = [self._listed_by[lexicon_idx]]
        for size in AFFIX_BYTES:
            affix_lengths = np.minimum(word_lengths, size)
            word_features += [
                byte_windows[starts] & LOW_BYTE_MASKS[affix_lengths],
                byte_windows[ends - affix_lengths] & LOW_BYTE_MASKS[affix_lengths],
            ]

        salts = mix64(np.arange(len(ngrams) + len(word_features)))
        feature_ids = [
            ((values ^ salt) * GOLDEN_RATIO_64) >> (64 - FEATURE_BITS)
            for values, salt in zip(ngrams + word_features, salts)
        ]
        vocab_ids = [byte_to_word] * len(ngrams) + [np.arange(len(vocabulary))] * len(
            word_features
        )
        return np.concatenate(vocab_ids), np.concatenate(feature_ids).view(np.int64)

    def _posterior(
        self,
        features: tuple[np.ndarray, np.ndarray],
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[Posterior, np.ndarray]:
        """Return the posterior over the concatenated texts and the positions of their words in the chain."""
        vocab_ids, feature_ids = features
        factors = np.zeros(
            (len(word_ids) + len(offsets), len(self.transitions)), np.float32
        )
        factors[offsets + np.arange(len(offsets)), -1] = 1
        word_positions = np.flatnonzero(factors[:, -1] == 0)
        if len(word_ids):
            scores = np.stack(
                [
                    np.bincount(vocab_ids, weights.take(feature_ids))
                    for weights in self.weights.astype(float)
                ]
            )
            log_factors = np.maximum(scores - scores.max(axis=0), MIN_LOG_FACTOR)
            factors[word_positions, :-1] = np.exp(
                log_factors.T, dtype=np.float32, order="C"
            ).take(word_ids, axis=0)
        return Posterior(factors, np.exp(self.transitions)), word_positions


def _build_lexicons(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each language's most frequent words and a hash of each word's languages, plus a final 0 for other words."""
    membership_hashes = np.zeros(len(vocabulary), np.uint64)
    languages = np.unique(labels)
    for language, language_hash in zip(languages, mix64(languages)):
        counts = np.bincount(word_ids[labels == language])
        top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        membership_hashes[
            top_word_ids[counts[top_word_ids] >= LEXICON_MIN_COUNT]
        ] ^= language_hash
    lexicon_word_ids = np.flatnonzero(membership_hashes)
    return vocabulary.take(lexicon_word_ids), np.append(
        membership_hashes[lexicon_word_ids], np.uint64(0)
    )


def _generate_code_switched_texts(
    rng: np.random.Generator, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Splice runs of words from random texts, returning word positions, language labels and the new texts' offsets."""
    text_idx = rng.integers(len(labels), size=RUNS_PER_STEP)
    text_lengths = np.diff(offsets)[text_idx]
    run_lengths = np.minimum(
        rng.geometric(1 / MEAN_RUN_WORDS, RUNS_PER_STEP), text_lengths
    )
    run_starts = offsets[text_idx] + rng.integers(text_lengths - run_lengths + 1)
    is_text_boundary = np.concatenate(
        [[True], rng.random(RUNS_PER_STEP - 1) >= SWITCH_CHANCE, [True]]
    )
    return (
        concat_ranges(run_starts, run_lengths),
        np.repeat(labels[text_idx], run_lengths),
        lengths_to_offsets(run_lengths)[is_text_boundary],
    )
