"""Finding and redacting secrets, with built-in functions only.

Known shapes are found by pattern. Keys of unknown shape are found by the battery in ``randomness``, with the
false-discovery rate controlled among each document's long tokens. All of it is one expression on the row,
so nothing is shuffled and no document's result depends on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from marginbook.llm.columns import (
    let,
    replace_spans,
    prefix_scan,
    with_max_preceding_end,
)
from marginbook.llm.randomness import (
    benjamini_hochberg_threshold,
    ordinary_text_p_value,
)

# Kinds of spans, in the order in which those with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM = "random"
SECRET_KINDS = (*PATTERN_KINDS, RANDOM)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_STRING = "[0-9a-f]{24,}"
LONG_TOKEN = "[A-Za-z0-9+/_-]{20,}"
MIN_ASSIGNED_VALUE_LENGTH = 6


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """For each ``doc_id, text`` row, its ``doc_id`` and the ``spans`` of ``secret_spans``.

    Null and repeated ids stay, and no rows give none.
    """
    return documents.select(
        "doc_id", secret_spans(col("text"), false_discovery_rate).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """The same rows and columns, with each secret in ``text`` replaced by the marker. A null text stays null."""
    text = col("text").cast("string")
    return documents.withColumn(
        "text", replace_spans(text, secret_spans(text, false_discovery_rate), marker)
    )


def secret_spans(text: Column, false_discovery_rate: float = 0.01) -> Column:
    """The ``kind, start, end`` of the secrets in a whole text, in code points, by start and then kind.

    An ``assign`` span covers name and value. Spans of different patterns may overlap; a ``random`` one is
    listed only if no pattern covers it. A null or empty text has none.
    """
    text = coalesce(text.cast("string"), lit(""))
    assigning = when(text.contains(":") | text.contains("="), text).otherwise("")
    by_kind = (
        F.filter(
            _find_regex_matches(assigning, ASSIGNMENT_PATTERN), _has_min_value_length
        ),
        _find_regex_matches(text, ACCESS_KEY),
        _find_regex_matches(text, HEX_STRING),
        _find_random_tokens(text, false_discovery_rate),
    )
    ordered = sort_array(
        concat(*(_ranked(matches, rank) for rank, matches in enumerate(by_kind)))
    )
    listed = F.filter(
        with_max_preceding_end(ordered),
        lambda span: (span.rank < len(PATTERN_KINDS)) | (span.end > span.reach),
    )
    names = lit(list(SECRET_KINDS))
    return transform(
        listed,
        lambda span: struct(
            names[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """The ``token`` and ``end`` of each leftmost match. The lengths of gaps and matches add up to the offsets."""

    def located(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        steps = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        ends = prefix_scan(steps, lambda before, own: before + own)
        found = zip_with(
            tokens,
            ends,
            lambda token, end: struct(token.alias("token"), end.alias("end")),
        )
        return when(size(tokens) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def _has_min_value_length(match: Column) -> Column:
    return (
        length(regexp_extract(match.token, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH
    )


def _find_random_tokens(text: Column, rate: float) -> Column:
    def discoveries(tested: Column) -> Column:
        threshold = benjamini_hochberg_threshold(tested.getField("chance"), rate)
        return let(
            threshold,
            lambda highest: F.filter(tested, lambda match: match.chance <= highest),
        )

    candidates = _find_regex_matches(text, LONG_TOKEN)
    tested = transform(
        candidates,
        lambda match: match.withField("chance", ordinary_text_p_value(match.token)),
    )
    return let(tested, discoveries)


def _ranked(matches: Column, rank: int) -> Column:
    def span(match: Column) -> Column:
        start = match.end - length(match.token)
        return struct(
            start.alias("start"), lit(rank).alias("rank"), match.end.alias("end")
        )

    return transform(matches, span)
