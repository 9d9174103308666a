"""Row-level expressions for array columns, using only Spark built-in functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    array_sort,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes log n passes instead of n appends."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def with_max_preceding_end(spans: Column) -> Column:
    """Add ``reach`` to each span: the maximum ``end`` of preceding spans, or 0. Spans must be sorted by ``start``."""

    def add_max_end(spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(spans.getField("end"), greatest), 0)
        return zip_with(
            spans,
            F.slice(max_ends, 1, size(spans)),
            lambda span, end: span.withField("reach", end),
        )

    return let(spans, add_max_end)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace code point spans, which must be sorted by ``start``. Overlapping spans are merged; null text stays null.

    Spark locates a code point by scanning from the start of the string, so the text is first split into short blocks.
    """
    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)

    def concat_gap_and_replacement(blocks: Column, span: Column) -> Column:
        return when(
            span.start >= span.reach,
            concat(
                _substring_from_blocks(blocks, span.reach, span.start), lit(replacement)
            ),
        )

    def replace(spans: Column) -> Column:
        parts = let(
            text_blocks,
            lambda blocks: transform(
                with_max_preceding_end(spans),
                lambda span: concat_gap_and_replacement(blocks, span),
            ),
        )
        tail = substr(text, array_max(spans.getField("end")) + 1)
        return when(size(spans) > 0, concat(array_join(parts, ""), tail)).otherwise(
            text
        )

    return let(spans, replace)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sorted_distinct(structs: Column) -> Column:
    """Sort and deduplicate structs, dropping nulls. Avoids the quadratic cost of ``array_distinct`` on structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs, lambda x, i: ~x.eqNullSafe(get(sorted_structs, i - 1))
        )

    return let(sort_array(structs), drop_adjacent_duplicates)


def join_sorted_distinct(values: Column) -> Column:
    """Return the distinct non-null values as a comma-separated string, in lexicographic order."""
    return array_join(array_sort(array_distinct(values.cast("array<string>"))), ",")


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        floor(offset / BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined_blocks = array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return substring(joined_blocks, start % BLOCK_CHARS + 1, end - start)
