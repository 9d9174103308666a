import random

from pyspark.sql.functions import col

from marginbook.llm.columns import BLOCK_CHARS, replace_spans
from tests.llm.corpus import collect_by_id, table

SPANS_SCHEMA = "doc_id long, text string, cuts array<struct<start: int, end: int>>"


def reference_replace_spans(text, spans):
    parts, max_end = [], 0
    for start, end in spans:
        if start >= max_end:
            parts.append(text[max_end:start] + "#")
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def test_replace_spans_uses_code_point_offsets_across_block_boundaries(spark):
    rng, cases = random.Random(0), []
    boundary_offsets = [
        block * BLOCK_CHARS + shift for block in range(5) for shift in (-1, 0, 1, 100)
    ][1:]
    for doc_id in range(300):
        text = "".join(
            rng.choices(
                "a \n\r\x00\x85é\u2028\ufeff日😀", k=rng.choice(boundary_offsets[1:])
            )
        )
        valid_offsets = [offset for offset in boundary_offsets if offset <= len(text)]
        cases.append(
            (
                doc_id,
                text,
                sorted(
                    tuple(sorted(rng.sample(valid_offsets, 2)))
                    for _ in range(doc_id % 4)
                ),
            )
        )
    df = table(spark, [*cases, (-1, None, [(0, 1)]), (-2, "", [])], SPANS_SCHEMA)
    replaced = collect_by_id(
        df.select("doc_id", replace_spans(col("text"), col("cuts"), "#"))
    )
    expected = {
        doc_id: reference_replace_spans(text, spans) for doc_id, text, spans in cases
    }
    assert dict(replaced.values()) == expected | {-1: None, -2: ""}
