"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginbook.functions.frames import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "12 34 !!",
    "ÉÀ ñ ß 日本語 😀",
    "\x00\x1f\x7f",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "group task row score label lot version digest n_shingles component matches spans start end length piece key "
    "point stack host verdict rank rejected_id count"
).split()


def words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnoprstuvw"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnoprstuvw"
) -> str:
    return " ".join(words(seed, num_words, alphabet))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_summary_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], extra_rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ids from 0, plus ``extra_rows`` with explicit ids."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def write_corpus_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
