"""Read and write well-formed CSV files with headers using Spark's built-in CSV data source.

Empty fields are read as null, and a malformed record fails the read. Use ``landing`` for files
that may be corrupt.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marginbook.functions.frames import run_concurrently, union_by_name
from marginbook.schemas import FREE_TEXT_COLUMNS, TEXT
from marginbook.sources.folders import read_first_line, escape_glob

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
    metadata_columns: Sequence[Column] = (),
) -> DataFrame:
    """Read a CSV file or directory, appending any ``metadata_columns`` derived from Spark's ``_metadata``.

    Columns are matched by name, so their order may differ between files. If no schema is given, it is
    inferred, which requires an extra pass over the data.

    ``multiline`` allows line breaks in quoted fields, but each file is then read by a single task. It is
    enabled by default if the schema is omitted or has free-text columns. When it is disabled, files are
    split across tasks, and a record that spans multiple lines fails the read.
    """
    if multiline is None:
        multiline = schema is None or any(
            name in FREE_TEXT_COLUMNS for name in schema.names
        )
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }

    def read_files(files: list[str]) -> DataFrame:
        reader = spark.read.options(
            **CSV_OPTIONS, **strict_options, multiLine=multiline
        )
        if schema is None:
            return reader.csv(files, inferSchema=True).select("*", *metadata_columns)
        header = spark.read.options(**CSV_OPTIONS).csv(files[0]).columns
        if missing_columns := [name for name in schema.names if name not in header]:
            raise ValueError(
                f"{files[0]} lacks the columns {', '.join(missing_columns)}."
            )
        file_schema = StructType(
            [
                schema[name] if name in schema.names else StructField(name, TEXT)
                for name in header
            ]
        )
        return (
            reader.schema(file_schema)
            .csv(files)
            .select(*schema.names, *metadata_columns)
        )

    file_groups = _group_files_by_header(spark, path)
    return union_by_name(
        map(read_files, file_groups if len(file_groups) > 1 else [[path]])
    )


def write_feed(
    df: DataFrame, output_dir: str, partition_columns: Sequence[str] = ()
) -> None:
    """Write a DataFrame as CSV to a new directory, partitioned by ``partition_columns``."""
    df.write.options(**CSV_OPTIONS).partitionBy(*partition_columns).csv(output_dir)


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    for file, header in zip(
        files, run_concurrently(spark, lambda file: read_first_line(spark, file), files)
    ):
        if header:
            files_by_header[header].append(escape_glob(file))
    return list(files_by_header.values())
