"""Parse landed CSV files, one per row, into typed records, rejected records and per-file counts.

Spark's CSV source assumes one column order for all files, tolerates malformed quoting and provides no
line numbers. That does not suit landed files, so their lines are split and validated with built-in
expressions, in a single pass that never shuffles lines. Each file is a single value, so it is limited
to 2 GB and parsed by one task; use ``csv_feeds`` for larger files.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, StructField

from marginbook.functions.sizing import repartition_if_small
from marginbook.schemas import DATE, FEEDS, TEXT, Feed

ACCEPTED = "accepted"
BAD_HEADER, BAD_SHAPE, BAD_VALUE = REJECTIONS = ("bad_header", "bad_shape", "bad_value")

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
CSV_RECORD_PATTERN = rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z"
BOM_PATTERN = r"\A\x{FEFF}"
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def classify_lines(files_df: DataFrame) -> DataFrame:
    """Return every line of every file with its validation ``outcome`` and typed values.

    Columns are matched by exact header name. Rejection reasons, in order of precedence, are a header with a
    missing or duplicate declared column, malformed quoting or a wrong field count, and a date or number that
    is invalid for its type. Headers and empty lines have a null outcome, and every file yields at least
    one row. Cache the result before filtering it, or each filter will reparse the lines.
    """
    slots_by_feed = {feed.name: _assign_column_slots(feed) for feed in FEEDS}
    slot_types = {
        slot: field.dataType
        for slots in slots_by_feed.values()
        for slot, field in slots.items()
    }

    def build_position_sql(slot: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{feed_name}' THEN '{slots[slot].name}'"
            for feed_name, slots in slots_by_feed.items()
            if slot in slots
        )
        return f"int(array_position(header, CASE feed {when_clauses} END)) - 1 AS at_{slot}"

    required_columns = coalesce(
        *(when(col("feed") == feed.name, lit(sorted(feed.columns))) for feed in FEEDS)
    )
    with_headers_df = _parse_headers(
        repartition_if_small(files_df, "file_name")
    ).withColumn("required", required_columns)
    with_positions_df = with_headers_df.selectExpr(
        "* EXCEPT (header, required)",
        "sort_array(filter(header, name -> array_contains(required, name))) = required AS header_fits",
        *map(build_position_sql, slot_types),
    )
    typed_df = (
        _explode_lines(with_positions_df)
        .selectExpr(
            "*",
            *(
                f"nullif(get(fields, at_{slot}), '') AS text_{slot}"
                for slot in slot_types
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_strict_cast_sql(f'text_{slot}', dtype)} AS {slot}"
                for slot, dtype in slot_types.items()
            ),
        )
    )
    cast_failure_conditions = [
        f"(text_{slot} IS NOT NULL AND {slot} IS NULL)"
        for slot, dtype in slot_types.items()
        if dtype != TEXT
    ]
    outcome_sql = f"""
        CASE WHEN is_record IS NOT TRUE THEN NULL
             WHEN header_fits IS NOT TRUE THEN '{BAD_HEADER}'
             WHEN array_size(fields) IS DISTINCT FROM width THEN '{BAD_SHAPE}'
             WHEN {" OR ".join(cast_failure_conditions)} THEN '{BAD_VALUE}'
             ELSE '{ACCEPTED}' END"""
    return typed_df.withColumn("outcome", expr(outcome_sql)).selectExpr(
        "file_name",
        "feed",
        "line_number",
        "outcome",
        f"if(outcome != '{ACCEPTED}', line, NULL) AS raw_text",
        *slot_types,
    )


def get_accepted_records(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's accepted, typed records with their source file and line number."""
    select_exprs = [
        f"{slot} AS {field.name}" for slot, field in _assign_column_slots(feed).items()
    ]
    accepted_df = lines_df.filter(
        (col("feed") == feed.name) & (col("outcome") == ACCEPTED)
    )
    return accepted_df.selectExpr("file_name", "line_number", *select_exprs)


def rejected_records(lines_df: DataFrame) -> DataFrame:
    """Return the records to quarantine with their file, feed, line number, raw text and rejection reason."""
    rejected_df = lines_df.filter(col("outcome") != ACCEPTED)
    return rejected_df.select(
        "file_name", "feed", "line_number", "raw_text", col("outcome").alias("reason")
    )


def count_outcomes_by_file(lines_df: DataFrame) -> DataFrame:
    """Count each file's records, in total and by validation outcome."""
    return lines_df.groupBy("file_name", "feed").agg(
        count("outcome").alias("records"),
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (ACCEPTED, *REJECTIONS)
        ),
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    All well-formed records are checked, so a single outlier widens the column's type for that file only.
    """
    lines_df = _explode_lines(
        _parse_headers(repartition_if_small(files_df, "file_name")).drop("header")
    )
    is_header = col("line_number") == col("header_line")
    is_well_formed = (col("is_record") | is_header) & (
        array_size("fields") == col("width")
    )
    cells_df = lines_df.select(
        "file_name",
        "feed",
        "is_record",
        posexplode(when(is_well_formed, col("fields"))).alias("index", "text"),
    )
    text = col("text")
    has_value = col("is_record") & (text != "")
    type_rank = (
        when(text.rlike(INTEGER_PATTERN), 0)
        .when(text.rlike(DECIMAL_PATTERN), 1)
        .when(expr(_strict_cast_sql("text", DATE)).isNotNull(), 2)
        .otherwise(3)
    )
    column_stats_df = (
        cells_df.withColumn("rank", when(has_value, type_rank))
        .groupBy("file_name", "feed", "index")
        .agg(
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
            count("rank").alias("filled_values"),
        )
    )
    column_names_df = _parse_headers(files_df).select(
        "file_name", posexplode("header").alias("index", "name")
    )
    inferred_type = (
        when(col("highest") == 0, "bigint")
        .when(col("highest") == 1, "double")
        .when((col("lowest") == 2) & (col("highest") == 2), "date")
        .otherwise("string")
    )
    return column_stats_df.join(column_names_df, ["file_name", "index"]).select(
        "file_name",
        (col("index") + 1).alias("column_position"),
        "feed",
        nullif("name", lit("")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "filled_values",
    )


def _assign_column_slots(feed: Feed) -> dict[str, StructField]:
    """Map slot columns shared across feeds (first string, second decimal, etc.) to this feed's schema fields.

    A separate column for every field of every feed would be mostly null, and would make the generated
    code too large for the JVM to compile.
    """
    type_counts, slots = Counter(), {}
    for field in feed.schema:
        type_name = re.sub(r"\W", "_", field.dataType.simpleString())
        type_counts[type_name] += 1
        slots[f"{type_name}{type_counts[type_name]}"] = field
    return slots


def _parse_headers(files_df: DataFrame) -> DataFrame:
    """Split each file into a ``lines`` array and add its header's fields, field count and line number."""
    text = regexp_replace("csv_text", BOM_PATTERN, "")
    return (
        files_df.select("file_name", "feed", split(text, r"\r?\n").alias("lines"))
        .withColumn("line", get(array_remove("lines", ""), 0))
        .withColumns(
            {
                "header": _fields(col("line")),
                "header_line": array_position("lines", col("line")),
            }
        )
        .withColumn("width", array_size("header"))
        .drop("line")
    )


def _explode_lines(with_headers_df: DataFrame) -> DataFrame:
    lines_df = with_headers_df.select(
        "*", posexplode_outer("lines").alias("offset", "line")
    ).drop("lines")
    return lines_df.withColumns(
        {
            "line_number": col("offset").cast("long") + 1,
            "is_record": (col("offset") >= col("header_line")) & (col("line") != ""),
            "fields": _fields(col("line")),
        }
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    A line never contains a newline, so newlines can replace the comma delimiters while quotes are removed.
    """
    newline_delimited = regexp_replace(
        concat(lit(","), line), f",{CSV_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(CSV_RECORD_PATTERN), split(unquoted, "\n")
    )


def _strict_cast_sql(column: str, dtype: DataType) -> str:
    """Build SQL that casts a column to ``dtype``, yielding null if the format is invalid or the cast fails."""
    if dtype == TEXT:
        return column
    pattern = ISO_DATE_PATTERN if dtype == DATE else DECIMAL_PATTERN
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {dtype.simpleString()}), NULL)"
