"""DuckDB reference queries for the loading jobs."""

from __future__ import annotations

from pyspark.sql.types import StructField

from marginbook.functions.duckdb_sql import with_ctes
from marginbook.schemas import DATE, FEEDS, ORDERS, TEXT, Feed

CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def _parse_date_sql(raw_expr: str) -> str:
    well_formed = f"{raw_expr} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND {raw_expr} >= '0001'"
    return f"if({well_formed}, try_cast({raw_expr} AS DATE), NULL)"


def _raw_field_sql(field: StructField) -> str:
    return f"nullif(fields[list_position(header, '{field.name}')], '')"


def _typed_field_sql(field: StructField) -> str:
    raw_expr = _raw_field_sql(field)
    if field.dataType == TEXT:
        return raw_expr
    if field.dataType == DATE:
        return _parse_date_sql(raw_expr)
    return f"if({raw_expr} SIMILAR TO '{DECIMAL_PATTERN}', try_cast({raw_expr} AS {field.dataType.simpleString()}), NULL)"


def _validation_case_sql(feed: Feed) -> str:
    header_mismatch = " OR ".join(
        f"len([n FOR n IN header IF n = '{name}']) <> 1" for name in feed.columns
    )
    cast_failed = " OR ".join(
        f"({_raw_field_sql(field)} NOTNULL AND {_typed_field_sql(field)} ISNULL)"
        for field in feed.schema
    )
    return f"""WHEN '{feed.name}' THEN CASE
        WHEN header ISNULL OR {header_mismatch} THEN 'bad_header'
        WHEN fields ISNULL OR len(fields) <> len(header) THEN 'bad_shape'
        WHEN {cast_failed} THEN 'bad_value' ELSE 'accepted' END"""


FILE_LINES = with_ctes(
    """SELECT *, first_value(fields) OVER file AS header, row_number() OVER file > 1 AS is_record
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_number)""",
    texts=r"""SELECT file_name, feed, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM feed_files""",
    numbered="SELECT file_name, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM texts",
    split=f"""SELECT *, CASE WHEN line SIMILAR TO '{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*' THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '({CSV_FIELD_PATTERN}),', 1)
        ] END AS fields FROM numbered WHERE line <> ''""",
)

VALIDATED_RECORDS = f"""
SELECT *, CASE feed {" ".join(map(_validation_case_sql, FEEDS))} ELSE 'bad_header' END AS outcome
FROM ({FILE_LINES}) WHERE is_record"""


def _accepted_records_sql(feed: Feed) -> str:
    select_list = ", ".join(
        f"{_typed_field_sql(field)} AS {field.name}" for field in feed.schema
    )
    return f"SELECT file_name, line_number, {select_list} FROM judged WHERE feed = '{feed.name}' AND outcome = 'accepted'"


def with_landed_file_ctes(query: str) -> str:
    """Wrap the query in CTEs that replace the four feed tables with the accepted records from the landed files."""
    return with_ctes(
        f"FROM ({query})",
        judged=VALIDATED_RECORDS,
        **{feed.name: _accepted_records_sql(feed) for feed in FEEDS},
    )


FILE_LOAD_STATS = with_ctes(
    """SELECT file_name, f.feed, count(outcome) AS records,
        count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'bad_header') AS bad_header,
        count(*) FILTER (outcome = 'bad_shape') AS bad_shape, count(*) FILTER (outcome = 'bad_value') AS bad_value
    FROM feed_files f LEFT JOIN judged USING (file_name) GROUP BY ALL""",
    judged=VALIDATED_RECORDS,
)

ORDER_RECORDS = with_ctes(_accepted_records_sql(ORDERS), judged=VALIDATED_RECORDS)

INFERRED_TYPES = with_ctes(
    f"""SELECT file_name, position::INT AS column_position, feed, nullif(name, '') AS column_name,
        CASE WHEN count(text) = 0 THEN 'string'
             WHEN bool_and(text SIMILAR TO '-?[0-9]{{1,18}}') THEN 'bigint'
             WHEN bool_and(text SIMILAR TO '{DECIMAL_PATTERN}') THEN 'double'
             WHEN count({_parse_date_sql("text")}) = count(text) THEN 'date' ELSE 'string' END AS inferred_type,
        count(text) AS filled_values
    FROM cells GROUP BY file_name, position, feed, name""",
    cells=f"""SELECT file_name, feed, generate_subscripts(header, 1) AS position, unnest(header) AS name,
            nullif(unnest(if(is_record, fields, [])), '') AS text
        FROM ({FILE_LINES}) WHERE len(fields) = len(header)""",
)
