"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum all non-key columns per key, preserving column names and types."""
    combined_df = union_by_name(dfs)
    sum_exprs = [
        expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in combined_df.dtypes
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sum_exprs)


def sort_for_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort for presentation, nulls last. Prefix a key with ``-`` to sort descending."""
    return df.orderBy(
        *(
            desc_nulls_last(key[1:]) if key[0] == "-" else asc_nulls_last(key)
            for key in keys
        )
    )


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as test results, through Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
