"""Skew-aware joins for tables with hot keys.

Adaptive query execution splits a skewed partition only in a plain two-way join, and never on the
nullable side of an outer join. Orders are joined to aggregates and to optional shipments and
refunds, so hot keys are salted here instead: a hot key's rows are distributed across salt buckets
on its largest side and replicated to every bucket on the other sides. Which keys are treated as
hot affects only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.sizing import (
    SizedFrame,
    estimated_bytes,
    get_int_conf,
    get_shuffle_partitions,
)

HOT_KEY_SETTING = "spark.marginbook.hotKeyRows"
HOT_KEY_ROWS = 50_000
HOT_KEY_ROW_THRESHOLD = 5_000_000

# Caps the hot keys collected: at most N keys per task can each hold 1/N of an average task's workload.
SHARES_PER_TASK = 16
SAMPLED_ROWS_PER_HOT_KEY = 50
SAMPLED_ROWS_PER_SIDE = 5
STORED_BYTES_PER_ROW = 48
SALT_COLUMN = "_lane"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def skew_aware_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df``, which may be skewed on any key including null, to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_hash = xxhash64(*keys)
    lookup, is_broadcast = (
        (lookup.rows, lookup.small)
        if isinstance(lookup, SizedFrame)
        else (lookup, False)
    )
    hot_keys = [] if is_broadcast else list(find_hot_keys(df, key_hash))
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    return (
        _with_salt(df, key_hash, dealt=hot_keys)
        .join(_with_salt(lookup, key_hash, copied=hot_keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def fan_out_join(
    parent_df: DataFrame,
    join_key: str,
    child_dfs: Sequence[DataFrame],
    summary_dfs: Sequence[DataFrame] = (),
    how: str = "left",
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each parent row to every combination of its child rows, shuffling each side once.

    A key is hot if the product of its row counts across all sides is large. ``summary_dfs`` have one row per
    key. The parent's join key must not be null. ``how`` is ``left`` or ``inner``. If a hot key has many rows
    on several sides and ``fold`` is given, it is used to pre-aggregate the children.
    """
    sides = [
        parent_df,
        *(child_df.filter(col(join_key).isNotNull()) for child_df in child_dfs),
    ]
    hot_key_counts = find_high_fanout_keys(sides, col(join_key))
    many_to_many_keys = {
        value
        for value, row_counts in hot_key_counts.items()
        if prod(row_counts) > max(row_counts)
    }
    if fold and many_to_many_keys:
        return fan_out_join(
            parent_df,
            join_key,
            [fold(child_df) for child_df in child_dfs],
            summary_dfs,
            how,
        )
    if not hot_key_counts:
        for side in (*summary_dfs, *child_dfs):
            parent_df = parent_df.join(side, join_key, how)
        return parent_df
    largest_side_by_key = {
        value: row_counts.index(max(row_counts))
        for value, row_counts in hot_key_counts.items()
    }

    def salt_side(index: int) -> tuple[DataFrame, list]:
        distributed_keys = [
            value for value, side in largest_side_by_key.items() if side == index
        ]
        replicated_keys = [
            value for value, side in largest_side_by_key.items() if side != index
        ]
        salted_df = _with_salt(
            sides[index], col(join_key), distributed_keys, replicated_keys
        )
        if round_robin_keys := [
            value for value in distributed_keys if value in many_to_many_keys
        ]:
            is_round_robin = col(join_key).isin(round_robin_keys)
            salted_df = salted_df.filter(~is_round_robin).unionByName(
                _with_round_robin_salt(sides[index].filter(is_round_robin))
            )
        return salted_df, distributed_keys

    joined_df, _ = salt_side(0)
    for summary_df in summary_dfs:
        joined_df = joined_df.join(
            _with_salt(summary_df, col(join_key), copied=list(largest_side_by_key)),
            [join_key, SALT_COLUMN],
            how,
        )
    for index in range(1, len(sides)):
        child_df, distributed_keys = salt_side(index)
        if many_to_many_keys:
            # Small inputs fan out heavily here. Without a repartition, Spark would run all joins in one task and buffer.
            joined_df = joined_df.repartition(
                get_shuffle_partitions(parent_df), join_key, SALT_COLUMN
            )
        # Keys distributed on this side are known to have child rows, so drop unmatched rows from empty salt buckets.
        joined_df = (
            joined_df.join(
                child_df.withColumn("_found", lit(True)), [join_key, SALT_COLUMN], how
            )
            .filter(col("_found") | ~col(join_key).isin(distributed_keys))
            .drop("_found")
        )
    return joined_df.drop(SALT_COLUMN)


def find_hot_keys(df: DataFrame, key: Column) -> dict:
    """Find ``key`` values with more rows than one task should handle. Skips inputs too small to contain any."""
    too_small = estimated_bytes(df) // STORED_BYTES_PER_ROW < get_int_conf(
        df, HOT_KEY_SETTING, HOT_KEY_ROWS
    )
    return {} if too_small else find_high_fanout_keys([df], key)


def find_high_fanout_keys(sides: Sequence[DataFrame], key: Column) -> dict:
    """Map ``key`` values whose join fan-out is too large for one task to their estimated row counts per side.

    The sampling fraction is high enough to detect a key that reaches the threshold with equal counts on all sides.
    """
    num_partitions = get_shuffle_partitions(sides[0])
    expected_rows = max(map(estimated_bytes, sides)) // STORED_BYTES_PER_ROW
    threshold = max(
        get_int_conf(sides[0], HOT_KEY_SETTING, HOT_KEY_ROWS),
        min(expected_rows // num_partitions, HOT_KEY_ROW_THRESHOLD),
    )
    fraction = min(
        1.0,
        max(
            SAMPLED_ROWS_PER_HOT_KEY / threshold,
            SAMPLED_ROWS_PER_SIDE / threshold ** (1 / len(sides)),
        ),
    )
    sample_df = union_by_name(
        side.select(key.alias("key"), lit(index).alias("side")).sample(
            fraction, seed=index
        )
        for index, side in enumerate(sides)
    )
    # Ordinary keys can appear once in the sample, so a key's first sampled row is not scaled up.
    estimate_exprs = [
        f"greatest(count_if(side = {index}) - 1, 0) / {fraction}D + 1"
        for index in range(len(sides))
    ]
    counts_df = sample_df.groupBy("key").agg(
        expr(f"array({', '.join(estimate_exprs)})").alias("rows")
    )
    fanout = prod(col("rows")[index] for index in range(len(sides)))
    return dict(
        counts_df.filter(fanout >= threshold)
        .orderBy(fanout.desc())
        .take(SHARES_PER_TASK * num_partitions)
    )


def _with_round_robin_salt(df: DataFrame) -> DataFrame:
    """Add a salt that also spreads duplicates within a partition. Duplicates are interchangeable, so retries are safe."""
    hashed_df = df.withColumn(
        SALT_COLUMN, F.hash(spark_partition_id(), *df.columns).cast("long")
    )
    row_number = F.row_number().over(
        Window.partitionBy(SALT_COLUMN).orderBy(*df.columns)
    )
    return hashed_df.withColumn(
        SALT_COLUMN,
        pmod(col(SALT_COLUMN) + row_number, lit(get_shuffle_partitions(df))).cast(
            "int"
        ),
    )


def _with_salt(
    df: DataFrame, key: Column, dealt: Sequence = (), copied: Sequence = ()
) -> DataFrame:
    """Add a salt: distribute ``dealt`` keys across buckets, replicate ``copied`` keys to all, and use 0 otherwise.

    The salt is derived from the source partition id. This spreads even identical rows and, unlike a
    random salt, assigns a row to the same bucket when its task is retried.
    """
    num_buckets = get_shuffle_partitions(df)
    salt = (
        when(key.isin(list(dealt)), spark_partition_id() % num_buckets).otherwise(0)
        if dealt
        else lit(0)
    )
    if not copied:
        return df.withColumn(SALT_COLUMN, salt)
    all_salts = sequence(lit(0), lit(num_buckets - 1))
    return df.withColumn(
        SALT_COLUMN,
        explode(when(key.isin(list(copied)), all_salts).otherwise(array(salt))),
    )
