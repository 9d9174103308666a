from collections import Counter

import pytest
from pyspark.sql.functions import col, get, lit, raise_error, repeat, spark_partition_id

from marginbook.functions.joins import (
    fan_out_join,
    find_hot_keys,
    null_safe_join,
    skew_aware_lookup,
)
from marginbook.functions.key_sets import KeySet
from marginbook.functions.sizing import BROADCAST_SETTING, checkpoint_and_measure


def create_keyed_df(session, id_column, partitions=8, **key_counts):
    keys = [
        None if key == "null" else key
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    return session.range(len(keys), numPartitions=partitions).select(
        get(lit(keys), col("id").cast("int")).cast("string").alias("key"),
        col("id").alias(id_column),
    )


def collect_multiset(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def largest_partition_share(df):
    sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_lookup_matches_plain_join(large_spark, how):
    df = create_keyed_df(
        large_spark, "row", hot=200, null=100, unknown=50, cold=3, lone=1
    )
    lookup_df = create_keyed_df(large_spark, "entry", hot=2, cold=1, null=1, unused=1)
    assert collect_multiset(
        skew_aware_lookup(df, lookup_df, ["key"], how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", ["hot", "null"])
def test_skew_aware_lookup_spreads_hot_key_across_partitions(large_spark, key):
    df = create_keyed_df(large_spark, "row", **{key: 800})
    lookup_df = create_keyed_df(large_spark, "entry", hot=1)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) == 1
    assert largest_partition_share(skew_aware_lookup(df, lookup_df, ["key"])) < 0.5


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_plain_joins_with_skew_in_any_input(large_spark, how):
    parent_df = create_keyed_df(
        large_spark, "parent", a=40, b=1, c=2, everywhere=9, childless=20, cold=1
    )
    first_df = create_keyed_df(
        large_spark,
        "first",
        partitions=2,
        a=2,
        b=60,
        everywhere=12,
        orphan=30,
        null=30,
        cold=1,
    )
    second_df = create_keyed_df(large_spark, "second", b=1, c=50, everywhere=10, cold=2)
    summary_df = create_keyed_df(large_spark, "summary", a=1, c=1, everywhere=1, cold=1)
    expected_df = (
        parent_df.join(summary_df, "key", how)
        .join(first_df, "key", how)
        .join(second_df, "key", how)
    )
    assert collect_multiset(
        fan_out_join(parent_df, "key", [first_df, second_df], [summary_df], how)
    ) == collect_multiset(expected_df)


def test_fan_out_join_spreads_hot_child_key_across_partitions(large_spark):
    joined_df = fan_out_join(
        create_keyed_df(large_spark, "parent", hot=1),
        "key",
        [create_keyed_df(large_spark, "child", hot=800)],
    )
    assert largest_partition_share(joined_df) < 0.5


def test_hot_key_detection_skips_small_inputs(spark):
    assert (
        find_hot_keys(create_keyed_df(spark, "row", hot=500), raise_error("read")) == {}
    )


def test_broadcast_depends_on_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    assert checkpoint_and_measure(session.range(100))[1:] == (100, True)
    assert checkpoint_and_measure(
        session.range(2).select(repeat(lit("x"), 6000).alias("text"))
    )[1:] == (2, False)


def test_null_safe_join_matches_null_keys(spark):
    joined_df = null_safe_join(
        create_keyed_df(spark, "left", null=1, a=1),
        create_keyed_df(spark, "right", b=1, null=1),
        ["key"],
        "left",
    )
    assert set(joined_df.collect()) == {(None, 0, 1), ("a", 1, None)}


@pytest.mark.parametrize(
    ("broadcast_bytes", "candidates"),
    [(1_000_000, 1_500), (1_000, 3_000), (-1, 20_001)],
)
def test_key_set_is_exact_when_broadcasting_keys_prefixes_or_nothing(
    spark, broadcast_bytes, candidates
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, str(broadcast_bytes))
    df = session.range(9_999, 30_000).selectExpr(
        "id", "concat('ORD-', nullif(id, 9999)) AS order_id"
    )
    expected_ids = set(range(15_000, 18_000, 2))
    keys = KeySet(df.filter("id BETWEEN 15000 AND 17999 AND id % 2 = 0"), "order_id")
    assert keys.candidates(df).count() == candidates
    assert sorted(row.id for row in keys.matching(df).collect()) == sorted(expected_ids)
    assert sorted(row.id for row in keys.others(df).collect()) == sorted(
        set(range(9_999, 30_000)) - expected_ids
    )
