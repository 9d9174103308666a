from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import lit

from marginbook.functions.frames import sort_for_report
from marginbook.functions.sequences import (
    RANGE_ID_COLUMN,
    with_row_numbers,
    with_running_total,
    range_partition_and_sort,
)


@pytest.fixture(params=["spark", "large_spark"])
def rows(request):
    """Return an unsorted DataFrame with one large group, a null group and many small groups."""
    return (
        request.getfixturevalue(request.param)
        .range(0, 900, numPartitions=6)
        .selectExpr(
            "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 40 END AS team",
            "id * 7919 % 907 AS turn",
            "id % 11 AS score",
        )
    )


def group_by_team(df):
    sorted_rows = sorted(
        df.collect(), key=lambda row: (-1 if row.team is None else row.team, row.turn)
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row.team)]


def test_row_numbers_are_consecutive_and_output_is_sorted(rows):
    expected = [
        (*row, number)
        for group in group_by_team(rows)
        for number, row in enumerate(group, 5)
    ]
    assert (
        with_row_numbers(rows, ["team"], ["turn"], "number", start=5).collect()
        == expected
    )


def test_running_totals_carry_across_range_partitions(rows):
    expected = {
        (*row, running_total)
        for group in group_by_team(rows)
        for row, running_total in zip(
            group, accumulate(member.score for member in group)
        )
    }
    assert (
        set(with_running_total(rows, ["team"], ["turn"], "score", "so_far").collect())
        == expected
    )


def test_duplicate_rows_span_multiple_range_partitions(large_spark):
    duplicates_df = large_spark.range(0, 800, numPartitions=8).select(
        lit("same").alias("text")
    )
    assert (
        max(
            row["count"]
            for row in range_partition_and_sort(duplicates_df, ["text"])
            .groupBy(RANGE_ID_COLUMN)
            .count()
            .collect()
        )
        <= 200
    )
    assert [
        row.number
        for row in with_row_numbers(duplicates_df, [], ["text"], "number").collect()
    ] == list(range(1, 801))


def test_report_sort_puts_nulls_last_in_both_directions(spark):
    expected = [(2, "a"), (2, "b"), (2, None), (1, "a"), (None, "a")]
    reversed_df = spark.createDataFrame(expected[::-1], "day int, label string")
    assert sort_for_report(reversed_df, ["-day", "label"]).collect() == expected
