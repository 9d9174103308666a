"""Abnormal fulfillment bills, found by clipping each country's bills again and again."""

from __future__ import annotations

from decimal import Decimal
from itertools import count
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, struct

from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.sizing import checkpoint_and_measure

WIDE_INTEGER_TYPE = "decimal(38,0)"


def clip_cost_outliers(
    latest: DataFrame, fulfillment: DataFrame, deviations: int = 3
) -> DataFrame:
    """The bills that lie too far from their country's mean, each with the pass that removed it.

    An extreme bill inflates the deviation and hides lesser ones, so clipping goes on until a pass
    removes nothing. The passes read a histogram of the amounts, not the bills, and only ever narrow
    one interval per country. A country drops out as soon as its interval holds.
    """
    # As a struct, the null country is a key like any other.
    countries = latest.select(
        "order_id", struct("destination_country").alias("country")
    )
    billed = fulfillment.select(
        "fulfillment_id", "order_id", "total_fulfillment_cost"
    ).dropna()
    cents = (col("total_fulfillment_cost") * 100).cast("long")
    bills = checkpoint(
        skew_aware_lookup(billed, countries, ["order_id"], "inner").withColumn(
            "cents", cents
        )
    )
    histogram = remaining = checkpoint(bills.groupBy("country", "cents").count())

    cuts = []
    for number in count(1):
        cut = checkpoint_and_measure(
            _compute_clip_ranges(remaining, deviations).withColumn(
                "removed_in_round", lit(number)
            )
        )
        cuts.append(cut.rows)
        if not cut.row_count:
            break
        remaining = (
            histogram.join(cut.rows, "country")
            .where("cents BETWEEN low AND high")
            .select(*histogram.columns)
        )

    removed = (
        histogram.join(checkpoint_and_measure(union_by_name(cuts)).rows, "country")
        .where("cents BETWEEN least AND greatest AND cents NOT BETWEEN low AND high")
        .select("country", "cents", "removed_in_round")
    )
    return skew_aware_lookup(
        bills, checkpoint_and_measure(removed), ["country", "cents"], "inner"
    ).select(
        "fulfillment_id",
        "order_id",
        "country.destination_country",
        "total_fulfillment_cost",
        "removed_in_round",
    )


def _compute_clip_ranges(histogram: DataFrame, deviations: int) -> DataFrame:
    """For each country that still has outliers: its ``least`` and ``greatest`` amount, and those to keep."""
    amount = col("cents").cast(WIDE_INTEGER_TYPE)
    bills = col("count")
    moments = histogram.groupBy("country").agg(
        F.min("cents").alias("least"),
        F.max("cents").alias("greatest"),
        F.sum(bills).alias("bills"),
        F.sum(bills * amount).alias("total"),
        F.sum(bills * amount * amount).alias("squares"),
    )
    limits = moments.select(
        "country", "least", "greatest", _sigma_bounds(deviations).alias("limits")
    )
    return limits.select("country", "least", "greatest", "limits.*").where(
        "least < low OR greatest > high"
    )


def _sigma_bounds(deviations: int) -> Column:
    """The whole cents within so many deviations of the mean, computed once per country and pass.

    A bill exactly on the limit must stay. That takes exact arithmetic on products too large for a
    decimal, hence Python's integers.
    """

    @pandas_udf(f"low {WIDE_INTEGER_TYPE}, high {WIDE_INTEGER_TYPE}")
    def limits(bills: pd.Series, totals: pd.Series, squares: pd.Series) -> pd.DataFrame:
        found = []
        for size, total, square_sum in zip(
            map(int, bills), map(int, totals), map(int, squares)
        ):
            reach = isqrt(deviations**2 * (size * square_sum - total**2))
            found.append(
                (Decimal(-((reach - total) // size)), Decimal((total + reach) // size))
            )
        return pd.DataFrame(found, columns=["low", "high"])

    # Marked so that the optimizer does not evaluate it once for the filter and once for the result.
    return limits.asNondeterministic()("bills", "total", "squares")
