"""Single-pass estimates from mergeable sketches and histograms. Only these summaries are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from marginbook.functions.frames import union_by_name
from marginbook.functions.histograms import histogram, percentile
from marginbook.functions.money import from_cents
from marginbook.operators.tax import JURISDICTION_MONTH, with_tax_month
from marginbook.schemas import SEGMENT

# Each group's sketches are first merged in this many buckets, so that no single task receives them all.
NUM_MERGE_BUCKETS = 64


def taxed_order_counts(taxes: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct taxed orders by month and country (level 0), month (1), country (2) and overall (3).

    The HyperLogLog standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.6 percent by default.
    """
    sketches = (
        with_tax_month(taxes.filter(col("order_id").isNotNull()))
        .withColumn("merge_task", _merge_bucket_id())
        .groupBy(*JURISDICTION_MONTH, "merge_task")
        # Hash the id first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("tax_rows"),
            hll_sketch_agg(xxhash64("order_id"), precision).alias("orders"),
        )
    )
    return (
        sketches.cube(*JURISDICTION_MONTH)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("tax_rows").alias("tax_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        .select("total_level", *JURISDICTION_MONTH, "tax_rows", "approx_orders")
    )


def margin_quantiles(
    shipment_revenue: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute percentiles of the order view's margins per channel and country, from ``revenue.shipment_revenue``.

    Margins are whole basis points, so their weighted histogram is small, and its percentiles are exact.
    """
    margins = array(
        *(from_cents(percentile("margin", percent)) for percent in percentiles)
    )
    return (
        histogram(shipment_revenue, SEGMENT, "margin", weight="revenue_rows")
        .filter(col("margin").isNotNull())
        .groupBy(*SEGMENT)
        .agg(F.sum("count").alias("row_count"), margins.alias("approx_margin"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            *SEGMENT, "row_count", inline(arrays_zip("percentile", "approx_margin"))
        )
        .select(*SEGMENT, "percentile", "row_count", "approx_margin")
    )


def find_heavy_hitters(
    monitored_columns: Mapping[tuple[str, str], DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent values in ``monitored_columns``, which is keyed by feed and column name.

    Every value in at least ``min_share`` of a column's non-null rows is reported, and none below half of that:
    the frequent-items sketch is sized to keep its error under a tenth of ``min_share``.
    """
    max_items_tracked = ceil(30 / min_share)
    top_k = ceil(2 / min_share)
    group_key = ("feed", "column_name")
    values = union_by_name(
        df.filter(col(name).isNotNull()).select(
            lit(feed).alias("feed"),
            lit(name).alias("column_name"),
            col(name).cast("string").alias("value"),
        )
        for (feed, name), df in monitored_columns.items()
    )
    return (
        values.withColumn("merge_task", _merge_bucket_id())
        .groupBy(*group_key, "merge_task")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy(*group_key)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
            ).alias("frequent"),
        )
        .select(
            *group_key,
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= col("total_rows") * min_share * 0.75)
    )


def _merge_bucket_id() -> Column:
    return spark_partition_id() % NUM_MERGE_BUCKETS
