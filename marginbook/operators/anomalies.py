"""Detect drops and spikes in daily orders or revenue against a trailing baseline.

All windows run over daily aggregates, so their size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import exact, coalesce_zero, sum_or_zero
from marginbook.schemas import SEGMENT, SEGMENT_DAY

NORMAL = "normal"
SEVERE_DROP = "severe_drop"
SEVERE_SPIKE = "severe_spike"

# A day is a severe anomaly if it is below 0.2x or above 5x the mean of the previous seven days.
BASELINE_DAYS, DROP, SPIKE = 7, 0.2, 5.0


def segment_order_counts(orders: DataFrame) -> DataFrame:
    """Compute ``total_orders`` at the revenue mart's grain, without needing the other feeds."""
    return orders.groupBy(*SEGMENT_DAY).agg(
        count_distinct("order_id").alias("total_orders")
    )


def daily_order_volume(daily_metrics: DataFrame) -> DataFrame:
    """Sum orders per date across all channels and countries."""
    return daily_metrics.groupBy("order_date").agg(
        F.sum("total_orders").alias("daily_orders")
    )


def trailing_order_average(
    volume: DataFrame, window_size: int = BASELINE_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Add the mean volume of the preceding dates that had orders; null on the first date."""
    return volume.withColumn(
        "avg_orders_7d", avg("daily_orders").over(_trailing_window(window_size, by))
    )


def classify_order_volume(
    volume: DataFrame,
    by: Sequence[str] = (),
    drop: float = DROP,
    spike: float = SPIKE,
    window_size: int = BASELINE_DAYS,
) -> DataFrame:
    """Add the trailing mean and ``anomaly_type``, dropping dates without a positive baseline, such as the first."""
    window = _trailing_window(window_size, by)
    orders = col("daily_orders")
    anomaly_type = _anomaly_type(
        orders, F.sum(orders).over(window), count(orders).over(window), drop, spike
    )
    return (
        trailing_order_average(volume, window_size, by)
        .withColumn("anomaly_type", anomaly_type)
        .filter(col("avg_orders_7d") > 0)
    )


def order_volume_anomalies(
    daily_metrics: DataFrame, drop: float = DROP, spike: float = SPIKE
) -> DataFrame:
    """Classify each date's order volume. Dates without orders are skipped; null dates sort last."""
    return classify_order_volume(
        daily_order_volume(daily_metrics), drop=drop, spike=spike
    )


def segment_revenue_anomalies(
    daily_metrics: DataFrame,
    drop: float = DROP,
    spike: float = SPIKE,
    lookback_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Find severe revenue anomalies per channel, country and calendar day. A day without sales counts as a drop."""
    dated_metrics = daily_metrics.filter(col("order_date").isNotNull())
    last_date = dated_metrics.agg(F.max("order_date")).scalar()
    # Only days with sales in their baseline can be classified, so explode each row to the days it affects.
    exploded = dated_metrics.select(
        *SEGMENT,
        "order_date",
        "total_gross_revenue",
        F.min("order_date").over(Window.partitionBy(*SEGMENT)).alias("first_date"),
    ).withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
    revenue = col("total_gross_revenue")
    age = col("age")
    with_baseline = (
        exploded.groupBy(
            date_add("order_date", age).alias("order_date"), *SEGMENT, "first_date"
        )
        .agg(
            sum_or_zero(when(age == 0, revenue)).alias("gross_revenue"),
            sum_or_zero(when(age > 0, revenue)).alias("baseline"),
        )
        .filter((col("baseline") > 0) & (col("order_date") <= last_date))
    )
    baseline = col("baseline")
    baseline_days = least(datediff("order_date", "first_date"), lit(lookback_days))
    return with_baseline.select(
        *SEGMENT_DAY,
        "gross_revenue",
        (baseline.cast("double") / baseline_days).alias("avg_revenue_7d"),
        _anomaly_type(col("gross_revenue"), baseline, baseline_days, drop, spike).alias(
            "anomaly_type"
        ),
    ).filter(col("anomaly_type") != NORMAL)


def anomaly_drivers(daily_metrics: DataFrame, top_n: int = 3) -> DataFrame:
    """For each severe anomaly, return the segments whose order counts changed most in the anomaly's direction."""
    counts = checkpoint(
        daily_metrics.filter(col("order_date").isNotNull()).select(
            *SEGMENT_DAY, "total_orders"
        )
    )
    baseline_dates = collect_list("order_date").over(_trailing_window(BASELINE_DAYS))
    anomalies = classify_order_volume(
        daily_order_volume(counts).withColumn("baseline_dates", baseline_dates)
    ).filter(col("anomaly_type") != NORMAL)
    comparison_dates = anomalies.select(
        "order_date",
        "anomaly_type",
        size("baseline_dates").alias("baseline_days"),
        explode(array_append("baseline_dates", col("order_date"))).alias(
            "counted_date"
        ),
    )
    is_anomaly_date = col("counted_date") == col("order_date")
    segments = (
        comparison_dates.join(
            counts.withColumnRenamed("order_date", "counted_date"), "counted_date"
        )
        .groupBy(*SEGMENT_DAY, "anomaly_type", "baseline_days")
        .agg(
            coalesce_zero(F.sum(when(is_anomaly_date, col("total_orders")))).alias(
                "segment_orders"
            ),
            coalesce_zero(F.sum(when(~is_anomaly_date, col("total_orders")))).alias(
                "baseline"
            ),
        )
    )
    scaled_delta = col("segment_orders") * col("baseline_days") - col("baseline")
    contribution = when(col("anomaly_type") == SEVERE_SPIKE, scaled_delta).otherwise(
        -scaled_delta
    )
    rank_window = Window.partitionBy("order_date").orderBy(
        contribution.desc(), *(asc_nulls_last(column) for column in SEGMENT)
    )
    return segments.select(
        "order_date",
        row_number().over(rank_window).alias("driver_rank"),
        "anomaly_type",
        *SEGMENT,
        "segment_orders",
        (col("baseline") / col("baseline_days")).alias("baseline_orders"),
    ).filter(col("driver_rank") <= top_n)


def _trailing_window(window_size: int, by: Sequence[str] = ()) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(asc_nulls_last("order_date"))
        .rowsBetween(-window_size, -1)
    )


def _anomaly_type(
    value: Column,
    baseline_total: Column,
    baseline_days: Column,
    drop: float,
    spike: float,
) -> Column:
    """Classify a value against the baseline mean, avoiding division so a value exactly on a threshold is normal."""
    scaled_value = value * baseline_days.cast("int")
    return (
        when(scaled_value < baseline_total * exact(drop), SEVERE_DROP)
        .when(scaled_value > baseline_total * exact(spike), SEVERE_SPIKE)
        .otherwise(NORMAL)
    )
