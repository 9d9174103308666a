"""Forecast daily order volume per channel using weekly seasonality and a damped trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    expr,
    get,
    greatest,
    lit,
    median,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from marginbook.functions.dates import explode_date_range
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import coalesce_zero

# Observation weights in the trend fit decay exponentially with an eight-week half-life.
HALF_LIFE_DAYS = 56
# Damping factor applied to the trend for each day of the forecast horizon.
DAMPING = 0.98
# Daily counts are clipped to within this many robust standard deviations of the rolling median.
CLIP_DEVIATIONS = 3
# Median absolute deviation of the standard normal distribution.
NORMAL_MAD = 0.6745


def forecast_order_volume(
    orders: DataFrame, backtest_days: int = 28, future_days: int = 28
) -> DataFrame:
    """Forecast each channel over the last ``backtest_days``, held out from training, and the next ``future_days``.

    Orders are aggregated by day first, so each window partition holds at most one channel's daily series.
    """
    daily_volume = checkpoint(
        orders.dropna(subset=["order_date", "channel"])
        .groupBy("channel", col("order_date").alias("day"))
        .agg(count_distinct("order_id").alias("orders"))
    )
    first_day, last_day = (
        daily_volume.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    daily_series = (
        daily_volume.groupBy("channel")
        .agg(F.min("day").alias("first_sale"))
        .withColumns(
            {"first_day": first_day, "origin": date_sub(last_day, backtest_days)}
        )
        .filter(col("first_sale") <= col("origin"))
        .withColumn(
            "day",
            explode_date_range(
                "first_day", date_add("origin", backtest_days + future_days)
            ),
        )
        .join(daily_volume, ["channel", "day"], "left")
        .select(
            "channel",
            "day",
            datediff("day", "origin").alias("ahead"),
            coalesce_zero("orders").alias("orders"),
        )
    )
    horizon = col("ahead")
    damped_horizon = DAMPING * (1 - F.pow(lit(DAMPING), horizon)) / (1 - DAMPING)
    forecast = (col("level") + col("slope") * damped_horizon) * col("weekday_factor")
    return (
        _with_trend(_with_weekday_factor(_with_clipped_orders(daily_series)))
        .filter(horizon > 0)
        .select(
            "channel",
            col("day").alias("forecast_date"),
            when(horizon <= backtest_days, col("orders")).alias("actual_orders"),
            greatest(forecast, lit(0.0)).alias("forecast_orders"),
        )
    )


def _channel_window() -> WindowSpec:
    return Window.partitionBy("channel")


def _weekday_window() -> WindowSpec:
    return Window.partitionBy("channel", dayofweek("day"))


def _with_clipped_orders(daily_series: DataFrame) -> DataFrame:
    """Add ``usual``: the order count with outliers (flash sales, outages) clipped. Null after the training period."""
    observed = col("seen")
    rolling_median = col("typical")
    neighbours = sort_array(
        collect_list(observed).over(_weekday_window().orderBy("day").rowsBetween(-3, 3))
    )
    noise_scale = sqrt(rolling_median + 1)
    robust_stddev = (
        median(F.abs(observed - rolling_median) / noise_scale).over(_channel_window())
        / NORMAL_MAD
    )
    max_deviation = CLIP_DEVIATIONS * robust_stddev * noise_scale
    return (
        daily_series.withColumn(
            "seen", when(col("ahead") <= 0, col("orders").cast("double"))
        )
        .withColumn("neighbours", neighbours)
        .withColumn("typical", get("neighbours", (size("neighbours") / 2).cast("int")))
        .withColumn("allowance", max_deviation)
        .withColumn(
            "usual",
            when(
                observed.isNotNull(),
                expr("least(greatest(seen, typical - allowance), typical + allowance)"),
            ),
        )
    )


def _with_weekday_factor(daily_series: DataFrame) -> DataFrame:
    factor = try_divide(
        avg("usual").over(_weekday_window()), avg("usual").over(_channel_window())
    )
    return daily_series.withColumn("weekday_factor", coalesce(factor, lit(1.0)))


def _with_trend(daily_series: DataFrame) -> DataFrame:
    """Fit a recency-weighted linear trend and add its ``slope`` and its ``level`` on the last training day."""
    time = col("ahead").cast("double")
    value = try_divide("usual", "weekday_factor")
    weight = when(
        value.isNotNull(), col("weekday_factor") * F.pow(lit(2), time / HALF_LIFE_DAYS)
    )

    def weighted_mean(term: Column) -> Column:
        return try_divide(
            F.sum(weight * term).over(_channel_window()),
            F.sum(weight).over(_channel_window()),
        )

    moments = daily_series.withColumns(
        {
            "t": weighted_mean(time),
            "v": weighted_mean(value),
            "tt": weighted_mean(time * time),
            "tv": weighted_mean(time * value),
        }
    )
    with_slope = moments.withColumn(
        "slope", expr("if(tt - t * t > 1, (tv - t * v) / (tt - t * t), 0)")
    )
    return with_slope.withColumn("level", expr("v - slope * t"))
