"""Cluster orders into segments by basket size, discount depth and shipping fee."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from marginbook.functions.frames import run_concurrently
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import to_cents

FEATURES = ("size", "depth", "shipping")

# Grid cell width, in standard deviations.
CELL_WIDTH = 0.05
# A standard deviation below this is rounding error, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def cluster_orders(
    latest_orders: DataFrame, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Assign a ``segment`` to each order with valid amounts, using k-means on standardised features.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    gross = col("gross_sale_amount")
    discount = col("discount_amount")
    shipping = col("shipping_fee")
    valid_orders = latest_orders.filter(
        (gross > 0) & discount.between(0, gross) & (shipping >= 0)
    )
    raw_features = valid_orders.select(
        "order_id", log(gross), to_cents(discount) / to_cents(gross), log1p(shipping)
    )
    orders = _standardise_features(checkpoint(raw_features.toDF("order_id", *FEATURES)))
    points = _with_feature_vector(_aggregate_to_grid(orders))
    if len(points.take(2)) < 2:
        return orders.select("order_id", lit(0).alias("segment"))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
            weightCol="orders",
            predictionCol="segment",
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        latest_orders.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_feature_vector(orders)).select(
        "order_id", "segment"
    )


def _standardise_features(orders: DataFrame) -> DataFrame:
    (moments,) = orders.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).collect()
    return orders.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and stddev > MIN_STDDEV
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )


def _aggregate_to_grid(orders: DataFrame) -> DataFrame:
    """Bin orders into a fine grid and return the order count and feature means of each cell.

    Weighting by count preserves each order's contribution to the centroids, while the table that
    k-means scans on every iteration is bounded by the number of occupied cells.
    """
    aggregations = [
        count("*").alias("orders"),
        *(avg(name).alias(name) for name in FEATURES),
    ]
    return checkpoint(
        orders.groupBy(*(floor(col(name) / CELL_WIDTH) for name in FEATURES)).agg(
            *aggregations
        )
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))
