"""Allocate orders with a missing or unknown channel or country across the known segments."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, lit

from marginbook.functions.dates import month_start
from marginbook.functions.frames import sum_by_keys
from marginbook.functions.lineage import checkpoint
from marginbook.functions.sizing import broadcast_if_small
from marginbook.schemas import SEGMENT

ALLOCATION_SCHEMA = "order_month date, channel string, destination_country string, labelled_orders bigint, allocated_orders double"
PRECISION, ROUNDING_NOISE = 1e-12, 1e-14

# Pickle this module by value so executors can run the solver without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def allocate_unlabelled_orders(
    latest_orders_df: DataFrame,
    channel_rates_df: DataFrame,
    country_rates_df: DataFrame,
) -> DataFrame:
    """Return monthly labelled and post-allocation order counts for each channel and country in the rate tables.

    Each order is split across the segments compatible with its known labels, in proportion to their final
    size plus one. Orders are pre-aggregated, so each month's task processes about one row per segment.
    """
    orders_df = latest_orders_df.select(
        month_start("order_date").alias("order_month"), *SEGMENT
    )
    rates_by_dimension = dict(zip(SEGMENT, (channel_rates_df, country_rates_df)))
    for dimension, rates_df in rates_by_dimension.items():
        known_labels_df = broadcast_if_small(
            rates_df.select(dimension, col(dimension).alias("known"))
        )
        orders_df = (
            orders_df.join(known_labels_df, dimension, "left")
            .drop(dimension)
            .withColumnRenamed("known", dimension)
        )
    counts_df = checkpoint(
        orders_df.groupBy("order_month", *SEGMENT).agg(
            count("*").alias("labelled_orders")
        )
    )

    segments_df = (
        counts_df.select("order_month")
        .distinct()
        .withColumn("labelled_orders", lit(0).cast("long"))
    )
    for dimension, rates_df in rates_by_dimension.items():
        segments_df = segments_df.withColumn(
            dimension, rates_df.agg(collect_list(dimension)).scalar()
        ).withColumn(dimension, explode(dimension))

    return (
        sum_by_keys([counts_df, segments_df], ["order_month", *SEGMENT])
        .groupBy("order_month")
        .applyInPandas(_allocate_month, ALLOCATION_SCHEMA)
    )


def solve_allocation_weights(
    eligibility: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Solve for the segment weights when each group is split across its eligible segments in proportion to them.

    Fixed-point iteration converges slowly when most orders are unlabelled. The fixed point is the unique maximum of
    the concave ``group_sizes @ log(eligibility @ weights) - sum(weights)``, which damped Newton steps reach quickly.
    """

    def compute_shares(weights: np.ndarray) -> np.ndarray:
        return eligibility * weights / (eligibility @ weights)[:, None]

    weights = group_sizes @ compute_shares(np.ones(eligibility.shape[1]))
    while True:
        shares = compute_shares(weights)
        gradient = group_sizes @ shares - weights
        step = np.linalg.solve(shares.T @ (shares * group_sizes[:, None]), gradient)
        if (
            np.abs(step).max() < PRECISION
            or np.abs(gradient / weights).max() < ROUNDING_NOISE
        ):
            return weights
        weights = group_sizes @ compute_shares(
            weights * (1 + step / (1 + np.abs(step).max()))
        )


def _allocate_month(month: pd.DataFrame) -> pd.DataFrame:
    """Allocate one month's order counts per label pair to the fully labelled segments. Null labels mean unknown."""
    labels = month[list(SEGMENT)]
    is_fully_labelled = labels.notna().all(axis=1).to_numpy()
    eligibility = np.ones((len(month), is_fully_labelled.sum()))
    for _, values in labels.items():
        label_array = values.to_numpy()
        eligibility *= values.isna().to_numpy()[:, None] | (
            label_array[:, None] == label_array[is_fully_labelled]
        )
    weights = solve_allocation_weights(
        eligibility, month["labelled_orders"].to_numpy(float) + is_fully_labelled
    )
    segments_pdf = month[is_fully_labelled]
    return segments_pdf.assign(
        allocated_orders=np.maximum(weights - 1, segments_pdf["labelled_orders"])
    )
