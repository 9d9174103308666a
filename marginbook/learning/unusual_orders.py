"""Detect anomalous orders whose amounts are individually plausible but mutually inconsistent.

Each order is compared with its peer group: orders with the same channel, country and status. Within a
group, fee, tax and refund scale with the sale, and fulfillment cost scales with the shipping fee. These
ratios have low variance, so an incorrect amount is detectable even when its magnitude is normal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    signum,
    sqrt,
    struct,
)

from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import coalesce_zero
from marginbook.functions.sizing import checkpoint_and_measure
from marginbook.operators.staging import net_sale
from marginbook.schemas import SEGMENT

PEER_GROUP_KEYS = (*SEGMENT, "order_status")

# Each feature is a ratio, given as (numerator, denominator); the sale has no denominator.
ANOMALY_FEATURES = {
    "sale": ("net_sale_amount", None),
    "fee": ("channel_fee", "net_sale_amount"),
    "tax": ("total_tax_amount", "net_sale_amount"),
    "cost": ("fulfillment_cost", "shipping_fee"),
    "refund": ("refund_amount", "net_sale_amount + shipping_fee"),
}

# Lower bound on the standard deviation, for groups where nearly all orders have the same ratio.
MIN_ROBUST_STDDEV = 0.02
# The distance between the first and last decile of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563


def score_unusual_orders(
    latest_orders: DataFrame,
    costs: DataFrame,
    shrinkage_scale: int = 5,
    threshold: float = 6.0,
) -> DataFrame:
    """Score each order by its distance from its peer group, in robust standard deviations.

    ``costs`` is the output of ``revenue.aggregate_order_costs``. The result has a signed z-score per feature,
    their Euclidean norm as ``score``, the top contributing feature and the ``peer_count``. A null feature
    gets a z-score of 0.

    Peer group deciles are shrunk toward the global deciles. Both have equal weight at a group size of
    ``shrinkage_scale``, and the global weight decays smoothly with the square of the group size.
    """
    orders_with_costs = (
        latest_orders.withColumn("net_sale_amount", net_sale())
        .join(costs, "order_id", "left")
        .withColumns(
            {
                name: coalesce_zero(name) / 100
                for name in ("total_tax_amount", "fulfillment_cost", "refund_amount")
            }
        )
    )
    ratios = [
        _asinh_ratio(*amounts).alias(feature)
        for feature, amounts in ANOMALY_FEATURES.items()
    ]
    orders = checkpoint(
        orders_with_costs.select(
            "order_id", struct(*PEER_GROUP_KEYS).alias("peers"), *ratios
        )
    )
    deciles = struct(
        *(
            percentile_approx(feature, [0.1, 0.5, 0.9], 1000).alias(feature)
            for feature in ANOMALY_FEATURES
        )
    )
    peer_stats = orders.groupBy("peers").agg(
        count("*").alias("peer_count"), deciles.alias("of_peers")
    )
    z_scores = (
        skew_aware_lookup(orders, checkpoint_and_measure(peer_stats), ["peers"])
        .withColumn("of_all", orders.agg(deciles).scalar())
        .withColumn("borrowed", 1 / (1 + (col("peer_count") / shrinkage_scale) ** 2))
        .select(
            "order_id",
            "peers.*",
            "peer_count",
            *(
                _robust_z_score(name).alias(f"{name}_deviation")
                for name in ANOMALY_FEATURES
            ),
        )
    )
    abs_z_scores = {
        feature: F.abs(f"{feature}_deviation") for feature in ANOMALY_FEATURES
    }
    top_feature = greatest(
        *(
            struct(abs_z.alias("size"), lit(name).alias("aspect"))
            for name, abs_z in abs_z_scores.items()
        )
    )
    scored = z_scores.withColumn(
        "score", sqrt(sum(abs_z**2 for abs_z in abs_z_scores.values()))
    )
    return scored.withColumns(
        {"main_aspect": top_feature["aspect"], "is_unusual": col("score") > threshold}
    )


def _asinh_ratio(numerator: str, denominator: str | None) -> Column:
    """Return the asinh of a smoothed ratio: linear for small ratios and logarithmic for large ones.

    The sign is applied separately because Spark's ``asinh`` fails on large negative values.
    """
    ratio = expr(f"double({numerator}) / (abs(double({denominator or 0})) + 1)")
    return signum(ratio) * asinh(F.abs(ratio))


def _robust_z_score(feature: str) -> Column:
    peer_deciles = col("of_peers")[feature]
    global_deciles = col("of_all")[feature]
    p10, median, p90 = (
        peer_deciles[index]
        + col("borrowed") * (global_deciles[index] - peer_deciles[index])
        for index in range(3)
    )
    robust_stddev = greatest(
        (p90 - p10) / NORMAL_INTERDECILE_RANGE, lit(MIN_ROBUST_STDDEV)
    )
    return coalesce((col(feature) - median) / robust_stddev, lit(0.0))
