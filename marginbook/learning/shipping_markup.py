"""Estimate the ratio of carrier cost to shipping fee with outlier-robust regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, percentile_approx, when

from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.sizing import checkpoint_and_measure

CONVERGENCE_TOLERANCE = 1e-11


def robust_shipping_markup(
    latest_orders: DataFrame,
    fulfillment: DataFrame,
    threshold: float = 3.0,
    min_shipments: int = 30,
) -> DataFrame:
    """Find the per-country multiplier from shipping fee to carrier cost that minimizes Huber loss.

    The loss is convex and piecewise quadratic, so Newton's method converges from the median ratio in a
    few iterations. Each iteration updates all countries at once, using counts of distinct (fee, bill) pairs.
    """
    orders = latest_orders.filter(col("shipping_fee") > 0).select(
        "order_id", "destination_country", "shipping_fee"
    )
    shipments = skew_aware_lookup(
        fulfillment.select("order_id", "shipping_cost").dropna(),
        orders,
        ["order_id"],
        "inner",
    )
    # Wrap the join key in a struct so that null countries match.
    points = checkpoint(
        shipments.selectExpr(
            "struct(destination_country) AS country",
            "double(shipping_fee) AS fee",
            "double(shipping_cost) AS bill",
        )
        .groupBy("country", "fee", "bill")
        .count()
    )
    ratio = col("bill") / col("fee")
    initial_estimates = points.groupBy("country").agg(
        F.sum("count").alias("shipments"),
        percentile_approx(ratio, 0.5, 100).alias("markup"),
        F.min(ratio).alias("low"),
        F.max(ratio).alias("high"),
    )
    unconverged = checkpoint_and_measure(
        initial_estimates.filter(col("shipments") >= min_shipments)
    ).rows

    converged = []
    while True:
        step = checkpoint_and_measure(_newton_step(points, unconverged, threshold)).rows
        converged.append(
            step.filter("settled").select(
                "country.destination_country", "shipments", "markup", "mean_loss"
            )
        )
        unconverged = step.filter("NOT settled").selectExpr(
            "country", "shipments", "next AS markup", "low", "high"
        )
        if unconverged.isEmpty():
            return union_by_name(converged)


def _newton_step(
    points: DataFrame, estimates: DataFrame, threshold: float
) -> DataFrame:
    """Evaluate the loss at each ``markup`` and compute the ``next`` estimate.

    ``low`` and ``high`` always bracket the minimum. If the Newton step would leave the bracket, or the
    loss has no curvature, fall back to bisection to guarantee termination.
    """
    fee = col("fee")
    weight = col("count")
    markup = col("markup")
    residual = col("bill") - markup * fee
    clipped_residual = least(greatest(residual, lit(-threshold)), lit(threshold))
    loss_stats = (
        points.join(estimates, "country")
        .groupBy(*estimates.columns)
        .agg(
            F.sum(weight * fee * clipped_residual).alias("descent"),
            F.sum(when(F.abs(residual) <= threshold, weight * fee * fee)).alias(
                "curvature"
            ),
            (
                F.sum(weight * clipped_residual * (residual - clipped_residual / 2))
                / col("shipments")
            ).alias("mean_loss"),
        )
    )
    tolerance = f"{CONVERGENCE_TOLERANCE} * (1 + abs(markup))"
    return loss_stats.selectExpr(
        "* EXCEPT (low, high)",
        "if(descent >= 0, markup, low) AS low",
        "if(descent <= 0, markup, high) AS high",
        "markup + descent / curvature AS newton",
    ).selectExpr(
        "*",
        "if(newton > low AND newton < high, newton, (low + high) / 2) AS next",
        f"least(high - low, abs(newton - markup)) <= {tolerance} AS settled",
    )
