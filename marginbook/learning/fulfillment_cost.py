"""Estimate fulfillment costs for orders that have not been billed yet."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, when

from marginbook.functions.money import total
from marginbook.learning.features import encoded
from marginbook.schemas import COMPLETED

AMOUNTS = ("gross_sale_amount", "shipping_fee")

# Residuals up to this threshold get full weight; larger ones are downweighted to cap their influence.
HUBER_THRESHOLD = 1.0


def get_orders_with_actual_cost(
    latest_orders: DataFrame, fulfillment: DataFrame
) -> DataFrame:
    """Return completed orders with their total fulfillment cost as ``actual_cost`` (null if unbilled)."""
    actual_costs = fulfillment.groupBy("order_id").agg(
        total("total_fulfillment_cost").alias("actual_cost")
    )
    return latest_orders.filter(col("order_status") == COMPLETED).join(
        actual_costs, "order_id", "left"
    )


def fit(training: DataFrame, reweight_iterations: int = 4) -> PipelineModel | None:
    """Fit a robust linear model of fulfillment cost, or return None if the training set is empty.

    Ordinary least squares is sensitive to outliers. Iteratively reweighted least squares (IRLS) downweights
    each order by its previous residual, moving the fit toward least absolute error. Each refit takes one pass.
    """
    if training.isEmpty():
        return None
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=1e-4)
    weight = 1 / greatest(F.abs(col("label") - col("prediction")), lit(HUBER_THRESHOLD))
    with encoded(training, AMOUNTS, "actual_cost") as (encoder, examples):
        model = regression.fit(examples.withColumn("weight", lit(1.0)))
        for _ in range(reweight_iterations):
            model = regression.fit(
                model.transform(examples).select(
                    "features", "label", weight.alias("weight")
                )
            )
    return PipelineModel([*encoder.stages, model])


def predict_cost(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Add a non-negative ``estimated_cost``, which is null if ``model`` is None."""
    if model is None:
        return orders.withColumn("estimated_cost", lit(None).cast("double"))
    return model.transform(orders).select(
        *orders.columns, greatest("prediction", lit(0.0)).alias("estimated_cost")
    )


def evaluate_cost_estimates(predictions: DataFrame) -> DataFrame:
    """Return one row with error metrics for billed orders and the total estimated cost of unbilled orders."""
    error = col("estimated_cost") - col("actual_cost")
    is_unbilled = col("actual_cost").isNull()
    return predictions.agg(
        count_if(~is_unbilled).alias("billed_orders"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        avg(error).alias("mean_error"),
        count_if(is_unbilled).alias("unbilled_orders"),
        F.sum(when(is_unbilled, col("estimated_cost"))).alias("unbilled_cost"),
    )
