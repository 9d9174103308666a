"""Predict refund probability from features available when an order is placed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, try_divide

from marginbook.learning.features import encoded
from marginbook.schemas import COMPLETED, REFUNDED

# Log-transform the amounts so that a few very large sales do not dominate the fit.
AMOUNTS = (
    "log1p(greatest(gross_sale_amount, 0))",
    "log1p(greatest(discount_amount, 0))",
    "log1p(greatest(shipping_fee, 0))",
    "least(greatest(try_divide(double(discount_amount), double(gross_sale_amount)), 0), 1)",
)
SCORE_BINS = 10_000


def get_labelled_orders(latest_orders: DataFrame) -> DataFrame:
    """Return completed and refunded orders with a ``was_refunded`` label."""
    status = col("order_status")
    return latest_orders.filter(status.isin(COMPLETED, REFUNDED)).withColumn(
        "was_refunded", status == REFUNDED
    )


def fit(training: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to labelled orders, or return None if the training set is empty.

    Iteratively reweighted least squares needs a few passes over the data, whereas gradient methods need dozens.
    The L2 penalty acts as a fixed prior: it shrinks rare categories' coefficients and weakens as the data grows.
    """
    order_count, refund_count = training.agg(
        count("*"), count_if("was_refunded")
    ).first()
    if not order_count:
        return None
    if refund_count in (0, order_count):
        # With only one class the regression has no finite optimum, so predict a constant.
        constant_sql = f"SELECT *, double({refund_count // order_count}) AS refund_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=10 / order_count,
        tol=1e-3,
        predictionCol="refund_probability",
    )
    with encoded(training, AMOUNTS, "was_refunded") as (encoder, examples):
        return PipelineModel([*encoder.stages, regression.fit(examples)])


def score(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Add ``refund_probability``, which is null if ``model`` is None."""
    if model is None:
        return orders.withColumn("refund_probability", lit(None).cast("double"))
    return model.transform(orders).select(*orders.columns, "refund_probability")


def evaluate_refund_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the actual and predicted refund rates, Brier score and ROC AUC.

    AUC is computed from a fine-grained score histogram to avoid sorting all orders.
    """
    probability = col("refund_probability")
    label = col("was_refunded").cast("int")
    bins = (
        predictions.filter(probability.isNotNull())
        .groupBy(floor(probability * SCORE_BINS).alias("bin"))
        .agg(
            F.sum(label).cast("double").alias("refunded"),
            F.sum(1 - label).cast("double").alias("kept"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label) ** 2).alias("squared_error"),
        )
    )
    negatives_below = F.sum("kept").over(Window.orderBy("bin")) - col("kept") / 2
    order_count = F.sum("refunded") + F.sum("kept")
    return bins.withColumn("outranked", col("refunded") * negatives_below).agg(
        coalesce(order_count, lit(0)).cast("long").alias("scored_orders"),
        (F.sum("refunded") / order_count).alias("refund_share"),
        (F.sum("expected") / order_count).alias("mean_probability"),
        (F.sum("squared_error") / order_count).alias("brier_score"),
        try_divide(F.sum("outranked"), F.sum("refunded") * F.sum("kept")).alias(
            "area_under_roc"
        ),
    )
