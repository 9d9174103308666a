"""Estimation jobs based on sketches, robust statistics and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginbook.functions.lineage import checkpoint
from marginbook.learning import (
    allocation,
    cost_outliers,
    fulfillment_cost,
    order_segments,
    refund_risk,
    shipping_markup,
    unusual_orders,
    volume_forecast,
)
from marginbook.learning.features import TRAINING_CUTOFF, placed_before
from marginbook.operators import revenue, sketches
from marginbook.operators.staging import (
    stage_feeds,
    stage_fulfillment_costs,
    stage_orders,
    stage_tax_transactions,
)
from marginbook.operators.versions import latest_orders
from marginbook.schemas import ORDERS, REFUNDS, TAXES
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse

REFUND_MODEL = "refund_risk"

# Columns where a placeholder value or a volume spike would otherwise go unnoticed.
MONITORED_COLUMNS = (
    (TAXES.name, "order_id"),
    ("order_changes", "order_id"),
    (ORDERS.name, "order_date"),
    (REFUNDS.name, "refund_reason"),
)


def approx_taxed_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxed orders per month and country, with subtotals that count each order once."""
    return sketches.taxed_order_counts(
        stage_tax_transactions(InputTables(spark, data_dir).taxes)
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order margin quantiles per channel and country to show the spread that averages hide."""
    return sketches.margin_quantiles(
        revenue.shipment_revenue(stage_feeds(InputTables(spark, data_dir).feeds))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the feeds, such as a placeholder order ID or a date with a volume spike."""
    inputs = InputTables(spark, data_dir)
    return sketches.find_heavy_hitters(
        {(table, column): inputs.table(table) for table, column in MONITORED_COLUMNS}
    )


def clip_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fulfillment cost outliers per country using iterative three-sigma clipping."""
    return cost_outliers.clip_cost_outliers(
        *_load_orders_and_fulfillment(spark, data_dir)
    )


def robust_shipping_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ratio of carrier cost to shipping fee for each country."""
    return shipping_markup.robust_shipping_markup(
        *_load_orders_and_fulfillment(spark, data_dir)
    )


def allocate_unlabelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate orders with a missing or unknown channel or country across the known segments."""
    inputs = InputTables(spark, data_dir)
    rates = inputs.table("channel_rates"), inputs.table("country_rates")
    return allocation.allocate_unlabelled_orders(latest_orders(inputs.orders), *rates)


def predict_refund_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a refund risk model on orders placed before ``cutoff`` and score the remaining orders.

    Saves the model for ``Warehouse.load_model`` and writes a report of evaluation metrics on the scored orders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = checkpoint(
        refund_risk.get_labelled_orders(
            latest_orders(InputTables(spark, data_dir).orders)
        )
    )
    model = refund_risk.fit(orders.filter(placed_before(cutoff)))
    if model:
        warehouse.save_model(model, REFUND_MODEL)
    predictions = refund_risk.score(model, orders.filter(~placed_before(cutoff)))
    predictions = checkpoint(
        predictions.select("order_id", "was_refunded", "refund_probability")
    )
    warehouse.write_report(
        refund_risk.evaluate_refund_scores(predictions), REFUND_MODEL
    )
    return predictions


def estimate_fulfillment_costs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on billed orders placed before ``cutoff``, predict costs for all other orders and report the error."""
    orders = checkpoint(
        fulfillment_cost.get_orders_with_actual_cost(
            *_load_orders_and_fulfillment(spark, data_dir)
        )
    )
    is_training_row = placed_before(cutoff) & col("actual_cost").isNotNull()
    predictions = fulfillment_cost.predict_cost(
        fulfillment_cost.fit(orders.filter(is_training_row)),
        orders.filter(~is_training_row),
    )
    predictions = checkpoint(
        predictions.select("order_id", "actual_cost", "estimated_cost")
    )
    Warehouse(spark, warehouse_dir).write_report(
        fulfillment_cost.evaluate_cost_estimates(predictions), "fulfillment_cost"
    )
    return predictions


def forecast_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per channel, with a four-week backtest and a four-week horizon."""
    return volume_forecast.forecast_order_volume(
        stage_orders(InputTables(spark, data_dir).orders)
    )


def cluster_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment orders by basket size, discount depth and shipping fee."""
    return order_segments.cluster_orders(
        latest_orders(InputTables(spark, data_dir).orders)
    )


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score from its combination of sale, fee, tax, cost and refund, relative to peers."""
    feeds = InputTables(spark, data_dir).feeds
    return unusual_orders.score_unusual_orders(
        latest_orders(feeds.orders), revenue.aggregate_order_costs(stage_feeds(feeds))
    )


def _load_orders_and_fulfillment(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return latest_orders(inputs.orders), stage_fulfillment_costs(inputs.fulfillment)
