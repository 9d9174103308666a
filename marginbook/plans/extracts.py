"""Extracts for downstream consumers: views, snapshots, CSV, JSON and sorted reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginbook.functions.frames import sort_for_report, union_by_name
from marginbook.operators import deliveries, suite
from marginbook.plans.data_tests import check_models
from marginbook.plans.models import (
    MART_NAMES,
    MODELS,
    materialize_models,
    get_or_build_marts,
)
from marginbook.schemas import ORDER_VIEW, ORDERS, REFUNDS, REVENUE_MART, SEGMENT
from marginbook.sources.csv_feeds import read_feed
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import INTERMEDIATE, Warehouse


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged feeds and the order view as SQL views without writing data; return a summary of them."""
    views = [name for name in MODELS if name not in MART_NAMES]
    return materialize_models(spark, data_dir, None, *views).describe(*views)


def snapshot_order_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the order view as a table for consumers that need a stable snapshot or must avoid its costly joins."""
    models = materialize_models(spark, data_dir, warehouse_dir, ORDER_VIEW)
    return models.warehouse.publish_table(models[ORDER_VIEW], INTERMEDIATE, ORDER_VIEW)


def stored_revenue_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the last published revenue mart, building it only if it does not exist in the warehouse."""
    return get_or_build_marts(spark, data_dir, warehouse_dir, REVENUE_MART)[
        REVENUE_MART
    ]


def order_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order view in the revenue mart's sort order, for reconciling daily totals row by row."""
    orders = materialize_models(spark, data_dir, None, ORDER_VIEW)[ORDER_VIEW]
    return sort_for_report(orders, ["-order_date", *SEGMENT, "order_id"])


def failing_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return full order rows with a missing required value or a negative sale amount, for correction."""
    tests = [
        test
        for test in suite.DECLARED_TESTS
        if test.model == ORDERS.staged_as
        and test.test_name in ("not_null", "accepted_range")
    ]
    results = suite.require_all_evaluated(
        check_models(
            materialize_models(spark, data_dir, warehouse_dir, ORDERS.staged_as), tests
        )
    )
    return union_by_name(
        failing_rows.select(lit(test.label).alias("test"), *ORDERS.columns)
        for test, _, _, failing_rows in results
    )


def export_refunds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export refunds to CSV, including the full refund reason text, then read back and return the export."""
    refunds = InputTables(spark, data_dir).refunds.select(*REFUNDS.columns)
    return read_feed(
        spark,
        Warehouse(spark, warehouse_dir).export_csv(refunds, REFUNDS.name),
        REFUNDS.schema,
    )


def save_feed_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the feeds' column profile as a JSON report, then read back and return the report."""
    profile = deliveries.profile_feeds(InputTables(spark, data_dir).feeds)
    return spark.read.json(
        Warehouse(spark, warehouse_dir).write_report(profile, "feed_profile"),
        profile.schema,
    )
