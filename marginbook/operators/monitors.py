"""Data quality monitors for the published models. Each returns one row: metrics, a pass/fail flag and a message."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    try_divide,
    when,
)

from marginbook.functions.frames import (
    run_concurrently,
    union_by_name,
    create_summary_df,
)
from marginbook.functions.money import (
    TOTAL_TOLERANCE,
    exact,
    round_money,
    coalesce_zero,
    total,
)
from marginbook.operators.anomalies import NORMAL, order_volume_anomalies
from marginbook.schemas import (
    COMPLETED,
    ORDER_VIEW,
    ORDERS,
    REVENUE_MART,
    AGGREGATED_ORDER_VIEW,
    TAXES,
    VAT,
)

log = logging.getLogger(__name__)

PASSED, FAILED = "PASSED", "FAILED"
MAX_NULL_PERCENT = 1


def check_mart_completeness(
    revenue_mart: DataFrame, min_rows: int = 100, min_days: int = 30
) -> DataFrame:
    """Check that the revenue mart has enough rows and days to analyse. ``total_orders`` is its row count."""
    metrics = revenue_mart.agg(
        F.min("order_date").alias("earliest_order_date"),
        F.max("order_date").alias("latest_order_date"),
        count_distinct("order_date").alias("days_with_data"),
        count("*").alias("total_orders"),
    )
    row_count = col("total_orders")
    day_count = col("days_with_data")
    return _evaluate_metrics(
        metrics,
        format_string("The revenue mart has %s rows on %s days.", row_count, day_count),
        when(
            row_count < min_rows,
            format_string(
                f"The revenue mart has %s rows but needs {min_rows}.", row_count
            ),
        ),
        when(
            day_count < min_days,
            format_string(
                f"The revenue mart covers %s days but needs {min_days}.", day_count
            ),
        ),
    )


def check_anomaly_rate(revenue_mart: DataFrame, max_percent: float = 10) -> DataFrame:
    """Check that at most ``max_percent`` of days have a severe drop or spike in orders. Passes if there are no days."""
    metrics = order_volume_anomalies(revenue_mart).agg(
        count("*").alias("total_days"),
        count_if(col("anomaly_type") != NORMAL).alias("anomaly_count"),
    )
    anomaly_count = col("anomaly_count")
    day_count = col("total_days")
    message = format_string(
        "Orders dropped or spiked severely on %s of %s days.", anomaly_count, day_count
    )
    return _evaluate_metrics(
        metrics.withColumn(
            "anomaly_rate", coalesce_zero(try_divide(anomaly_count * 100, day_count))
        ),
        message,
        when(anomaly_count * 100 > day_count * exact(max_percent), message),
    )


def null_dimension_counts() -> list[Column]:
    """Return aggregate expressions that count orders, null countries and null channels."""
    return [
        count("*").alias("total_orders"),
        count_if(col("destination_country").isNull()).alias("null_country"),
        count_if(col("channel").isNull()).alias("null_channel"),
    ]


def evaluate_null_rate(
    counts: DataFrame, max_percent: float = MAX_NULL_PERCENT
) -> DataFrame:
    """Add the null rate, pass/fail flag and message to rows aggregated with ``null_dimension_counts``."""
    null_count = col("null_country") + col("null_channel")
    value_count = col("total_orders") * 2
    message = format_string(
        "%s of %s country and channel values are missing.", null_count, value_count
    )
    return _evaluate_metrics(
        counts.withColumn("null_rate", try_divide(null_count * 100, value_count)),
        message,
        when(value_count == 0, "There are no orders."),
        when(null_count * 100 > value_count * exact(max_percent), message),
    )


def check_null_rate(
    orders: DataFrame, max_percent: float = MAX_NULL_PERCENT
) -> DataFrame:
    """Check that at most ``max_percent`` of the orders' country and channel values are null."""
    return evaluate_null_rate(orders.agg(*null_dimension_counts()), max_percent)


def check_revenue_totals(
    revenue_mart: DataFrame,
    order_view: DataFrame,
    tolerance: float | Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Reconcile gross revenue in the stored mart against the order view."""
    metrics = union_by_name(
        [revenue_mart.select("total_gross_revenue"), order_view.select("gross_revenue")]
    ).agg(
        total("total_gross_revenue").alias("gross_from_daily"),
        total("gross_revenue").alias("gross_from_orders"),
    )
    difference = col("difference")
    message = format_string(
        "Gross revenue in the mart and over the orders differs by %s.",
        difference.cast("string"),
    )
    return _evaluate_metrics(
        metrics.withColumn(
            "difference",
            round_money(F.abs(col("gross_from_daily") - col("gross_from_orders"))),
        ),
        message,
        when(
            difference.isNull(), "The mart or the order view has no revenue to compare."
        ),
        when(difference > exact(tolerance), message),
    )


def check_tax_coverage(orders: DataFrame, taxes: DataFrame) -> DataFrame:
    """Check that every completed order has tax records, including at least one for VAT."""
    vat_counts = taxes.groupBy("order_id").agg(
        count_if(col("tax_type") == VAT).alias("vat_rows")
    )
    completed_orders = (
        orders.filter(col("order_status") == COMPLETED)
        .select("order_id", "destination_country")
        .distinct()
    )
    metrics = completed_orders.join(vat_counts, "order_id", "left").agg(
        count("*").alias("completed_orders"),
        count_if(col("vat_rows").isNull()).alias("orders_without_tax"),
        count_if(coalesce_zero("vat_rows") == 0).alias("orders_without_vat"),
    )
    completed_count = col("completed_orders")
    no_tax_count = col("orders_without_tax")
    no_vat_count = col("orders_without_vat")
    return _evaluate_metrics(
        metrics,
        format_string(
            "VAT is booked for each of %s completed orders.", completed_count
        ),
        when(completed_count == 0, "No order is completed."),
        when(
            no_tax_count > 0,
            format_string(
                "No tax at all is booked for %s of %s completed orders.",
                no_tax_count,
                completed_count,
            ),
        ),
        when(
            no_vat_count > 0,
            format_string(
                "No VAT is booked for %s of %s completed orders.",
                no_vat_count,
                completed_count,
            ),
        ),
    )


Monitor = Callable[[Mapping[str, DataFrame]], DataFrame]

MONITORS: dict[str, Monitor] = {
    "completeness": lambda models: check_mart_completeness(models[REVENUE_MART]),
    "anomaly_rate": lambda models: check_anomaly_rate(models[REVENUE_MART]),
    "null_rate": lambda models: check_null_rate(models[ORDERS.staged_as]),
    "revenue_totals": lambda models: check_revenue_totals(
        models[REVENUE_MART], _get_order_revenue_source(models)
    ),
    "tax_coverage": lambda models: check_tax_coverage(
        models[ORDERS.staged_as], models[TAXES.staged_as]
    ),
}

REPORT_SCHEMA = (
    "report_time timestamp, checks_passed bigint, checks_failed bigint, "
    "failed_checks string, alerts array<string>, status string"
)


def quality_report(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    monitors: Mapping[str, Monitor] = MONITORS,
) -> DataFrame:
    """Run the monitors concurrently and return a one-row summary. An exception fails only the monitor that raised it."""

    def run_monitor(name: str) -> str | None:
        try:
            (result,) = monitors[name](models).collect()
        except Exception as error:
            log.exception("The monitor %s could not be evaluated.", name)
            return f"{name}: could not be evaluated: {str(error).partition(chr(10))[0]}"
        return None if result.passed else f"{name}: {result.message}"

    alerts = {
        name: message
        for name, message in zip(
            monitors, run_concurrently(spark, run_monitor, monitors)
        )
        if message
    }
    report = (
        (as_of or datetime.now()).astimezone(UTC),
        len(monitors) - len(alerts),
        len(alerts),
        ",".join(alerts),
        list(alerts.values()),
        FAILED if alerts else PASSED,
    )
    return create_summary_df(spark, [report], REPORT_SCHEMA)


def _get_order_revenue_source(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the aggregated order view if available, as it has fewer rows, otherwise the full order view.

    Both are derived from the feeds rather than the mart and have the same total.
    """
    return models[
        AGGREGATED_ORDER_VIEW if AGGREGATED_ORDER_VIEW in models else ORDER_VIEW
    ]


def _evaluate_metrics(
    metrics: DataFrame, success_message: Column, *failure_messages: Column
) -> DataFrame:
    """Add ``passed`` and ``message``, reporting the first non-null failure message. Passes if all are null."""
    first_failure = coalesce(*failure_messages)
    return metrics.withColumns(
        {
            "passed": first_failure.isNull(),
            "message": coalesce(first_failure, success_message),
        }
    )
