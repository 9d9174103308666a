"""Data quality tests for the models. Each test's failing rows are stored as a table in the ``test_failures`` layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marginbook.functions.frames import run_concurrently, union_by_name
from marginbook.functions.lineage import cached
from marginbook.functions.money import round_money
from marginbook.operators import checks, suite
from marginbook.operators.staging import stage_tax_transactions
from marginbook.operators.suite import DECLARED_TESTS, WARN, DataTest, DataTestResult
from marginbook.plans.models import MART_NAMES, Models, get_or_build_marts
from marginbook.schemas import FEEDS, ORDER_VIEW, REVENUE_MART, TAX_MART, TAXES
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import QUARANTINE, Warehouse

# The ID and date columns used to look up a row in each model. Marts have no ID column.
RECORD_COLUMNS = {
    **{feed.staged_as: (feed.id_column, feed.date_column) for feed in FEEDS},
    ORDER_VIEW: ("order_id", "order_date"),
    REVENUE_MART: (None, "order_date"),
    TAX_MART: (None, "tax_month"),
}


def check_models(
    models: Models, tests: Sequence[DataTest] = DECLARED_TESTS, severity: str = WARN
) -> list[DataTestResult]:
    """Run tests against built models, overwriting each test's stored failures."""
    return suite.run_checks(
        models.warehouse.spark, models, tests, severity, models.warehouse.store_failures
    )


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    custom_tests: Sequence[DataTest] = (),
    severity: str = WARN,
) -> DataFrame:
    """Run the declared and custom tests, store their failing rows and return each test's status."""
    models = get_or_build_marts(spark, data_dir, warehouse_dir, *MART_NAMES)
    return suite.summarize_results(
        spark, check_models(models, [*DECLARED_TESTS, *custom_tests], severity)
    )


def screen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feeds with the staging-layer tests before anything is built or stored."""
    staging_models = {feed.staged_as for feed in FEEDS}
    tests = [test for test in DECLARED_TESTS if test.model in staging_models]
    return suite.summarize_results(
        spark,
        suite.run_checks(spark, Models(Warehouse(spark), data_dir), tests, suite.ERROR),
    )


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return rows with a null in a required column."""
    return _find_violations(spark, data_dir, warehouse_dir, "not_null", _record_columns)


def check_unique(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the duplicate IDs in each model."""

    def get_detail_columns(test: DataTest) -> list:
        return [col(test.column_name).alias("repeated_value"), "row_count"]

    return _find_violations(
        spark, data_dir, warehouse_dir, "unique", get_detail_columns
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return order statuses and tax types that are not among the accepted values."""

    def get_detail_columns(test: DataTest) -> list:
        return [col(test.column_name).alias("found_value"), "row_count"]

    return _find_violations(
        spark, data_dir, warehouse_dir, "accepted_values", get_detail_columns
    )


def check_accepted_range(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return rows with a negative sale amount, tax amount or order count."""

    def get_detail_columns(test: DataTest) -> list:
        return [
            *_record_columns(test),
            round_money(test.column_name).alias("found_value"),
        ]

    return _find_violations(
        spark, data_dir, warehouse_dir, "accepted_range", get_detail_columns
    )


def check_relationships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orphaned tax and fulfillment rows, whose order ID has no matching order."""
    return _find_violations(
        spark,
        data_dir,
        warehouse_dir,
        "relationships",
        lambda test: [_record_columns(test)[0], "order_id"],
    )


def check_unique_combination(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders with more than one transaction of the same tax type."""
    taxes = stage_tax_transactions(InputTables(spark, data_dir).taxes)
    duplicates = checks.check_unique_combination(
        taxes, ["order_id", "tax_type"], TAXES.id_column
    )
    return Warehouse(spark, warehouse_dir).store_failures(
        duplicates, f"{TAXES.staged_as}.unique_combination"
    )


def reconcile_orders(
    stored_revenue: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Return completed orders whose net revenue does not reconcile in a snapshot of the order view."""
    unreconciled = checks.check_order_reconciliation(stored_revenue)
    warehouse = Warehouse(stored_revenue.sparkSession, warehouse_dir)
    return warehouse.store_failures(unreconciled, f"{ORDER_VIEW}.order_reconciliation")


def quarantine_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish orders that pass every order test; quarantine and return the rest with their failure reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    is_valid = col("reasons") == ""
    with cached(
        checks.with_quarantine_reasons(InputTables(spark, data_dir).orders)
    ) as checked_orders:
        outputs = [
            (checked_orders.filter(is_valid).drop("reasons"), "clean"),
            (checked_orders.filter(~is_valid), QUARANTINE),
        ]
        _, quarantined = run_concurrently(
            spark, lambda output: warehouse.publish_table(*output, "orders"), outputs
        )
    return quarantined


def _record_columns(test: DataTest) -> list[Column]:
    id_col, date_col = RECORD_COLUMNS[test.model]
    record_id = col(id_col) if id_col else lit(None).cast("string")
    return [record_id.alias("record_id"), col(date_col).alias("record_date")]


def _find_violations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    kind: str,
    details: Callable[[DataTest], list],
) -> DataFrame:
    """Run the declared tests of the given kind and return the union of their stored failures."""
    tests = [test for test in DECLARED_TESTS if test.test_name == kind]
    models = get_or_build_marts(
        spark,
        data_dir,
        warehouse_dir,
        *{test.model for test in tests} & set(MART_NAMES),
    )
    return union_by_name(
        failing_rows.select(
            lit(test.model).alias("model"),
            lit(test.column_name).alias("column_name"),
            *details(test),
        )
        for test, _, _, failing_rows in suite.require_all_evaluated(
            check_models(models, tests)
        )
    )
