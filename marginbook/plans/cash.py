"""Jobs that process channel settlement statements, reconcile cash and close the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.lineage import cached
from marginbook.operators import books, settlements
from marginbook.operators.versions import latest_orders
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse

BOOKS_LAYER = "books"


def payout_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the payout lines from the latest version of each statement, and report unbalanced statements."""
    warehouse = Warehouse(spark, warehouse_dir)
    with cached(
        settlements.get_latest_statements(InputTables(spark, data_dir).table("payouts"))
    ) as statements:
        warehouse.write_report(
            statements.filter("NOT is_balanced").drop("lines", "is_balanced"),
            "unbalanced_payouts",
        )
        return warehouse.publish_table(
            settlements.payout_lines(statements), BOOKS_LAYER, "payout_lines"
        )


def reconcile_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amount due for each order against channel payouts, and list payouts with no matching order."""
    inputs = InputTables(spark, data_dir)
    return settlements.reconcile_payouts(
        latest_orders(inputs.orders), inputs.refunds, _load_payout_lines(inputs)
    )


def match_unapplied_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments with no known order ID to unpaid orders, one-to-one, by account, amount and date."""
    inputs = InputTables(spark, data_dir)
    return settlements.match_unapplied_cash(
        latest_orders(inputs.orders), _load_payout_lines(inputs)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's outstanding sales receivables at every month end, by aging bucket."""
    inputs = InputTables(spark, data_dir)
    return settlements.receivables_aging(
        latest_orders(inputs.orders), _load_payout_lines(inputs)
    )


def realized_exchange_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized FX gains and losses in USD between the order and payout dates of foreign-currency orders."""
    inputs = InputTables(spark, data_dir)
    rates = inputs.table("exchange_rates")
    return settlements.realized_exchange_gains(
        latest_orders(inputs.orders), _load_payout_lines(inputs), rates
    )


def close_books(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the double-entry journal, then publish, validate and return its monthly trial balance."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    journal = warehouse.publish_table(
        books.journal(inputs.feeds, _load_payout_lines(inputs)), BOOKS_LAYER, "journal"
    )
    return books.require_balanced(
        warehouse.publish_table(
            books.trial_balance(journal), BOOKS_LAYER, "trial_balance"
        )
    )


def _load_payout_lines(inputs: InputTables) -> DataFrame:
    return settlements.payout_lines(
        settlements.get_latest_statements(inputs.table("payouts"))
    )
