"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit, when

from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.money import RECORD_TOLERANCE, exact, round_money
from marginbook.schemas import COMPLETED, ORDER_STATUSES

RECONCILED_AMOUNTS = (
    "net_revenue",
    "gross_revenue",
    "channel_fee",
    "total_tax_amount",
    "fulfillment_cost",
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null. Empty strings pass."""
    return df.filter(col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their row counts. Nulls pass."""
    return check_unique_combination(df.filter(col(column).isNotNull()), [column])


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Return duplicate value combinations with their row counts. Nulls are treated as equal.

    With ``id_column``, ``distinct_ids`` distinguishes a record delivered twice from two different records.
    """
    aggregations = [count("*").alias("row_count")]
    if id_column:
        aggregations.append(count_distinct(id_column).alias("distinct_ids"))
    return df.groupBy(*columns).agg(*aggregations).filter(col("row_count") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return values not in ``accepted_values``, with their row counts. Nulls pass."""
    return (
        df.filter(is_unlisted(column, accepted_values))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )


def check_accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive=True
) -> DataFrame:
    """Return rows where the column is out of range. Nulls pass."""
    return df.filter(is_out_of_range(column, min_value, max_value, inclusive))


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows with no matching parent row. Null foreign keys pass."""
    valid_keys = parent.select(col(parent_key).alias(foreign_key)).distinct()
    return skew_aware_lookup(
        child.filter(col(foreign_key).isNotNull()),
        valid_keys,
        [foreign_key],
        "left_anti",
    ).select(*child.columns)


def check_order_reconciliation(
    revenue: DataFrame, tolerance: float | Decimal = RECORD_TOLERANCE
) -> DataFrame:
    """Return completed orders whose net revenue does not reconcile with their revenue and cost columns."""
    return revenue.filter(is_unreconciled(tolerance)).select(
        "order_id",
        "order_status",
        *RECONCILED_AMOUNTS,
        _recomputed_net().alias("calculated_net_revenue"),
        _net_gap().alias("revenue_difference"),
    )


def is_unlisted(column: str, accepted_values: Sequence) -> Column:
    return ~col(column).isin(*accepted_values)


def is_out_of_range(
    column: str, min_value=None, max_value=None, inclusive: bool = True
) -> Column:
    value, out_of_range = col(column), lit(False)
    if min_value is not None:
        out_of_range |= value < min_value if inclusive else value <= min_value
    if max_value is not None:
        out_of_range |= value > max_value if inclusive else value >= max_value
    return out_of_range


def is_unreconciled(tolerance: float | Decimal = RECORD_TOLERANCE) -> Column:
    return (col("order_status") == COMPLETED) & (_net_gap() > exact(tolerance))


def with_quarantine_reasons(raw_orders: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the order checks the row fails, or an empty string if it is valid.

    All rows with a duplicate id fail, because there is no way to determine which one is correct.
    """
    duplicate_ids = check_unique(raw_orders, "order_id")
    failure_conditions = {
        "null_id": col("order_id").isNull(),
        "repeated_id": col("row_count").isNotNull(),
        "null_date": col("order_date").isNull(),
        "null_amount": col("gross_sale_amount").isNull(),
        "negative_amount": is_out_of_range("gross_sale_amount", min_value=0),
        "bad_status": is_unlisted("order_status", ORDER_STATUSES),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    return skew_aware_lookup(raw_orders, duplicate_ids, ["order_id"]).select(
        *raw_orders.columns, reasons.alias("reasons")
    )


def _recomputed_net() -> Column:
    return round_money(
        col("gross_revenue") - sum(col(cost) for cost in RECONCILED_AMOUNTS[2:])
    )


def _net_gap() -> Column:
    return round_money(F.abs(col("net_revenue") - _recomputed_net()))
