"""Order-level revenue and costs, and the daily revenue mart. All functions take staged feeds.

The order view fans out to one row per combination of order row, shipment and refund, so a second
shipment duplicates the order's revenue. Reports are defined over those rows but need not
materialize them: every amount is linear in its inputs, so one *aggregated row* can represent many
combinations. An aggregated row holds the view's summed amounts in integer cents, and its
``revenue_rows`` is the number of view rows that it represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from marginbook.functions.frames import sum_by_keys, union_by_name
from marginbook.functions.joins import fan_out_join, skew_aware_lookup
from marginbook.functions.money import (
    basis_points,
    from_cents,
    round_money,
    rounded_quotient,
)
from marginbook.schemas import (
    CANCELLED,
    COMPLETED,
    DUTY,
    MONEY,
    REFUNDED,
    SEGMENT_DAY,
    VAT,
    Feeds,
)

ORDER_DIMENSIONS = ("order_id", *SEGMENT_DAY, "currency", "order_status")
ORDER_AMOUNTS = (
    "gross_sale_amount",
    "discount_amount",
    "net_sale_amount",
    "shipping_revenue",
    "channel_fee",
)
TAX_AMOUNTS = ("vat_amount", "duty_amount", "total_tax_amount")
JOINED_AMOUNTS = (*TAX_AMOUNTS, "fulfillment_cost", "refund_amount")

# Revenue rules as SQL expressions, valid for both decimal amounts and integer cents.
SALE_AMOUNT_EXPR = "(net_sale_amount + shipping_revenue)"
TOTAL_COSTS_EXPR = "(channel_fee + total_tax_amount + fulfillment_cost)"
GROSS_REVENUE_EXPR = (
    f"if(order_status IN ('{REFUNDED}', '{CANCELLED}'), 0, {SALE_AMOUNT_EXPR})"
)
NET_REVENUE_EXPR = f"if(order_status = '{CANCELLED}', 0, if(order_status = '{REFUNDED}', -refund_amount, {SALE_AMOUNT_EXPR}) - {TOTAL_COSTS_EXPR})"
MARGIN_BASE_EXPR = f"if(order_status = '{COMPLETED}' AND net_sale_amount > 0, {SALE_AMOUNT_EXPR}, NULL)"

# Maps each total in the mart to the order view column that it sums.
MART_SUMS = {
    "total_gross_revenue": "gross_revenue",
    "total_net_revenue": "net_revenue",
    "total_channel_fees": "channel_fee",
    "total_vat": "vat_amount",
    "total_duties": "duty_amount",
    "total_fulfillment_cost": "fulfillment_cost",
    "total_refunds": "refund_amount",
}


def order_tax_totals(taxes: DataFrame) -> DataFrame:
    """Return VAT, duty and total tax per order. The total also includes any other tax types."""
    sums = sum_by_keys([_tax_items(taxes, ["order_id"])], ["order_id"])
    return sums.withColumns({name: from_cents(name) for name in TAX_AMOUNTS})


def join_order_costs(staged_feeds: Feeds) -> DataFrame:
    """Join each order row to its tax totals and every combination of its shipments and refunds. Missing costs are 0."""
    shipments = staged_feeds.fulfillment.selectExpr(
        "order_id", "total_fulfillment_cost AS fulfillment_cost"
    )
    refunds = staged_feeds.refunds.select("order_id", "refund_amount")
    joined = fan_out_join(
        staged_feeds.orders,
        "order_id",
        [shipments, refunds],
        [order_tax_totals(staged_feeds.taxes)],
    )
    return _fill_missing_costs(joined).select(
        *ORDER_DIMENSIONS, *ORDER_AMOUNTS, *JOINED_AMOUNTS
    )


def with_gross_revenue(orders_with_costs: DataFrame) -> DataFrame:
    """Add ``gross_revenue``: 0 for refunded and cancelled orders, net sale plus shipping for any other status."""
    return orders_with_costs.withColumn(
        "gross_revenue", round_money(F.expr(GROSS_REVENUE_EXPR))
    )


def with_net_revenue(orders_with_costs: DataFrame) -> DataFrame:
    """Add revenue net of channel fee, tax and fulfillment. For a refunded order, the refund plus costs is a loss."""
    return orders_with_costs.withColumn(
        "net_revenue", round_money(F.expr(NET_REVENUE_EXPR))
    )


def with_margin(orders_with_costs: DataFrame) -> DataFrame:
    """Add net revenue as a percentage of the sale, for completed orders with a positive net sale amount."""
    in_cents = orders_with_costs.selectExpr(
        "*",
        f"bigint(100 * {MARGIN_BASE_EXPR}) AS _base",
        f"bigint(100 * {TOTAL_COSTS_EXPR}) AS _costs",
    )
    margin = from_cents(basis_points(F.expr("_base - _costs"), "_base"))
    return in_cents.withColumn("margin_percentage", margin).drop("_base", "_costs")


def order_revenue(staged_feeds: Feeds) -> DataFrame:
    """Build the order view, with gross revenue, costs, net revenue and margin for each row."""
    return with_margin(
        with_net_revenue(with_gross_revenue(join_order_costs(staged_feeds)))
    )


def order_revenue_as_sql(
    orders: str, taxes: str, fulfillment: str, refunds: str
) -> str:
    """Return ``order_revenue`` as a SQL query over the named relations, for use in a persistent view.

    Future hot keys are unknown when the view is defined, so skew is left to adaptive query execution.
    """
    margin_expr = f"(({SALE_AMOUNT_EXPR} - {TOTAL_COSTS_EXPR}) * 100000 div nullif({MARGIN_BASE_EXPR}, 0)) * 0.001"
    cost_columns = dict(
        zip(
            JOINED_AMOUNTS,
            ("vat", "duty", "tax", "total_fulfillment_cost", "refund_amount"),
        )
    )
    metric_exprs = {
        "gross_revenue": GROSS_REVENUE_EXPR,
        "net_revenue": NET_REVENUE_EXPR,
        "margin_percentage": margin_expr,
    }
    money_type = MONEY.simpleString()
    return f"""
        WITH levied AS (
            SELECT order_id, sum(tax_amount) AS tax, sum(tax_amount) FILTER (WHERE tax_type = '{VAT}') AS vat,
                sum(tax_amount) FILTER (WHERE tax_type = '{DUTY}') AS duty
            FROM {taxes} GROUP BY order_id
        ), costed AS (
            SELECT {", ".join(f"sale.{name}" for name in (*ORDER_DIMENSIONS, *ORDER_AMOUNTS))},
                {", ".join(f"CAST(ifnull({cost}, 0) AS {money_type}) AS {name}" for name, cost in cost_columns.items())}
            FROM (SELECT *, shipping_fee AS shipping_revenue FROM {orders}) sale
            LEFT JOIN levied ON levied.order_id = sale.order_id
            LEFT JOIN {fulfillment} shipment ON shipment.order_id = sale.order_id
            LEFT JOIN {refunds} repayment ON repayment.order_id = sale.order_id
        )
        SELECT *, {", ".join(f"CAST({expr} AS {money_type}) AS {name}" for name, expr in metric_exprs.items())} FROM costed"""


def cost_items(
    staged_feeds: Feeds, *extra_keys: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return taxes, shipments and refunds as counts and cent amounts that can be summed per order."""
    keys = ("order_id", *extra_keys)
    return (
        _tax_items(staged_feeds.taxes, keys),
        staged_feeds.fulfillment.selectExpr(
            *keys,
            "1L AS shipments",
            "bigint(100 * total_fulfillment_cost) AS fulfillment_cost",
        ),
        staged_feeds.refunds.selectExpr(
            *keys, "1L AS repayments", "bigint(100 * refund_amount) AS refund_amount"
        ),
    )


def aggregate_order_costs(staged_feeds: Feeds) -> DataFrame:
    """Return one row per order id with shipment and refund counts, and tax, fulfillment and refund totals in cents."""
    return sum_by_keys(cost_items(staged_feeds), ["order_id"])


def compute_fanout_totals(orders_with_costs: DataFrame) -> DataFrame:
    """Convert order rows joined to ``aggregate_order_costs`` into aggregated rows, scaling amounts by the fan-out."""
    shipment_count = "greatest(shipments, 1)"
    refund_count = "greatest(repayments, 1)"
    row_count = f"{shipment_count} * {refund_count}"
    total_exprs = {
        **{name: f"{row_count} * bigint(100 * {name})" for name in ORDER_AMOUNTS},
        **{name: f"{row_count} * {name}" for name in TAX_AMOUNTS},
        "fulfillment_cost": f"{refund_count} * fulfillment_cost",
        "refund_amount": f"{shipment_count} * refund_amount",
        "revenue_rows": row_count,
    }
    totals = _fill_missing_costs(orders_with_costs).withColumns(
        {name: F.expr(expr) for name, expr in total_exprs.items()}
    )
    return totals.selectExpr(
        "*",
        f"{GROSS_REVENUE_EXPR} AS gross_revenue",
        f"{NET_REVENUE_EXPR} AS net_revenue",
    )


def order_totals(staged_feeds: Feeds) -> DataFrame:
    """Return one aggregated row per order row. Shipments and refunds are pre-aggregated to avoid a join fan-out."""
    return compute_fanout_totals(
        skew_aware_lookup(
            staged_feeds.orders, aggregate_order_costs(staged_feeds), ["order_id"]
        )
    )


def aggregated_order_view(staged_feeds: Feeds) -> DataFrame:
    """Return ``order_totals`` with decimal amounts, as in the order view, and the staged row in ``order_row``."""
    totals = order_totals(
        staged_feeds._replace(
            orders=staged_feeds.orders.withColumn("order_row", struct("*"))
        )
    )
    amount_columns = (*ORDER_AMOUNTS, *JOINED_AMOUNTS, "gross_revenue", "net_revenue")
    return totals.withColumns({name: from_cents(name) for name in amount_columns})


def weighted_revenue(staged_feeds: Feeds) -> DataFrame:
    """Return each order row's gross and net revenue values in the order view, with their frequency in ``revenue_rows``.

    Shipments of equal cost are grouped into one row. Refund amounts affect only refunded orders, so the
    refunds of all other orders are only counted.
    """

    def count_per_order(
        df: DataFrame, count_column: str, *amount_exprs: str
    ) -> DataFrame:
        projected = df.selectExpr("order_id", *amount_exprs)
        return projected.groupBy(*projected.columns).agg(count("*").alias(count_column))

    taxes = order_tax_totals(staged_feeds.taxes)
    is_refunded = col("order_status").eqNullSafe(REFUNDED)
    shipments = count_per_order(
        staged_feeds.fulfillment,
        "shipments",
        "total_fulfillment_cost AS fulfillment_cost",
    )
    refund_counts = count_per_order(staged_feeds.refunds, "repayments")
    refunds_by_amount = count_per_order(
        staged_feeds.refunds, "repayments", "refund_amount"
    )
    non_refunded_orders = fan_out_join(
        staged_feeds.orders.filter(~is_refunded),
        "order_id",
        [shipments],
        [taxes, refund_counts],
    )
    refunded_orders = fan_out_join(
        staged_feeds.orders.filter(is_refunded),
        "order_id",
        [shipments, refunds_by_amount],
        [taxes],
    )
    return with_net_revenue(
        with_gross_revenue(
            _fill_missing_costs(union_by_name([non_refunded_orders, refunded_orders]))
        )
    ).selectExpr(
        *ORDER_DIMENSIONS,
        "gross_revenue",
        "net_revenue",
        "ifnull(shipments, 1) * ifnull(repayments, 1) AS revenue_rows",
    )


def shipment_revenue(staged_feeds: Feeds) -> DataFrame:
    """Return one aggregated row per order row and shipment, with ``margin`` in basis points.

    This is the coarsest grain at which the margin is defined.
    """
    taxes, shipments, refunds = cost_items(staged_feeds)
    tax_and_refund_totals = sum_by_keys([taxes, refunds], ["order_id"])
    joined = fan_out_join(
        staged_feeds.orders,
        "order_id",
        [shipments],
        [tax_and_refund_totals],
        fold=_group_equal_cost_shipments,
    )
    totals = compute_fanout_totals(joined).withColumn(
        "margin_base", F.expr(MARGIN_BASE_EXPR)
    )
    return totals.withColumn("margin", basis_points("net_revenue", "margin_base"))


def aggregate_daily_sums(staged_feeds: Feeds) -> DataFrame:
    """Compute the mart's integer sums, before deriving ratios. Results are additive across disjoint sets of orders."""
    sum_exprs = {
        **MART_SUMS,
        "margin_sum": "margin * revenue_rows",
        "margin_rows": "if(margin IS NULL, 0, revenue_rows)",
    }
    # The joins leave the rows partitioned by order, so counting each order once needs no further shuffle.
    per_order = (
        shipment_revenue(staged_feeds)
        .groupBy("order_id", *SEGMENT_DAY)
        .agg(
            F.expr("1L AS total_orders"),
            F.expr(
                f"max(if(order_status = '{COMPLETED}', 1L, 0L)) AS completed_orders"
            ),
            F.expr(f"max(if(order_status = '{REFUNDED}', 1L, 0L)) AS refunded_orders"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
        )
    )
    return sum_by_keys([per_order.drop("order_id")], SEGMENT_DAY)


def finalize_daily_sums(daily_sums: DataFrame) -> DataFrame:
    """Convert ``aggregate_daily_sums`` output into the mart: decimal amounts, average margin and overall net margin."""
    output_columns = {
        **{name: from_cents(name) for name in MART_SUMS},
        "avg_margin_percentage": from_cents(
            rounded_quotient("margin_sum", "margin_rows")
        ),
        "net_margin_percentage": from_cents(
            basis_points("total_net_revenue", "total_gross_revenue")
        ),
    }
    return daily_sums.withColumns(output_columns).drop("margin_sum", "margin_rows")


def revenue_daily(staged_feeds: Feeds) -> DataFrame:
    """Build the revenue mart: order counts, revenue, costs and margins by order date, channel and country."""
    return finalize_daily_sums(aggregate_daily_sums(staged_feeds))


def _tax_items(taxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return taxes.selectExpr(
        *keys, "tax_type", "bigint(100 * tax_amount) AS total_tax_amount"
    ).selectExpr(
        *keys,
        f"if(tax_type = '{VAT}', total_tax_amount, 0) AS vat_amount",
        f"if(tax_type = '{DUTY}', total_tax_amount, 0) AS duty_amount",
        "total_tax_amount",
    )


def _group_equal_cost_shipments(shipments: DataFrame) -> DataFrame:
    """Aggregate each order's shipments of equal cost into one row, since they yield the same margin."""
    return sum_by_keys(
        [shipments.withColumn("each", col("fulfillment_cost"))], ["order_id", "each"]
    ).drop("each")


def _fill_missing_costs(orders_with_costs: DataFrame) -> DataFrame:
    """Fill missing joined costs with 0 and rename ``shipping_fee``. Nulls in the order's own amounts are preserved."""
    return orders_with_costs.withColumnRenamed(
        "shipping_fee", "shipping_revenue"
    ).fillna(0, JOINED_AMOUNTS)
