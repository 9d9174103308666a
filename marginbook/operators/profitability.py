"""Revenue and margin reports.

``revenue_mart`` is the daily revenue mart, ``weighted_orders`` is the output of ``revenue.weighted_revenue``, and
``order_totals`` is the output of ``revenue.order_totals``, in cents. Only ``revenue_in_usd`` converts currencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lag,
    row_number,
    try_divide,
    when,
    year,
)

from marginbook.functions.dates import month_start
from marginbook.functions.money import (
    from_cents,
    round_money,
    coalesce_zero,
    percentage,
    total,
    sum_or_zero,
    integer_divide,
)
from marginbook.operators.exchange import DollarRates
from marginbook.schemas import CANCELLED, COMPLETED, REFUNDED, SEGMENT

SEGMENT_MONTH = ("order_month", *SEGMENT)


def channel_revenue_trend(revenue_mart: DataFrame) -> DataFrame:
    """Return net revenue and the unweighted mean of the countries' average margins, per day and channel."""
    margin_sum = F.sum("avg_margin_percentage").cast("double")
    return revenue_mart.groupBy("order_date", "channel").agg(
        total("total_net_revenue").alias("net_revenue"),
        try_divide(margin_sum, count("avg_margin_percentage")).alias("avg_margin"),
    )


def channel_profitability(revenue_mart: DataFrame) -> DataFrame:
    """Return revenue, platform fees, logistics cost and net margin per channel."""
    return _with_net_margin(
        revenue_mart.groupBy("channel").agg(
            total("total_gross_revenue").alias("gross_revenue"),
            total("total_net_revenue").alias("net_revenue"),
            total("total_channel_fees").alias("platform_fees"),
            total("total_fulfillment_cost").alias("logistics_cost"),
        )
    )


def revenue_growth(revenue_mart: DataFrame) -> DataFrame:
    """Return month-over-month growth, year-to-date net revenue and rank within the month, per month and segment."""
    monthly_revenue = (
        _with_order_month(revenue_mart.filter(col("order_date").isNotNull()))
        .groupBy(*SEGMENT_MONTH)
        .agg(sum_or_zero("total_net_revenue").alias("net_revenue"))
    )
    net = col("net_revenue")
    previous_net = col("previous_net_revenue")
    segment_window = Window.partitionBy(*SEGMENT).orderBy("order_month")
    ytd_window = Window.partitionBy(*SEGMENT, year("order_month")).orderBy(
        "order_month"
    )
    has_previous_month = lag("order_month").over(segment_window) == add_months(
        "order_month", -1
    )
    return monthly_revenue.withColumn(
        "previous_net_revenue", when(has_previous_month, lag(net).over(segment_window))
    ).withColumns(
        {
            "growth_pct": percentage(net - previous_net, F.abs(previous_net)),
            "year_to_date": round_money(F.sum(net).over(ytd_window)),
            "month_rank": F.rank().over(
                Window.partitionBy("order_month").orderBy(net.desc())
            ),
        }
    )


def revenue_bridge(order_totals: DataFrame) -> DataFrame:
    """Build a monthly bridge from gross sales to net revenue that reconciles to the cent.

    Rows with a null order amount would not reconcile, so they are counted but excluded from the sums.
    """
    is_complete = expr(
        "(gross_sale_amount + discount_amount + shipping_revenue + channel_fee) IS NOT NULL"
    )
    is_refunded = col("order_status") == REFUNDED
    line_items = {
        "gross_sales": col("gross_sale_amount"),
        "discounts": col("discount_amount"),
        "shipping": col("shipping_revenue"),
        "reversed_sales": when(
            is_refunded, col("net_sale_amount") + col("shipping_revenue")
        ),
        "refunds_paid": when(is_refunded, col("refund_amount")),
        "channel_fees": col("channel_fee"),
        "taxes": col("total_tax_amount"),
        "fulfillment": col("fulfillment_cost"),
        "net_revenue": col("net_revenue"),
    }
    return (
        _with_order_month(
            order_totals.filter(~col("order_status").eqNullSafe(CANCELLED))
        )
        .groupBy("order_month", "channel", "currency")
        .agg(
            *(
                _sum_cents_as_amount(when(is_complete, amount)).alias(name)
                for name, amount in line_items.items()
            ),
            coalesce_zero(F.sum(when(~is_complete, col("revenue_rows")))).alias(
                "incomplete_rows"
            ),
        )
    )


def revenue_in_usd(weighted_orders: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return monthly revenue in USD, converting each row at the latest rate on or before its order date."""
    rate = col("rate")
    row_count = col("revenue_rows")
    return (
        _with_order_month(
            DollarRates(exchange_rates).add(weighted_orders, "order_date", "rate")
        )
        .groupBy(*SEGMENT_MONTH)
        .agg(
            coalesce_zero(F.sum(when(rate.isNotNull(), row_count))).alias(
                "converted_rows"
            ),
            coalesce_zero(F.sum(when(rate.isNull(), row_count))).alias(
                "unconverted_rows"
            ),
            sum_or_zero(round_money(col("gross_revenue") * rate), row_count).alias(
                "gross_revenue_usd"
            ),
            sum_or_zero(round_money(col("net_revenue") * rate), row_count).alias(
                "net_revenue_usd"
            ),
        )
    )


def revenue_cube(order_totals: DataFrame) -> DataFrame:
    """Return order counts, revenue and margin for every grouping set of month, channel and country.

    ``total_level`` is the grouping id: it adds 4, 2 and 1 respectively for each dimension that is rolled up.
    Counts of orders in a single cell are additive, so only the few orders that span multiple cells keep
    their id for a distinct count in the cube.
    """
    order_cells = (
        _with_order_month(order_totals)
        .groupBy("order_id", *SEGMENT_MONTH)
        .agg(*_revenue_cents_aggs())
    )
    spans_multiple_cells = count("*").over(Window.partitionBy("order_id")) > 1
    cell_totals = (
        order_cells.withColumn(
            "shared_order", when(spans_multiple_cells, col("order_id"))
        )
        .groupBy(*SEGMENT_MONTH, "shared_order")
        .agg(
            count_if(col("shared_order").isNull()).alias("own_orders"),
            *_revenue_cents_aggs(),
        )
    )
    cube = cell_totals.cube(*SEGMENT_MONTH).agg(
        grouping_id().cast("int").alias("total_level"),
        (F.sum("own_orders") + count_distinct("shared_order")).alias("total_orders"),
        *_revenue_amount_aggs(),
    )
    return _with_net_margin(
        cube.select(
            "total_level",
            *SEGMENT_MONTH,
            "total_orders",
            "gross_revenue",
            "net_revenue",
        )
    )


def worst_loss_orders(order_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` orders by loss per month and currency. Each task emits only its local top N."""
    amount_columns = (
        "net_revenue",
        "total_tax_amount",
        "fulfillment_cost",
        "refund_amount",
    )
    losses = (
        _with_order_month(order_totals)
        .groupBy("order_month", "currency", "order_id")
        .agg(*(_sum_cents_as_amount(name).alias(name) for name in amount_columns))
        .filter(col("net_revenue") < 0)
    )
    rank = row_number().over(
        Window.partitionBy("order_month", "currency").orderBy("net_revenue", "order_id")
    )
    ranked = losses.select(
        "order_month", "currency", rank.alias("loss_rank"), "order_id", *amount_columns
    )
    return ranked.filter(col("loss_rank") <= top_n)


def discount_margins(order_totals: DataFrame, band_width: int = 5) -> DataFrame:
    """Return margin and refund counts per channel and discount percentage, rounded to a multiple of ``band_width``."""
    gross, discount = (
        col(name).cast("decimal(19, 0)")
        for name in ("gross_sale_amount", "discount_amount")
    )
    nearest_band = (
        integer_divide(discount * 200 + gross * band_width, gross * (2 * band_width))
        * band_width
    )
    band = when((gross > 0) & discount.between(0, gross), nearest_band.cast("int"))
    orders = (
        order_totals.filter(col("order_status").isin(COMPLETED, REFUNDED))
        .groupBy("order_id", "channel", band.alias("discount_band"))
        .agg(
            bool_or(col("order_status") == REFUNDED).alias("refunded"),
            *_revenue_cents_aggs(),
        )
    )
    return _with_net_margin(
        orders.groupBy("channel", "discount_band").agg(
            count("*").alias("total_orders"),
            count_if("refunded").alias("refunded_orders"),
            *_revenue_amount_aggs(),
        )
    )


def _with_order_month(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month", month_start("order_date"))


def _revenue_cents_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("gross_revenue", "net_revenue")]


def _revenue_amount_aggs() -> list[Column]:
    return [
        _sum_cents_as_amount(name).alias(name)
        for name in ("gross_revenue", "net_revenue")
    ]


def _sum_cents_as_amount(cents: Column | str) -> Column:
    return from_cents(coalesce_zero(F.sum(cents)))


def _with_net_margin(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "net_margin_pct", percentage("net_revenue", "gross_revenue")
    )
