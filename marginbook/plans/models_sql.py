"""DuckDB reference queries for the models, excluding run timestamp columns."""

from __future__ import annotations

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    month,
    percentage_sql,
    ratio_sql,
    with_ctes,
)
from marginbook.plans.loading_sql import with_landed_file_ctes

STAGED_ORDERS = f"""
SELECT * EXCLUDE (received_at), {round_money_sql("gross_sale_amount - discount_amount")} AS net_sale_amount,
    ((gross_sale_amount < 0) IS TRUE)::INT AS has_negative_amount_flag
FROM shop_orders WHERE order_id NOTNULL"""
STAGED_TAXES = "SELECT * EXCLUDE (received_at) FROM tax_transactions WHERE tax_transaction_id NOTNULL"
STAGED_FULFILLMENT = (
    "SELECT * EXCLUDE (received_at) FROM fulfillment_costs WHERE fulfillment_id NOTNULL"
)
STAGED_REFUNDS = "SELECT * EXCLUDE (received_at) FROM refunds WHERE refund_id NOTNULL"


def build_order_revenue_sql(
    orders: str,
    taxes: str = "tax_transactions",
    fulfillment: str = "fulfillment_costs",
    refunds: str = "refunds",
) -> str:
    """Build the order revenue query over the named relations."""
    return with_ctes(
        f"""SELECT * EXCLUDE (sale, costs),
            {round_money_sql("if(order_status IN ('refunded', 'cancelled'), 0, sale)")} AS gross_revenue,
            {round_money_sql("if(order_status = 'cancelled', 0, if(order_status = 'refunded', -refund_amount, sale) - costs)")}
                AS net_revenue,
            if(order_status = 'completed' AND net_sale_amount > 0, {percentage_sql("sale - costs", "sale")}, NULL)
                AS margin_percentage
        FROM (SELECT *, net_sale_amount + shipping_revenue AS sale,
            channel_fee + total_tax_amount + fulfillment_cost AS costs FROM combinations)""",
        levied=f"""SELECT order_id, {sum_or_zero_sql("tax_amount", "tax_type = 'VAT'")} AS vat,
                {sum_or_zero_sql("tax_amount", "tax_type = 'DUTY'")} AS duty, {sum_or_zero_sql("tax_amount")} AS tax
            FROM {taxes} WHERE tax_transaction_id NOTNULL GROUP BY ALL""",
        shipped=f"SELECT order_id, total_fulfillment_cost AS bill FROM {fulfillment} WHERE fulfillment_id NOTNULL",
        returned=f"SELECT order_id, refund_amount AS repayment FROM {refunds} WHERE refund_id NOTNULL",
        combinations=f"""SELECT order_id, order_date, channel, destination_country, currency, order_status,
                gross_sale_amount, discount_amount, {round_money_sql("gross_sale_amount - discount_amount")} AS net_sale_amount,
                shipping_fee AS shipping_revenue, channel_fee, ifnull(vat, 0) AS vat_amount,
                ifnull(duty, 0) AS duty_amount, ifnull(tax, 0) AS total_tax_amount,
                ifnull(bill, 0) AS fulfillment_cost, ifnull(repayment, 0) AS refund_amount
            FROM {orders} NATURAL LEFT JOIN levied NATURAL LEFT JOIN shipped NATURAL LEFT JOIN returned
            WHERE order_id NOTNULL""",
    )


ORDER_REVENUE = build_order_revenue_sql("shop_orders")

REVENUE_DAILY = f"""
SELECT order_date, channel, destination_country, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_status = 'completed') AS completed_orders,
    count(DISTINCT order_id) FILTER (order_status = 'refunded') AS refunded_orders,
    {round_money_sql("sum(gross_revenue)")} AS total_gross_revenue, {round_money_sql("sum(net_revenue)")} AS total_net_revenue,
    {round_money_sql("sum(channel_fee)")} AS total_channel_fees, {round_money_sql("sum(vat_amount)")} AS total_vat,
    {round_money_sql("sum(duty_amount)")} AS total_duties, {round_money_sql("sum(fulfillment_cost)")} AS total_fulfillment_cost,
    {round_money_sql("sum(refund_amount)")} AS total_refunds,
    {ratio_sql("sum(margin_percentage)", "count(margin_percentage)")} AS avg_margin_percentage,
    {percentage_sql("sum(net_revenue)", "sum(gross_revenue)")} AS net_margin_percentage
FROM ({ORDER_REVENUE}) GROUP BY ALL"""

TAX_LINES = f"""
SELECT levy.*, sale.channel, {month("transaction_date")} AS tax_month
FROM tax_transactions levy JOIN shop_orders sale USING (order_id)
WHERE tax_transaction_id NOTNULL AND order_status <> 'cancelled'"""

TAX_FILING_SUMMARY = f"""
SELECT tax_month, destination_country, tax_type, channel,
    count(DISTINCT tax_transaction_id) AS tax_transaction_count, count(DISTINCT order_id) AS unique_order_count,
    {round_money_sql("sum(taxable_amount)")} AS total_taxable_amount,
    {ratio_sql("sum(tax_rate)", "count(tax_rate)", 4, 9)} AS avg_tax_rate,
    {round_money_sql("sum(tax_amount)")} AS total_tax_collected, currency,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
FROM ({TAX_LINES}) GROUP BY ALL"""


def with_model_ctes(query: str) -> str:
    """Wrap the query in CTEs that expose the seven models by name."""
    return with_ctes(
        f"FROM ({query})",
        stg_orders="FROM shop_orders WHERE order_id NOTNULL",
        stg_tax_transactions="FROM tax_transactions WHERE tax_transaction_id NOTNULL",
        stg_fulfillment_costs="FROM fulfillment_costs WHERE fulfillment_id NOTNULL",
        stg_refunds="FROM refunds WHERE refund_id NOTNULL",
        int_order_revenue=ORDER_REVENUE,
        fct_revenue_daily=REVENUE_DAILY,
        fct_tax_filing_summary=TAX_FILING_SUMMARY,
    )


MODEL_TOTALS = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{layer}' AS layer, '{materialization}' AS stored_as, count(*) AS row_count,
            {sum_or_zero_sql(amount_col)} AS control_total FROM {model}"""
        for model, layer, materialization, amount_col in (
            ("stg_orders", "staging", "view", "gross_sale_amount - discount_amount"),
            ("stg_tax_transactions", "staging", "view", "tax_amount"),
            ("stg_fulfillment_costs", "staging", "view", "total_fulfillment_cost"),
            ("stg_refunds", "staging", "view", "refund_amount"),
            ("int_order_revenue", "intermediate", "view", "net_revenue"),
            ("fct_revenue_daily", "marts", "table", "total_net_revenue"),
            ("fct_tax_filing_summary", "marts", "table", "total_tax_collected"),
        )
    )
)

MODEL_TOTALS_FROM_FILES = with_landed_file_ctes(MODEL_TOTALS)
