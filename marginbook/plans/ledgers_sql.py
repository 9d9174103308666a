"""DuckDB reference queries for the ledger jobs."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    month,
    apply_rate_sql,
)

DISCOUNTED_INTAKE = f"SELECT *, {apply_rate_sql('gross_sale_amount', 'discount_rate')} AS discount_amount FROM order_intake"

PRICED_INTAKE = f"""
SELECT *, 'ORD-' || order_number AS order_id, {round_money_sql("gross_sale_amount - discount_amount")} AS goods,
    {apply_rate_sql("goods", "fee_rate")} AS channel_fee
FROM ({DISCOUNTED_INTAKE}) NATURAL JOIN country_rates NATURAL JOIN channel_rates"""

ORDER_CURRENCIES = """
SELECT order_number, destination_country, currency FROM order_intake NATURAL LEFT JOIN country_rates"""

ORDER_DISCOUNTS = f"SELECT order_number, gross_sale_amount, discount_rate, discount_amount FROM ({DISCOUNTED_INTAKE})"

CHANNEL_FEE_LEDGER = f"""
SELECT order_id, channel, gross_sale_amount, discount_amount, fee_rate, channel_fee FROM ({PRICED_INTAKE})"""

PRICED_ORDERS = f"""
SELECT order_id, order_date, channel, destination_country, currency, gross_sale_amount, discount_amount,
    shipping_fee, channel_fee, order_status
FROM ({PRICED_INTAKE})"""


def _tax_ledger_sql(prefix: str, tax_type: str, rate_col: str, condition: str) -> str:
    return f"""SELECT '{prefix}' || order_id AS tax_transaction_id, order_id, order_date AS transaction_date,
        destination_country, '{tax_type}' AS tax_type, goods AS taxable_amount, {rate_col} AS tax_rate,
        {apply_rate_sql("goods", rate_col)} AS tax_amount, currency
    FROM ({PRICED_INTAKE}) WHERE order_status IS DISTINCT FROM 'cancelled' AND {condition}"""


VAT_LEDGER = _tax_ledger_sql("TAX-", "VAT", "vat_rate", "true")
DUTY_LEDGER = _tax_ledger_sql(
    "DUTY-", "DUTY", "duty_rate", "destination_country <> 'US' AND duty_rate > 0"
)
TAX_LEDGER = f"{VAT_LEDGER} UNION ALL {DUTY_LEDGER}"

FULFILLMENT_LEDGER = f"""
SELECT 'FUL-' || order_id AS fulfillment_id, order_id, order_date + fulfillment_lag AS fulfillment_date, warehouse_cost,
    {apply_rate_sql("shipping_fee", "shipping_multiplier")} AS shipping_cost,
    if(destination_country = 'US', 0, customs_cost) AS customs_clearance_cost,
    {round_money_sql("warehouse_cost + shipping_cost + customs_clearance_cost")} AS total_fulfillment_cost
FROM ({PRICED_INTAKE}) WHERE order_status = 'completed'"""

REFUND_LEDGER = f"""
SELECT 'REF-' || (1999 + row_number() OVER (ORDER BY order_number)) AS refund_id, order_id,
    order_date + refund_lag AS refund_date, {round_money_sql("goods + shipping_fee")} AS refund_amount, refund_reason, currency
FROM ({PRICED_INTAKE}) WHERE order_status = 'refunded'"""

UNRATED_ORDERS = f"FROM order_intake ANTI JOIN ({PRICED_INTAKE}) USING (order_number)"

DERIVED_FEED_TOTALS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, {month(date_col)} AS feed_month, count(*) AS row_count, {sum_or_zero_sql(amount_col)} AS total_amount
    FROM ({query}) GROUP BY ALL"""
    for feed, date_col, amount_col, query in (
        ("shop_orders", "order_date", "channel_fee", PRICED_ORDERS),
        ("tax_transactions", "transaction_date", "tax_amount", TAX_LEDGER),
        (
            "fulfillment_costs",
            "fulfillment_date",
            "total_fulfillment_cost",
            FULFILLMENT_LEDGER,
        ),
        ("refunds", "refund_date", "refund_amount", REFUND_LEDGER),
        ("rejected", "order_date", "gross_sale_amount", UNRATED_ORDERS),
    )
)
