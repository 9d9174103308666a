"""DuckDB SQL equivalents of the intermediate calculations between the feeds and the marts."""

from marginbook.functions.duckdb_sql import round_money_sql
from marginbook.plans.models_sql import ORDER_REVENUE, TAX_LINES

ORDER_TAX_TOTALS = f"""
SELECT order_id, {round_money_sql("sum(if(tax_type = 'VAT', tax_amount, 0))")} AS vat_amount,
    {round_money_sql("sum(if(tax_type = 'DUTY', tax_amount, 0))")} AS duty_amount, {round_money_sql("sum(tax_amount)")} AS total_tax_amount
FROM tax_transactions WHERE tax_transaction_id NOTNULL GROUP BY ALL"""

REPORTABLE_TAXES = f"SELECT * EXCLUDE (received_at) FROM ({TAX_LINES})"

SALE_COLUMNS = "order_id, order_status, net_sale_amount, shipping_revenue"
COST_COLUMNS = "channel_fee, total_tax_amount, fulfillment_cost"

GROSS_REVENUE_WORKINGS = f"SELECT {SALE_COLUMNS}, gross_revenue FROM ({ORDER_REVENUE})"
NET_REVENUE_WORKINGS = f"SELECT {SALE_COLUMNS}, {COST_COLUMNS}, refund_amount, net_revenue FROM ({ORDER_REVENUE})"
MARGIN_WORKINGS = (
    f"SELECT {SALE_COLUMNS}, {COST_COLUMNS}, margin_percentage FROM ({ORDER_REVENUE})"
)
