"""DuckDB reference queries for the tax jobs."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    month,
    with_ctes,
)
from marginbook.plans.history_sql import LATEST
from marginbook.plans.models_sql import ORDER_REVENUE, TAX_LINES

MONTHLY_TAX_LIABILITY = f"""
SELECT tax_month, destination_country, tax_type, {round_money_sql("sum(tax_amount)")} AS tax_liability
FROM ({TAX_LINES}) GROUP BY ALL"""

ORDER_TAX_COVERAGE = """
SELECT order_id, order_status, sale.destination_country, count(DISTINCT tax_transaction_id) AS tax_record_count,
    count(tax_transaction_id) FILTER (tax_type = 'VAT') AS has_vat,
    count(tax_transaction_id) FILTER (tax_type = 'DUTY') AS has_duty
FROM shop_orders sale LEFT JOIN tax_transactions USING (order_id)
WHERE order_id NOTNULL AND order_status = 'completed' GROUP BY ALL"""

FILING_AMENDMENTS = with_ctes(
    f"""SELECT tax_month, destination_country, tax_type, currency, count(*) FILTER (late) AS late_rows,
        {sum_or_zero_sql("tax_amount", "NOT late")} AS filed_tax, {sum_or_zero_sql("tax_amount", "late")} AS late_tax,
        {sum_or_zero_sql("tax_amount")} AS amended_tax
    FROM pairs GROUP BY ALL HAVING late_rows > 0""",
    pairs=f"""SELECT levy.*, {month("transaction_date")} AS tax_month,
            greatest(levy.received_at, sale.received_at) >= last_day(transaction_date) + 5 AS late
        FROM tax_transactions levy JOIN shop_orders sale USING (order_id)
        WHERE tax_transaction_id NOTNULL AND transaction_date NOTNULL AND order_status <> 'cancelled'""",
)

MART_RECONCILIATION = with_ctes(
    f"""SELECT *, {round_money_sql("revenue_mart_tax - filing_mart_tax")} AS difference, abs(difference) <= 1 AS passed
    FROM (SELECT tax_month, destination_country, tax_type, {sum_or_zero_sql("by_order")} AS revenue_mart_tax,
        {sum_or_zero_sql("tax_amount")} AS filing_mart_tax FROM both_sides GROUP BY ALL)""",
    both_sides=f"""SELECT {month("order_date")} AS tax_month, destination_country, unnest(['VAT', 'DUTY']) AS tax_type,
            unnest([vat_amount, duty_amount]) AS by_order FROM ({ORDER_REVENUE})
        UNION ALL BY NAME FROM ({TAX_LINES}) WHERE tax_type IN ('VAT', 'DUTY')""",
)

TAX_ON_REFUNDED_ORDERS = with_ctes(
    f"""SELECT {month("transaction_date")} AS tax_month, refund_month, destination_country, tax_type, currency,
        count(DISTINCT order_id) AS refunded_orders, {sum_or_zero_sql("taxable_amount")} AS taxable_amount,
        {sum_or_zero_sql("tax_amount")} AS tax_amount
    FROM tax_transactions JOIN refunded USING (order_id) WHERE tax_transaction_id NOTNULL GROUP BY ALL""",
    refunded=f"""SELECT order_id, (SELECT {month("min(refund_date)")} FROM refunds
            WHERE refunds.order_id = sale.order_id AND refund_id NOTNULL) AS refund_month
        FROM ({LATEST}) sale WHERE order_status = 'refunded'""",
)

AUDIT_SAMPLE = with_ctes(
    """SELECT *, ((100 * running_total)::BIGINT + 50000) // 100000
        - ((100 * (running_total - tax_amount))::BIGINT + 50000) // 100000 AS hits
    FROM entries WHERE hits > 0""",
    entries=f"""SELECT currency, tax_transaction_id, {round_money_sql("sum(tax_amount)")} AS tax_amount,
            {round_money_sql("sum(sum(tax_amount)) OVER (PARTITION BY currency ORDER BY tax_transaction_id)")} AS running_total
        FROM tax_transactions WHERE tax_transaction_id NOTNULL AND tax_amount > 0 GROUP BY 1, 2""",
)

LINE_ORDER = """transaction_date, tax_transaction_id, order_id, tax_type, channel, currency,
    taxable_amount, tax_rate, tax_amount"""

AUDIT_TRAIL = f"""
SELECT tax_month, destination_country,
    row_number() OVER (PARTITION BY tax_month, destination_country ORDER BY {LINE_ORDER}) AS line_number, {LINE_ORDER}
FROM ({TAX_LINES})"""
