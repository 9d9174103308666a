"""DuckDB SQL equivalents of the payout jobs."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    month,
    apply_rate_sql,
    with_ctes,
)
from marginbook.plans.history_sql import LATEST

RECEIVABLE_EXPR = "gross_sale_amount - discount_amount + shipping_fee - channel_fee"
NON_CANCELLED_ORDERS = (
    f"FROM ({LATEST}) WHERE order_status IS DISTINCT FROM 'cancelled'"
)

PAYOUT_LINES = f"""
SELECT payout_id, line_number::INT AS line_number, payout_date, channel, currency, line.order_id, line.line_type,
    line.amount, payout_difference, (abs(payout_difference) <= 0.02) IS TRUE AS is_balanced
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM (
        SELECT *, {round_money_sql("total_amount - ifnull(list_sum([one.amount FOR one IN lines]), 0)")} AS payout_difference
        FROM payouts QUALIFY row_number() OVER (PARTITION BY payout_id ORDER BY received_at DESC) = 1))"""

RECONCILED_PAYOUTS = with_ctes(
    f"""SELECT order_id, sale.channel, sale.currency, due_amount, count(payout_id) AS line_count,
        {sum_or_zero_sql("amount")} AS paid_amount, {round_money_sql("paid_amount - due_amount")} AS difference,
        CASE WHEN count(sale.order_id) = 0 THEN 'no_order' WHEN due_amount ISNULL THEN 'not_assessable'
            WHEN bool_or(paid.channel <> sale.channel OR paid.currency <> sale.currency) THEN 'wrong_account'
            WHEN abs(difference) <= 0.02 THEN 'settled' WHEN line_count = 0 THEN 'unpaid'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
    FROM sale FULL JOIN paid USING (order_id) GROUP BY 1, 2, 3, 4""",
    paid=PAYOUT_LINES,
    repaid="""SELECT order_id, sum(refund_amount) AS refunded FROM (
        FROM refunds WHERE refund_id NOTNULL QUALIFY 1 = row_number() OVER (
            PARTITION BY refund_id ORDER BY received_at DESC, refund_amount DESC NULLS LAST, order_id DESC NULLS LAST)
        ) GROUP BY ALL""",
    sale=f"""SELECT *, {round_money_sql(f"if(order_status = 'cancelled', 0, {RECEIVABLE_EXPR} - ifnull(refunded, 0))")} AS due_amount
        FROM ({LATEST}) LEFT JOIN repaid USING (order_id)""",
)

AGED_RECEIVABLES = with_ctes(
    f"""SELECT month_end, channel, currency,
        list_max([days FOR days IN [0, 15, 30, 60, 90] IF days <= month_end - order_date]) AS age_band,
        count(*) AS open_orders, {sum_or_zero_sql("balance")} AS open_amount
    FROM balances WHERE balance > 0.02 GROUP BY ALL""",
    owed=f"SELECT *, {RECEIVABLE_EXPR} AS claim FROM ({NON_CANCELLED_ORDERS}) WHERE order_date NOTNULL AND claim NOTNULL",
    paid=f"SELECT order_id AS paid_id, payout_date, amount FROM ({PAYOUT_LINES}) WHERE line_type = 'sale'",
    ends=f"""SELECT last_day(unnest(generate_series({month("min(order_date)")}, max(order_date), INTERVAL 1 MONTH)))
        AS month_end FROM owed""",
    balances="""SELECT month_end, order_id, order_date, channel, currency,
            max(claim) - ifnull(sum(amount), 0) AS balance
        FROM owed JOIN ends ON month_end >= order_date
        LEFT JOIN paid ON paid_id = order_id AND payout_date <= month_end GROUP BY ALL""",
)


def _to_usd_sql(date_col: str) -> str:
    quotes_sql = f"FROM exchange_rates quote WHERE quote.currency = paid.currency AND rate_date <= {date_col}"
    return apply_rate_sql(
        "amount",
        f"(SELECT arg_max(usd_rate, rate_date) {quotes_sql} AND usd_rate NOTNULL)",
    )


EXCHANGE_GAINS = with_ctes(
    f"""SELECT {month("payout_date")} AS payout_month, channel, currency, count(booked + received) AS converted_lines,
        count(*) - converted_lines AS unconverted_lines, {sum_or_zero_sql("booked", "received NOTNULL")} AS booked_usd,
        {sum_or_zero_sql("received", "booked NOTNULL")} AS received_usd, {round_money_sql("received_usd - booked_usd")} AS gain_usd
    FROM rated GROUP BY 1, 2, 3""",
    rated=f"""SELECT paid.*, {_to_usd_sql("order_date")} AS booked, {_to_usd_sql("payout_date")} AS received
        FROM ({PAYOUT_LINES}) paid JOIN ({LATEST}) USING (order_id, currency) WHERE currency <> 'USD'""",
)


def _deduplicate_sql(table: str, id_col: str) -> str:
    return (
        f"(SELECT DISTINCT * EXCLUDE (received_at) FROM {table} WHERE {id_col} NOTNULL)"
    )


TRIAL_BALANCE = with_ctes(
    f"""SELECT *, {round_money_sql("sum(debits - credits) OVER so_far")} AS closing_balance FROM sums
    WINDOW so_far AS (PARTITION BY currency, account ORDER BY posting_month NULLS LAST)""",
    postings=f"""SELECT order_date AS posted_on, currency, gross_sale_amount - discount_amount + shipping_fee AS amount,
            'receivable' AS debited, 'sales' AS credited FROM ({NON_CANCELLED_ORDERS})
        UNION ALL SELECT order_date, currency, channel_fee, 'fees', 'receivable' FROM ({NON_CANCELLED_ORDERS})
        UNION ALL SELECT payout_date, currency, amount, 'cash', 'receivable' FROM ({PAYOUT_LINES})
        UNION ALL SELECT transaction_date, currency, tax_amount, 'taxes', 'tax_payable'
            FROM {_deduplicate_sql("tax_transactions", "tax_transaction_id")}
        UNION ALL SELECT fulfillment_date, currency, total_fulfillment_cost, 'fulfillment', 'fulfillment_payable'
            FROM {_deduplicate_sql("fulfillment_costs", "fulfillment_id")} LEFT JOIN ({LATEST}) USING (order_id)
        UNION ALL SELECT refund_date, currency, refund_amount, 'refunds', 'receivable'
            FROM {_deduplicate_sql("refunds", "refund_id")}""",
    sums=f"""SELECT {month("posted_on")} AS posting_month, currency, account,
            {sum_or_zero_sql("amount", "account = debited")} AS debits, {sum_or_zero_sql("amount", "account = credited")} AS credits
        FROM (SELECT *, unnest([debited, credited]) AS account FROM postings WHERE amount NOTNULL) GROUP BY ALL""",
)

# Omits the order assigned to each line: matching is sequential, so it has no plain relational equivalent.
UNAPPLIED_CASH = with_ctes(
    f"""SELECT payout_id, line_number, payout_date, channel, currency, amount, (
        SELECT count(*) FROM unpaid WHERE unpaid.channel = sales.channel AND unpaid.currency = sales.currency
            AND {RECEIVABLE_EXPR} = amount AND payout_date - order_date BETWEEN 0 AND 45) AS fitting_orders
    FROM sales ANTI JOIN shop_orders USING (order_id)""",
    sales=f"FROM ({PAYOUT_LINES}) WHERE line_type = 'sale'",
    unpaid=f"FROM ({NON_CANCELLED_ORDERS}) ANTI JOIN sales USING (order_id)",
)
