"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from marginbook.functions.duckdb_sql import sum_or_zero_sql, round_money_sql, with_ctes
from marginbook.plans.history_sql import LATEST_CHANGES
from marginbook.plans.loading_sql import with_landed_file_ctes
from marginbook.plans.models_sql import STAGED_TAXES, TAX_LINES
from marginbook.plans.monitoring_sql import (
    NULL_RATE_METRICS,
    TRAILING_WEEK_WINDOW,
    severity,
)
from marginbook.schemas import FEEDS

STAGED_RECORD_TOTALS = with_landed_file_ctes(
    " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, {feed.date_column} AS record_date, count(*) AS row_count,
            count(DISTINCT file_name) AS file_count, {sum_or_zero_sql(feed.amount_column)} AS total_amount
        FROM {feed.name} WHERE {feed.id_column} NOTNULL GROUP BY ALL"""
        for feed in FEEDS
    )
)

DISTINCT_TAX_BOOKINGS = f"SELECT DISTINCT * FROM ({STAGED_TAXES})"

TAX_LIABILITY = f"""
SELECT tax_month, destination_country, tax_type, currency, count(*) AS tax_rows,
    {round_money_sql("sum(taxable_amount)")} AS taxable_amount, {round_money_sql("sum(tax_amount)")} AS tax_liability
FROM ({TAX_LINES}) GROUP BY ALL"""

ORDER_STATUS_TOTALS = f"""
SELECT channel, currency, order_status, count(*) AS current_orders,
    {sum_or_zero_sql("gross_sale_amount - discount_amount")} AS net_sale_amount
FROM ({LATEST_CHANGES}) WHERE NOT is_deleted GROUP BY ALL"""

VOLUME_ALERTS = with_ctes(
    f"""SELECT *, avg(daily_orders) OVER week AS avg_orders_7d, {severity("daily_orders")} AS anomaly_type
    FROM volume WINDOW week AS (PARTITION BY channel {TRAILING_WEEK_WINDOW}) QUALIFY anomaly_type <> 'normal'""",
    volume="""SELECT channel, order_date, count(DISTINCT order_id) AS daily_orders FROM shop_orders
        WHERE order_id NOTNULL AND order_date NOTNULL GROUP BY ALL""",
)

SLIDING_NULL_RATES = with_ctes(
    f"SELECT period_start, {NULL_RATE_METRICS} FROM periods GROUP BY period_start",
    periods="""SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
        FROM shop_orders WHERE order_id NOTNULL""",
)

REFUND_MATCHES = """
SELECT refund_id, r.order_id, refund_date, refund_amount, o.order_id NOTNULL AS matched,
    order_date, channel, order_status
FROM refunds r LEFT JOIN shop_orders o ON o.order_id = r.order_id
    AND o.received_at BETWEEN r.received_at - INTERVAL 90 DAY AND r.received_at + INTERVAL 7 DAY
WHERE refund_id NOTNULL"""

MISSING_VAT_ALERTS = with_ctes(
    """SELECT *, if(vat_received_at ISNULL, 'open', 'resolved_late') AS alert_state
    FROM deadlines NATURAL LEFT JOIN receipts WHERE (vat_received_at <= due_at) IS NOT TRUE""",
    deadlines="""SELECT order_id, min(received_at) + INTERVAL 24 HOUR AS due_at FROM shop_orders
        WHERE order_status = 'completed' AND order_id NOTNULL GROUP BY ALL""",
    receipts="""SELECT order_id, min(received_at) AS vat_received_at FROM tax_transactions
        WHERE tax_type = 'VAT' AND tax_transaction_id NOTNULL GROUP BY ALL""",
)
