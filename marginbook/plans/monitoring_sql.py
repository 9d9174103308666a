"""DuckDB SQL equivalents of the monitoring jobs, excluding messages and the run timestamp."""

from marginbook.functions.duckdb_sql import (
    round_money_sql,
    day_percentiles_sql,
    days,
    month,
    with_ctes,
)
from marginbook.plans.models_sql import ORDER_REVENUE, REVENUE_DAILY
from marginbook.schemas import FEEDS, TEXT

SEGMENT_COUNTS = """
SELECT order_date, channel, destination_country, count(DISTINCT order_id) AS orders
FROM shop_orders WHERE order_id NOTNULL GROUP BY ALL"""

TRAILING_WEEK_WINDOW = (
    "ORDER BY order_date NULLS LAST ROWS 7 PRECEDING EXCLUDE CURRENT ROW"
)


def severity(metric: str) -> str:
    """Return a SQL expression for the anomaly type of ``metric``, using the ``week`` window as the baseline."""
    scaled = f"{metric} * count(*) OVER week"
    baseline = f"sum({metric}) OVER week"
    return f"if(5 * {scaled} < {baseline}, 'severe_drop', if({scaled} > 5 * {baseline}, 'severe_spike', 'normal'))"


DAILY_ORDER_VOLUME = f"SELECT order_date, sum(orders)::BIGINT AS daily_orders FROM ({SEGMENT_COUNTS}) GROUP BY ALL"

TRAILING_ORDER_AVERAGE = f"""
SELECT *, avg(daily_orders) OVER ({TRAILING_WEEK_WINDOW}) AS avg_orders_7d FROM ({DAILY_ORDER_VOLUME})"""

ORDER_VOLUME_ANOMALIES = f"""
SELECT *, {severity("daily_orders")} AS anomaly_type FROM ({TRAILING_ORDER_AVERAGE})
WINDOW week AS ({TRAILING_WEEK_WINDOW}) QUALIFY avg_orders_7d NOTNULL"""

COMPLETENESS = f"""
SELECT *, total_orders >= 100 AND days_with_data >= 30 AS passed FROM (
    SELECT dates[1] AS earliest_order_date, dates[-1] AS latest_order_date, ifnull(len(dates), 0) AS days_with_data,
        total_orders
    FROM (SELECT list_sort(list_distinct(list(order_date))) AS dates, count(*) AS total_orders
        FROM ({SEGMENT_COUNTS})))"""

ANOMALY_RATE = f"""
SELECT count(*) AS total_days, count(*) FILTER (anomaly_type <> 'normal') AS anomaly_count,
    100 * anomaly_count / greatest(total_days, 1) AS anomaly_rate, 10 * anomaly_count <= total_days AS passed
FROM ({ORDER_VOLUME_ANOMALIES})"""

NULL_RATE_METRICS = """count(*) AS total_orders, total_orders - count(destination_country) AS null_country,
    total_orders - count(channel) AS null_channel,
    50 * (null_country + null_channel) / nullif(total_orders, 0) AS null_rate,
    total_orders > 0 AND 50 * (null_country + null_channel) <= total_orders AS passed"""

NULL_RATE = f"SELECT {NULL_RATE_METRICS} FROM shop_orders WHERE order_id NOTNULL"

REVENUE_TOTALS = f"""
SELECT *, {round_money_sql("abs(gross_from_daily - gross_from_orders)")} AS difference, (difference <= 1) IS TRUE AS passed
FROM (SELECT {round_money_sql("sum(total_gross_revenue)")} AS gross_from_daily FROM ({REVENUE_DAILY}))
POSITIONAL JOIN (SELECT {round_money_sql("sum(gross_revenue)")} AS gross_from_orders FROM ({ORDER_REVENUE}))"""

TAX_COVERAGE = with_ctes(
    """SELECT count(*) AS completed_orders,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM booked)) AS orders_without_tax,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM booked WHERE tax_type = 'VAT')) AS orders_without_vat
    FROM sold""",
    sold="""SELECT DISTINCT order_id, destination_country FROM shop_orders
        WHERE order_status = 'completed' AND order_id NOTNULL""",
    booked="FROM tax_transactions WHERE tax_transaction_id NOTNULL AND order_id NOTNULL",
)
TAX_COVERAGE_RESULT = f"SELECT *, completed_orders > 0 AND orders_without_vat = 0 AS passed FROM ({TAX_COVERAGE})"

MONITOR_RESULTS = " UNION ALL ".join(
    f"SELECT {position} AS position, '{name}' AS name, passed FROM ({monitor_sql})"
    for position, (name, monitor_sql) in enumerate(
        {
            "completeness": COMPLETENESS,
            "anomaly_rate": ANOMALY_RATE,
            "null_rate": NULL_RATE,
            "revenue_totals": REVENUE_TOTALS,
            "tax_coverage": TAX_COVERAGE_RESULT,
        }.items()
    )
)

QUALITY_REPORT = f"""
SELECT count(*) FILTER (passed) AS checks_passed, count(*) FILTER (NOT passed) AS checks_failed,
    ifnull(string_agg(name, ',' ORDER BY position) FILTER (NOT passed), '') AS failed_checks,
    if(bool_and(passed), 'PASSED', 'FAILED') AS status
FROM ({MONITOR_RESULTS})"""

ARRIVALS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, {feed.date_column} AS own_date, received_at FROM {feed.name}"
    for feed in FEEDS
)

FRESHNESS = with_ctes(
    """SELECT feed, check_date, count(received_at) AS received_rows,
        count(*) FILTER (own_date < check_date - 1) AS late_rows,
        max(max(received_at)) OVER (PARTITION BY feed ORDER BY check_date) AS last_received_at,
        received_rows > 0 AS passed
    FROM calendar NATURAL LEFT JOIN arrivals GROUP BY feed, check_date""",
    arrivals=f"SELECT *, received_at::DATE AS check_date FROM ({ARRIVALS})",
    dates=f"SELECT {days('min(check_date)', 'max(check_date)')} AS check_date FROM arrivals",
    calendar=f"SELECT unnest({[feed.name for feed in FEEDS]}) AS feed, check_date FROM dates",
)

DELIVERY_DELAYS = f"""
SELECT feed, {month("own_date")} AS record_month, count(*) AS row_count, {day_percentiles_sql("delay", 50, 95, 99)},
    max(delay)::INT AS max_days
FROM (SELECT *, received_at::DATE - own_date AS delay FROM ({ARRIVALS})) WHERE own_date NOTNULL GROUP BY ALL"""

RESENT_FILES = r"""
SELECT file_name, feed, received_at,
    first_value(file_name) OVER (alike ORDER BY received_at, file_name) AS first_file_name,
    count(*) OVER alike AS deliveries
FROM feed_files WHERE len([line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> '']) > 1
WINDOW alike AS (PARTITION BY feed, csv_text) QUALIFY file_name <> first_file_name"""

FEED_PROFILES = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, 100 * null_count / nullif(row_count, 0) AS null_rate,
        count(DISTINCT value) AS distinct_count, ifnull(max(alike), 0) AS top_count,
        {"max(length(value))" if field.dataType == TEXT else "NULL"}::INT AS max_length
    FROM (SELECT {field.name} AS value, count({field.name}) OVER (PARTITION BY {field.name}) AS alike
        FROM {feed.name})"""
    for feed in FEEDS
    for field in feed.schema
)

SEGMENT_REVENUE_ANOMALIES = with_ctes(
    f"""SELECT order_date, unnest(segment), gross_revenue, avg(gross_revenue) OVER week AS avg_revenue_7d,
        {severity("gross_revenue::DECIMAL(30, 2)")} AS anomaly_type
    FROM filled WINDOW week AS (PARTITION BY segment {TRAILING_WEEK_WINDOW})
    QUALIFY avg_revenue_7d > 0 AND anomaly_type <> 'normal'""",
    mart=f"""SELECT order_date, struct_pack(channel, destination_country) AS segment, total_gross_revenue
        FROM ({REVENUE_DAILY}) WHERE order_date NOTNULL""",
    spans="SELECT segment, min(order_date) AS opened, max(max(order_date)) OVER () AS closed FROM mart GROUP BY 1",
    calendar=f"SELECT segment, {days('opened', 'closed')} AS order_date FROM spans",
    filled="""SELECT segment, order_date, ifnull(total_gross_revenue, 0) AS gross_revenue
        FROM calendar NATURAL LEFT JOIN mart""",
)

ANOMALY_CAUSES = with_ctes(
    """SELECT order_date, row_number() OVER (PARTITION BY order_date
            ORDER BY (segment_orders * dates - earlier) * if(anomaly_type = 'severe_drop', 1, -1),
                channel NULLS LAST, destination_country NULLS LAST)::INT AS driver_rank,
        anomaly_type, channel, destination_country, segment_orders, earlier / dates AS baseline_orders
    FROM segments QUALIFY driver_rank <= 3""",
    baselines=f"""SELECT order_date, min(order_date) OVER week AS since, count(*) OVER week AS dates
        FROM ({DAILY_ORDER_VOLUME}) WINDOW week AS ({TRAILING_WEEK_WINDOW})""",
    severe=f"FROM ({ORDER_VOLUME_ANOMALIES}) JOIN baselines USING (order_date) WHERE anomaly_type <> 'normal'",
    segments=f"""SELECT s.order_date, anomaly_type, dates, channel, destination_country,
            sum(if(c.order_date = s.order_date, orders, 0))::BIGINT AS segment_orders,
            sum(if(c.order_date < s.order_date, orders, 0)) AS earlier
        FROM severe s JOIN ({SEGMENT_COUNTS}) c ON c.order_date BETWEEN since AND s.order_date GROUP BY ALL""",
)
