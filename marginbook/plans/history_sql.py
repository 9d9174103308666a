"""DuckDB reference queries for the order history jobs."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    month,
    with_ctes,
)
from marginbook.plans.models_sql import REVENUE_DAILY, build_order_revenue_sql
from marginbook.plans.monitoring_sql import ARRIVALS
from marginbook.schemas import FEEDS, ORDERS

ORDER_COLUMNS = ", ".join(ORDERS.columns)
NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("received_at", *ORDERS.columns)
)

LATEST = f"""
FROM shop_orders WHERE order_id NOTNULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}) = 1"""

LATEST_WITH_COUNTS = f"""
FROM ({LATEST}) NATURAL JOIN (
    SELECT order_id, count(*) AS copies, count(DISTINCT ({ORDER_COLUMNS})) AS versions FROM shop_orders GROUP BY ALL)"""

LATEST_CHANGES = """
FROM order_changes WHERE order_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1"""

MERGED_ORDERS = f"""
SELECT {ORDER_COLUMNS}, change_id AS last_change_id FROM ({LATEST_CHANGES}) WHERE NOT is_deleted
UNION ALL SELECT {ORDER_COLUMNS}, NULL FROM ({LATEST}) ANTI JOIN order_changes USING (order_id)"""

STATUS_HISTORY = with_ctes(
    """SELECT order_id, row_number() OVER life AS period_number, order_status, is_deleted, changed_at AS valid_from,
        lead(changed_at) OVER life AS valid_to, lead(step) OVER life ISNULL AS is_current
    FROM starts WINDOW life AS (PARTITION BY order_id ORDER BY step)""",
    states=f"""SELECT order_id, changed_at, change_id, is_deleted, if(is_deleted, NULL, order_status) AS order_status
        FROM order_changes WHERE order_id NOTNULL
        UNION ALL SELECT order_id, NULL, NULL, false, order_status FROM ({LATEST})""",
    starts="""SELECT *, row_number() OVER life AS step FROM states
        WINDOW life AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
        QUALIFY lag(is_deleted) OVER life IS DISTINCT FROM is_deleted
            OR lag(order_status) OVER life IS DISTINCT FROM order_status""",
)

MART_AT_CUTOFF = with_ctes(
    f"FROM ({REVENUE_DAILY})",
    **{
        feed.name: f"FROM all_{feed.name} WHERE received_at < TIMESTAMP '2025-12-01'"
        for feed in FEEDS
    },
)

REFRESHED_REVENUE_DAILY = with_ctes(
    """SELECT fresh.*, CASE WHEN stale.total_orders ISNULL THEN 'inserted'
        WHEN fresh IS DISTINCT FROM stale THEN 'updated' ELSE 'unchanged' END AS refresh_action
    FROM fresh LEFT JOIN stale ON (fresh.order_date, fresh.channel, fresh.destination_country)
        IS NOT DISTINCT FROM (stale.order_date, stale.channel, stale.destination_country)""",
    **{f"all_{feed.name}": f"FROM {feed.name}" for feed in FEEDS},
    fresh=REVENUE_DAILY,
    stale=MART_AT_CUTOFF,
)

REVENUE_RESTATEMENTS = with_ctes(
    f"""SELECT *, {round_money_sql("net_after - net_before")} AS net_change FROM compared
    WHERE (orders_before, gross_before, net_before) <> (orders_after, gross_after, net_after)""",
    latest=LATEST,
    merged=MERGED_ORDERS,
    sides=f"""SELECT false AS applied, * FROM ({build_order_revenue_sql("latest")})
        UNION ALL SELECT true, * FROM ({build_order_revenue_sql("merged")})""",
    compared=f"""SELECT order_date, channel, destination_country,
            count(DISTINCT order_id) FILTER (NOT applied) AS orders_before,
            count(DISTINCT order_id) FILTER (applied) AS orders_after,
            {sum_or_zero_sql("gross_revenue", "NOT applied")} AS gross_before, {sum_or_zero_sql("gross_revenue", "applied")} AS gross_after,
            {sum_or_zero_sql("net_revenue", "NOT applied")} AS net_before, {sum_or_zero_sql("net_revenue", "applied")} AS net_after
        FROM sides GROUP BY ALL""",
)

# Snapshot the feeds as of each close. Prefixing order_id with the close date prevents joins across snapshots.
REVENUE_AS_REPORTED = with_ctes(
    f"""SELECT *, {round_money_sql("net_revenue - lag(net_revenue) OVER (PARTITION BY order_month ORDER BY close_date)")}
        AS net_change
    FROM reported""",
    closes=f"SELECT DISTINCT last_day(received_at) + 1 AS close_date FROM ({ARRIVALS})",
    **{
        f"known_{feed.name}": f"""SELECT f.* REPLACE (close_date || order_id AS order_id)
            FROM {feed.name} f JOIN closes ON received_at < close_date"""
        for feed in FEEDS
    },
    reported=f"""SELECT order_id[:10]::DATE AS close_date, {month("order_date")} AS order_month,
            count(DISTINCT order_id) AS total_orders, {sum_or_zero_sql("gross_revenue")} AS gross_revenue,
            {sum_or_zero_sql("net_revenue")} AS net_revenue
        FROM ({build_order_revenue_sql(*(f"known_{feed.name}" for feed in FEEDS))}) GROUP BY ALL""",
)
