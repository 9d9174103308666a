"""DuckDB SQL equivalents of the reports."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    day_percentiles_sql,
    days,
    month,
    percentage_sql,
    ratio_sql,
    apply_rate_sql,
    with_ctes,
)
from marginbook.plans.history_sql import LATEST
from marginbook.plans.models_sql import ORDER_REVENUE, REVENUE_DAILY

MONTHLY_ROWS = f"SELECT *, {month('order_date')} AS order_month FROM ({ORDER_REVENUE})"
REVENUE_AND_MARGIN = f"""{sum_or_zero_sql("gross_revenue")} AS gross_revenue, {sum_or_zero_sql("net_revenue")} AS net_revenue,
    {percentage_sql(sum_or_zero_sql("net_revenue"), "sum(gross_revenue)")} AS net_margin_pct"""

CHANNEL_REVENUE_TREND = f"""
SELECT order_date, channel, {round_money_sql("sum(total_net_revenue)")} AS net_revenue, mean(avg_margin_percentage) AS avg_margin
FROM ({REVENUE_DAILY}) GROUP BY ALL"""

CHANNEL_PROFITABILITY = f"""
SELECT *, {percentage_sql("net_revenue", "gross_revenue")} AS net_margin_pct FROM (
    SELECT channel, {round_money_sql("sum(gross_revenue)")} AS gross_revenue, {round_money_sql("sum(net_revenue)")} AS net_revenue,
        {round_money_sql("sum(channel_fee)")} AS platform_fees, {round_money_sql("sum(fulfillment_cost)")} AS logistics_cost
    FROM ({ORDER_REVENUE}) GROUP BY ALL)"""

REVENUE_GROWTH = with_ctes(
    f"""SELECT order_month, channel, destination_country, net_revenue, previous AS previous_net_revenue,
        {percentage_sql("net_revenue - previous", "abs(previous)")} AS growth_pct,
        sum(net_revenue) OVER (PARTITION BY channel, destination_country, year(order_month)
            ORDER BY order_month)::DECIMAL(18, 2) AS year_to_date,
        rank() OVER (PARTITION BY order_month ORDER BY net_revenue DESC)::INT AS month_rank
    FROM compared""",
    monthly=f"""SELECT order_month, channel, destination_country, {sum_or_zero_sql("net_revenue")} AS net_revenue
        FROM ({MONTHLY_ROWS}) WHERE order_month NOTNULL GROUP BY ALL""",
    compared="""SELECT *, max(net_revenue) OVER (PARTITION BY channel, destination_country ORDER BY order_month
        RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous FROM monthly""",
)

REVENUE_BRIDGE = with_ctes(
    f"""SELECT order_month, channel, currency, {sum_or_zero_sql("gross_sale_amount", "whole")} AS gross_sales,
        {sum_or_zero_sql("discount_amount", "whole")} AS discounts, {sum_or_zero_sql("shipping_revenue", "whole")} AS shipping,
        {sum_or_zero_sql("net_sale_amount + shipping_revenue", "whole AND order_status = 'refunded'")} AS reversed_sales,
        {sum_or_zero_sql("refund_amount", "whole AND order_status = 'refunded'")} AS refunds_paid,
        {sum_or_zero_sql("channel_fee", "whole")} AS channel_fees, {sum_or_zero_sql("total_tax_amount", "whole")} AS taxes,
        {sum_or_zero_sql("fulfillment_cost", "whole")} AS fulfillment, {sum_or_zero_sql("net_revenue", "whole")} AS net_revenue,
        count(*) FILTER (NOT whole) AS incomplete_rows
    FROM booked GROUP BY ALL""",
    booked=f"""SELECT *, net_sale_amount NOTNULL AND shipping_revenue NOTNULL AND channel_fee NOTNULL AS whole
        FROM ({MONTHLY_ROWS}) WHERE order_status IS DISTINCT FROM 'cancelled'""",
)

REVENUE_IN_USD = with_ctes(
    f"""SELECT order_month, channel, destination_country, count(rate) AS converted_rows,
        count(*) - count(rate) AS unconverted_rows, {sum_or_zero_sql(apply_rate_sql("gross_revenue", "rate"))} AS gross_revenue_usd,
        {sum_or_zero_sql(apply_rate_sql("net_revenue", "rate"))} AS net_revenue_usd
    FROM rated GROUP BY ALL""",
    rated=f"""SELECT *, if(currency = 'USD', 1, (SELECT arg_max(usd_rate, rate_date) FROM exchange_rates quote
            WHERE quote.currency = sale.currency AND rate_date <= order_date AND usd_rate NOTNULL)) AS rate
        FROM ({MONTHLY_ROWS}) sale""",
)

REVENUE_CUBE = f"""
SELECT grouping(order_month, channel, destination_country)::INT AS total_level,
    order_month, channel, destination_country,
    count(DISTINCT order_id) AS total_orders, {REVENUE_AND_MARGIN}
FROM ({MONTHLY_ROWS}) GROUP BY CUBE (order_month, channel, destination_country) HAVING total_orders > 0"""

WORST_LOSS_ORDERS = f"""
SELECT order_month, currency,
    row_number() OVER (PARTITION BY order_month, currency ORDER BY sum(net_revenue), order_id)::INT AS loss_rank,
    order_id, {sum_or_zero_sql("net_revenue")} AS net_revenue, {sum_or_zero_sql("total_tax_amount")} AS total_tax_amount,
    {sum_or_zero_sql("fulfillment_cost")} AS fulfillment_cost, {sum_or_zero_sql("refund_amount")} AS refund_amount
FROM ({MONTHLY_ROWS}) GROUP BY order_month, currency, order_id HAVING sum(net_revenue) < 0 QUALIFY loss_rank <= 10"""

DISCOUNT_MARGINS = f"""
SELECT channel, if(gross_sale_amount > 0 AND discount_amount BETWEEN 0 AND gross_sale_amount,
        5 * {ratio_sql("20 * discount_amount", "gross_sale_amount", 0)}, NULL)::INT AS discount_band,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_status = 'refunded') AS refunded_orders, {REVENUE_AND_MARGIN}
FROM ({ORDER_REVENUE}) WHERE order_status IN ('completed', 'refunded') GROUP BY ALL"""

REFUND_COHORTS = with_ctes(
    f"""SELECT {month("order_date")} AS order_month, channel, horizon_days, count(DISTINCT o.order_id) AS cohort_orders,
        count(DISTINCT r.order_id) AS refunded_orders, {sum_or_zero_sql("refund_amount")} AS refunded_amount,
        100 * refunded_orders / cohort_orders AS refund_rate
    FROM horizons o LEFT JOIN refunds r
        ON o.order_id = r.order_id AND refund_id NOTNULL AND refund_date - order_date BETWEEN 0 AND horizon_days
    GROUP BY 1, 2, 3""",
    horizons=f"""SELECT *, unnest([7, 14, 30, 60, 90]) AS horizon_days FROM ({LATEST})
        WHERE order_date NOTNULL AND order_status IS DISTINCT FROM 'cancelled'""",
)

REFUND_PROVISION = with_ctes(
    f"""SELECT {month("order_date")} AS order_month, channel, {sum_or_zero_sql("paid")} AS sales,
        {sum_or_zero_sql("refund_amount")} AS refunded_amount, ifnull(sum(paid * (SELECT sum(share) FROM shares
            WHERE shares.channel IS NOT DISTINCT FROM entry.channel AND shares.age > entry.age)), 0) AS expected_refunds
    FROM (FROM sold UNION ALL BY NAME FROM repaid) entry GROUP BY 1, 2""",
    sold=f"""SELECT order_id, order_date, channel, gross_sale_amount - discount_amount + shipping_fee AS paid,
            max(order_date) OVER () AS as_of, as_of - order_date AS age
        FROM ({LATEST}) WHERE order_date NOTNULL AND order_status IS DISTINCT FROM 'cancelled'""",
    repaid="""SELECT order_date, channel, refund_amount, refund_date - order_date AS age
        FROM refunds JOIN sold USING (order_id) WHERE refund_id NOTNULL AND refund_date BETWEEN order_date AND as_of""",
    shares="""SELECT channel, age, sum(refund_amount) / nullif((SELECT sum(paid) FROM sold
            WHERE sold.channel IS NOT DISTINCT FROM repaid.channel AND sold.age >= repaid.age), 0) AS share
        FROM repaid GROUP BY channel, age""",
)

REFUND_REASON_IMPACT = with_ctes(
    f"""SELECT CASE WHEN ifnull(stated, '') = '' THEN 'missing'
            WHEN stated SIMILAR TO '[A-Za-z_]+'
                AND lower(stated) IN ('customer_request', 'damaged_product', 'wrong_item', 'quality_issue')
            THEN lower(stated) ELSE 'other' END AS reason,
        channel, r.currency, count(*) AS refund_rows, count(DISTINCT order_id) AS refunded_orders,
        {sum_or_zero_sql("refund_amount")} AS refunded_amount, avg(refund_date - order_date) AS avg_days_to_refund
    FROM trimmed r LEFT JOIN ({LATEST}) USING (order_id) GROUP BY ALL""",
    trimmed="SELECT *, trim(refund_reason, ' ') AS stated FROM refunds WHERE refund_id NOTNULL",
)

SHIPPED_ORDERS = f"""
SELECT *, (SELECT min(fulfillment_date) FROM fulfillment_costs bill
    WHERE bill.order_id = sale.order_id AND fulfillment_id NOTNULL) AS shipped_on
FROM ({LATEST}) sale WHERE order_status = 'completed' AND order_date NOTNULL"""

FULFILLMENT_LEAD_TIMES = f"""
SELECT {month("order_date")} AS order_month, destination_country, count(*) AS completed_orders,
    count(shipped_on) AS shipped_orders, count(*) FILTER (shipped_on <= order_date + 3) AS on_time_orders,
    {day_percentiles_sql("shipped_on - order_date", 50, 90, 99)}
FROM ({SHIPPED_ORDERS}) GROUP BY ALL"""

OPEN_ORDER_BACKLOG = with_ctes(
    f"""SELECT backlog_date, country AS destination_country, count(order_id) AS open_orders,
        {sum_or_zero_sql("paid")} AS open_amount
    FROM (FROM calendar UNION ALL BY NAME FROM open_days) GROUP BY ALL""",
    placed=f"SELECT *, min(order_date) OVER () AS opened, max(order_date) OVER () AS closed FROM ({SHIPPED_ORDERS})",
    calendar=f"""SELECT country, {days("opened", "closed")} AS backlog_date
        FROM (SELECT DISTINCT destination_country AS country, opened, closed FROM placed)""",
    open_days=f"""SELECT destination_country AS country, order_id,
        gross_sale_amount - discount_amount + shipping_fee AS paid,
        {days("order_date", "least(shipped_on - 1, closed)")} AS backlog_date FROM placed""",
)
