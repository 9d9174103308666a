"""DuckDB SQL equivalents of the audit jobs."""

from marginbook.functions.duckdb_sql import (
    sum_or_zero_sql,
    round_money_sql,
    apply_rate_sql,
    with_ctes,
)
from marginbook.plans.history_sql import LATEST
from marginbook.plans.models_sql import ORDER_REVENUE, build_order_revenue_sql
from marginbook.schemas import FULFILLMENT, REFUNDS, TAXES, Feed

NET_SALE_EXPR = "gross_sale_amount - discount_amount"

CHANNEL_FEE_FINDINGS = f"""
SELECT order_id, channel, currency, channel_fee, {apply_rate_sql(NET_SALE_EXPR, "fee_rate")} AS expected_fee,
    {round_money_sql("channel_fee - expected_fee")} AS difference,
    CASE WHEN fee_rate ISNULL THEN 'no_rate' WHEN difference ISNULL THEN 'incomplete'
        WHEN difference > 0.02 THEN 'overcharged' WHEN difference < -0.02 THEN 'undercharged' END AS finding
FROM ({LATEST}) LEFT JOIN channel_rates USING (channel) WHERE finding NOTNULL"""

VAT_FINDINGS = with_ctes(
    f"""SELECT * EXCLUDE (cancelled), {round_money_sql("booked_vat - expected_vat")} AS difference,
        CASE WHEN expected_vat ISNULL THEN 'not_assessable' WHEN vat_rows = 0 AND NOT cancelled THEN 'missing'
            WHEN difference > 0.02 THEN 'overbooked' WHEN difference < -0.02 THEN 'underbooked' END AS finding
    FROM assessed WHERE finding NOTNULL""",
    vat="""SELECT order_id, tax_type, tax_amount FROM tax_transactions
        WHERE tax_transaction_id NOTNULL AND tax_type = 'VAT'""",
    assessed=f"""SELECT order_id, destination_country, order_status IS NOT DISTINCT FROM 'cancelled' AS cancelled,
            count(tax_type) AS vat_rows, {sum_or_zero_sql("tax_amount")} AS booked_vat,
            if(order_status = 'cancelled', 0, {apply_rate_sql(NET_SALE_EXPR, "vat_rate")}) AS expected_vat
        FROM ({LATEST}) LEFT JOIN vat USING (order_id) LEFT JOIN country_rates USING (destination_country)
        GROUP BY ALL""",
)

DUTY_FINDINGS = with_ctes(
    f"""SELECT *, {round_money_sql("booked_duty - expected_duty")} AS difference,
        CASE WHEN expected_duty ISNULL THEN 'not_assessable' WHEN duty_rows = 0 AND expected_duty <> 0 THEN 'missing'
            WHEN difference > 0.02 THEN 'overbooked' WHEN difference < -0.02 THEN 'underbooked' END AS finding
    FROM assessed WHERE finding NOTNULL""",
    goods="SELECT order_id, arg_max_null(goods_kind, declaration_id) AS goods_kind FROM order_goods GROUP BY ALL",
    duty="""SELECT order_id, tax_type, tax_amount FROM tax_transactions
        WHERE tax_transaction_id NOTNULL AND tax_type = 'DUTY'""",
    rated=f"""SELECT *, if(destination_country = 'US', 0, (
            SELECT arg_max(tariff.duty_rate, valid_from) FROM duty_rates tariff WHERE valid_from <= order_date
                AND tariff.destination_country = sale.destination_country AND tariff.goods_kind = goods.goods_kind
        ))::DECIMAL(9, 4) AS duty_rate FROM ({LATEST}) sale LEFT JOIN goods USING (order_id)""",
    assessed=f"""SELECT order_id, destination_country, goods_kind, duty_rate, count(tax_type) AS duty_rows,
            {sum_or_zero_sql("tax_amount")} AS booked_duty,
            if(order_status = 'cancelled' OR duty_rate = 0, 0, {apply_rate_sql(NET_SALE_EXPR, "duty_rate")}) AS expected_duty
        FROM rated LEFT JOIN duty USING (order_id) GROUP BY ALL""",
)

REFUND_FINDINGS = with_ctes(
    f"""SELECT order_id, count(refund_id) AS refund_rows, {sum_or_zero_sql("refund_amount")} AS refunded_amount,
        max({round_money_sql(NET_SALE_EXPR + " + shipping_fee")}) AS paid_amount,
        CASE WHEN count(sale.order_id) = 0 THEN 'no_order'
            WHEN refund_rows = 0 THEN if(max(order_status) = 'refunded', 'no_refund', NULL)
            WHEN max(order_status) IS DISTINCT FROM 'refunded' THEN 'wrong_status'
            WHEN bool_or(repaid.currency <> sale.currency) THEN 'wrong_currency'
            WHEN bool_or(refund_date < order_date) THEN 'before_order'
            WHEN abs(refunded_amount - paid_amount) > 0.02 THEN 'wrong_amount' END AS finding
    FROM sale FULL JOIN repaid USING (order_id) GROUP BY 1 HAVING finding NOTNULL""",
    sale=LATEST,
    repaid="FROM refunds WHERE refund_id NOTNULL AND order_id NOTNULL",
)

ITEMIZED_COSTS_EXPR = "warehouse_cost + shipping_cost + customs_clearance_cost"

FULFILLMENT_FINDINGS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT fulfillment_id, '{finding}' AS finding, count(*) AS row_count,
            {sum_or_zero_sql("total_fulfillment_cost")} AS billed_amount FROM bills WHERE {condition} GROUP BY ALL"""
        for finding, condition in {
            "no_order": "known_id ISNULL",
            "wrong_total": f"abs({ITEMIZED_COSTS_EXPR} - total_fulfillment_cost) > 0.02",
            "missing_cost": f"({ITEMIZED_COSTS_EXPR}) ISNULL OR total_fulfillment_cost ISNULL",
            "customs_at_home": "destination_country = 'US' AND customs_clearance_cost > 0",
            "before_order": "fulfillment_date < order_date",
            "cancelled_order": "order_status = 'cancelled'",
        }.items()
    ),
    bills=f"""SELECT *, sale.order_id AS known_id FROM fulfillment_costs LEFT JOIN ({LATEST}) sale USING (order_id)
        WHERE fulfillment_id NOTNULL""",
)

TAX_ROW_FINDINGS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT tax_transaction_id, order_id, '{finding}' AS finding, count(*) AS row_count,
            {sum_or_zero_sql("tax_amount")} AS tax_amount
        FROM tax_transactions levy LEFT JOIN sale USING (order_id)
        WHERE tax_transaction_id NOTNULL AND {condition} GROUP BY ALL"""
        for finding, condition in {
            "miscalculated": f"abs({apply_rate_sql('taxable_amount', 'tax_rate')} - tax_amount) > 0.02",
            "wrong_country": "levy.destination_country <> sale.destination_country",
            "wrong_currency": "levy.currency <> sale.currency",
            "before_order": "transaction_date < order_date",
            "duty_at_home": "tax_type = 'DUTY' AND levy.destination_country = 'US'",
        }.items()
    ),
    sale=LATEST,
)

ORPHAN_REPAIRS = with_ctes(
    """SELECT feed, order_id, min(known_id) AS repaired_order_id, row_count, amount
    FROM orphans JOIN known ON upper(trim(known_id, ' ')) = upper(trim(order_id, ' '))
    GROUP BY ALL HAVING count(*) = 1""",
    known="SELECT DISTINCT order_id AS known_id FROM shop_orders",
    orphans=" UNION ALL ".join(
        f"""SELECT '{feed.name}' AS feed, order_id, count(*) AS row_count, {sum_or_zero_sql(feed.amount_column)} AS amount
        FROM {feed.name} ANTI JOIN shop_orders USING (order_id) WHERE {feed.id_column} NOTNULL GROUP BY ALL"""
        for feed in (TAXES, FULFILLMENT, REFUNDS)
    ),
)


def _dedup_and_sum_per_order_sql(feed: Feed) -> str:
    id_col = feed.id_column
    amount_col = feed.amount_column
    return f"""SELECT order_id, '' AS {id_col}, '' AS tax_type, {sum_or_zero_sql(amount_col)} AS {amount_col}
    FROM (SELECT DISTINCT ON ({id_col}) * FROM {feed.name} WHERE {id_col} NOTNULL
        ORDER BY received_at DESC, {amount_col} DESC NULLS LAST, order_id DESC NULLS LAST) GROUP BY order_id"""


DEDUPLICATED_REVENUE = with_ctes(
    f"""SELECT order_id, total_tax_amount, fulfillment_cost, refund_amount, gross_revenue, net_revenue, reported_rows,
        reported_net_revenue, {round_money_sql("reported_net_revenue - net_revenue")} AS overstatement
    FROM ({build_order_revenue_sql("latest", "tax_once", "bills_once", "refunds_once")}) JOIN reported USING (order_id)""",
    latest=LATEST,
    tax_once=_dedup_and_sum_per_order_sql(TAXES),
    bills_once=_dedup_and_sum_per_order_sql(FULFILLMENT),
    refunds_once=_dedup_and_sum_per_order_sql(REFUNDS),
    reported=f"""SELECT order_id, count(*) AS reported_rows, {round_money_sql("sum(net_revenue)")} AS reported_net_revenue
        FROM ({ORDER_REVENUE}) GROUP BY ALL""",
)

# Gaps and islands: the date minus its dense rank is constant within a run of consecutive dates.
RESUBMITTED_ORDERS = with_ctes(
    """SELECT order_id, order_date, first_value(order_id) OVER (alike ORDER BY order_date, order_id) AS first_order_id,
        count(*) OVER alike AS group_size
    FROM runs WINDOW alike AS (PARTITION BY basket, run) QUALIFY group_size > 1""",
    baskets=f"""SELECT order_id, order_date,
            struct_pack(channel, destination_country, gross_sale_amount, discount_amount, shipping_fee) AS basket
        FROM ({LATEST})
        WHERE order_date NOTNULL AND (channel || destination_country) NOTNULL AND ({NET_SALE_EXPR} + shipping_fee) NOTNULL""",
    runs="SELECT *, order_date - dense_rank() OVER (PARTITION BY basket ORDER BY order_date)::INT AS run FROM baskets",
)
