"""DuckDB SQL equivalents of the extracts not already covered by other modules."""

from marginbook.plans.models_sql import MODEL_TOTALS

VIEW_TOTALS = f"FROM ({MODEL_TOTALS}) WHERE stored_as = 'view'"

FAILING_ORDERS = " UNION ALL ".join(
    f"""SELECT 'stg_orders.{test}' AS test, * EXCLUDE (received_at) FROM shop_orders
    WHERE order_id NOTNULL AND {condition}"""
    for test, condition in {
        "not_null.order_date": "order_date ISNULL",
        "not_null.gross_sale_amount": "gross_sale_amount ISNULL",
        "accepted_range.gross_sale_amount": "gross_sale_amount < 0",
    }.items()
)

# Empty CSV fields are read as null, so empty strings become null after a round trip.
EXPORTED_REFUNDS = """
SELECT * EXCLUDE (received_at) REPLACE (
    nullif(refund_id, '') AS refund_id, nullif(order_id, '') AS order_id,
    nullif(refund_reason, '') AS refund_reason, nullif(currency, '') AS currency)
FROM refunds"""
