"""DuckDB SQL equivalents of the data tests. The tests are declared here independently of the suite."""

from marginbook.plans.models_sql import with_model_ctes

# Model name -> (ID column, date column, non-nullable columns).
MODELS = {
    "stg_orders": (
        "order_id",
        "order_date",
        ("order_id", "order_date", "gross_sale_amount"),
    ),
    "stg_tax_transactions": (
        "tax_transaction_id",
        "transaction_date",
        ("tax_transaction_id", "order_id", "tax_amount"),
    ),
    "stg_fulfillment_costs": (
        "fulfillment_id",
        "fulfillment_date",
        ("fulfillment_id", "order_id"),
    ),
    "stg_refunds": ("refund_id", "refund_date", ("refund_id", "order_id")),
    "int_order_revenue": ("order_id", "order_date", ("order_id", "net_revenue")),
    "fct_revenue_daily": (None, "order_date", ("total_orders", "total_net_revenue")),
    "fct_tax_filing_summary": (None, "tax_month", ("tax_month", "total_tax_collected")),
}


def _record_columns_sql(model: str) -> str:
    id_col, date_col, _ = MODELS[model]
    return f"{id_col or 'NULL::TEXT'} AS record_id, {date_col} AS record_date"


VIOLATIONS = {
    "not_null": {
        (
            model,
            column,
        ): f"SELECT {_record_columns_sql(model)} FROM {model} WHERE {column} ISNULL"
        for model, (_, _, required_cols) in MODELS.items()
        for column in required_cols
    },
    "unique": {
        (
            model,
            id_col,
        ): f"""SELECT {id_col} AS repeated_value, count(*) AS row_count FROM {model}
            GROUP BY ALL HAVING row_count > 1"""
        for model, (id_col, _, _) in MODELS.items()
        if id_col
    },
    "accepted_values": {
        (
            model,
            column,
        ): f"""SELECT {column} AS found_value, count(*) AS row_count FROM {model}
            WHERE {column} NOT IN ({values}) GROUP BY ALL"""
        for model, column, values in (
            ("stg_orders", "order_status", "'completed', 'refunded', 'cancelled'"),
            ("stg_tax_transactions", "tax_type", "'VAT', 'DUTY'"),
        )
    },
    "accepted_range": {
        (
            model,
            column,
        ): f"""SELECT {_record_columns_sql(model)}, {column}::DECIMAL(18, 2) AS found_value FROM {model}
            WHERE {column} < 0"""
        for model, column in (
            ("stg_orders", "gross_sale_amount"),
            ("stg_tax_transactions", "tax_amount"),
            ("fct_revenue_daily", "total_orders"),
            ("fct_tax_filing_summary", "total_tax_collected"),
        )
    },
    "relationships": {
        (model, "order_id"): f"""SELECT {MODELS[model][0]} AS record_id, order_id
            FROM {model} ANTI JOIN stg_orders USING (order_id) WHERE order_id NOTNULL"""
        for model in ("stg_tax_transactions", "stg_fulfillment_costs")
    },
    "unique_combination": {
        (
            "fct_revenue_daily",
            "",
        ): """SELECT order_date, channel, destination_country, count(*) AS copies
            FROM fct_revenue_daily GROUP BY ALL HAVING copies > 1"""
    },
    "order_reconciliation": {
        (
            "int_order_revenue",
            "",
        ): """FROM int_order_revenue WHERE order_status = 'completed'
            AND net_revenue + channel_fee + total_tax_amount + fulfillment_cost - gross_revenue
                NOT BETWEEN -0.02 AND 0.02"""
    },
}


def _violations_sql(test_name: str) -> str:
    return with_model_ctes(
        " UNION ALL ".join(
            f"SELECT '{model}' AS model, '{column}' AS column_name, * FROM ({query})"
            for (model, column), query in VIOLATIONS[test_name].items()
        )
    )


MISSING_VALUES = _violations_sql("not_null")
DUPLICATE_IDS = _violations_sql("unique")
UNACCEPTED_VALUES = _violations_sql("accepted_values")
NEGATIVE_VALUES = _violations_sql("accepted_range")
ORPHAN_ROWS = _violations_sql("relationships")


def _test_results_sql(model_prefix: str, severity: str) -> str:
    return with_model_ctes(
        " UNION ALL ".join(
            f"""SELECT '{model}' AS model, '{test_name}' AS test_name, nullif('{column}', '') AS column_name,
                count(*) AS failures, if(failures = 0, 'pass', '{severity}') AS status FROM ({query})"""
            for test_name, tests in VIOLATIONS.items()
            for (model, column), query in tests.items()
            if model.startswith(model_prefix)
        )
    )


TEST_RESULTS = _test_results_sql("", "warn")
FEED_TEST_RESULTS = _test_results_sql("stg_", "error")

DUPLICATE_TAX_BOOKINGS = """
SELECT order_id, tax_type, count(*) AS row_count, count(DISTINCT tax_transaction_id) AS distinct_ids
FROM tax_transactions WHERE tax_transaction_id NOTNULL GROUP BY ALL HAVING row_count > 1"""

QUARANTINED_ORDERS = """
SELECT *, concat_ws(',',
    if(order_id ISNULL, 'null_id', NULL),
    if(count(order_id) OVER (PARTITION BY order_id) > 1, 'repeated_id', NULL),
    if(order_date ISNULL, 'null_date', NULL),
    if(gross_sale_amount ISNULL, 'null_amount', NULL),
    if(gross_sale_amount < 0, 'negative_amount', NULL),
    if(order_status NOT IN ('completed', 'refunded', 'cancelled'), 'bad_status', NULL)) AS reasons
FROM shop_orders QUALIFY reasons <> ''"""
