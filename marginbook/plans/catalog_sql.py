"""DuckDB SQL equivalent of the data dictionary, excluding its free-text descriptions."""

from marginbook.plans import models_sql


def _describe_columns_sql(
    layer: str, model: str, model_sql: str, run_timestamp_col: str | None = None
) -> str:
    all_columns_sql = (
        f"SELECT *, now() AS {run_timestamp_col} FROM ({model_sql})"
        if run_timestamp_col
        else model_sql
    )
    return f"""SELECT '{layer}' AS layer, '{model}' AS model, '{"table" if layer == "marts" else "view"}' AS stored_as,
        generate_subscripts(json_keys(filled), 1)::INT AS column_position, unnest(json_keys(filled)) AS column_name,
        (SELECT count(*) FROM ({model_sql})) AS row_count, unnest(filled ->> '$.*')::BIGINT AS filled_rows
    FROM (SELECT to_json(counts) AS filled FROM (SELECT count(COLUMNS(*)) FROM ({all_columns_sql})) counts)"""


DATA_DICTIONARY = " UNION ALL ".join(
    [
        _describe_columns_sql(
            "staging", "stg_orders", models_sql.STAGED_ORDERS, "loaded_at"
        ),
        _describe_columns_sql(
            "staging", "stg_tax_transactions", models_sql.STAGED_TAXES, "loaded_at"
        ),
        _describe_columns_sql(
            "staging",
            "stg_fulfillment_costs",
            models_sql.STAGED_FULFILLMENT,
            "loaded_at",
        ),
        _describe_columns_sql(
            "staging", "stg_refunds", models_sql.STAGED_REFUNDS, "loaded_at"
        ),
        _describe_columns_sql(
            "intermediate", "int_order_revenue", models_sql.ORDER_REVENUE
        ),
        _describe_columns_sql("marts", "fct_revenue_daily", models_sql.REVENUE_DAILY),
        _describe_columns_sql(
            "marts",
            "fct_tax_filing_summary",
            models_sql.TAX_FILING_SUMMARY,
            "report_generated_at",
        ),
    ]
)
