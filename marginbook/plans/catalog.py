"""Register the seven models in the Spark catalog so any session can query them by name without this library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marginbook.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from marginbook.functions.frames import run_concurrently, create_summary_df
from marginbook.functions.money import coalesce_zero
from marginbook.operators import revenue, staging
from marginbook.plans.models import MART_NAMES, MODELS, Models
from marginbook.schemas import FEEDS, ORDER_VIEW, Feed
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import MARTS, Warehouse

CATALOG_LAYER = "catalog"
DATA_DICTIONARY_SCHEMA = (
    "layer string, model string, stored_as string, model_description string, column_position int, "
    "column_name string, column_description string, row_count bigint, filled_rows bigint"
)


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema_prefix: str = "",
) -> DataFrame:
    """Register the five views and two marts, with descriptions, in one schema per layer; return the data dictionary.

    The views read Parquet feeds in place, so they always reflect the current data. SQL cannot bind CSV
    columns by name, so a CSV feed is first copied into the warehouse. Republishing replaces everything.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    models = Models(warehouse, data_dir).build(*MART_NAMES)
    qualified_names = {
        model: f"{schema_prefix}{layer}.{model}" for model, (layer, _) in MODELS.items()
    }
    for schema in {name.rpartition(".")[0] for name in qualified_names.values()}:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_literal(warehouse.folder / f'{CATALOG_LAYER}/{schema}')}"
        )

    view_queries = {
        feed.staged_as: staging.stage_feed_as_sql(
            feed, f"parquet.`{_resolve_feed_location(feed, inputs, warehouse)}`"
        )
        for feed in FEEDS
    }
    view_queries[ORDER_VIEW] = revenue.order_revenue_as_sql(
        *(qualified_names[feed.staged_as] for feed in FEEDS)
    )
    for model, query in view_queries.items():
        columns_ddl = ", ".join(
            f"{name} {_comment_clause(name)}" for name in spark.sql(query).columns
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_names[model]} ({columns_ddl}) {_comment_clause(model)} AS {query}"
        )
    for model in MART_NAMES:
        _forget(spark, qualified_names[model])
        columns_ddl = ", ".join(
            f"{name} {dtype} {_comment_clause(name)}"
            for name, dtype in models[model].dtypes
        )
        location = _quote_literal(warehouse.table(MARTS, model).location())
        spark.sql(
            f"CREATE TABLE {qualified_names[model]} ({columns_ddl}) USING parquet {_comment_clause(model)} LOCATION {location}"
        )

    entries_per_model = run_concurrently(
        spark, lambda model: _entries(models, model, qualified_names[model]), MODELS
    )
    return create_summary_df(
        spark,
        [entry for entries in entries_per_model for entry in entries],
        DATA_DICTIONARY_SCHEMA,
    )


def _entries(models: Models, model: str, name: str) -> list[tuple]:
    """Return the data dictionary rows for one model, using the descriptions stored in the catalog."""
    spark = models.warehouse.spark
    table_metadata = spark.catalog.getTable(name)
    df = spark.table(name)
    if model == ORDER_VIEW:
        weighted_df = revenue.shipment_revenue(models.staged).withColumnRenamed(
            "margin", "margin_percentage"
        )
    else:
        weighted_df = df.withColumn("revenue_rows", lit(1))
    count_conditions = [lit(True), *(col(column).isNotNull() for column in df.columns)]
    row_count, *non_null_counts = weighted_df.agg(
        *(
            coalesce_zero(F.sum(when(condition, col("revenue_rows"))))
            for condition in count_conditions
        )
    ).first()
    model_fields = (
        MODELS[model][0],
        model,
        "view" if table_metadata.tableType == "VIEW" else "table",
        table_metadata.description,
    )
    return [
        (
            *model_fields,
            position,
            field.name,
            field.metadata.get("comment"),
            row_count,
            non_null_count,
        )
        for position, (field, non_null_count) in enumerate(
            zip(df.schema, non_null_counts), 1
        )
    ]


def _resolve_feed_location(
    feed: Feed, inputs: InputTables, warehouse: Warehouse
) -> str:
    if inputs.entry(feed.name) == f"{feed.name}.parquet":
        return inputs.folder / f"{feed.name}.parquet"
    warehouse.publish_table(inputs.table(feed.name), CATALOG_LAYER, feed.name)
    return warehouse.table(CATALOG_LAYER, feed.name).location()


def _forget(spark: SparkSession, name: str) -> None:
    """Drop a view or external table if it exists. Raise for a managed table, since Spark would delete its files."""
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise FileExistsError(
                f"{name} is a table whose files the catalog owns; drop it or use a schema prefix."
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _comment_clause(model_or_column: str) -> str:
    return f"COMMENT {_quote_literal((MODEL_DESCRIPTIONS | COLUMN_DESCRIPTIONS)[model_or_column])}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
