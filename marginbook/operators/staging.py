"""The staging layer: casts each feed to its declared schema and drops rows with a null id.

Nothing is trimmed, case-normalized or deduplicated here. The data tests are responsible for finding such rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from marginbook.functions.dates import run_timestamp_literal
from marginbook.functions.money import round_money
from marginbook.schemas import FULFILLMENT, MONEY, ORDERS, REFUNDS, TAXES, Feed, Feeds

NET_SALE_EXPR = f"CAST(gross_sale_amount - discount_amount AS {MONEY.simpleString()})"


def drop_null_ids(feed: Feed, df: DataFrame) -> DataFrame:
    """Drop rows where the feed's id column is null, keeping all columns."""
    return df.filter(col(feed.id_column).isNotNull())


def net_sale() -> Column:
    """Return an order's gross sale amount minus its discount."""
    return expr(NET_SALE_EXPR)


def amount_paid() -> Column:
    """Return the amount the buyer paid: net sale plus shipping."""
    return round_money(net_sale() + col("shipping_fee"))


def stage_feed(
    feed: Feed,
    raw_df: DataFrame,
    as_of: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stage a feed. ``as_of`` sets ``loaded_at``, and ``keep`` lists columns outside the schema to pass through."""
    typed_df = drop_null_ids(feed, raw_df).selectExpr(*_schema_cast_exprs(feed), *keep)
    return typed_df.selectExpr(*_derived_column_exprs(feed)).withColumn(
        "loaded_at", run_timestamp_literal(as_of)
    )


def stage_feed_as_sql(feed: Feed, source_relation: str) -> str:
    """Return the SQL equivalent of ``stage_feed`` over ``source_relation``, for use in a persistent view."""
    typed_query = f"SELECT {', '.join(_schema_cast_exprs(feed))} FROM {source_relation} WHERE {feed.id_column} IS NOT NULL"
    return f"SELECT {', '.join(_derived_column_exprs(feed))}, current_timestamp() AS loaded_at FROM ({typed_query})"


def stage_orders(raw_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stage orders and add the net sale amount. Negative sales are flagged and kept."""
    return stage_feed(ORDERS, raw_df, as_of)


def stage_tax_transactions(
    raw_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Stage VAT and duty records."""
    return stage_feed(TAXES, raw_df, as_of)


def stage_fulfillment_costs(
    raw_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Stage shipment costs. The total is kept as billed, not recomputed."""
    return stage_feed(FULFILLMENT, raw_df, as_of)


def stage_refunds(raw_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Stage refunds to buyers."""
    return stage_feed(REFUNDS, raw_df, as_of)


def stage_feeds(raw_feeds: Feeds, as_of: datetime | None = None) -> Feeds:
    """Stage all four feeds."""
    return raw_feeds.map(lambda feed, df: stage_feed(feed, df, as_of))


def _schema_cast_exprs(feed: Feed) -> list[str]:
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in feed.schema
    ]


def _derived_column_exprs(feed: Feed) -> list[str]:
    derived = [
        f"{NET_SALE_EXPR} AS net_sale_amount",
        "if(gross_sale_amount < 0, 1, 0) AS has_negative_amount_flag",
    ]
    return ["*", *derived] if feed is ORDERS else ["*"]
