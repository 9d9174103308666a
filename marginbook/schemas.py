"""Input table schemas and the constants used by the business rules.

Every column is intentionally nullable so that invalid rows reach the data tests and get reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 4)

# Order statuses, tax types and refund reasons, as written by the source order system.
COMPLETED, REFUNDED, CANCELLED = ORDER_STATUSES = ("completed", "refunded", "cancelled")
VAT, DUTY = TAX_TYPES = ("VAT", "DUTY")
REFUND_REASONS = ("customer_request", "damaged_product", "wrong_item", "quality_issue")

# Payout line type for order payments.
SALE_LINE = "sale"

# Domestic shipments incur no duty or customs clearance costs.
HOME_COUNTRY = "US"

# User-entered columns, which may contain line breaks.
FREE_TEXT_COLUMNS = ("refund_reason",)

SEGMENT = ("channel", "destination_country")
SEGMENT_DAY = ("order_date", *SEGMENT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """Definition of one of the four source feeds. The first column of its schema is the record ID."""

    name: str
    staged_as: str
    date_column: str
    amount_column: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]


ORDERS = Feed(
    name="shop_orders",
    staged_as="stg_orders",
    date_column="order_date",
    amount_column="gross_sale_amount",
    schema=_build_schema(
        order_id=TEXT,
        order_date=DATE,
        channel=TEXT,
        destination_country=TEXT,
        currency=TEXT,
        gross_sale_amount=MONEY,
        discount_amount=MONEY,
        shipping_fee=MONEY,
        channel_fee=MONEY,
        order_status=TEXT,
    ),
)

TAXES = Feed(
    name="tax_transactions",
    staged_as="stg_tax_transactions",
    date_column="transaction_date",
    amount_column="tax_amount",
    schema=_build_schema(
        tax_transaction_id=TEXT,
        order_id=TEXT,
        transaction_date=DATE,
        destination_country=TEXT,
        tax_type=TEXT,
        taxable_amount=MONEY,
        tax_rate=RATE,
        tax_amount=MONEY,
        currency=TEXT,
    ),
)

FULFILLMENT = Feed(
    name="fulfillment_costs",
    staged_as="stg_fulfillment_costs",
    date_column="fulfillment_date",
    amount_column="total_fulfillment_cost",
    schema=_build_schema(
        fulfillment_id=TEXT,
        order_id=TEXT,
        fulfillment_date=DATE,
        warehouse_cost=MONEY,
        shipping_cost=MONEY,
        customs_clearance_cost=MONEY,
        total_fulfillment_cost=MONEY,
    ),
)

REFUNDS = Feed(
    name="refunds",
    staged_as="stg_refunds",
    date_column="refund_date",
    amount_column="refund_amount",
    schema=_build_schema(
        refund_id=TEXT,
        order_id=TEXT,
        refund_date=DATE,
        refund_amount=MONEY,
        refund_reason=TEXT,
        currency=TEXT,
    ),
)

FEEDS = (ORDERS, TAXES, FULFILLMENT, REFUNDS)

# The models built on top of the four staged feeds.
ORDER_VIEW = "int_order_revenue"
REVENUE_MART = "fct_revenue_daily"
TAX_MART = "fct_tax_filing_summary"

# The order view aggregated per order row (not a model). Tests and monitors prefer it to the view when available.
AGGREGATED_ORDER_VIEW = "summed_order_revenue"


class Feeds(NamedTuple):
    """Raw or staged DataFrames for all four feeds, in ``FEEDS`` order."""

    orders: DataFrame
    taxes: DataFrame
    fulfillment: DataFrame
    refunds: DataFrame

    def map(self, transform: Callable[[Feed, DataFrame], DataFrame]) -> Feeds:
        """Apply the same transformation to every feed."""
        return Feeds(*map(transform, FEEDS, self))


INPUT_SCHEMAS = {
    **{
        feed.name: StructType([*feed.schema, *_build_schema(received_at=TIME)])
        for feed in FEEDS
    },
    "order_changes": StructType(
        [
            *_build_schema(change_id=LongType()),
            *ORDERS.schema,
            *_build_schema(is_deleted=BooleanType(), changed_at=TIME, received_at=TIME),
        ]
    ),
    "order_intake": _build_schema(
        order_number=LongType(),
        order_date=DATE,
        channel=TEXT,
        destination_country=TEXT,
        gross_sale_amount=MONEY,
        discount_rate=RATE,
        shipping_fee=MONEY,
        order_status=TEXT,
        duty_rate=RATE,
        warehouse_cost=MONEY,
        shipping_multiplier=RATE,
        customs_cost=MONEY,
        fulfillment_lag=IntegerType(),
        refund_lag=IntegerType(),
        refund_reason=TEXT,
    ),
    "feed_files": _build_schema(
        file_name=TEXT, feed=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "country_rates": _build_schema(
        destination_country=TEXT, currency=TEXT, vat_rate=RATE
    ),
    "channel_rates": _build_schema(channel=TEXT, fee_rate=RATE),
    "exchange_rates": _build_schema(
        rate_date=DATE, currency=TEXT, usd_rate=DecimalType(12, 6)
    ),
    "payouts": _build_schema(
        payout_id=LongType(),
        payout_date=DATE,
        channel=TEXT,
        currency=TEXT,
        total_amount=MONEY,
        lines=ArrayType(_build_schema(order_id=TEXT, line_type=TEXT, amount=MONEY)),
        received_at=TIME,
    ),
    "order_goods": _build_schema(
        declaration_id=LongType(), order_id=TEXT, goods_kind=TEXT
    ),
    "duty_rates": _build_schema(
        destination_country=TEXT, goods_kind=TEXT, valid_from=DATE, duty_rate=RATE
    ),
}
