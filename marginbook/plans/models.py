"""The seven warehouse models: four staging views, the order revenue view and two materialized marts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marginbook.functions.frames import run_concurrently, sort_for_report, union_by_name
from marginbook.functions.money import coalesce_zero, sum_or_zero
from marginbook.operators import revenue, tax
from marginbook.operators.staging import stage_feed
from marginbook.plans.loading import load_files
from marginbook.schemas import (
    FEEDS,
    FULFILLMENT,
    ORDER_VIEW,
    ORDERS,
    REFUNDS,
    REVENUE_MART,
    SEGMENT,
    AGGREGATED_ORDER_VIEW,
    TAX_MART,
    TAXES,
    Feed,
    Feeds,
)
from marginbook.sources.inputs import InputTables
from marginbook.sources.outputs import NotBuiltError
from marginbook.sources.warehouse import (
    INTERMEDIATE,
    MARTS,
    RAW,
    STAGING,
    Warehouse,
    register_temp_view,
)

# Maps each model to its layer and the amount column summed for its control total.
MODELS = {
    ORDERS.staged_as: (STAGING, "net_sale_amount"),
    TAXES.staged_as: (STAGING, "tax_amount"),
    FULFILLMENT.staged_as: (STAGING, "total_fulfillment_cost"),
    REFUNDS.staged_as: (STAGING, "refund_amount"),
    ORDER_VIEW: (INTERMEDIATE, "net_revenue"),
    REVENUE_MART: (MARTS, "total_net_revenue"),
    TAX_MART: (MARTS, "total_tax_collected"),
}
MART_NAMES = (REVENUE_MART, TAX_MART)


class Models(Mapping[str, DataFrame]):
    """Lazily loaded mapping of warehouse model names to DataFrames.

    Views read the feed tables in ``feeds_dir`` or, if it is not set, the warehouse's raw tables.
    Marts record the source in their metadata so that a later session can recreate the same views.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds_dir: str | None = None,
        as_of: datetime | None = None,
    ):
        self.warehouse = warehouse
        self._inputs = InputTables(warehouse.spark, feeds_dir) if feeds_dir else None
        self._as_of = as_of or datetime.now(UTC)
        self._opened: dict[str, DataFrame] = {}
        self._opening = RLock()

    @classmethod
    def published(cls, warehouse: Warehouse) -> Models:
        """Return the models from a previous build, or raise ``NotBuiltError`` if there is none."""
        for name in MART_NAMES:
            if (mart := warehouse.table(MARTS, name)).exists():
                return cls(warehouse, mart.notes().get("feeds_dir"))
        raise NotBuiltError(
            f"No models have been built in {warehouse.folder.location}; run the build first."
        )

    def build(self, *names: str) -> Models:
        """Build and publish the named models (default: all). Marts are fully refreshed."""
        run_concurrently(
            self.warehouse.spark,
            self._build_mart,
            [name for name in names or MODELS if name in MART_NAMES],
        )
        return self.publish_views(*names)

    def publish_views(self, *names: str) -> Models:
        """Register the named models (default: all) as temporary views in this session."""
        for name in names or MODELS:
            register_temp_view(self[name], name)
        return self

    def describe(self, *names: str) -> DataFrame:
        """Return one row per named model (default: all) with its layer, row count and control total."""
        return union_by_name(
            self[AGGREGATED_ORDER_VIEW if name == ORDER_VIEW else name].agg(
                lit(name).alias("model"),
                lit(layer).alias("layer"),
                lit("table" if layer == MARTS else "view").alias("stored_as"),
                coalesce_zero(
                    F.sum("revenue_rows") if name == ORDER_VIEW else count("*")
                ).alias("row_count"),
                sum_or_zero(amount_col).alias("control_total"),
            )
            for name, (layer, amount_col) in MODELS.items()
            if name in (names or MODELS)
        )

    @property
    def staged(self) -> Feeds:
        return Feeds(*(self[feed.staged_as] for feed in FEEDS))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            with self._opening:
                if name not in self._opened:
                    self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(MODELS)

    def __len__(self) -> int:
        return len(MODELS)

    def _open(self, name: str) -> DataFrame:
        if name in MART_NAMES:
            return self.warehouse.read_published(MARTS, name)
        if name == ORDER_VIEW:
            return revenue.order_revenue(self.staged)
        if name == AGGREGATED_ORDER_VIEW:
            return revenue.aggregated_order_view(self.staged)
        feed = {feed.staged_as: feed for feed in FEEDS}[name]
        return stage_feed(feed, self._raw(feed), self._as_of)

    def _raw(self, feed: Feed) -> DataFrame:
        return (
            self._inputs.table(feed.name)
            if self._inputs
            else self.warehouse.read_published(RAW, feed.name)
        )

    def _build_mart(self, name: str) -> None:
        if name == REVENUE_MART:
            mart = revenue.revenue_daily(self.staged)
        else:
            mart = tax.tax_filing_summary(
                self[TAXES.staged_as], self[ORDERS.staged_as], self._as_of
            )
        feeds_dir = self._inputs.folder.location if self._inputs else None
        self._opened[name] = self.warehouse.publish_mart(
            mart, name, feeds_dir=feeds_dir
        )


def materialize_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *names: str
) -> Models:
    """Build the named models (default: all) from the feed tables."""
    return Models(Warehouse(spark, warehouse_dir), data_dir).build(*names)


def get_or_build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *names: str
) -> Models:
    """Return the warehouse's models, first building any of the named marts that are missing.

    If a mart already exists, all models use that mart's source and ``data_dir`` is ignored.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    existing = [name for name in MART_NAMES if warehouse.table(MARTS, name).exists()]
    models = Models.published(warehouse) if existing else Models(warehouse, data_dir)
    missing = [name for name in names if name not in existing]
    return models.build(*missing) if missing else models


def build_from_files(files: DataFrame, warehouse: Warehouse) -> Models:
    """Load newly landed files, then build every model from all loaded records."""
    load_files(files, warehouse)
    return Models(warehouse).build()


def build_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the whole warehouse from landed CSV files and return a summary of the seven models."""
    return build_from_files(
        InputTables(spark, data_dir).table("feed_files"),
        Warehouse(spark, warehouse_dir),
    ).describe()


def publish_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the whole warehouse from the four feed tables and return a summary of the seven models."""
    return materialize_models(spark, data_dir, warehouse_dir).describe()


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``stg_orders``: orders with their net sale amount and a flag for negative sales."""
    return materialize_models(spark, data_dir, None, ORDERS.staged_as)[ORDERS.staged_as]


def stage_tax_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``stg_tax_transactions``: tax records with a non-null ID."""
    return materialize_models(spark, data_dir, None, TAXES.staged_as)[TAXES.staged_as]


def stage_fulfillment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``stg_fulfillment_costs``: fulfillment records with a non-null ID."""
    return materialize_models(spark, data_dir, None, FULFILLMENT.staged_as)[
        FULFILLMENT.staged_as
    ]


def stage_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``stg_refunds``: refunds with a non-null ID."""
    return materialize_models(spark, data_dir, None, REFUNDS.staged_as)[
        REFUNDS.staged_as
    ]


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view ``int_order_revenue``: gross revenue, costs, net revenue and margin per order."""
    return materialize_models(spark, data_dir, None, ORDER_VIEW)[ORDER_VIEW]


def revenue_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily revenue mart and return it, newest date first."""
    mart = materialize_models(spark, data_dir, warehouse_dir, REVENUE_MART)[
        REVENUE_MART
    ]
    return sort_for_report(mart, ["-order_date", *SEGMENT])


def tax_filing_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly tax filing mart and return it, newest month first."""
    mart = materialize_models(spark, data_dir, warehouse_dir, TAX_MART)[TAX_MART]
    return sort_for_report(
        mart, ["-tax_month", "destination_country", "tax_type", "channel", "currency"]
    )
