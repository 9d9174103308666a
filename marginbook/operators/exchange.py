"""As-of lookup of USD exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lead, least, when

from marginbook.functions.dates import explode_date_range
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.sizing import checkpoint_and_measure

DOLLAR = "USD"


class DollarRates:
    """USD rates forward-filled to every calendar day, so that an as-of lookup is an equi-join."""

    def __init__(self, exchange_rates: DataFrame):
        quotes = exchange_rates.filter(col("usd_rate").isNotNull())
        self._last_day = quotes.agg(F.max("rate_date")).scalar()
        next_quote_date = lead("rate_date").over(
            Window.partitionBy("currency").orderBy("rate_date")
        )
        self._daily = checkpoint_and_measure(
            quotes.distinct()
            .withColumn(
                "valid_through", coalesce(date_sub(next_quote_date, 1), self._last_day)
            )
            .select(
                "currency",
                explode_date_range("rate_date", "valid_through").alias("rate_date"),
                "usd_rate",
            )
        )

    def add(self, df: DataFrame, date_column: str, output_column: str) -> DataFrame:
        """Add the latest rate for each row's currency on or before ``date_column``: 1 for USD, null if none exists."""
        with_rate_date = df.withColumn(
            "rate_date",
            when(col(date_column).isNotNull(), least(date_column, self._last_day)),
        )
        rate = when(col("currency") == DOLLAR, 1).otherwise(col("usd_rate"))
        return skew_aware_lookup(
            with_rate_date, self._daily, ["currency", "rate_date"]
        ).select(*df.columns, rate.alias(output_column))
