"""Raw feed monitoring: column profiles, freshness, delivery delays and duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    length,
    lit,
    sha2,
    struct,
    to_date,
    when,
)

from marginbook.functions.dates import explode_date_range, month_start
from marginbook.functions.frames import union_by_name, create_summary_df
from marginbook.functions.histograms import histogram, percentile
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import coalesce_zero
from marginbook.schemas import FEEDS, TEXT, Feed, Feeds


def get_feed_arrivals(raw_feeds: Feeds) -> DataFrame:
    """Return the feed name, event date and arrival time of every row in the four feeds."""
    return union_by_name(
        df.selectExpr(
            f"'{feed.name}' AS feed", f"{feed.date_column} AS own_date", "received_at"
        )
        for feed, df in zip(FEEDS, raw_feeds)
    )


def profile_feeds(raw_feeds: Feeds) -> DataFrame:
    """Profile each feed column: null count, exact distinct count, top value frequency and maximum string length."""

    def unpivot_feed(feed: Feed, df: DataFrame) -> DataFrame:
        cast_exprs = ", ".join(f"CAST({name} AS STRING)" for name in feed.columns)
        return df.selectExpr(
            f"{FEEDS.index(feed)} AS feed_index",
            f"posexplode(array({cast_exprs})) AS (position, value)",
        )

    value, frequency = col("value"), col("count")
    column_stats = (
        union_by_name(raw_feeds.map(unpivot_feed))
        .groupBy("feed_index", "position", "value")
        .count()
        .groupBy("feed_index", "position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), frequency)).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_metadata = create_summary_df(
        raw_feeds.orders.sparkSession,
        [
            (index, position, feed.name, field.name, field.dataType == TEXT)
            for index, feed in enumerate(FEEDS)
            for position, field in enumerate(feed.schema)
        ],
        "feed_index int, position int, feed string, column_name string, is_text boolean",
    )
    return column_metadata.join(
        column_stats, ["feed_index", "position"], "left"
    ).select(
        "feed",
        "column_name",
        coalesce_zero("row_count").alias("row_count"),
        coalesce_zero("null_count").alias("null_count"),
        (coalesce_zero("null_count") * 100 / col("row_count")).alias("null_rate"),
        coalesce_zero("distinct_count").alias("distinct_count"),
        coalesce_zero("top_count").alias("top_count"),
        when(col("is_text"), col("max_length")).alias("max_length"),
    )


def monitor_freshness(raw_feeds: Feeds, grace_days: int = 1) -> DataFrame:
    """Report per feed and UTC day whether any rows arrived, and how many were more than ``grace_days`` late."""
    received_date = to_date("received_at")
    daily_arrivals = checkpoint(
        get_feed_arrivals(raw_feeds)
        .groupBy("feed", received_date.alias("check_date"))
        .agg(
            count("*").alias("received_rows"),
            count_if(datediff(received_date, "own_date") > grace_days).alias(
                "late_rows"
            ),
            F.max("received_at").alias("last_received_at"),
        )
    )
    date_spine = (
        daily_arrivals.agg(
            F.min("check_date").alias("first"), F.max("check_date").alias("last")
        )
        .select(explode_date_range("first", "last").alias("check_date"))
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
    )
    running_window = Window.partitionBy("feed").orderBy("check_date")
    return date_spine.join(daily_arrivals, ["feed", "check_date"], "left").select(
        "feed",
        "check_date",
        coalesce_zero("received_rows").alias("received_rows"),
        coalesce_zero("late_rows").alias("late_rows"),
        F.max("last_received_at").over(running_window).alias("last_received_at"),
        col("received_rows").isNotNull().alias("passed"),
    )


def delivery_delays(
    raw_feeds: Feeds, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarize days from event date to arrival per feed and event month."""
    group_keys = ("feed", "record_month")
    delays = (
        get_feed_arrivals(raw_feeds)
        .filter(col("own_date").isNotNull())
        .withColumns(
            {
                "record_month": month_start("own_date"),
                "days": datediff(to_date("received_at"), "own_date"),
            }
        )
    )
    return (
        histogram(delays, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                percentile("days", percent).alias(f"p{percent}_days")
                for percent in percentiles
            ),
            F.max("days").alias("max_days"),
        )
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Find landed files that duplicate the content of an earlier file in the same feed, ignoring files without records.

    Digests are shuffled instead of file contents, and each duplicate is paired only with the earliest file.
    """
    has_records = col("csv_text").rlike(r"[^\r\n]\r?\n[\r\n]*+[^\r\n]")
    digest = sha2("csv_text", 256).alias("digest")
    digests = checkpoint(
        files.filter(has_records).select("file_name", "feed", "received_at", digest)
    )
    originals = (
        digests.groupBy("feed", "digest")
        .agg(
            F.min(struct("received_at", "file_name")).alias("original"),
            count("*").alias("deliveries"),
        )
        .filter(col("deliveries") > 1)
    )
    return (
        skew_aware_lookup(digests, originals, ["feed", "digest"], "inner")
        .select(
            "file_name",
            "feed",
            "received_at",
            col("original.file_name").alias("first_file_name"),
            "deliveries",
        )
        .filter(col("file_name") != col("first_file_name"))
    )
