"""Read a landing folder of CSV files as rows of ``file_name, feed, received_at, csv_text``.

Every file under the folder counts as a delivery regardless of its name, and the first segment of its relative
path identifies its feed. Only input tables stored alongside the feed folders are excluded.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from marginbook.functions.frames import union_by_name, create_summary_df
from marginbook.schemas import INPUT_SCHEMAS, TIME
from marginbook.sources.folders import Folder

log = logging.getLogger(__name__)

TABLE_FILES = [
    f"{name}.{extension}" for name in INPUT_SCHEMAS for extension in ("parquet", "csv")
]
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
EPOCH = datetime(1970, 1, 1)

# Placeholder content for a file that Spark will not read. It is quarantined as a single bad-header record.
UNREAD_NOTICE = (
    "unread\nThis file was not read, because its path marks it as hidden or unfinished."
)


def delivery_time() -> Column:
    """Return the source file's modification time as a timezone-naive UTC timestamp."""
    modified_at = col("_metadata.file_modification_time").cast(TIME)
    return convert_timezone(None, lit("UTC"), modified_at).alias("received_at")


def read_landing_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read all files in the landing folder.

    Uncompressed files use the binary source, which only opens a file when its content is needed.
    Compressed files use the text source, which decompresses them.
    """
    is_compressed = col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN)
    uncompressed_df = spark.read.load(
        folder.location, "binaryFile", recursiveFileLookup=True
    ).filter(~is_compressed)
    compressed_df = _read_whole_text_files(spark.read, folder).filter(is_compressed)
    return union_by_name(
        [
            _to_feed_files(uncompressed_df, folder),
            _to_feed_files(compressed_df, folder),
            get_skipped_files(spark, folder),
        ]
    )


def stream_landing_folder(reader: DataStreamReader, folder: Folder) -> DataFrame:
    """Stream files as they land, excluding those returned by ``get_skipped_files``."""
    return _to_feed_files(_read_whole_text_files(reader, folder), folder)


def get_skipped_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the empty and hidden files that Spark skips. Non-empty ones get ``UNREAD_NOTICE`` as their text."""
    skipped_files = [
        (
            file.name,
            feed_name,
            EPOCH + timedelta(milliseconds=file.written),
            UNREAD_NOTICE if file.size else "",
        )
        for file in folder.files()
        if not file.size or file.is_hidden
        if (feed_name := file.name.partition("/")[0]) not in TABLE_FILES
    ]
    for file_name, _, _, notice in skipped_files:
        if notice:
            log.warning(
                "%s is not loaded, because its path marks it as hidden or unfinished.",
                folder / file_name,
            )
    return create_summary_df(
        spark,
        skipped_files,
        "file_name string, feed string, received_at timestamp_ntz, csv_text string",
    )


def _read_whole_text_files(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    return reader.schema("content string").text(
        folder.location, wholetext=True, recursiveFileLookup=True
    )


def _to_feed_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(folder / "") + 1))
    feed_name = substring_index(relative_path, "/", 1)
    return files_df.filter(~feed_name.isin(TABLE_FILES)).select(
        relative_path.alias("file_name"),
        feed_name.alias("feed"),
        delivery_time(),
        col("content").cast("string").alias("csv_text"),
    )
