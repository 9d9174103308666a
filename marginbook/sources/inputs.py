"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from marginbook.schemas import (
    FEEDS,
    FULFILLMENT,
    INPUT_SCHEMAS,
    ORDERS,
    REFUNDS,
    TAXES,
    Feeds,
)
from marginbook.sources.csv_feeds import read_feed
from marginbook.sources.folders import Folder
from marginbook.sources.landing_folder import (
    delivery_time,
    read_landing_folder,
    stream_landing_folder,
)
from marginbook.sources.outputs import VersionedOutput

BATCH_SIZE_SETTING = "spark.marginbook.stream.maxBytesPerTrigger"
BATCH_BYTES = 256 * 2**30
MULTILINE_SETTING = "spark.marginbook.csv.multiline"

# Shop systems often export the order feed under its short name.
CSV_ALIASES = {ORDERS.name: "orders"}


class InputTables:
    """Reader for a folder that stores each table as a ``<name>.parquet`` or ``<name>.csv`` file or subfolder.

    If the location is a versioned warehouse export, such as the derived feeds, its current version is read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        export = VersionedOutput(spark, location)
        self.folder = Folder(spark, export.location() if export.exists() else location)

    def entry(self, name: str) -> str | None:
        """Return the name of the table's file or folder, or None if it does not exist."""
        candidates = (
            f"{name}.parquet",
            f"{name}.csv",
            f"{CSV_ALIASES.get(name, name)}.csv",
        )
        return next(filter(self.folder.has, candidates), None)

    def table(self, name: str, metadata_columns: Sequence[Column] = ()) -> DataFrame:
        """Read a table, appending any ``metadata_columns`` derived from Spark's ``_metadata``."""
        entry = self.entry(name)
        if entry == f"{name}.parquet":
            df = self._spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                self.folder / entry
            )
            return df.select("*", *metadata_columns) if metadata_columns else df
        if entry:
            return self._csv(name, self.folder / entry, metadata_columns)
        if name != "feed_files":
            raise FileNotFoundError(
                f"{self.folder.location} holds neither {name}.parquet nor {name}.csv."
            )
        if not any(self.folder.has(feed.name) for feed in FEEDS):
            raise FileNotFoundError(
                f"{self.folder.location} holds neither {name}.parquet nor a feed's folder."
            )
        return read_landing_folder(self._spark, self.folder)

    def stream(self, name: str) -> DataFrame:
        """Stream a Parquet table, which may not exist yet, or the landing folder in size-limited micro-batches."""
        if not self.folder.has("") or self.entry(name) not in (None, f"{name}.parquet"):
            raise FileNotFoundError(
                f"{self.folder.location} holds no {name}.parquet to stream."
            )
        batch_bytes = self._spark.conf.get(BATCH_SIZE_SETTING, str(BATCH_BYTES))
        reader = self._spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # A file moved into the folder keeps its modification time, so the default maxFileAge could skip it.
        reader = reader.option("maxFileAge", "36500d")
        if name == "feed_files" and not self.entry(name):
            return stream_landing_folder(reader, self.folder)
        # A glob pattern lets the path match either a single file or a folder.
        return reader.parquet(self.folder / f"{{{name}.parquet}}")

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.name)

    @property
    def taxes(self) -> DataFrame:
        return self.table(TAXES.name)

    @property
    def fulfillment(self) -> DataFrame:
        return self.table(FULFILLMENT.name)

    @property
    def refunds(self) -> DataFrame:
        return self.table(REFUNDS.name)

    @property
    def feeds(self) -> Feeds:
        return Feeds(*(self.table(feed.name) for feed in FEEDS))

    def _csv(
        self, name: str, path: str, metadata_columns: Sequence[Column]
    ) -> DataFrame:
        """Read a CSV table. Feed CSVs have no delivery time column, so the file modification time is used."""
        multiline_setting = self._spark.conf.get(f"{MULTILINE_SETTING}.{name}", None)
        multiline = None if multiline_setting is None else multiline_setting == "true"
        for feed in FEEDS:
            if feed.name == name:
                return read_feed(
                    self._spark,
                    path,
                    feed.schema,
                    multiline,
                    [delivery_time(), *metadata_columns],
                )
        return read_feed(
            self._spark, path, INPUT_SCHEMAS[name], multiline, metadata_columns
        )
