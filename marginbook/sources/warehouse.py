"""Layered storage for tables, exports, reports and fitted models, plus session-scoped temporary views."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.dates import format_year_month
from marginbook.functions.lineage import get_checkpoint_dir
from marginbook.sources.csv_feeds import write_feed
from marginbook.sources.folders import Folder
from marginbook.sources.outputs import VersionedOutput, VersionedTable

# Table layers: raw records through marts, then rejected records, test failures, streaming outputs and job state.
RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
QUARANTINE = "quarantine"
TEST_FAILURES = "test_failures"
LIVE = "live"
STATE = "state"
# Layers for non-table outputs.
EXPORTS = "exports"
REPORTS = "reports"
FITTED_MODELS = "fitted_models"

DATABASE_SETTING = "spark.marginbook.martsDatabase"


class Warehouse:
    """A root folder with one subfolder per layer. Defaults to a scratch folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, location or f"{get_checkpoint_dir(spark)}/marginbook-{uuid4().hex}"
        )
        self._database = spark.conf.get(DATABASE_SETTING, None) if location else None
        self._tables: dict[str, VersionedTable] = {}

    def table(self, layer: str, name: str) -> VersionedTable:
        path = f"{layer}/{name}"
        if path not in self._tables:
            self._tables[path] = VersionedTable(self.spark, self.folder / path)
        return self._tables[path]

    def output(self, layer: str, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.folder / f"{layer}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. The checkpoint must be kept together with the stream's tables."""
        return self.folder / f"checkpoints/{stream_name}"

    def publish_table(self, df: DataFrame, layer: str, name: str, **notes) -> DataFrame:
        """Overwrite a table and return the stored rows."""
        return self.table(layer, name).replace(df, **notes)

    def publish_mart(self, df: DataFrame, name: str, **notes) -> DataFrame:
        """Overwrite a mart and refresh its view in the marts database, if set. Scratch warehouses skip the view."""
        self.publish_table(df, MARTS, name, **notes)
        return self._announced(name)

    def upsert_mart(self, df: DataFrame, name: str, **notes) -> DataFrame:
        """Like ``publish_mart``, but partition by month of the first column and rewrite only changed months."""
        self.table(MARTS, name).update(df, format_year_month(df.columns[0]), **notes)
        return self._announced(name)

    def read_published(self, layer: str, name: str) -> DataFrame:
        """Read a published table, raising ``NotBuiltError`` if it does not exist."""
        return self.table(layer, name).read()

    def store_failures(self, violations_df: DataFrame, test_name: str) -> DataFrame:
        """Store a test's failing rows, overwriting the previous run's even if there are no failures."""
        return self.publish_table(violations_df, TEST_FAILURES, test_name)

    def export_csv(
        self, df: DataFrame, name: str, partition_columns: Sequence[str] = ()
    ) -> str:
        """Export ``df`` as CSV, replacing any export with the same name, and return the output folder."""
        return self.output(EXPORTS, name).replace_files(
            lambda folder: write_feed(df, folder, partition_columns)
        )

    def write_report(self, report_df: DataFrame, name: str) -> str:
        """Write a report as JSON Lines, replacing any report with the same name, and return the output folder."""
        return self.output(REPORTS, name).replace_files(
            report_df.write.option("ignoreNullFields", False).json
        )

    def save_model(self, model: PipelineModel, name: str) -> None:
        """Save a fitted model, replacing any model with the same name."""
        self.output(FITTED_MODELS, name).replace_files(model.save)

    def load_model(self, name: str) -> PipelineModel:
        """Load a saved model, raising ``NotBuiltError`` if it does not exist."""
        return PipelineModel.load(self.output(FITTED_MODELS, name).location())

    def _announced(self, name: str) -> DataFrame:
        mart_table = self.table(MARTS, name)
        mart_df = mart_table.read()
        if self._database:
            null_columns_sql = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in mart_df.dtypes
            )
            select_body = (
                f"* FROM parquet.`{mart_table.pattern()}`"
                if mart_table.parts()
                else f"{null_columns_sql} WHERE false"
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._database}.{name} AS SELECT {select_body}"
            )
        return mart_df


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view without persisting it."""
    df.createOrReplaceTempView(name)
    return df
