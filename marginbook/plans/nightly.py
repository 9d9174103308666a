"""Resumable nightly pipeline that builds the models, then runs the data tests and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bit_xor, col, lit, xxhash64

from marginbook.functions.frames import create_summary_df
from marginbook.operators.monitors import MONITORS
from marginbook.operators.suite import require_all_evaluated
from marginbook.plans.data_tests import check_models
from marginbook.plans.loading import DELIVERY_KEY
from marginbook.plans.models import Models, build_from_files
from marginbook.plans.monitoring import report_on
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse

LOG_SCHEMA = "stage string, item string, figure bigint, outcome string"
FAIL = "fail"


def nightly_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, test and monitor models from the landed files; return a log of every model, test and monitor.

    A stage is complete once its log rows are written. An incomplete run resumes from its first
    missing stage if the landed files are unchanged; otherwise a new run starts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = InputTables(spark, data_dir).table("feed_files")
    stages = {
        "build": lambda: _run_build_stage(files, warehouse),
        "test": lambda: _run_test_stage(Models.published(warehouse)),
        "monitor": lambda: _run_monitor_stage(Models.published(warehouse)),
    }
    run_log = warehouse.table("runs", "nightly_log")
    fingerprint = _fingerprint(files)
    resumable = run_log.notes().get("files") == fingerprint and not set(stages) <= set(
        run_log.parts()
    )
    if not resumable:
        run_log.clear()
    for name, run_stage in stages.items():
        if name not in run_log.parts():
            run_log.write_part(
                name,
                create_summary_df(
                    spark, [(name, *entry) for entry in run_stage()], LOG_SCHEMA
                ),
                files=fingerprint,
            )
    return run_log.read().orderBy(
        array_position(lit(list(stages)), col("stage")), "item"
    )


def _fingerprint(files: DataFrame) -> str:
    """Return a fingerprint that changes when a file is added, removed or redelivered, without reading file contents."""
    count, digest = files.agg(F.count("*"), bit_xor(xxhash64(*DELIVERY_KEY))).first()
    return f"{count}:{digest}"


def _run_build_stage(files: DataFrame, warehouse: Warehouse) -> list[tuple]:
    row_counts_df = (
        build_from_files(files, warehouse).describe().select("model", "row_count")
    )
    return [(model, row_count, "built") for model, row_count in row_counts_df.collect()]


def _run_test_stage(models: Models) -> list[tuple]:
    return [
        (result.test.label, result.failures, result.status)
        for result in require_all_evaluated(check_models(models))
    ]


def _run_monitor_stage(models: Models) -> list[tuple]:
    failed_checks = report_on(models).first().failed_checks.split(",")
    return [
        (name, None, FAIL if name in failed_checks else "pass") for name in MONITORS
    ]
