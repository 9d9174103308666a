"""Command-line interface: run any job by name, or ``test``, ``monitor`` and ``sql`` on a built warehouse.

The exit code is 0 on success, 1 if a monitor or an error-severity test fails, and 2 if the
input or the warehouse is missing.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import suite
from marginbook.operators.monitors import FAILED
from marginbook.plans import (
    audits,
    cash,
    catalog,
    data_tests,
    estimates,
    extracts,
    filings,
    history,
    ledgers,
    loading,
    models,
    monitoring,
    nightly,
    reports,
    workings,
)
from marginbook.session import get_spark_session
from marginbook.sources.outputs import NotBuiltError
from marginbook.sources.warehouse import Warehouse
from marginbook.streaming import alerts, ingestion, matching, totals

BATCH_MODULES = (
    models,
    nightly,
    loading,
    ledgers,
    data_tests,
    monitoring,
    reports,
    filings,
    audits,
    history,
)
JOB_MODULES = (
    *BATCH_MODULES,
    cash,
    catalog,
    workings,
    extracts,
    estimates,
    ingestion,
    totals,
    alerts,
    matching,
)

# Maps a job parameter's type annotation to the parser for its command-line option.
OPTION_TYPES = {
    "str": str,
    "str | None": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}

# A command exits with 1 if any result row matches its condition.
FAILURE_CONDITIONS = {
    **dict.fromkeys(("monitor", "quality_report"), f"status = '{FAILED}'"),
    **dict.fromkeys(
        ("test", "run_data_tests", "screen_feeds"), f"status = '{suite.ERROR}'"
    ),
    "nightly_run": f"outcome = '{nightly.FAIL}'",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that take a ``data_dir`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command, handler, output_dir, show_limit = (
        options.pop(name) for name in ("command", "run", "save", "show")
    )
    spark = get_spark_session(
        f"marginbook {command}",
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    try:
        result_df = handler(spark, **options)
    except (NotBuiltError, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 2
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    result_df.show(show_limit, truncate=120)
    return int(
        command in FAILURE_CONDITIONS
        and not result_df.filter(FAILURE_CONDITIONS[command]).isEmpty()
    )


def _test(
    spark: SparkSession,
    warehouse_dir: str,
    sql_tests: str | None = None,
    severity: str = suite.WARN,
) -> DataFrame:
    """Run the data tests over a built warehouse, and those in a folder of <model>.<name>.sql files."""
    published_models = models.Models.published(Warehouse(spark, warehouse_dir))
    sql_files = (
        sorted(path for path in Path(sql_tests).iterdir() if path.suffix == ".sql")
        if sql_tests
        else []
    )
    custom_tests = [
        suite.sql_test(*path.stem.split(".", 1), path.read_text()) for path in sql_files
    ]
    return suite.summarize_results(
        spark,
        data_tests.check_models(
            published_models, [*suite.DECLARED_TESTS, *custom_tests], severity
        ),
    )


def _monitor(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run the quality monitors over a built warehouse and save their report."""
    return monitoring.report_on(
        models.Models.published(Warehouse(spark, warehouse_dir))
    )


def _sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Query the seven models of a built warehouse by their names."""
    models.Models.published(Warehouse(spark, warehouse_dir)).publish_views()
    return spark.sql(statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marginbook", description="Revenue, tax and data-quality jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in {
        "test": _test,
        "monitor": _monitor,
        "sql": _sql,
        **discover_jobs(),
    }.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for parameter in inspect.signature(handler).parameters.values():
            option = "--" + parameter.name.removesuffix("_dir").replace("_", "-")
            if parameter.annotation == "bool":
                subparser.add_argument(option, dest=parameter.name, action="store_true")
            elif parameter.annotation in OPTION_TYPES:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    option,
                    dest=parameter.name,
                    type=OPTION_TYPES[parameter.annotation],
                    required=required,
                    default=None if required else parameter.default,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser
