import os
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pytest

import marginbook
from marginbook.cli import discover_jobs, main
from marginbook.schemas import FEEDS
from tests.tables import to_csv_lines, read_saved_report

ROOT = Path(marginbook.__file__).parents[1]


def write_valid_csv_feeds(folder: Path) -> None:
    """Write the four CSV feeds, with 30 days of orders and tax transactions for four countries."""
    sales = [
        (date(2025, 1, 1) + timedelta(day), country)
        for day in range(30)
        for country in ("US", "UK", "DE", "FR")
    ]
    records = {
        "orders": [
            f"{day}{country},{day},amazon,{country},USD,100,0,5,15,completed"
            for day, country in sales
        ],
        "tax_transactions": [
            f"T{day}{dest},{day}{dest},{day},{dest},VAT,100,0.2,20,USD"
            for day, dest in sales
        ],
        "fulfillment_costs": [],
        "refunds": [],
    }
    folder.mkdir()
    for feed, (name, lines) in zip(FEEDS, records.items()):
        (folder / f"{name}.csv").write_text(
            "\n".join([",".join(feed.columns), *lines, ""])
        )


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Build a warehouse in a subprocess, using a different working directory and relative paths."""
    folder = tmp_path_factory.mktemp("site")
    write_valid_csv_feeds(folder / "raw")
    command = ["publish_models", "--data", "raw", "--warehouse", "warehouse"]
    command += [
        "--conf",
        "spark.ui.enabled=false",
        "--conf",
        "spark.sql.shuffle.partitions=8",
    ]
    environment = {**os.environ, "PYTHONPATH": os.pathsep.join([str(ROOT), *sys.path])}
    subprocess.run(
        [sys.executable, "-m", "marginbook", *command],
        cwd=folder,
        env=environment,
        check=True,
        timeout=600,
    )
    return folder


def test_monitor_exit_code_reflects_check_results(spark, site):
    def run_monitor():
        exit_code = main(["monitor", "--warehouse", str(site / "warehouse")])
        return (
            exit_code,
            read_saved_report(site / "warehouse", "quality_report")["failed_checks"],
        )

    assert run_monitor() == (0, "")
    with (site / "raw/orders.csv").open("a") as orders_file:
        orders_file.write("late,2025-01-30,amazon,US,USD,100,0,5,15,completed\n")
    assert run_monitor() == (1, "revenue_totals,tax_coverage")


def test_failing_sql_test_exits_with_code_1(spark, site, tmp_path, capsys):
    statement = "SELECT * FROM {stg_orders} WHERE destination_country = 'FR'"
    (tmp_path / "stg_orders.no_french_orders.sql").write_text(statement)
    options = [
        "--warehouse",
        str(site / "warehouse"),
        "--sql-tests",
        str(tmp_path),
        "--severity",
        "error",
    ]
    assert main(["test", *options]) == 1
    stdout = capsys.readouterr().out
    assert "no_french_orders" in stdout and stdout.count(" pass|") == 31


def test_sql_command_queries_models_and_saves_result(spark, site, tmp_path):
    statement = "SELECT channel, sum(total_net_revenue) AS net FROM fct_revenue_daily GROUP BY channel"
    options = [
        "--warehouse",
        str(site / "warehouse"),
        "--statement",
        statement,
        "--save",
        str(tmp_path / "out"),
    ]
    assert main(["sql", *options]) == 0
    assert to_csv_lines(spark.read.parquet(str(tmp_path / "out"))) == ["amazon,8400.00"]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["monitor", "--warehouse"], "run the build first"),
        (["vat_audit", "--data"], "neither"),
    ],
)
def test_missing_input_exits_with_error_message(
    spark, tmp_path, capsys, command, message
):
    assert main([*command, str(tmp_path)]) == 2
    assert message in capsys.readouterr().err


def test_nightly_run_exits_with_code_1_on_monitor_failure(spark, empty_dir, tmp_path):
    assert main(["nightly_run", "--data", empty_dir, "--warehouse", str(tmp_path)]) == 1


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
