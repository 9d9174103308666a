"""Tests for physical plan properties that determine whether a job scales on a cluster."""

import inspect
import re

import pytest

from marginbook.cli import discover_jobs
from marginbook.operators import revenue
from marginbook.operators.staging import stage_feeds
from marginbook.plans import audits, history, monitoring, reports
from marginbook.sources import landing
from marginbook.sources.inputs import InputTables

JOBS_WITHOUT_WAREHOUSE = [
    job
    for job in discover_jobs().values()
    if "warehouse_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def unassisted(spark):
    """Return a session with automatic broadcast joins disabled, to simulate production-sized tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job", [job for job in JOBS_WITHOUT_WAREHOUSE if "estimates" not in job.__module__]
)
def test_exact_jobs_use_only_equi_joins_and_no_python_udfs(
    unassisted, sample_dir, plan, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas", plan(job(unassisted, sample_dir))
    )


def test_revenue_mart_shuffles_once_per_input_and_once_for_aggregates(
    unassisted, sample_dir, plan
):
    plan_text = plan(
        revenue.revenue_daily(stage_feeds(InputTables(unassisted, sample_dir).feeds))
    )
    assert sorted(re.findall(r"Exchange \w+\((\w+)", plan_text)) == [
        "order_date",
        *["order_id"] * 3,
    ]
    assert (
        "Expand" not in plan_text
        and "refund_reason" not in plan_text
        and "IsNotNull(tax_transaction_id)" in plan_text
    )


def test_landed_files_are_parsed_without_a_shuffle(unassisted, sample_dir, plan):
    assert "Exchange" not in plan(
        landing.classify_lines(InputTables(unassisted, sample_dir).table("feed_files"))
    )


def test_null_rate_monitor_prunes_unused_columns(unassisted, sample_dir, plan):
    plan_text = plan(monitoring.monitor_null_rate(unassisted, sample_dir))
    assert (
        "ReadSchema: struct<order_id:string,channel:string,destination_country:string>"
        in plan_text
    )


def test_rate_tables_are_broadcast_to_avoid_shuffling_orders_by_country(
    unassisted, sample_dir, plan
):
    assert set(
        re.findall(
            r"Exchange hashpartitioning\((\w+)",
            plan(audits.vat_audit(unassisted, sample_dir)),
        )
    ) == {"order_id"}


def test_top_n_and_latest_record_queries_reduce_rows_before_shuffle(
    unassisted, sample_dir, plan
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(reports.worst_loss_orders(unassisted, sample_dir)),
    )
    assert "partial_max(struct(" in plan(history.latest_orders(unassisted, sample_dir))
