"""Boundary tests for each data quality monitor's threshold."""

from datetime import date, timedelta

import pytest

from marginbook.operators import anomalies, monitors
from marginbook.plans import models
from tests.tables import WORKED_EXAMPLE, create_input_df, write_tables


def create_volume_mart(spark, order_counts):
    """Create a mart with one row per order count, dated three days apart."""
    rows = [
        (date(2025, 1, 1) + timedelta(3 * index), count)
        for index, count in enumerate(order_counts)
    ]
    return spark.createDataFrame(rows, "order_date date, total_orders long")


@pytest.mark.parametrize(
    ("rows", "days", "passed", "finding"),
    [
        (100, 30, True, "100 rows on 30 days"),
        (99, 29, False, "99 rows but"),
        (100, 29, False, "29 days but"),
    ],
)
def test_completeness(spark, rows, days, passed, finding):
    mart_df = spark.range(rows).selectExpr(
        f"date_from_unix_date(id % {days}) AS order_date"
    )
    result = monitors.check_mart_completeness(mart_df).first()
    assert result.passed == passed and finding in result.message


@pytest.mark.parametrize(
    ("orders", "kind"),
    [(2, "severe_drop"), (3, "normal"), (75, "normal"), (76, "severe_spike")],
)
def test_volume_anomalies_use_previous_seven_dates_as_baseline(spark, orders, kind):
    results = anomalies.order_volume_anomalies(
        create_volume_mart(spark, [1000, *[15] * 7, orders])
    ).collect()
    assert len(results) == 8 and max(results)[1:] == (orders, 15, kind)


@pytest.mark.parametrize(
    ("counts", "passed"),
    [([10] * 10 + [1], True), ([10] * 9 + [1, 1], False), ([], True)],
)
def test_anomaly_rate(spark, counts, passed):
    assert (
        monitors.check_anomaly_rate(create_volume_mart(spark, counts)).first().passed
        == passed
    )


@pytest.mark.parametrize(
    ("orders", "missing", "passed"), [(100, 2, True), (100, 3, False), (0, 0, False)]
)
def test_null_rate(spark, orders, missing, passed):
    df = spark.range(orders).selectExpr(
        f"if(id < {missing}, NULL, 'amazon') AS channel", "'' AS destination_country"
    )
    assert monitors.check_null_rate(df).first().passed == passed


@pytest.mark.parametrize(
    ("stored", "passed"), [("11.00", True), ("8.99", False), ("decimal(NULL)", False)]
)
def test_revenue_totals(spark, stored, passed):
    mart_df = spark.sql(f"SELECT {stored} AS total_gross_revenue")
    view_df = spark.sql("SELECT 10.00 AS gross_revenue")
    assert monitors.check_revenue_totals(mart_df, view_df).first().passed == passed


@pytest.mark.parametrize(
    ("status", "types", "finding"),
    [
        ("completed", ["VAT"], "VAT is booked"),
        ("completed", ["DUTY"], "No VAT"),
        ("completed", [], "No tax"),
        (None, [], "No order"),
    ],
)
def test_tax_coverage(spark, status, types, finding):
    orders_df = create_input_df(
        spark, "shop_orders", [{"order_id": "A", "order_status": status}]
    )
    taxes_df = create_input_df(
        spark,
        "tax_transactions",
        [{"order_id": "A", "tax_type": tax_type} for tax_type in types],
    )
    result = monitors.check_tax_coverage(orders_df, taxes_df).first()
    assert result.message.startswith(finding) and result.passed == (types == ["VAT"])


def test_missing_model_fails_only_the_dependent_monitor(spark, tmp_path):
    built_models = dict(
        models.materialize_models(spark, write_tables(tmp_path, WORKED_EXAMPLE), None)
    )
    assert monitors.quality_report(spark, built_models).first()[1:4] == (
        3,
        2,
        "completeness,tax_coverage",
    )
    del built_models["int_order_revenue"]
    report = monitors.quality_report(spark, built_models).first()
    assert (
        report[1:4] == (2, 3, "completeness,revenue_totals,tax_coverage")
        and report.status == "FAILED"
    )
    assert len(report.alerts) == 3 and "could not be evaluated" in report.alerts[1]
