from collections import Counter

import pytest

from marginbook.operators import checks, suite
from marginbook.plans import data_tests, models, monitoring, nightly
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse
from tests.tables import WORKED_EXAMPLE, to_csv_lines, write_tables


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return models.materialize_models(
        spark, write_tables(tmp_path_factory.mktemp("worked"), WORKED_EXAMPLE), None
    )


def test_each_data_test_writes_failure_table_and_only_orphan_tax_warns(built):
    results = data_tests.check_models(built)
    orphan_test = "stg_tax_transactions.relationships.order_id"
    assert {
        result.test.label: result.status
        for result in results
        if result.status != "pass"
    } == {orphan_test: "warn"}
    assert len(built.warehouse.folder.names("test_failures/*")) == len(results) == 31
    assert to_csv_lines(
        built.warehouse.read_published("test_failures", orphan_test).select(
            "tax_transaction_id"
        )
    ) == ["T6"]


def test_custom_tests_still_run_when_one_raises(built):
    tests = [
        suite.not_null("stg_orders", "no_such_column"),
        suite.not_null("stg_orders", "order_status"),
        suite.DataTest(
            "stg_orders",
            "free",
            None,
            lambda df, _: df.filter("net_sale_amount = 0"),
            severity="error",
        ),
        suite.sql_test(
            "stg_orders",
            "unshipped",
            "SELECT * FROM {stg_orders} ANTI JOIN {stg_fulfillment_costs} USING (order_id)",
        ),
    ]
    actual = [
        (result.status, result.failures)
        for result in data_tests.check_models(built, tests)
    ]
    assert actual == [("error", None), ("warn", 1), ("error", 1), ("warn", 5)]


def test_duplicate_data_tests_are_rejected(spark):
    with pytest.raises(ValueError, match="same model"):
        suite.run_checks(spark, {}, [suite.unique("orders", "id")] * 2)


@pytest.mark.parametrize(
    ("drift", "found"), [("0.02", []), ("-0.03", ["G1,0.03", "G4,0.03"]), ("NULL", [])]
)
def test_reconciliation_has_two_cent_tolerance(built, drift, found):
    drifted = built["int_order_revenue"].selectExpr(
        "* EXCEPT (net_revenue)", f"net_revenue + {drift} AS net_revenue"
    )
    assert (
        sorted(
            to_csv_lines(
                data_tests.reconcile_orders(drifted).select(
                    "order_id", "revenue_difference"
                )
            )
        )
        == found
    )


@pytest.mark.parametrize(
    ("bounds", "outside"),
    [
        ({}, []),
        ({"min_value": 1}, [0]),
        ({"min_value": 1, "max_value": 3}, [0, 4]),
        ({"min_value": 1, "max_value": 3, "inclusive": False}, [0, 1, 3, 4]),
    ],
)
def test_accepted_range(spark, bounds, outside):
    df = spark.range(6).selectExpr("nullif(id, 5) AS value")
    assert [
        row.value
        for row in checks.check_accepted_range(df, "value", **bounds).collect()
    ] == outside


def test_nulls_count_as_duplicates_only_in_unique_combination_check(spark):
    null_ids = spark.range(2).selectExpr("string(NULL) AS id")
    assert checks.check_unique(null_ids, "id").collect() == []
    assert checks.check_unique_combination(null_ids, ["id"]).collect() == [(None, 2)]


def test_union_of_clean_and_quarantined_orders_equals_input(
    spark, sample_dir, awkward_dir, tmp_path
):
    for folder in (sample_dir, awkward_dir):
        quarantined = (
            data_tests.quarantine_orders(spark, folder, str(tmp_path))
            .drop("reasons")
            .collect()
        )
    clean = Warehouse(spark, str(tmp_path)).read_published("clean", "orders").collect()
    assert Counter(clean + quarantined) == Counter(
        InputTables(spark, awkward_dir).orders.collect()
    )
    assert len({order.order_id for order in clean}) == len(clean) > 0


def test_data_tests_and_monitors_read_same_source_as_marts(spark, sample_dir, tmp_path):
    log = (
        nightly.nightly_run(spark, sample_dir, str(tmp_path))
        .filter("stage = 'test'")
        .collect()
    )
    assert (
        monitoring.monitor_revenue_totals(spark, sample_dir, str(tmp_path))
        .first()
        .difference
        == 0
    )
    results = data_tests.run_data_tests(spark, sample_dir, str(tmp_path)).collect()
    assert {".".join(filter(None, row[:3])): row.failures for row in results} == {
        row.item: row.figure for row in log
    }
