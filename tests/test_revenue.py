"""Tests for the revenue and tax rules against hand-calculated expected values."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import DateTimeException

from marginbook.operators import profitability, revenue, tax
from marginbook.operators.staging import stage_feeds, stage_orders
from marginbook.plans import data_tests, estimates, filings, models, monitoring, reports
from marginbook.schemas import ORDERS
from marginbook.sources.inputs import InputTables
from tests.tables import (
    WORKED_EXAMPLE,
    to_csv_lines,
    feeds,
    create_input_df,
    parse_csv_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), WORKED_EXAMPLE)


def staged(spark, **extra_lines):
    extra_rows = {
        name: parse_csv_rows(name, lines) for name, lines in extra_lines.items()
    }
    return stage_feeds(
        feeds(
            spark,
            {
                name: rows + extra_rows.get(name, [])
                for name, rows in WORKED_EXAMPLE.items()
            },
        )
    )


def get_first_day_revenue(staged_feeds, *columns):
    return to_csv_lines(
        revenue.revenue_daily(staged_feeds)
        .filter("order_date = '2024-10-01'")
        .select(*columns)
    )


def test_order_revenue_view(spark, worked_dir):
    models.order_revenue(spark, worked_dir)
    query = "SELECT order_id, total_tax_amount, gross_revenue, net_revenue, margin_percentage FROM int_order_revenue"
    assert sorted(to_csv_lines(spark.sql(query))) == [
        "G1,45.00,190.00,88.00,46.32",
        "G2,20.00,0.00,-140.00,",
        "G3,16.00,0.00,0.00,",
        "G4,0.00,8.00,8.00,",
        "G5,17.10,100.00,75.70,",
        "G6,0.00,0.00,0.00,",
    ]


def test_revenue_mart_is_sorted_by_date_descending(spark, worked_dir):
    assert to_csv_lines(models.revenue_daily(spark, worked_dir)) == [
        "2024-11-02,tiktok_shop,DE,1,0,0,0.00,0.00,4.80,0.00,0.00,0.00,0.00,,",
        "2024-11-01,tiktok_shop,DE,1,0,0,100.00,75.70,7.20,17.10,0.00,0.00,0.00,,75.70",
        "2024-10-02,dtc_website,US,1,1,0,8.00,8.00,0.00,0.00,0.00,0.00,0.00,,100.00",
        "2024-10-01,amazon,UK,3,1,1,190.00,-52.00,54.00,72.00,9.00,30.00,105.00,46.32,-27.37",
    ]


def test_tax_mart_includes_refunded_but_not_cancelled_unknown_or_null_status_orders(
    spark, worked_dir
):
    assert to_csv_lines(
        models.tax_filing_summary(spark, worked_dir).drop("report_generated_at")
    ) == [
        "2024-10-01,UK,DUTY,amazon,1,1,180.00,0.0500,9.00,GBP,2024-10-01,2024-10-01",
        "2024-10-01,UK,VAT,amazon,2,2,280.00,0.2000,56.00,GBP,2024-10-01,2024-10-01",
    ]
    liability_df = filings.monthly_tax_liability(spark, worked_dir)
    assert to_csv_lines(liability_df) == [
        "2024-10-01,UK,VAT,56.00",
        "2024-10-01,UK,DUTY,9.00",
    ]


def test_reports_read_the_stored_mart_rather_than_the_feeds(
    spark, worked_dir, empty_dir, tmp_path
):
    models.revenue_daily(spark, worked_dir, str(tmp_path))
    assert sorted(
        to_csv_lines(reports.channel_profitability(spark, empty_dir, str(tmp_path)))
    ) == [
        "amazon,190.00,-52.00,54.00,30.00,-27.37",
        "dtc_website,8.00,8.00,0.00,0.00,100.00",
        "tiktok_shop,100.00,75.70,12.00,0.00,75.70",
    ]


def test_second_shipment_duplicates_revenue_but_not_order_count(spark):
    staged_feeds = staged(spark, fulfillment_costs="FU2,G1,2024-10-04,,,,49.00")
    assert get_first_day_revenue(
        staged_feeds, "total_orders", "total_gross_revenue", "avg_margin_percentage"
    ) == ["3,380.00,41.32"]


def test_refund_on_completed_order_is_reported_but_not_deducted(spark):
    assert get_first_day_revenue(
        staged(spark, refunds="RF2,G1,,10.00"), "total_net_revenue", "total_refunds"
    ) == ["-52.00,115.00"]


def test_other_tax_types_count_in_the_total_only(spark):
    totals_df = revenue.order_tax_totals(
        staged(spark, tax_transactions="T7,G1,,,LEVY,,,1.00").taxes
    )
    assert to_csv_lines(totals_df.filter("order_id = 'G1'")) == ["G1,36.00,9.00,46.00"]


def test_null_fee_produces_null_net_revenue(spark):
    view_df = revenue.order_revenue(
        staged(spark, shop_orders="G7,,,,,200.00,20.00,10.00,,completed")
    )
    metrics_df = view_df.filter("order_id = 'G7'").select(
        "gross_revenue", "net_revenue", "margin_percentage"
    )
    assert to_csv_lines(metrics_df) == ["190.00,,"]


def test_reports_avoid_shipment_refund_join_fan_out(spark):
    """Materializing every shipment-refund pair would produce ten billion rows."""
    hot_key_df = spark.range(100_000).selectExpr(
        "'G4' AS order_id", "0.01 AS total_fulfillment_cost", "1 AS refund_amount"
    )
    skewed_feeds = staged(spark)._replace(fulfillment=hot_key_df, refunds=hot_key_df)
    mart_df = revenue.revenue_daily(skewed_feeds).filter("channel = 'dtc_website'")
    bridge_df = profitability.revenue_bridge(revenue.order_totals(skewed_feeds)).filter(
        "channel = 'dtc_website'"
    )
    assert (
        to_csv_lines(mart_df.select("total_net_revenue"))
        == to_csv_lines(bridge_df.select("net_revenue"))
        == ["79900000000.00"]
    )


def test_revenue_mart_avoids_fan_out_from_duplicate_orders_and_shipments(
    large_spark, tmp_path
):
    duplicates = {
        name: WORKED_EXAMPLE[name][:1] * 50_000
        for name in ("shop_orders", "fulfillment_costs")
    }
    skewed_feeds = stage_feeds(
        InputTables(
            large_spark, write_tables(tmp_path, WORKED_EXAMPLE | duplicates)
        ).feeds
    )
    metrics = get_first_day_revenue(
        skewed_feeds, "total_orders", "total_net_revenue", "avg_margin_percentage"
    )
    assert metrics == ["1,220000000000.00,46.32"]


def test_negative_sales_are_flagged_and_kept(spark):
    loaded_at = datetime(2025, 5, 6, tzinfo=UTC)
    raw_df = create_input_df(
        spark,
        "shop_orders",
        [{"order_id": "", "gross_sale_amount": amount} for amount in (-1, 0, None)],
    )
    rows = stage_orders(raw_df, loaded_at).collect()
    assert [row.has_negative_amount_flag for row in rows] == [1, 0, 0]
    assert {row.loaded_at.astimezone(UTC) for row in rows} == {loaded_at}


def test_staging_casts_strings_and_rejects_invalid_date(spark):
    def stage_raw_order(order_date):
        return stage_orders(
            spark.createDataFrame(
                [("A", order_date, "", "", "", "5.5", "1", "0", "0", "")],
                ORDERS.columns,
            )
        )

    assert to_csv_lines(
        stage_raw_order("2024-12-01").select("order_date", "net_sale_amount")
    ) == ["2024-12-01,4.50"]
    with pytest.raises(DateTimeException):
        stage_raw_order("2024-13-01").collect()


def test_revenue_trend_margin_is_unweighted_average_across_countries(spark):
    daily_df = spark.sql(
        """SELECT NULL AS order_date, 'amazon' AS channel, 1.00 AS total_net_revenue, *
        FROM VALUES (9, 10.00), (1, 50.00), (4, NULL) AS t(total_orders, avg_margin_percentage)"""
    )
    assert profitability.channel_revenue_trend(daily_df).first().avg_margin == 30


def test_audit_sample_selects_transactions_whose_running_total_reaches_a_sampling_point(
    spark,
):
    amounts = {"a": "499.99", "b": "0.01", "c": "999.99", "d": "2000.01", "e": "-5000"}
    transactions = [
        {"tax_transaction_id": key, "tax_amount": amount}
        for key, amount in amounts.items()
    ]
    taxes_df = create_input_df(spark, "tax_transactions", transactions)
    assert sorted(to_csv_lines(tax.audit_sample(taxes_df))) == [
        ",b,0.01,500.00,1",
        ",d,2000.01,3500.00,3",
    ]


def write_skewed_example(directory, num_shipments, num_refunds, orders=1):
    """Write the worked example with the given numbers of identical shipment, refund and order rows for its first order."""
    tables = {
        "shop_orders": WORKED_EXAMPLE["shop_orders"]
        + WORKED_EXAMPLE["shop_orders"][:1] * (orders - 1),
        "fulfillment_costs": WORKED_EXAMPLE["fulfillment_costs"] * num_shipments,
        "refunds": parse_csv_rows("refunds", "RF,G1,2024-10-20,1.00") * num_refunds,
        "exchange_rates": parse_csv_rows("exchange_rates", "2024-01-01,GBP,1.25"),
    }
    return write_tables(directory, WORKED_EXAMPLE | tables)


def test_skewed_order_is_spread_across_partitions_with_default_config(spark, tmp_path):
    view_df = models.order_revenue(spark, write_skewed_example(tmp_path, 6_000, 6_000))
    partition_sizes = dict(
        view_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == 36_000_005 and max(partition_sizes) < 15_000_000


def test_duplicates_on_both_join_sides_are_collapsed_with_default_config(
    spark, tmp_path
):
    staged_feeds = stage_feeds(
        InputTables(spark, write_skewed_example(tmp_path, 6_000, 0, orders=6_000)).feeds
    )
    assert revenue.shipment_revenue(staged_feeds).count() == 6_005


def test_aggregate_only_jobs_do_not_materialize_order_revenue_view(spark, tmp_path):
    """Materializing every shipment-refund pair would produce ninety billion rows."""
    input_dir = write_skewed_example(tmp_path, 300_000, 300_000)
    warehouse_dir = str(tmp_path / "warehouse")
    pair_count = 9 * 10**10
    summary_df = models.publish_models(spark, input_dir, warehouse_dir).filter(
        "model = 'int_order_revenue'"
    )
    assert summary_df.first().row_count == pair_count + 5
    assert (
        monitoring.monitor_revenue_totals(spark, input_dir, warehouse_dir)
        .first()
        .difference
        == 0
    )
    assert (
        data_tests.run_data_tests(spark, input_dir, warehouse_dir)
        .filter("failures IS NULL")
        .isEmpty()
    )
    assert (
        data_tests.check_unique(spark, input_dir, warehouse_dir)
        .filter("repeated_value = 'G1'")
        .first()
        .row_count
        == pair_count
    )
    assert (
        to_csv_lines(estimates.approx_margin_quantiles(spark, input_dir))[0]
        == f"amazon,UK,5,{pair_count},46.32"
    )
    assert (
        reports.revenue_in_usd(spark, input_dir)
        .filter("channel = 'amazon'")
        .first()
        .converted_rows
        == pair_count + 2
    )
