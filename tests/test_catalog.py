"""Tests for publishing models to the catalog and reading them from another Spark session."""

import pytest

from marginbook.plans import catalog, models_sql
from tests.comparing import assert_matches_sql
from tests.tables import WORKED_EXAMPLE, write_tables


def test_models_and_descriptions_are_visible_in_new_session(
    spark, awkward_dir, tmp_path
):
    catalog.publish_catalog(
        spark, write_tables(tmp_path, WORKED_EXAMPLE), str(tmp_path / "out"), "shop_"
    )
    write_tables(tmp_path, {"refunds": [{"refund_id": "later"}]})
    assert spark.newSession().table("shop_staging.stg_refunds").count() == 2

    entries = catalog.publish_catalog(
        spark, awkward_dir, str(tmp_path / "out"), "shop_"
    ).collect()
    assert len(entries) == 85 and all(
        entry.model_description and entry.column_description for entry in entries
    )
    new_session = spark.newSession()
    assert_matches_sql(
        new_session.table("shop_staging.stg_orders"),
        models_sql.STAGED_ORDERS,
        awkward_dir,
        ["loaded_at"],
    )
    assert_matches_sql(
        new_session.table("shop_intermediate.int_order_revenue"),
        models_sql.ORDER_REVENUE,
        awkward_dir,
    )
    assert_matches_sql(
        new_session.table("shop_marts.fct_revenue_daily"),
        models_sql.REVENUE_DAILY,
        awkward_dir,
    )
    assert all(
        column.comment
        for column in new_session.sql(
            "DESCRIBE shop_marts.fct_tax_filing_summary"
        ).collect()
    )


def test_does_not_overwrite_managed_table(spark, awkward_dir):
    spark.sql("CREATE SCHEMA taken_marts")
    spark.range(3).write.saveAsTable("taken_marts.fct_revenue_daily")
    with pytest.raises(FileExistsError, match="schema prefix"):
        catalog.publish_catalog(spark, awkward_dir, schema_prefix="taken_")
    assert spark.table("taken_marts.fct_revenue_daily").count() == 3
