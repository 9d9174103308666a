import pytest
from pyspark.sql.functions import col, concat, floor, lit

from marginbook.functions.key_sets import KeySet
from marginbook.sources.outputs import NotBuiltError, VersionedTable
from marginbook.sources.warehouse import DATABASE_SETTING, Warehouse, register_temp_view
from tests.tables import read_saved_report


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_read_before_build_raises_not_built_error(table):
    with pytest.raises(NotBuiltError, match="run the build first"):
        table.read()


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(spark.range(3), mark="first")
    table.replace(table.read().selectExpr("id + 10 AS id"), mark="second")
    assert ids(table.read()) == [10, 11, 12] and table.notes() == {"mark": "second"}


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table, tmp_path):
    table.replace(spark.range(3), mark="good")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('stopped'), id) AS id"
            )
        )
    reopened = VersionedTable(spark, str(tmp_path))
    assert ids(reopened.read()) == [0, 1, 2] and reopened.notes() == {"mark": "good"}
    assert (
        len(reopened.unused_folders()) == 1
        and reopened.location() not in reopened.unused_folders()
    )


def test_write_part_is_idempotent(spark, table):
    for name, df in [
        ("a", spark.range(2)),
        ("b", spark.range(5, 7)),
        ("b", spark.range(5, 7)),
    ]:
        table.write_part(name, df)
    assert ids(table.read()) == [0, 1, 5, 6] and ids(table.read(["b"])) == [5, 6]


def test_replace_parts_rewrites_only_stale_partitions_and_drops_empty_ones(
    spark, table
):
    partition_expr = concat(lit("tens-"), floor(col("id") / 10))
    table.replace_parts([], spark.range(0, 30, 5), partition_expr)
    original_files = table.read(["tens-0"]).inputFiles()
    table.replace_parts(["tens-1", "tens-2"], spark.range(11, 32, 20), partition_expr)
    assert ids(table.read()) == [0, 5, 11, 31] and table.parts() == [
        "tens-0",
        "tens-1",
        "tens-3",
    ]
    assert table.read(["tens-0"]).inputFiles() == original_files


def test_run_cleans_up_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "readme.txt").write_text("kept")
    existing_paths = set(tmp_path.iterdir())
    table = VersionedTable(spark, str(tmp_path))
    for size in range(2, 7):
        previous_df = table.read()
        current_df = table.replace(spark.range(size))
        assert (previous_df.count(), current_df.count()) == (size - 1, size)
    assert (
        existing_paths <= set(tmp_path.iterdir())
        and len(list(tmp_path.glob("run-*"))) == 3
    )


def test_storing_empty_failures_preserves_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store_failures(spark.range(3), "some_test")
    warehouse.store_failures(spark.range(0), "some_test")
    stored_df = Warehouse(spark, str(tmp_path)).read_published(
        "test_failures", "some_test"
    )
    assert stored_df.columns == ["id"] and stored_df.isEmpty()


def test_write_report_overwrites_previous_report(spark, tmp_path):
    for run_number in (1, 2):
        Warehouse(spark, str(tmp_path)).write_report(
            spark.sql(f"SELECT {run_number} AS run, NULL AS note"), "health"
        )
    assert read_saved_report(tmp_path, "health") == {"run": 2, "note": None}


def test_temp_view_is_queryable_by_name(spark):
    register_temp_view(spark.range(2), "some_view")
    assert ids(spark.sql("SELECT id FROM some_view")) == [0, 1]


def test_mart_is_registered_in_catalog_when_database_is_configured(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(DATABASE_SETTING, "marts")
    for size in (2, 3):
        Warehouse(session, str(tmp_path)).publish_mart(session.range(size), "some_mart")
        assert spark.newSession().table("marts.some_mart").count() == size


def test_upsert_moves_row_between_partitions_without_rewriting_others(spark, table):
    df = spark.createDataFrame(
        [("a", "jan"), ("b", "jan"), ("c", "feb"), ("d", "mar")],
        "key string, month string",
    )
    table.replace_parts([], df, col("month"))
    original_files = table.read(["mar"]).inputFiles()
    updates_df = spark.createDataFrame([("c", "jan")], df.schema)
    table.upsert(KeySet(updates_df, "key"), updates_df, col("month"))
    assert dict(table.read().collect()) == {
        "a": "jan",
        "b": "jan",
        "c": "jan",
        "d": "mar",
    }
    assert (
        table.parts() == ["jan", "mar"]
        and table.read(["mar"]).inputFiles() == original_files
    )
