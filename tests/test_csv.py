"""Tests for reading and writing CSV. All malformed files are synthetic test data."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from marginbook.plans import loading
from marginbook.schemas import FEEDS, REFUNDS, TAXES
from marginbook.sources import landing
from marginbook.sources.csv_feeds import read_feed
from marginbook.sources.inputs import MULTILINE_SETTING, InputTables
from marginbook.sources.outputs import VersionedTable
from marginbook.sources.warehouse import Warehouse
from marginbook.streaming import ingestion
from tests.tables import (
    to_csv_lines,
    generate_edge_case_tables,
    create_input_df,
    write_tables,
)

HEADER = ",".join(REFUNDS.columns)


def create_feed_files_df(spark, *texts):
    files = [
        {"file_name": f"{index}.csv", "feed": "refunds", "csv_text": text}
        for index, text in enumerate(texts)
    ]
    return create_input_df(spark, "feed_files", files)


def test_round_trip_preserves_edge_case_strings(spark, tmp_path):
    reasons = ["a,b", '"', '""', 'say "no"', "a\nb", "a\r\nb", "a\rb", "\n"]
    reasons += [" padded ", "back\\", '\\"', "#x", "返品", None, "y" * 9000]
    records = [{"refund_id": text, "refund_reason": text} for text in reasons]
    refunds = create_input_df(spark, "refunds", records).drop("received_at")
    for _ in range(2):
        location = Warehouse(spark, str(tmp_path)).export_csv(refunds, "refunds")
    assert sorted(
        read_feed(spark, location, REFUNDS.schema).collect(), key=str
    ) == sorted(refunds.collect(), key=str)


def test_read_maps_columns_by_name_and_rounds_decimals(spark, tmp_path):
    path = tmp_path / "refunds.csv"
    path.write_text(
        ",".join(["note", *reversed(REFUNDS.columns)])
        + "\nx,GBP,,12.339999999999996,2025-03-04,O,R\n"
    )
    (record,) = read_feed(spark, str(path), REFUNDS.schema).collect()
    assert record == ("R", "O", date(2025, 3, 4), Decimal("12.34"), None, "GBP")
    assert {("refund_amount", "double"), ("refund_date", "date")} <= set(
        read_feed(spark, str(path)).dtypes
    )
    assert InputTables(spark, str(tmp_path)).refunds.first().received_at is not None


def test_strict_read_raises_on_missing_columns_and_invalid_values(spark, tmp_path):
    (tmp_path / "short.csv").write_text("refund_id,order_id\n")
    with pytest.raises(ValueError, match="refund_date, refund_amount"):
        read_feed(spark, str(tmp_path / "short.csv"), REFUNDS.schema)
    (tmp_path / "bad.csv").write_text(f"{HEADER}\nR,O,2025-13-01,1,,\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_feed(spark, str(tmp_path / "bad.csv"), REFUNDS.schema).collect()


def test_classify_lines_assigns_first_matching_outcome(spark):
    cases = {
        'R,O,2024-02-29,-12.345,"a, ""b""",""': "accepted",
        ",,,,,": "accepted",
        'R,O,,1,"' + 'x""' * 50_000 + '",USD': "accepted",
        "R,O,soon,1,": "bad_shape",
        'R,O,,1,a"b,USD': "bad_shape",
        'R,O,,1,"a"b,USD': "bad_shape",
        'R,O,,1,"open,USD': "bad_shape",
        " ": "bad_shape",
        HEADER: "bad_value",
        "R,O,2025-02-29,1,,": "bad_value",
        "R,O,2025-2-3,1,,": "bad_value",
        "R,O,,1e3,,": "bad_value",
        "R,O,, 1,,": "bad_value",
        "R,O,,9999999999999999.995,,": "bad_value",
    }
    classified = landing.classify_lines(
        create_feed_files_df(spark, "\n".join(["", HEADER, "", *cases]))
    )
    rejected = [
        (i, line, outcome)
        for i, (line, outcome) in enumerate(cases.items(), 4)
        if outcome != "accepted"
    ]
    assert [
        row[2:] for row in landing.rejected_records(classified).collect()
    ] == rejected
    first_row, blank_row, long_row = landing.get_accepted_records(
        classified, REFUNDS
    ).collect()
    assert first_row == (
        "0.csv",
        4,
        "R",
        "O",
        date(2024, 2, 29),
        Decimal("-12.35"),
        'a, "b"',
        None,
    )
    assert set(blank_row[2:]) == {None} and long_row.refund_reason == 'x"' * 50_000


def test_outcome_counts_include_every_file(spark):
    record = "\nR,O,,1,,"
    texts = [
        None,
        "",
        HEADER,
        HEADER.upper() + record,
        f"{HEADER},currency{record},",
        f"﻿{HEADER}\r{record}\r\n",
    ]
    file_stats = landing.count_outcomes_by_file(
        landing.classify_lines(create_feed_files_df(spark, *texts))
    ).orderBy("file_name")
    assert [
        (row.records, row.accepted, row.bad_header) for row in file_stats.collect()
    ] == [
        *[(0, 0, 0)] * 3,
        *[(1, 0, 1)] * 2,
        (1, 1, 0),
    ]


def test_column_types_are_inferred_per_file(spark):
    base_csv = "a,b,,d\n1,2025-01-01,1,\n-2,2025-01-02,1.5,\nshort"
    files = create_feed_files_df(spark, base_csv, f"{base_csv}\n{'9' * 19},7,x,")
    inferred = landing.infer_column_types(files).orderBy("file_name", "column_position")
    assert [row[3:] for row in inferred.collect()] == [
        *[
            ("a", "bigint", 2),
            ("b", "date", 2),
            (None, "double", 2),
            ("d", "string", 0),
        ],
        *[
            ("a", "double", 3),
            ("b", "string", 3),
            (None, "string", 3),
            ("d", "string", 0),
        ],
    ]


def test_loads_files_from_landing_folder(spark, tmp_path):
    (tmp_path / "in box/refunds/2025").mkdir(parents=True)
    (tmp_path / "in box/refunds/2025/a.csv").write_text(
        f"﻿{HEADER}\nR,O,,1,,\nbroken\n", encoding="utf-8"
    )
    (file_stats,) = loading.load_feed_files(spark, str(tmp_path / "in box")).collect()
    assert file_stats == ("refunds/2025/a.csv", "refunds", 2, 1, 0, 1, 0)


def test_load_is_idempotent_across_reruns_and_interruptions(
    spark, tmp_path, monkeypatch
):
    files = generate_edge_case_tables()["feed_files"]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_part = VersionedTable.write_part

    def load(new_files):
        folder = write_tables(tmp_path, {"feed_files": new_files})
        return loading.load_feed_files(spark, folder, warehouse.folder.location)

    def fail_on_file_stats_write(table, name, df, **options):
        if "records" in df.columns:
            raise InterruptedError
        write_part(table, name, df, **options)

    load(files[::3])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write_part", fail_on_file_stats_write)
        load(files[1::3])
    load(files[2::3])
    file_stats = load([]).collect()

    assert len(file_stats) == len(files)
    for feed in FEEDS:
        accepted_count = sum(
            row.accepted for row in file_stats if row.feed == feed.name
        )
        assert warehouse.read_published("raw", feed.name).count() == accepted_count
    quarantined_count = warehouse.read_published(
        "quarantine", "rejected_records"
    ).count()
    assert quarantined_count == sum(row.records - row.accepted for row in file_stats)


def test_load_parses_only_new_or_redelivered_files_and_retains_archived_records(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))

    def load(run_id, withdraw_missing=False, **received_days):
        files = [
            {
                "file_name": name,
                "feed": "refunds",
                "received_at": f"2025-01-0{day}",
                "csv_text": text,
            }
            for name, day in received_days.items()
            for text in [f"{HEADER}\n{name}{run_id},,,,,\nbroken"]
        ]
        file_stats = loading.load_files(
            create_input_df(spark, "feed_files", files), warehouse, withdraw_missing
        )
        refunds = warehouse.table("raw", "refunds")
        quarantine = warehouse.table("quarantine", "rejected_records")
        assert file_stats.count() == refunds.read().count() == quarantine.read().count()
        return [
            sorted(row.refund_id for row in refunds.read([part]).collect())
            for part in refunds.parts()
        ]

    assert load(1, a=1, b=1) == [["a1", "b1"]]
    assert load(2, b=1, c=2) == [["a1", "b1"], ["c2"]]
    paths_before = set(tmp_path.rglob("*"))
    assert (
        load(3, c=2) == [["a1", "b1"], ["c2"]]
        and set(tmp_path.rglob("*")) == paths_before
    )
    assert load(4, b=4, c=2) == [["a1"], ["c2"], ["b4"]]
    assert load(5, withdraw_missing=True, b=4, c=2) == [[], ["c2"], ["b4"]]


@pytest.fixture
def odd_landing(tmp_path):
    text = f"{HEADER}\nR,O,2025-03-04,1,,\n".encode()
    files = {
        "a+ %.csv": text,
        "b.CSV": text,
        "c.csv.gz": gzip.compress(text),
        "_d.csv": text,
        "empty.csv": b"",
    }
    files = {f"refunds/{name}": content for name, content in files.items()}
    for name, content in {
        **files,
        "gift_cards/e.csv": text,
        "channel_rates.csv": b"channel,fee_rate\nx,1",
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return tmp_path / "in"


def test_load_reports_every_file_regardless_of_name(spark, odd_landing, tmp_path):
    for _ in range(2):
        file_stats = loading.load_feed_files(
            spark, str(odd_landing), str(tmp_path / "out")
        )
    assert sorted(
        to_csv_lines(file_stats.select("file_name", "accepted", "bad_header"))
    ) == [
        "gift_cards/e.csv,0,1",
        "refunds/_d.csv,0,1",
        "refunds/a+ %.csv,1,0",
        "refunds/b.CSV,1,0",
        "refunds/c.csv.gz,1,0",
        "refunds/empty.csv,0,0",
    ]
    quarantine = Warehouse(spark, str(tmp_path / "out")).table(
        "quarantine", "rejected_records"
    )
    assert (
        len(quarantine.parts()) == 1
        and "was not read" in max(quarantine.read().collect()).raw_text
    )


def test_stream_ingests_csv_files_incrementally(spark, odd_landing, tmp_path):
    def run_stream():
        return to_csv_lines(
            ingestion.stream_feed_files(spark, str(odd_landing), str(tmp_path / "out"))
        )

    assert run_stream() == ["refunds,2025-03-04,3,3,3.00"]
    (odd_landing / "refunds/later.csv").write_text(f"{HEADER}\nR,O,2025-03-04,10,,\n")
    assert run_stream() == ["refunds,2025-03-04,4,4,13.00"]
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    names = ("rejected_stream_records", "unread_stream_files")
    quarantined = [warehouse.read_published("quarantine", name) for name in names]
    assert [to_csv_lines(df.select("file_name")) for df in quarantined] == [
        ["gift_cards/e.csv"],
        ["refunds/_d.csv"],
    ]


def test_reads_files_with_different_column_orders(spark, tmp_path):
    folder = tmp_path / "refunds.csv"
    reversed_header = ",".join(reversed(REFUNDS.columns))
    folder.mkdir()
    (folder / "a [1].csv").write_text(f"{HEADER}\nA,O,,1,,USD\n")
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(f"{reversed_header}\nGBP,,2,,O,B\n".encode())
    )
    refunds = (
        InputTables(spark, str(tmp_path))
        .refunds.filter("received_at IS NOT NULL")
        .drop("received_at")
    )
    assert sorted(to_csv_lines(refunds)) == ["A,O,,1.00,,USD", "B,O,,2.00,,GBP"]


def test_tax_file_is_splittable_and_embedded_newlines_require_multiline(
    spark, tmp_path
):
    session = spark.newSession()
    path = tmp_path / "tax_transactions.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    path.write_text(
        ",".join(TAXES.columns) + "\nT,O,2025-01-01,UK,VAT,10,0.2,2,GBP" * 3_000
    )
    taxes = InputTables(session, str(tmp_path)).taxes
    assert (
        taxes.count() == 3_000
        and taxes.selectExpr("spark_partition_id()").distinct().count() > 4
    )

    path.write_text(
        ",".join(TAXES.columns) + '\nT,O,2025-01-01,"U\nK",VAT,10,0.2,2,GBP'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        InputTables(session, str(tmp_path)).taxes.select("order_id").collect()
    session.conf.set(f"{MULTILINE_SETTING}.tax_transactions", "true")
    assert (
        InputTables(session, str(tmp_path)).taxes.first().destination_country == "U\nK"
    )
