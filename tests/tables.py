"""Input tables for the tests. All data, including the malformed CSV, is synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from textwrap import dedent
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook.schemas import DATE, FEEDS, INPUT_SCHEMAS, MONEY, TIME, Feed, Feeds

Rows = Sequence[Mapping]


def create_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null; dates and numbers may be strings."""

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, ArrayType):
            return [cast_value(element, data_type.elementType) for element in value]
        if value is not None and isinstance(data_type, StructType):
            return {
                field.name: cast_value(value.get(field.name), field.dataType)
                for field in data_type
            }
        if isinstance(value, str) and isinstance(data_type, BooleanType):
            return value == "true"
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if value is not None and isinstance(data_type, IntegralType):
            return int(value)
        if isinstance(value, str) and data_type in (DATE, TIME):
            return (date if data_type == DATE else datetime).fromisoformat(value)
        return value

    schema = INPUT_SCHEMAS[table_name]
    records = [cast_value({"received_at": "2025-01-01", **row}, schema) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_input_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def feeds(spark: SparkSession, tables: Mapping[str, Rows]) -> Feeds:
    return Feeds(
        *(
            create_input_df(spark, feed.name, tables.get(feed.name, []))
            for feed in FEEDS
        )
    )


def write_tables(folder: Path, tables: Mapping[str, Rows], files: int = 1) -> str:
    """Append rows to the tables in `folder`, writing `files` new Parquet files per table."""
    for table_name, rows in tables.items():
        temp_path = folder / f"{table_name}.parquet" / "_draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        for index in range(files):
            pq.write_table(
                create_arrow_table(table_name, rows[index::files]), temp_path
            )
            temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))
    return str(folder)


def get_current_version_folder(output_dir: Path) -> Path:
    """Resolve an output's current version folder from its latest manifest, as a non-Spark reader would."""
    return (
        output_dir
        / json.loads(max(output_dir.glob("_version-*.json")).read_text())["parts"][
            "all"
        ]
    )


def read_saved_report(warehouse_dir: Path, report_name: str) -> dict:
    """Read a JSON report that contains exactly one record."""
    return json.loads(
        "".join(
            part.read_text()
            for part in get_current_version_folder(
                warehouse_dir / "reports" / report_name
            ).glob("*.json")
        )
    )


def parse_csv_rows(table_name: str, text: str) -> list[dict]:
    """Parse headerless CSV text into rows, using the table's column order."""
    lines = csv.reader(dedent(text).strip().splitlines())
    return [
        {
            column: value or None
            for column, value in zip(INPUT_SCHEMAS[table_name].names, line)
        }
        for line in lines
    ]


def make_payout(payout_id: int, payout_date, *sales: tuple | None, **overrides) -> dict:
    """Build a GBP payout statement for channel x, with one sale line per (order ID, amount) pair."""
    lines = [
        sale and {"order_id": sale[0], "line_type": "sale", "amount": sale[1]}
        for sale in sales
    ]
    return {
        "payout_id": payout_id,
        "payout_date": payout_date,
        "channel": "x",
        "currency": "GBP",
        "lines": lines,
        **overrides,
    }


def to_csv_lines(df: DataFrame) -> list[str]:
    """Collect the rows as comma-separated lines, with nulls as empty fields."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in df.collect()
    ]


# Six orders whose expected results are calculated by hand in the tests.
WORKED_EXAMPLE = {
    "shop_orders": parse_csv_rows(
        "shop_orders",
        """
        G1,2024-10-01,amazon,UK,GBP,200.00,20.00,10.00,27.00,completed
        G2,2024-10-01,amazon,UK,GBP,100.00,0.00,5.00,15.00,refunded
        G3,2024-10-01,amazon,UK,GBP,80.00,0.00,6.00,12.00,cancelled
        G4,2024-10-02,dtc_website,US,USD,50.00,50.00,8.00,0.00,completed
        G5,2024-11-01,tiktok_shop,DE,EUR,100.00,10.00,10.00,7.20,
        G6,2024-11-02,tiktok_shop,DE,EUR,60.00,0.00,5.00,4.80,cancelled
        ,2024-11-03,amazon,US,USD,70.00,0.00,5.00,10.50,completed
        """,
    ),
    "tax_transactions": parse_csv_rows(
        "tax_transactions",
        """
        T1,G1,2024-10-01,UK,VAT,180.00,0.20,36.00,GBP
        T2,G1,2024-10-01,UK,DUTY,180.00,0.05,9.00,GBP
        T3,G2,2024-10-01,UK,VAT,100.00,0.20,20.00,GBP
        T4,G3,2024-10-01,UK,VAT,80.00,0.20,16.00,GBP
        T5,G5,2024-11-01,DE,VAT,90.00,0.19,17.10,EUR
        T6,G9,2024-10-05,UK,VAT,10.00,0.20,2.00,GBP
        """,
    ),
    "fulfillment_costs": parse_csv_rows(
        "fulfillment_costs", "FU1,G1,2024-10-03,3.00,20.00,7.00,30.00"
    ),
    "refunds": parse_csv_rows("refunds", "RF1,G2,2024-10-20,105.00,wrong_item,GBP"),
}

RATES = {
    "country_rates": parse_csv_rows(
        "country_rates", "US,USD,0.08\nUK,GBP,0.20\nDE,EUR,0.19"
    ),
    "channel_rates": parse_csv_rows("channel_rates", "dtc_website,0.029\namazon,0.15"),
}

LABELS = {
    "channel": ["amazon"] * 6
    + ["dtc_website"] * 3
    + ["", " amazon", "～", "\U0001f4e6"],
    "destination_country": ["US"] * 5
    + ["UK"] * 4
    + ["uk", "", "日本", "a/b=" + "c" * 300],
    "currency": ["USD", "GBP", "GBP", "EUR", "gbp"],
    "order_status": ["completed"] * 7
    + ["refunded"] * 3
    + ["cancelled", "pending", "Completed"],
    "line_type": ["sale"] * 5 + ["refund", "adjustment", "Sale"],
    "goods_kind": ["toys", "toys", "books", "books", " toys", ""],
    "tax_type": ["VAT", "VAT", "VAT", "DUTY", "DUTY", "vat", "LEVY"],
    "refund_reason": [
        "wrong_item",
        " Wrong_Item ",
        "\twrong_item",
        "qualİty_issue",
        "",
        "  ",
        'a, "b"\nc',
    ],
}
AMOUNTS = (
    "0 0.01 0.02 0.03 -7.50 5 5 12.50 100 100 100 333.33 1499.99 98765432.10".split()
)
FRACTIONS = ["0", "0.0005", "0.05", "0.125", "1", "2.5", "-0.1"]
FIRST_DAY = datetime(2025, 9, 25)
# Arrival offsets in days from FIRST_DAY, on and around month ends, filing dates and matching window boundaries.
DELIVERY_DAYS = [0, 1, 6, 7, 8, 10, 40, 67, 90, 130]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties and unusual strings, each feed skewed to a different order."""
    rng = Random(seed)

    def generate_value(table_name: str, field: StructField):
        if field.dataType == TIME:
            return FIRST_DAY + timedelta(
                days=rng.choice(DELIVERY_DAYS), hours=rng.choice([0, 0, 9])
            )
        if rng.random() < 0.06:
            return None
        if isinstance(field.dataType, ArrayType):
            element = StructField("element", field.dataType.elementType)
            return [
                generate_value(table_name, element)
                for _ in range(rng.choice([0, 1, 5, 20]))
            ]
        if isinstance(field.dataType, StructType):
            return {
                subfield.name: generate_value(table_name, subfield)
                for subfield in field.dataType
            }
        if field.name == "order_id":
            hot_key = list(INPUT_SCHEMAS).index(table_name)
            number = hot_key if rng.random() < 0.3 else rng.randrange(70)
            return rng.choice(
                [f"ORD-{number}"] * 40 + [f"ord-{number}", f" ORD-{number}", ""]
            )
        if field.name.endswith("_id"):
            return f"{table_name[:3]}-{rng.randrange(150)}"
        if field.dataType == DATE:
            return FIRST_DAY.date() + timedelta(
                days=rng.choice([0, 1, 2, 9, 9, 9, rng.randrange(80)])
            )
        if isinstance(field.dataType, DecimalType):
            return rng.choice(AMOUNTS if field.dataType == MONEY else FRACTIONS)
        return rng.choice(LABELS.get(field.name, range(-1, 40)))

    def generate_rows(table_name: str, count: int) -> list[dict]:
        return [
            {
                field.name: generate_value(table_name, field)
                for field in INPUT_SCHEMAS[table_name]
            }
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(all_rows, len(all_rows))

    tables = {
        feed.name: generate_rows(feed.name, count)
        for feed, count in zip(FEEDS, (170, 250, 260, 60))
    }
    (order_template,) = parse_csv_rows("shop_orders", ",,amazon,US,USD,9.00,0.00,1.00")
    tables["shop_orders"] += [
        {
            **row,
            **order_template,
            "order_id": f"SAME-{number}",
            "order_date": row["order_date"],
        }
        for number, row in enumerate(generate_rows("shop_orders", 40))
    ]
    tables["order_changes"] = [
        {**row, "change_id": number, "is_deleted": rng.random() < 0.2}
        for number, row in enumerate(generate_rows("order_changes", 160))
    ]
    exchange_rates = {
        (row["currency"], row["rate_date"]): row
        for row in generate_rows("exchange_rates", 30)
    }
    files = [
        {
            "feed": feed.name,
            "csv_text": _generate_malformed_csv(
                rng, feed, generate_rows(feed.name, 25)
            ),
        }
        for feed in FEEDS
        for _ in range(9)
    ]
    files += [
        {"feed": "refunds", "csv_text": text}
        for text in (None, "", "\ufeff", "\r\n\n", 'a,"b\n1,2', ",\n,\n1,")
    ]
    files += [
        {**files[0], "feed": "gift_cards"},
        files[1],
        {**files[1], "received_at": "2024-12-31"},
    ]
    tables = {
        **{table_name: add_duplicates(rows) for table_name, rows in tables.items()},
        **RATES,
        "order_intake": [
            {**row, "order_number": n * 37 % 1009}
            for n, row in enumerate(generate_rows("order_intake", 300))
        ],
        "exchange_rates": [
            row for key, row in exchange_rates.items() if None not in key
        ],
        "feed_files": [
            {**file, "file_name": f"landed/{number}.csv"}
            for number, file in enumerate(files)
        ],
    }
    payout_versions = [
        {**row, "payout_id": number % 40}
        for number, row in enumerate(generate_rows("payouts", 60))
    ]
    payouts = {(row["payout_id"], row["received_at"]): row for row in payout_versions}
    duty_rates = {
        tuple(row.values())[:3]: row
        for row in generate_rows("duty_rates", 80)
        if None not in row.values()
    }
    return tables | {
        "payouts": add_duplicates(list(payouts.values())),
        "order_goods": add_duplicates(
            [
                {**row, "declaration_id": n}
                for n, row in enumerate(generate_rows("order_goods", 200))
            ]
        ),
        "duty_rates": list(duty_rates.values()),
    }


EDGE_CASE_FIELDS = [
    *(
        '""',
        '"a""b"',
        '"a"b',
        'a"b',
        '"open',
        "a,b",
        " 1",
        "1e3",
        "+1",
        ".5",
        "1.",
        "١٢",
        "NaN",
        "1\r2",
    ),
    *(
        "12.345",
        "-12.345",
        "12.339999999999996",
        "9999999999999999.995",
        "99999.99995",
        "0" * 45 + "1",
    ),
    *(
        "2025-02-30",
        "2025-1-1",
        "2024-02-29",
        "0000-01-01",
        "2025-01-01 ",
        "2025-01-01T00",
    ),
]


def _generate_malformed_csv(rng: Random, feed: Feed, rows: Rows) -> str:
    header = rng.sample(feed.columns, len(feed.columns))
    header = rng.choice(
        [header] * 4
        + [[*header, "note", "note"], header[1:], [*header, header[0]], ["", *header]]
    )
    always_quote = rng.random() < 0.3

    def format_line(values: list) -> str:
        texts = [
            "" if value is None else str(value).replace("\n", " ") for value in values
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        fields = [
            escaped if always_quote or set(text) & set('",') else text
            for text, escaped in zip(texts, quoted)
        ]
        if values is not header and rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return ",".join(fields)

    lines = [
        format_line(header),
        *(format_line([row.get(name) for name in header]) for row in rows),
        format_line(header),
        " ",
    ]
    for _ in range(4):
        lines.insert(rng.randrange(len(lines) + 1), "")
    return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
