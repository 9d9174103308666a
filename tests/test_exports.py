"""Tests for files exported to downstream systems."""

import csv
from collections import defaultdict

import pytest

from marginbook.plans import filings
from tests.tables import (
    RATES,
    WORKED_EXAMPLE,
    get_current_version_folder,
    parse_csv_rows,
    write_tables,
)

ORDER_INTAKE_ROWS = parse_csv_rows(
    "order_intake",
    """
    10,2025-01-30,amazon,UK,100.05,0.10,10.00,refunded,0.05,3.00,1.5,7.00,2,5,wrong_item
    9,2025-01-30,dtc_website,US,50.00,0,5.00,refunded,0.12,3.00,1.5,7.00,2,1,quality_issue
    11,2025-01-31,amazon,US,20.00,0,4.99,completed,0.12,2.00,1.5,,1
    12,2025-01-31,amazon,DE,20.00,0,4.00,cancelled,0.12,2.00,1.5,6.00,1
    13,2025-01-31,kiosk,NZ,20.00,0,4.00,refunded,0,2.00,1.5,6.00,1
    """,
)


@pytest.fixture
def intake_dir(tmp_path):
    return write_tables(
        tmp_path / "intake", {"order_intake": ORDER_INTAKE_ROWS, **RATES}
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_audit_trail_is_partitioned_by_filing_and_sorted_by_line_number(
    request, session, awkward_dir, tmp_path
):
    for folder in (write_tables(tmp_path / "earlier", WORKED_EXAMPLE), awkward_dir):
        audit_trail = filings.export_tax_audit_trail(
            request.getfixturevalue(session), folder, str(tmp_path)
        )
    export_dir = get_current_version_folder(tmp_path / "exports/tax_audit_trail")
    line_numbers = defaultdict(list)
    for path in sorted(export_dir.glob("month=*/country=*/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            line_numbers[path.parent] += [
                int(line["line_number"]) for line in csv.DictReader(file)
            ]
    partition_sizes = [
        row["count"]
        for row in audit_trail.groupBy("tax_month", "destination_country")
        .count()
        .collect()
    ]
    assert sorted(line_numbers.values()) == [
        list(range(1, size + 1)) for size in sorted(partition_sizes)
    ]
    assert not (export_dir / "month=2024-10").exists()
