"""Tests for cash matching, the persisted ledger and the refund provision."""

from datetime import date, timedelta
from random import Random

import pytest

from marginbook.operators import after_sales, books
from marginbook.operators.staging import stage_refunds
from marginbook.operators.versions import latest_orders
from marginbook.plans import cash
from marginbook.sources.inputs import InputTables
from marginbook.sources.warehouse import Warehouse
from tests.tables import (
    WORKED_EXAMPLE,
    to_csv_lines,
    parse_csv_rows,
    make_payout,
    read_saved_report,
    write_tables,
)


def test_cash_matching_agrees_with_sequential_greedy_reference(large_spark, tmp_path):
    rng = Random(0)

    def generate_date():
        return date(2025, 1, 1) + timedelta(
            rng.choice([0, 1, 45, 46, 47, 92, 200, rng.randrange(150)])
        )

    orders = sorted(
        (generate_date(), f"O{number}", rng.choice([5, 5, 7])) for number in range(150)
    )
    payouts = [
        (generate_date(), payout_id, rng.choices([5, 7, 9], k=8))
        for payout_id in range(25)
    ]
    expected, matched_ids = {}, set()
    for payout_date, payout_id, amounts in sorted(payouts):
        for line_number, amount in enumerate(amounts, 1):
            candidates = [
                order_id
                for order_date, order_id, amount_due in orders
                if amount_due == amount and 0 <= (payout_date - order_date).days <= 45
            ]
            matched_id = next(
                (order_id for order_id in candidates if order_id not in matched_ids),
                None,
            )
            expected[payout_id, line_number] = (matched_id, len(candidates))
            matched_ids.add(matched_id)

    tables = {
        "shop_orders": parse_csv_rows(
            "shop_orders",
            "\n".join(
                f"{order_id},{order_date},x,,GBP,{amount_due},0,0,0"
                for order_date, order_id, amount_due in orders
            ),
        ),
        "payouts": [
            make_payout(payout_id, payout_date, *((None, amount) for amount in amounts))
            for payout_date, payout_id, amounts in payouts
        ],
    }
    rows = cash.match_unapplied_cash(
        large_spark, write_tables(tmp_path, tables, files=3)
    ).collect()
    assert {row[:2]: row[-2:] for row in rows} == expected and 50 < len(
        matched_ids
    ) < 150


def test_payout_without_lines_is_reported_as_unbalanced(spark, tmp_path):
    payouts = [
        make_payout(1, None, total_amount=4),
        make_payout(2, None, ("A", 3), total_amount=3),
    ]
    cash.payout_lines(
        spark, write_tables(tmp_path, {"payouts": payouts}), str(tmp_path / "out")
    )
    report = read_saved_report(tmp_path / "out", "unbalanced_payouts")
    assert (report["payout_id"], report["payout_difference"]) == (1, 4)


def test_close_books_is_idempotent_and_entries_reference_source_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        WORKED_EXAMPLE | {"payouts": [make_payout(7, "2024-10-09", ("G1", 163))]},
    )
    for _ in range(2):
        balance_df = cash.close_books(spark, input_dir, str(tmp_path / "out"))
    journal_df = Warehouse(spark, str(tmp_path / "out")).read_published(
        "books", "journal"
    )
    assert sorted(to_csv_lines(journal_df.filter("source_id IN ('7/1', 'FU1')"))) == [
        "fulfillment_costs,FU1,2024-10-03,GBP,fulfillment,30.00,",
        "fulfillment_costs,FU1,2024-10-03,GBP,fulfillment_payable,,30.00",
        "payouts,7/1,2024-10-09,GBP,cash,163.00,",
        "payouts,7/1,2024-10-09,GBP,receivable,,163.00",
    ]
    with pytest.raises(ValueError, match="by -163.00 GBP in 2024-10-01"):
        books.require_balanced(balance_df.filter("account != 'cash'"))


def test_refund_provision_approximates_subsequent_refunds(spark, larger_sample_dir):
    inputs = InputTables(spark, larger_sample_dir)
    total_provision = 0
    total_refunded = 0
    refunds_df = stage_refunds(inputs.refunds).filter(
        "refund_amount BETWEEN 0 AND 2000"
    )
    orders_df = latest_orders(inputs.orders).filter(
        "gross_sale_amount BETWEEN 0 AND 2000"
    )
    for cutoff_date in ("2025-04-30", "2025-06-30", "2025-08-31", "2025-10-31"):
        orders_to_date_df = orders_df.filter(f"order_date <= '{cutoff_date}'")
        total_provision += (
            after_sales.refund_provision(orders_to_date_df, refunds_df)
            .selectExpr("sum(expected_refunds)")
            .first()[0]
        )
        later_refunds_df = refunds_df.filter(f"refund_date > '{cutoff_date}'").join(
            orders_to_date_df, "order_id", "left_semi"
        )
        total_refunded += later_refunds_df.selectExpr(
            "double(sum(refund_amount))"
        ).first()[0]
    assert total_provision == pytest.approx(total_refunded, rel=0.25)
