"""Test report and audit jobs on small edge-case datasets against manually calculated results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from textwrap import dedent
from typing import NamedTuple

import pytest

from marginbook.cli import discover_jobs
from marginbook.schemas import INPUT_SCHEMAS
from tests.tables import (
    RATES,
    WORKED_EXAMPLE,
    to_csv_lines,
    parse_csv_rows,
    make_payout,
    write_tables,
)


class WorkedCase(NamedTuple):
    """Input tables (rows or CSV) and expected output after the ``shown`` filter. Omitted tables are empty."""

    tables: dict
    expected: str
    shown: str = "true"


def make_completed_orders(*orders: tuple, **common) -> list[dict]:
    """Build completed orders with no discount or fees from (id, date, gross amount[, overrides]) tuples."""
    defaults = (
        dict(discount_amount=0, shipping_fee=0, channel_fee=0, order_status="completed")
        | common
    )
    return [
        defaults
        | dict(order_id=order_id, order_date=order_date, gross_sale_amount=amount)
        | (overrides[0] if overrides else {})
        for order_id, order_date, amount, *overrides in orders
    ]


HISTORY_CASES = {
    "latest_orders": WorkedCase(
        {"shop_orders": """
                A,2025-01-01,x,,,90,,,,,2025-01-01
                A,2025-01-01,x,,,90,,,,,2025-01-02
                A,2025-01-01,,,,20,,,,,2025-01-03
                A,,z,,,30,,,,,2025-01-03
                a,,,,,1,,,,,2025-01-01
                ,,,,,2,,,,,2025-01-09"""},
        """
        A,2025-01-01,,,,20.00,,,,,2025-01-03 00:00:00,4,3
        a,,,,,1.00,,,,,2025-01-01 00:00:00,1,1""",
    ),
    "revenue_restatements": WorkedCase(
        WORKED_EXAMPLE
        | {
            "order_changes": """
                1,G1,2024-10-05,amazon,UK,GBP,200,20,10,27,completed,false,2025-01-01
                2,G4,,,,,,,,,,true,2025-01-01
                3,G6,2024-11-02,tiktok_shop,DE,EUR,99,0,5,4.80,cancelled,false,2025-01-01"""
        },
        """
        2024-10-01,amazon,UK,3,2,190.00,0.00,-52.00,-140.00,-88.00
        2024-10-02,dtc_website,US,1,0,8.00,0.00,8.00,0.00,-8.00
        2024-10-05,amazon,UK,0,1,0.00,190.00,0.00,88.00,88.00""",
    ),
    "revenue_as_reported": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-30", 100), received_at="2025-01-31 23:59:59"
            ),
            "tax_transactions": "T,A,,,VAT,,,20,,2025-02-01",
            "fulfillment_costs": "F,A,,,,,5,2025-04-15",
        },
        """
        2025-02-01,2025-01-01,1,100.00,100.00,
        2025-03-01,2025-01-01,1,100.00,80.00,-20.00
        2025-05-01,2025-01-01,1,100.00,75.00,-5.00""",
    ),
}

REPORT_CASES = {
    "revenue_growth": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2024-12-01", -200),
                ("B", "2025-01-31", 100),
                ("C", "2025-03-01", 7),
            )
            + make_completed_orders(("D", "2025-01-01", 100), channel="x")
            + make_completed_orders(("E", "2025-01-01", 1), ("F", None, 9), channel="y")
        },
        """
        2024-12-01,,,-200.00,,,-200.00,1
        2025-01-01,,,100.00,-200.00,150.00,100.00,1
        2025-01-01,x,,100.00,,,100.00,1
        2025-01-01,y,,1.00,,,1.00,3
        2025-03-01,,,7.00,,,107.00,1""",
    ),
    "revenue_in_usd": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("Thursday", "2025-01-02", 100),
                ("Sunday", "2025-01-05", "0.10"),
                ("Later", "2025-02-01", 10),
                ("Home", None, 3, {"currency": "USD"}),
                currency="GBP",
            ),
            "fulfillment_costs": "F1,Sunday,,,,,0.08\nF2,Sunday,,,,,0.08",
            "exchange_rates": "2025-01-03,GBP,1.25\n2025-01-04,GBP,\n2025-01-06,GBP,2",
        },
        """
        ,,,1,0,3.00,3.00
        2025-01-01,,,2,1,0.26,0.06
        2025-02-01,,,1,0,20.00,20.00""",
    ),
    "revenue_cube": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-01", 10),
                ("A", "2025-02-01", 20),
                ("B", None, 30),
                channel_fee=5,
            )
        },
        """
        3,,,,1,30.00,25.00,83.33
        3,2025-01-01,,,1,10.00,5.00,50.00
        3,2025-02-01,,,1,20.00,15.00,75.00
        7,,,,2,60.00,45.00,75.00""",
        "total_level IN (3, 7)",
    ),
    "worst_loss_orders": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *((f"O{n}", None, -1) for n in range(11)),
                ("Z", None, -2),
                ("Even", "2025-01-01", 0),
            )
        },
        """
        ,,1,Z,-2.00,0.00,0.00,0.00
        ,,4,O10,-1.00,0.00,0.00,0.00
        ,,10,O7,-1.00,0.00,0.00,0.00""",
        "loss_rank IN (1, 4, 10, 11)",
    ),
    "discount_margins": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *(
                    (discount, None, 100, {"discount_amount": discount})
                    for discount in ("2.49", "2.5", "100", "101")
                )
            )
            + make_completed_orders(
                ("R", None, 50), order_status="refunded", channel_fee="97.51"
            )
            + make_completed_orders(("P", None, 50), order_status="pending")
        },
        """
        ,,1,0,-1.00,-1.00,100.00
        ,0,2,1,97.51,0.00,0.00
        ,5,1,0,97.50,97.50,100.00
        ,100,1,0,0.00,0.00,""",
    ),
    "refund_cohorts": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-01", 9), ("B", "2025-01-31", 9, {"order_status": None})
            )
            + make_completed_orders(("C", "2025-01-01", 9), order_status="cancelled"),
            "refunds": "R1,A,2025-01-08,1\nR2,A,2025-01-09,2\nR3,B,2025-01-30,4\nR4,B,2025-05-01,8\nR5,C,2025-01-02,9",
        },
        """
        2025-01-01,,7,2,1,1.00,50.0
        2025-01-01,,14,2,1,3.00,50.0
        2025-01-01,,30,2,1,3.00,50.0
        2025-01-01,,60,2,1,3.00,50.0
        2025-01-01,,90,2,2,11.00,100.0""",
    ),
    "refund_provision": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-01", 800), ("B", "2025-02-01", 80)
            ),
            "refunds": "R1,A,2025-01-11,100\nR2,B,2025-02-11,80",
        },
        """
        2025-01-01,,800.00,100.00,0.0
        2025-02-01,,80.00,0.00,10.0""",
    ),
    "refund_reason_impact": WorkedCase(
        {
            "shop_orders": make_completed_orders(("A", "2025-01-10", 9), channel="x"),
            "refunds": """
                R1,A,2025-01-14,1, Wrong_Item ,USD
                R2,A,2025-01-09,2,wrong_item,USD
                R3,B,2025-01-14,4, ,USD
                R4,,,,too big,
                ,A,2025-01-14,9,wrong_item,USD""",
        },
        """
        missing,,USD,1,1,4.00,
        other,,,1,0,0.00,
        wrong_item,x,USD,2,1,3.00,1.5""",
    ),
    "fulfillment_lead_times": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *((order_id, "2025-01-10", 9) for order_id in "ABCDE")
            ),
            "fulfillment_costs": "1,A,2025-01-09\n2,B,2025-01-13\n3,B,2025-01-30\n4,C,2025-01-14\n5,D,2025-01-20\n6,E,",
        },
        "2025-01-01,,5,4,2,3,10,10",
    ),
    "open_order_backlog": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-01", 1), ("B", "2025-01-02", 2), ("C", "2025-01-04", 4)
            ),
            "fulfillment_costs": "1,A,2025-01-03\n2,B,2025-01-02",
        },
        """
        2025-01-01,,1,1.00
        2025-01-02,,1,1.00
        2025-01-03,,0,0.00
        2025-01-04,,1,4.00""",
    ),
}

TAX_CASES = {
    "order_tax_coverage": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", None, 1), ("A", None, 1), ("B", None, 1)
            ),
            "tax_transactions": "T1,A,,,VAT\nT1,A,,,VAT\nT2,A,,,DUTY\nT3,A,,,LEVY\n,B,,,VAT",
        },
        "A,completed,,3,4,2\nB,completed,,0,0,0",
    ),
    "tax_filing_amendments": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", None, 1), ("B", None, 1, {"received_at": "2025-02-05"})
            ),
            "tax_transactions": """
                T1,A,2025-01-31,UK,VAT,,,1,GBP,2025-02-04 23:59:59
                T2,A,2025-01-01,UK,VAT,,,2,GBP,2025-02-05 00:00:00
                T3,B,2025-01-15,UK,VAT,,,4,GBP,2025-01-15
                T4,B,2025-02-01,UK,VAT,,,8,GBP,2025-03-04""",
        },
        "2025-01-01,UK,VAT,GBP,2,1.00,6.00,7.00",
    ),
    "tax_mart_reconciliation": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-31", 9), destination_country="UK"
            ),
            "tax_transactions": "T1,A,2025-02-01,UK,VAT,,,1.00\nT2,A,2025-01-31,FR,DUTY,,,1.01",
        },
        """
        2025-01-01,FR,DUTY,0.00,1.01,-1.01,False
        2025-01-01,UK,DUTY,1.01,0.00,1.01,False
        2025-01-01,UK,VAT,1.00,0.00,1.00,True
        2025-02-01,UK,VAT,0.00,1.00,-1.00,True""",
    ),
    "tax_on_refunded_orders": WorkedCase(
        WORKED_EXAMPLE
        | {
            "shop_orders": WORKED_EXAMPLE["shop_orders"] * 2,
            "refunds": "R1,G2,2024-12-01\nR2,G2,2024-11-30\n,G2,2024-10-01\nR3,G1,2024-10-01",
        },
        "2024-10-01,2024-11-01,UK,VAT,GBP,1,100.00,20.00",
    ),
}

AUDIT_CASES = {
    "channel_fee_audit": WorkedCase(
        {
            "shop_orders": """
                A,,amazon,,,110,10,,15.02
                B,,amazon,,,110,10,,15.03
                C,,amazon,,,0.30,0,,0.02
                D,,amazon,,,110,,,15
                E,,Amazon,,,110,10,,15""",
            "channel_rates": RATES["channel_rates"],
        },
        """
        B,amazon,,15.03,15.00,0.03,overcharged
        C,amazon,,0.02,0.05,-0.03,undercharged
        D,amazon,,15.00,,,incomplete
        E,Amazon,,15.00,,,no_rate""",
    ),
    "duty_audit": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-03-31", 100),
                ("B", "2025-04-01", 100),
                ("C", "2025-04-01", 100),
                ("D", "2024-12-31", 100),
                ("E", None, None, {"destination_country": "US"}),
                destination_country="UK",
            ),
            "order_goods": "1,A,toys\n2,B,books\n3,B,toys\n4,C,toys\n5,D,toys",
            "duty_rates": "UK,toys,2025-01-01,0.05\nUK,toys,2025-04-01,0.08",
            "tax_transactions": "1,A,,,DUTY,,,5.02\n2,B,,,DUTY,,,5\n3,C,,,VAT,,,8\n4,E,,,DUTY,,,0.03",
        },
        """
        B,UK,toys,0.0800,1,5.00,8.00,-3.00,underbooked
        C,UK,toys,0.0800,0,0.00,8.00,-8.00,missing
        D,UK,toys,,0,0.00,,,not_assessable
        E,US,,0.0000,1,0.03,0.00,0.03,overbooked""",
    ),
    "refund_audit": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *((order_id, "2025-01-10", 10) for order_id in "ABCDE"),
                order_status="refunded",
                currency="X",
            )
            + make_completed_orders(("F", None, 10)),
            "refunds": "1,A,2025-01-10,6\n2,A,,4.02\n3,B,,9.97\n4,C,2025-01-09,1\n5,D,2025-01-09,1,,Y\n6,F,,10\n7,G,,1",
        },
        """
        B,1,9.97,10.00,wrong_amount
        C,1,1.00,10.00,before_order
        D,1,1.00,10.00,wrong_currency
        E,0,0.00,10.00,no_refund
        F,1,10.00,10.00,wrong_status
        G,1,1.00,,no_order""",
    ),
    "fulfillment_audit": WorkedCase(
        WORKED_EXAMPLE | {"fulfillment_costs": """
                1,G1,2024-10-01,1,2,3,6.02
                2,G4,2024-10-01,1,2,3,5.97
                3,G3,,1,,3,4
                3,G3,,1,0,3,4
                4,,,1,1,1,3"""},
        """
        2,before_order,1,5.97
        2,customs_at_home,1,5.97
        2,wrong_total,1,5.97
        3,cancelled_order,2,8.00
        3,missing_cost,1,4.00
        4,no_order,1,3.00""",
    ),
    "tax_row_audit": WorkedCase(
        WORKED_EXAMPLE | {"tax_transactions": """
                1,G1,2024-10-01,UK,VAT,100,0.2,20.02,GBP
                2,G9,2024-01-01,FR,VAT,100,0.2,20.03,EUR
                3,G1,2024-09-30,US,DUTY,100,0.05,5,USD"""},
        """
        2,G9,miscalculated,1,20.03
        3,G1,before_order,1,5.00
        3,G1,duty_at_home,1,5.00
        3,G1,wrong_country,1,5.00
        3,G1,wrong_currency,1,5.00""",
    ),
    "orphan_repairs": WorkedCase(
        {
            "shop_orders": "A\nB\nb",
            "refunds": "1, a,,1\n2, a,,2\n3,A,,4\n4, B,,8\n5,c,,16",
        },
        "refunds, a,A,2,3.00",
    ),
    "order_revenue_deduplicated": WorkedCase(
        {
            "shop_orders": make_completed_orders(("A", None, 100)),
            "tax_transactions": "T,A,,,VAT,,,30,,2025-01-01\nT,A,,,VAT,,,20,,2025-01-02",
            "fulfillment_costs": "F1,A,,,,,4\nF2,A,,,,,6",
        },
        "A,20.00,10.00,0.00,100.00,70.00,2,90.00,20.00",
    ),
    "resubmitted_orders": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *(
                    ("Z", "2025-01-01", 9),
                    ("Y", "2025-01-01", 9),
                    ("B", "2025-01-02", 9),
                    ("A", "2025-01-03", 9),
                ),
                *(
                    ("Gap", "2025-01-05", 9),
                    ("Gap", "2025-01-05", 9),
                    ("Other", "2025-01-02", 8),
                ),
                channel="x",
                destination_country="UK",
            )
        },
        "A,2025-01-03,Y,4\nB,2025-01-02,Y,4\nY,2025-01-01,Y,4\nZ,2025-01-01,Y,4",
    ),
}

MONITORING_CASES = {
    "monitor_freshness": WorkedCase(
        {
            "shop_orders": ",,,,,,,,,,2025-01-04\n,,,,,,,,,,2025-01-06",
            "refunds": "1,,2025-01-04,,,,2025-01-05\n,,2025-01-03,,,,2025-01-05 23:00\n3,,,,,,2025-01-05",
        },
        """
        refunds,2025-01-04,0,0,,False
        refunds,2025-01-05,3,1,2025-01-05 23:00:00,True
        refunds,2025-01-06,0,0,2025-01-05 23:00:00,False""",
        "feed = 'refunds'",
    ),
    "delivery_delays": WorkedCase(
        {
            "refunds": [
                {"refund_date": "2025-01-31", "received_at": received_at}
                for received_at in ["2025-01-31 23:00"] * 10
                + ["2025-02-01"] * 9
                + ["2025-02-09"]
            ]
        },
        "refunds,2025-01-01,20,0,1,9,9",
    ),
    "resent_files": WorkedCase(
        {
            "feed_files": [
                dict(zip(INPUT_SCHEMAS["feed_files"].names, row))
                for row in [
                    ("a", "refunds", "2025-01-02", "h\n1"),
                    ("b", "refunds", "2025-01-01", "h\n1"),
                    ("other feed", "shop_orders", "2025-01-03", "h\n1"),
                    ("header", "refunds", "2025-01-01", "h\n"),
                    ("header again", "refunds", "2025-01-02", "h\n"),
                ]
            ]
        },
        "a,refunds,2025-01-02 00:00:00,b,2",
    ),
    "profile_feeds": WorkedCase(
        {"refunds": [{"refund_reason": reason} for reason in ("", "", "😀é", None)]},
        """
        refunds,refund_amount,4,4,100.0,0,0,
        refunds,refund_reason,4,1,25.0,2,2,2
        shop_orders,channel,0,0,,0,0,""",
        "column_name IN ('refund_amount', 'refund_reason', 'channel')",
    ),
    "anomaly_drivers": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("1", "2025-01-01", 1), ("2", "2025-01-05", 1), channel="old"
            )
            + make_completed_orders(
                *(
                    (f"N{n}", "2025-01-06", 1, {"channel": channel})
                    for n, channel in enumerate([*"zzzba", None])
                )
            )
        },
        """
        2025-01-06,1,severe_spike,z,,3,0.0
        2025-01-06,2,severe_spike,a,,1,0.0
        2025-01-06,3,severe_spike,b,,1,0.0""",
    ),
    "segment_revenue_anomalies": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-01", 10), ("B", "2025-01-02", 50), channel="silent"
            )
            + make_completed_orders(
                ("C", "2025-01-02", 10), ("D", "2025-01-03", 2), channel="on the line"
            )
            + make_completed_orders(
                ("E", "2025-01-02", 10), ("F", "2025-01-03", "50.01"), channel="loud"
            )
        },
        "2025-01-03,loud,,50.01,10.0,severe_spike\n2025-01-03,silent,,0.00,30.0,severe_drop",
    ),
}

RECEIVABLE_DEFAULTS = {"channel": "x", "currency": "GBP"}
CASH_CASES = {
    "payout_lines": WorkedCase(
        {
            "payouts": [
                make_payout(1, "2025-01-09", ("A", 1), ("B", 2), total_amount=3),
                *[
                    make_payout(
                        1,
                        None,
                        ("A", 1),
                        ("A", 1),
                        None,
                        total_amount="2.02",
                        received_at="2025-02-01",
                    )
                ]
                * 2,
                make_payout(2, None, ("C", 5)),
            ]
        },
        """
        1,1,,x,GBP,A,sale,1.00,0.02,True
        1,2,,x,GBP,A,sale,1.00,0.02,True
        1,3,,x,GBP,,,,0.02,True
        2,1,,x,GBP,C,sale,5.00,,False""",
    ),
    "reconcile_payouts": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                *((order_id, None, 12) for order_id in "ABCD"),
                channel_fee=2,
                **RECEIVABLE_DEFAULTS,
            ),
            "refunds": "R,B,,4\nR,B,,4",
            "payouts": [
                make_payout(
                    1, None, ("A", 5), ("A", "4.98"), ("B", 10), (None, 1), (None, 2)
                ),
                make_payout(2, None, ("D", 10), currency="EUR"),
            ],
        },
        """
        ,,,,2,3.00,,no_order
        A,x,GBP,10.00,2,9.98,-0.02,settled
        B,x,GBP,6.00,1,10.00,4.00,overpaid
        C,x,GBP,10.00,0,0.00,-10.00,unpaid
        D,x,GBP,10.00,1,10.00,0.00,wrong_account""",
    ),
    "receivables_aging": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-16", 10),
                ("B", "2025-01-17", 10),
                ("C", "2025-03-01", 10),
                **RECEIVABLE_DEFAULTS,
            ),
            "payouts": [
                make_payout(1, "2025-02-28", ("A", 4), ("B", 50), ("C", "9.98"))
            ],
        },
        """
        2025-01-31,x,GBP,0,1,10.00
        2025-01-31,x,GBP,15,1,10.00
        2025-02-28,x,GBP,30,1,6.00
        2025-03-31,x,GBP,60,1,6.00""",
    ),
    "realized_exchange_gains": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-05", 10), ("B", "2025-01-02", 10), **RECEIVABLE_DEFAULTS
            ),
            "payouts": [
                make_payout(1, "2025-02-01", ("A", "10.10"), ("B", 10), ("C", 10))
            ],
            "exchange_rates": "2025-01-03,GBP,1.25\n2025-01-06,GBP,1.5",
        },
        "2025-02-01,x,GBP,1,1,12.63,15.15,2.52",
    ),
    "close_books": WorkedCase(
        {
            "shop_orders": make_completed_orders(
                ("A", "2025-01-31", 100), channel_fee=15, **RECEIVABLE_DEFAULTS
            ),
            "refunds": "R,A,,30,,GBP,2025-01-01\nR,A,,30,,GBP,2025-01-02",
            "payouts": [make_payout(1, "2025-02-01", ("A", 85))],
        },
        """
        2025-01-01,GBP,fees,15.00,0.00,15.00
        2025-01-01,GBP,receivable,100.00,15.00,85.00
        2025-01-01,GBP,sales,0.00,100.00,-100.00
        2025-02-01,GBP,cash,85.00,0.00,85.00
        2025-02-01,GBP,receivable,0.00,85.00,0.00
        ,GBP,receivable,0.00,30.00,-30.00
        ,GBP,refunds,30.00,0.00,30.00""",
    ),
}

CASES = (
    HISTORY_CASES
    | REPORT_CASES
    | TAX_CASES
    | AUDIT_CASES
    | MONITORING_CASES
    | CASH_CASES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield futures for their output rows, keyed by job name."""
    base_dir = tmp_path_factory.mktemp("cases")

    def run_job(name):
        inputs = {table: CASES[name].tables.get(table, []) for table in INPUT_SCHEMAS}
        tables = {
            table: parse_csv_rows(table, rows) if isinstance(rows, str) else rows
            for table, rows in inputs.items()
        }
        return to_csv_lines(
            discover_jobs()[name](spark, write_tables(base_dir / name, tables)).filter(
                CASES[name].shown
            )
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert sorted(results[name].result()) == sorted(
        dedent(CASES[name].expected).strip().splitlines()
    )
