"""Double-entry books: a journal in which every entry names the row it came from, and the trial balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
)

from marginbook.functions.dates import month_start
from marginbook.functions.frames import union_by_name
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.money import round_money, sum_or_zero
from marginbook.operators.settlements import LINE_KEY, is_cancelled
from marginbook.operators.staging import amount_paid, drop_null_ids
from marginbook.operators.versions import latest_orders
from marginbook.schemas import FULFILLMENT, ORDERS, REFUNDS, TAXES, Feed, Feeds

# An amount, the account that is debited with it and the account that is credited.
Posting = tuple[Column | str, str, str]


def journal(raw: Feeds, lines: DataFrame) -> DataFrame:
    """Two entries, a debit and a credit, for every sale, fee, tax, bill, refund and line of a payout.

    A record that was delivered several times posts once, and a null amount posts nothing.
    """

    def once(feed: Feed, rows: DataFrame) -> DataFrame:
        return drop_null_ids(feed, rows).select(*feed.columns).distinct()

    def posted(feed: Feed, rows: DataFrame, *postings: Posting) -> DataFrame:
        return _entries(
            rows, feed.name, col(feed.id_column), feed.date_column, *postings
        )

    latest = latest_orders(raw.orders)
    sold = latest.filter(~is_cancelled())
    bills = skew_aware_lookup(
        once(FULFILLMENT, raw.fulfillment),
        latest.select("order_id", "currency"),
        ["order_id"],
    )
    return union_by_name(
        [
            posted(
                ORDERS,
                sold,
                (amount_paid(), "receivable", "sales"),
                ("channel_fee", "fees", "receivable"),
            ),
            posted(
                TAXES, once(TAXES, raw.taxes), ("tax_amount", "taxes", "tax_payable")
            ),
            posted(
                FULFILLMENT,
                bills,
                ("total_fulfillment_cost", "fulfillment", "fulfillment_payable"),
            ),
            posted(
                REFUNDS,
                once(REFUNDS, raw.refunds),
                ("refund_amount", "refunds", "receivable"),
            ),
            _entries(
                lines,
                "payouts",
                concat_ws("/", *LINE_KEY),
                "payout_date",
                ("amount", "cash", "receivable"),
            ),
        ]
    )


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits, credits and closing balance per month, currency and account. Undated entries come last."""
    sums = entries.groupBy(
        month_start("posting_date").alias("posting_month"), "currency", "account"
    ).agg(sum_or_zero("debit").alias("debits"), sum_or_zero("credit").alias("credits"))
    so_far = Window.partitionBy("currency", "account").orderBy(
        asc_nulls_last("posting_month")
    )
    return sums.withColumn(
        "closing_balance",
        round_money(F.sum(col("debits") - col("credits")).over(so_far)),
    )


def require_balanced(balance: DataFrame) -> DataFrame:
    """The trial balance, after checking that debits equal credits in every month and currency."""
    surplus = balance.groupBy("posting_month", "currency").agg(
        expr("sum(debits - credits) AS surplus")
    )
    if broken := surplus.filter("surplus != 0").first():
        raise ValueError(
            f"Debits exceed credits by {broken.surplus} {broken.currency} in {broken.posting_month}."
        )
    return balance


def _entries(
    rows: DataFrame, source: str, source_id: Column, day: str, *postings: Posting
) -> DataFrame:
    def entry(account: str, debit: Column | str, credit: Column | str) -> Column:
        return struct(
            lit(account).alias("account"),
            round_money(debit).alias("debit"),
            round_money(credit).alias("credit"),
        )

    entries = [
        side
        for amount, debited, credited in postings
        for side in (
            entry(debited, amount, lit(None)),
            entry(credited, lit(None), amount),
        )
    ]
    origin = (
        lit(source).alias("source"),
        source_id.alias("source_id"),
        col(day).alias("posting_date"),
    )
    return rows.select(*origin, "currency", inline(array(*entries))).filter(
        "coalesce(debit, credit) IS NOT NULL"
    )
