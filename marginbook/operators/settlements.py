"""Reconciliation of channel payouts against receivables.

``latest_orders`` has one row per order, from ``versions.latest_orders``. ``payout_lines`` comes from ``payout_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from marginbook.functions.dates import month_start
from marginbook.functions.frames import sum_by_keys
from marginbook.functions.joins import skew_aware_lookup
from marginbook.functions.lineage import checkpoint
from marginbook.functions.money import (
    RECORD_TOLERANCE,
    from_cents,
    round_money,
    coalesce_zero,
    to_cents,
    total,
    sum_or_zero,
)
from marginbook.functions.sequences import with_row_numbers
from marginbook.operators.duplicates import sum_deduplicated_records
from marginbook.operators.exchange import DOLLAR, DollarRates
from marginbook.operators.staging import amount_paid
from marginbook.schemas import CANCELLED, REFUNDS, SALE_LINE

ACCOUNT_KEY = ("channel", "currency")
LINE_KEY = ("payout_id", "line_number")


def receivable_amount() -> Column:
    """Return the amount a channel owes for an order: the buyer's payment minus the channel fee."""
    return round_money(amount_paid() - col("channel_fee"))


def is_cancelled() -> Column:
    return col("order_status").eqNullSafe(CANCELLED)


def get_latest_statements(
    payouts: DataFrame, tolerance: Decimal = RECORD_TOLERANCE
) -> DataFrame:
    """Return the last received version of each statement, with the difference between its total and the sum of its lines."""
    statement = struct("payout_date", *ACCOUNT_KEY, "total_amount", "lines")
    latest_statements = payouts.groupBy("payout_id").agg(
        max_by(statement, "received_at").alias("last")
    )
    return (
        latest_statements.select("payout_id", "last.*")
        .withColumn(
            "payout_difference",
            round_money(col("total_amount") - _sum_array(col("lines.amount"))),
        )
        .withColumn(
            "is_balanced", coalesce(F.abs("payout_difference") <= tolerance, lit(False))
        )
    )


def payout_lines(statements: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_statements`` into one row per line, numbered from 1."""
    return statements.select("*", posexplode("lines").alias("position", "line")).select(
        "payout_id",
        (col("position") + 1).alias("line_number"),
        "payout_date",
        *ACCOUNT_KEY,
        "line.*",
        "payout_difference",
        "is_balanced",
    )


def reconcile_payouts(
    latest_orders: DataFrame,
    raw_refunds: DataFrame,
    payout_lines: DataFrame,
    tolerance: Decimal = RECORD_TOLERANCE,
) -> DataFrame:
    """Compare the amount due after refunds with the amount paid, for every order id in the orders or payouts."""
    account_bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in ACCOUNT_KEY
        for agg_fn in (F.min, F.max)
    ]
    paid = payout_lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        total("amount").alias("paid_amount"),
        *account_bounds,
    )
    due_amount = round_money(
        when(is_cancelled(), 0).otherwise(
            receivable_amount() - coalesce_zero("refund_amount")
        )
    )
    orders_with_refunds = latest_orders.join(
        sum_deduplicated_records(REFUNDS, raw_refunds, "refund_amount"),
        "order_id",
        "left",
    )
    compared = (
        orders_with_refunds.select(
            "order_id",
            *ACCOUNT_KEY,
            due_amount.alias("due_amount"),
            lit(True).alias("is_known"),
        )
        .join(paid, "order_id", "full")
        .fillna(0, ["line_count", "paid_amount"])
        .withColumn("difference", round_money(col("paid_amount") - col("due_amount")))
    )
    account_mismatch_sql = " OR ".join(
        f"{bound}_{name} != {name}" for name in ACCOUNT_KEY for bound in ("min", "max")
    )
    outcome = (
        when(col("is_known").isNull(), "no_order")
        .when(col("due_amount").isNull(), "not_assessable")
        .when(expr(account_mismatch_sql), "wrong_account")
        .when(F.abs("difference") <= tolerance, "settled")
        .when(col("line_count") == 0, "unpaid")
        .when(col("difference") > 0, "overpaid")
        .otherwise("underpaid")
    )
    metric_columns = ("due_amount", "line_count", "paid_amount", "difference")
    return compared.select(
        "order_id", *ACCOUNT_KEY, *metric_columns, outcome.alias("outcome")
    )


def receivables_aging(
    latest_orders: DataFrame,
    payout_lines: DataFrame,
    age_bands: Sequence[int] = (0, 15, 30, 60, 90),
    tolerance: Decimal = RECORD_TOLERANCE,
) -> DataFrame:
    """Aggregate the orders not yet paid in full at each month end, by account and age band in days.

    An order that is eventually paid is only expanded up to its last payment month, so most produce one or two rows.
    """
    receivables = latest_orders.filter(~is_cancelled()).select(
        "order_id", "order_date", *ACCOUNT_KEY, receivable_amount().alias("claim")
    )
    receivables = checkpoint(receivables.dropna(subset=["order_date", "claim"]))
    payments = (
        _filter_sale_lines(payout_lines)
        .filter(col("payout_date").isNotNull())
        .groupBy("order_id", month_start("payout_date").alias("month"))
        .agg(total("amount").alias("amount"))
        .groupBy("order_id")
        .agg(collect_list(struct("month", "amount")).alias("payments"))
    )
    order_month = month_start("order_date")
    last_month = receivables.agg(month_start(F.max("order_date"))).scalar()
    is_eventually_paid = col("claim") - _sum_array(col("payments.amount")) <= tolerance
    with_payments = receivables.join(payments, "order_id", "left").withColumn(
        "until",
        greatest(
            order_month,
            least(last_month, when(is_eventually_paid, array_max("payments.month"))),
        ),
    )
    payments_to_date = F.filter(
        "payments", lambda payment: payment.month <= col("month")
    ).getField("amount")
    month_end = last_day("month")
    age_band = array_max(
        F.filter(
            lit(list(age_bands)), lambda days: days <= datediff(month_end, "order_date")
        )
    )
    return (
        with_payments.withColumn(
            "month", explode(sequence(order_month, "until", expr("INTERVAL 1 MONTH")))
        )
        .withColumn("balance", round_money(col("claim") - _sum_array(payments_to_date)))
        .filter(col("balance") > tolerance)
        .groupBy(month_end.alias("month_end"), *ACCOUNT_KEY, age_band.alias("age_band"))
        .agg(count("*").alias("open_orders"), total("balance").alias("open_amount"))
    )


def realized_exchange_gains(
    latest_orders: DataFrame, payout_lines: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Compute realized FX gains per month and account by converting payouts to USD at the order-date and payout-date rates."""
    orders = latest_orders.select("order_id", "currency", "order_date")
    rates = DollarRates(exchange_rates)
    non_usd_lines = skew_aware_lookup(
        payout_lines.filter(col("currency") != DOLLAR),
        orders,
        ["order_id", "currency"],
        "inner",
    )
    with_rates = rates.add(
        rates.add(non_usd_lines, "order_date", "booked_rate"),
        "payout_date",
        "received_rate",
    )
    booked_usd, received_usd = (
        round_money(col("amount") * col(rate))
        for rate in ("booked_rate", "received_rate")
    )
    is_converted = booked_usd.isNotNull() & received_usd.isNotNull()
    return (
        with_rates.groupBy(
            month_start("payout_date").alias("payout_month"), *ACCOUNT_KEY
        )
        .agg(
            count_if(is_converted).alias("converted_lines"),
            count_if(~is_converted).alias("unconverted_lines"),
            sum_or_zero(when(is_converted, booked_usd)).alias("booked_usd"),
            sum_or_zero(when(is_converted, received_usd)).alias("received_usd"),
        )
        .withColumn("gain_usd", round_money(col("received_usd") - col("booked_usd")))
    )


def match_unapplied_cash(
    latest_orders: DataFrame, payout_lines: DataFrame, max_days: int = 45
) -> DataFrame:
    """Match each sale line without a known order to the oldest unpaid order with the same account and amount.

    Lines are matched by date and line key, to orders placed up to ``max_days`` earlier. To avoid a many-to-many
    join, the orders for each account and amount form a FIFO queue. Daily counts give the queue's offset,
    and the n-th line of a day is matched to the n-th order after that offset.
    """
    queue_key = [*ACCOUNT_KEY, "amount"]
    queue_day_key = [*ACCOUNT_KEY, "amount", "payout_date"]
    sale_lines = checkpoint(
        _filter_sale_lines(payout_lines).select(*LINE_KEY, "order_id", *queue_day_key)
    )
    unapplied = checkpoint(
        skew_aware_lookup(
            sale_lines, latest_orders.select("order_id"), ["order_id"], "left_anti"
        ).drop("order_id")
    )
    candidate_lines = unapplied.dropna(subset=queue_day_key)
    unpaid = latest_orders.filter(~is_cancelled()).join(
        sale_lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    candidate_orders = checkpoint(
        unpaid.select(
            "order_id", "order_date", *ACCOUNT_KEY, receivable_amount().alias("amount")
        ).dropna()
    )

    numbered_lines = with_row_numbers(candidate_lines, queue_day_key, LINE_KEY, "turn")
    positioned = skew_aware_lookup(
        numbered_lines,
        _queue_states(candidate_lines, candidate_orders, queue_key, max_days),
        queue_day_key,
        "inner",
    )
    position = col("passed") + col("turn")
    # If the queue is exhausted, give the line its own negative position so that it matches no order.
    positioned = positioned.withColumn(
        "place", when(position <= col("arrived"), position).otherwise(-position)
    )
    numbered_orders = with_row_numbers(
        candidate_orders, queue_key, ["order_date", "order_id"], "place"
    )
    matched = positioned.join(numbered_orders, [*queue_key, "place"], "left").select(
        *LINE_KEY, "order_id", "fitting_orders"
    )
    return unapplied.join(matched, list(LINE_KEY), "left").select(
        *LINE_KEY,
        "payout_date",
        *queue_key,
        col("order_id").alias("matched_order_id"),
        coalesce_zero("fitting_orders").alias("fitting_orders"),
    )


def _queue_states(
    payout_lines: DataFrame, orders: DataFrame, queue_key: list[str], max_days: int
) -> DataFrame:
    """For each queue and payout date, count the orders enqueued so far (``arrived``) and already matched or expired (``passed``)."""
    daily_counts = sum_by_keys(
        [
            payout_lines.selectExpr(*queue_key, "payout_date", "1L AS lines"),
            orders.selectExpr(*queue_key, "order_date AS payout_date", "1L AS arrived"),
            orders.selectExpr(
                *queue_key,
                f"date_add(order_date, {max_days + 1}) AS payout_date",
                "1L AS expired",
            ),
        ],
        [*queue_key, "payout_date"],
    )
    running_window = Window.partitionBy(*queue_key).orderBy("payout_date")
    running_counts = daily_counts.withColumns(
        {
            name: coalesce_zero(F.sum(name).over(running_window))
            for name in ("arrived", "expired")
        }
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    queue_offset = aggregate(
        collect_list(struct("lines", "arrived", "expired")).over(preceding_window),
        lit(0).cast("long"),
        lambda offset, day: least(
            greatest(offset, day.expired) + day.lines, day.arrived
        ),
    )
    return running_counts.filter("lines > 0").withColumns(
        {
            "passed": greatest(queue_offset, "expired"),
            "fitting_orders": col("arrived") - col("expired"),
        }
    )


def _filter_sale_lines(payout_lines: DataFrame) -> DataFrame:
    return payout_lines.filter(col("line_type") == SALE_LINE)


def _sum_array(amounts: Column) -> Column:
    """Sum the non-null amounts in an array, returning 0 for an empty or null array."""
    cents = aggregate(
        amounts,
        lit(0).cast("long"),
        lambda acc, amount: acc + coalesce_zero(to_cents(amount)),
    )
    return from_cents(coalesce_zero(cents))
