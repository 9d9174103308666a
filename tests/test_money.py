from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

from pyspark.sql.functions import lit

from marginbook.functions.money import (
    round_money,
    percentage,
    rounded_quotient,
    total,
    sum_or_zero,
)

MAX_AMOUNT = Decimal("9999999999999999.99")


def round_half_away_from_zero(value: Fraction) -> int:
    return floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)


def test_quotient_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = Random(3)
    pairs = [
        (numerator, denominator)
        for numerator in range(-30, 31)
        for denominator in (-20_000, -32, 3, 160, 20_000)
    ]
    pairs += [
        (rng.randrange(-(10**18), 10**18), rng.randrange(10**6, 10**18))
        for _ in range(300)
    ]
    just_below_half = (5 * 10**13 - 1, 10**18)
    df = spark.createDataFrame([*pairs, just_below_half], "top long, bottom long")
    for numerator, denominator, actual in df.select(
        "*", rounded_quotient("top", "bottom", 10_000)
    ).collect():
        assert actual == round_half_away_from_zero(
            Fraction(10_000 * numerator, denominator)
        )


def test_percentages(spark):
    cases = {
        ("2.01", "200"): "1.01",
        ("-2.01", "200"): "-1.01",
        (MAX_AMOUNT, MAX_AMOUNT): "100.00",
        (1, 0): None,
        (None, 1): None,
    }
    percentages = [
        percentage(round_money(lit(part)), round_money(lit(whole))).cast("string")
        for part, whole in cases
    ]
    assert list(spark.range(1).select(*percentages).first()) == list(cases.values())


def test_totals_preserve_precision_and_distinguish_null_from_zero(spark):
    amounts = [(1, MAX_AMOUNT), (1, Decimal("-0.01")), (1, None), (2, None)]
    df = spark.createDataFrame(amounts, "key int, amount decimal(18,2)")
    actual = (
        df.groupBy("key")
        .agg(total("amount"), sum_or_zero("amount"))
        .orderBy("key")
        .collect()
    )
    assert actual == [
        (1, MAX_AMOUNT - Decimal("0.01"), MAX_AMOUNT - Decimal("0.01")),
        (2, None, 0),
    ]
