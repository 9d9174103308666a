"""SQL fragments shared by the DuckDB reference queries used to test the jobs."""

from __future__ import annotations


def with_ctes(statement: str, **ctes: str) -> str:
    """Prepend a ``WITH`` clause that defines the given named CTEs."""
    cte_sql = ",\n".join(f"{name} AS ({query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\n{statement}"


def round_money_sql(amount: str) -> str:
    return f"round({amount}, 2)::DECIMAL(18, 2)"


def sum_or_zero_sql(amount: str, condition: str = "true") -> str:
    """Build SQL that sums ``amount`` over the rows matching ``condition``, defaulting to 0."""
    return round_money_sql(f"coalesce(sum({amount}) FILTER ({condition}), 0)")


def apply_rate_sql(amount: str, rate: str) -> str:
    return round_money_sql(f"({amount})::DECIMAL(24, 2) * {rate}")


def ratio_sql(dividend: str, divisor: str, scale: int = 2, precision: int = 18) -> str:
    """Build a quotient rounded half away from zero. Uses integers because DuckDB divides decimals as doubles."""
    numerator, denominator = (
        f"(({operand})::DECIMAL(32, 4) * 10000)::HUGEINT"
        for operand in (dividend, f"nullif({divisor}, 0)")
    )
    unscaled = f"sign({numerator}) * sign({denominator}) * (({2 * 10**scale} * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def percentage_sql(numerator: str, denominator: str) -> str:
    return ratio_sql(f"100 * ({numerator})::DECIMAL(28, 2)", denominator)


def day_percentiles_sql(duration_days: str, *percentiles: int) -> str:
    """Build SQL aggregates for nearest-rank percentiles of a duration in days, ignoring nulls."""
    sorted_days = f"list_sort(list({duration_days}), 'ASC', 'NULLS LAST')"
    return ", ".join(
        f"{sorted_days}[(count({duration_days}) * {percent} + 99) // 100]::INT AS p{percent}_days"
        for percent in percentiles
    )


def month(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def days(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"
