"""Exact rounding for monetary amounts and rates.

Ties round away from zero. The identity ``round(x) = trunc(2x) - trunc(x)`` needs only
truncation, so a ratio of integers or decimals is rounded from its exact value and does not
depend on the order in which partitions were aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(dollars: str, precision: int = 12) -> Column:
    """Round a double to cents and cast it to ``decimal(precision, 2)``.

    Overflow or NaN fails the job whether or not ANSI mode is enabled.
    """
    cents = f"({dollars}) * 100"
    return F.expr(f"""
        CASE WHEN abs({cents}) >= {10**precision - 0.5}D
             THEN raise_error(concat('Amount does not fit decimal({precision},2): ', {dollars}))
             ELSE CAST(
                 CAST(bigint({cents} * 2) - bigint({cents}) AS DECIMAL({precision}, 0)) * 0.01
                 AS DECIMAL({precision}, 2))
        END
        """)


def to_exact_decimal(rounded_value: str, scale: int = 2) -> Column:
    """Recover the exact decimal from a double already rounded to ``scale`` places."""
    return F.expr(f"CAST({rounded_value} AS DECIMAL({20 + scale}, {scale}))")


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide integers or decimals and round to ``scale`` places; null on division by zero."""
    multiplier = 10**scale
    doubled = f"((({numerator}) * {2 * multiplier}L) DIV nullif({denominator}, 0))"
    return F.expr(f"({doubled} - {doubled} DIV 2) / {multiplier}")


def scale_money(amount: str, numerator: str, denominator: str) -> Column:
    """Multiply an amount by a ratio of integers below 1e36 and round to cents.

    The intermediate product could overflow any decimal type, so this uses long division over the
    amount's digits, accumulating only a quotient and a remainder. Division by zero returns null.
    """
    int_type = "DECIMAL(38, 0)"
    initial_state = f"""named_struct(
        'quotient', CAST(0 AS {int_type}), 'rest', CAST(0 AS {int_type}),
        'above', CAST(abs({numerator}) AS {int_type}),
        'below', CAST(nullif(abs({denominator}), 0) AS {int_type}))"""
    dividend = "(s.rest * 10 + int(digit) * s.above)"
    next_state = f"""named_struct(
        'quotient', s.quotient * 10 + CAST(({dividend} - {dividend} % s.below) / s.below AS {int_type}),
        'rest', {dividend} % s.below, 'above', s.above, 'below', s.below)"""
    digits = f"split(string(CAST(abs({amount}) * 100 AS {int_type})), '')"
    rounded = "s.quotient + int(2 * s.rest >= s.below)"
    cents = f"aggregate({digits}, {initial_state}, (s, digit) -> {next_state}, s -> {rounded})"
    sign = f"int(sign({amount}) * sign({numerator}) * sign({denominator}))"
    return F.expr(f"double({sign} * {cents}) / 100")


def percent(part: str, total: str) -> Column:
    """Return ``100 * part / total`` rounded to one decimal place; null if ``total`` is zero."""
    return rounded_ratio(f"({part}) * 100", total, 1)


def ratio(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio as a double; null on division by zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
