"""Division and comparison expressions that avoid divide-by-zero and rounding errors."""

from __future__ import annotations

from fractions import Fraction

_DIGIT_BLOCK = f"{10**18}BD"


def as_money(amount: str) -> str:
    """Cast an amount to the decimal type that all reports use for monetary totals."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def line_amount(expression: str) -> str:
    """Cast a sum or difference of up to ten line-item amounts to DECIMAL(8,2).

    Spark sums decimals with precision up to 8 as longs, several times faster than wider decimals.
    """
    return f"CAST({expression} AS DECIMAL(8,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide amounts or counts, returning a double, or null if the denominator is zero.

    Doubles represent integer cents exactly, so the result is rounded only once.
    """
    return f"try_divide(double(({numerator}) * 100BD), double(({denominator}) * 100BD))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Round the exact quotient half away from zero to two decimals; null on a zero denominator.

    Truncating to three decimal places first avoids double rounding.
    """
    thousandths = f"({numerator}) * 1000BD DIV nullif({denominator}, 0)"
    return as_money(f"({thousandths}) * 0.001")


def compare(left: str, operator: str, factor: float | Fraction, right: str) -> str:
    """Test `left <operator> factor * right` exactly.

    Both sides are scaled by integers. Spark rounds one side when it compares wide decimals
    of different scales, so `left` and `right` must have the same scale.
    """
    fraction = Fraction(str(factor))
    return f"({left}) * {fraction.denominator}BD {operator} ({right}) * {fraction.numerator}BD"


def grew_faster(growth: tuple[str, str], other: tuple[str, str]) -> str:
    """Test that two (before, after) pairs start above 0 and the first grew by a larger factor."""
    (before, after), (other_before, other_after) = growth, other
    is_faster = f"{after} * {other_before} > {other_after} * {before}"
    return f"({before} > 0 AND {other_before} > 0 AND {is_faster})"


def quotient_key(numerator: str, denominator: str) -> str:
    """Build a sort key that orders quotients exactly; null if the quotient is null.

    Distinct quotients can round to the same double. The key uses long division to get the integer
    part and 36 decimals, enough to distinguish quotients with denominators of up to 18 digits.
    """
    dividend, divisor = (
        f"CAST({operand} AS DECIMAL(20,2))" for operand in (numerator, denominator)
    )
    digit_blocks = []
    for _ in range(3):
        digit_blocks.append(f"{dividend} DIV {divisor}")
        dividend = f"{dividend} % {divisor} * {_DIGIT_BLOCK}"
    is_defined = f"({numerator}) IS NOT NULL AND ({denominator}) <> 0"
    return f"CASE WHEN {is_defined} THEN array({', '.join(digit_blocks)}) END"
