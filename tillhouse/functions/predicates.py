"""SQL predicates built from report parameters."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import Any, NamedTuple

# The brace is escaped because Spark substitutes `${name}` before parsing.
_ESCAPES = str.maketrans({character: "\\" + character for character in "\\'{"})


class Between(NamedTuple):
    """An inclusive range of values."""

    low: Any
    high: Any


def literal(value: Any) -> str:
    """Format a Python value as a SQL literal; floats become exact decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int | float | Decimal):
        return format(Decimal(str(value)), "f")
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"{value!r} has no SQL literal")


def satisfies(expression: str, expected: Any) -> str:
    """Test an expression against one value, a list of values or a `Between`."""
    if isinstance(expected, Between):
        return f"({expression} >= {literal(expected.low)} AND {expression} <= {literal(expected.high)})"
    if isinstance(expected, list | tuple):
        return (
            f"{expression} IN ({', '.join(map(literal, expected))})"
            if expected
            else "FALSE"
        )
    return f"{expression} = {literal(expected)}"


def matching(**filters: Any) -> str:
    """Test several columns at once: `matching(d_year=2000, d_moy=Between(4, 7))`."""
    return all_of(*(satisfies(column, value) for column, value in filters.items()))


def filled(*expressions: str) -> str:
    return all_of(*(f"{expression} IS NOT NULL" for expression in expressions))


def all_of(*conditions: str) -> str:
    return _combine_conditions(conditions, "AND") if conditions else "TRUE"


def any_of(*conditions: str) -> str:
    return _combine_conditions(conditions, "OR") if conditions else "FALSE"


def _combine_conditions(conditions: tuple[str, ...], operator: str) -> str:
    if len(conditions) == 1:
        return f"({conditions[0]})"
    return (
        "(" + f" {operator} ".join(f"({condition})" for condition in conditions) + ")"
    )
