"""Measures that support partial aggregation.

A `Measure` is a formula over sums, minima or maxima. These are associative, so the same measure
can be pre-aggregated before a join, then re-aggregated after it and at every level of a rollup,
without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from tillhouse.functions.arithmetic import as_money, compare, quotient_key, ratio
from tillhouse.functions.predicates import Between, satisfies


@dataclass(frozen=True)
class Measure:
    """An aggregate that reduces per-row `terms` with `combine`, then applies `formula`."""

    terms: tuple[str, ...]
    formula: Callable[..., str] = str
    combine: str = "sum"

    def where(self, condition: str) -> Measure:
        """Restrict the measure to rows that match `condition`."""
        return replace(
            self, terms=tuple(f"if({condition}, {term}, NULL)" for term in self.terms)
        )

    def weighted(self, weight: str) -> Measure:
        """Weight the measure as if each row occurred `weight` times."""
        if self.combine != "sum":
            return self
        return replace(self, terms=tuple(f"({term}) * {weight}" for term in self.terms))

    def or_zero(self) -> Measure:
        """Coalesce a null result to 0."""
        return replace(
            self, formula=lambda *aggs: f"coalesce({self.formula(*aggs)}, 0)"
        )

    def aggregate(self) -> str:
        return self.formula(*(f"{self.combine}({term})" for term in self.terms))


def total(value: str) -> Measure:
    """Sum the non-null values; null if there are none."""
    return Measure((value,))


def money(amount: str) -> Measure:
    """Sum like `total` and cast the result to the monetary type."""
    return Measure((amount,), as_money)


def worth(quantity: str, price: str) -> Measure:
    """Sum quantity times price as a monetary total, using integer cents to avoid wide decimals."""
    return Measure(
        (f"({quantity}) * bigint({price} * 100)",),
        lambda cents: as_money(f"{cents} * 0.01"),
    )


def count(value: str | None = None) -> Measure:
    """Count all rows or, if `value` is given, the rows where it is not null."""
    return total(_non_null_indicator(value) if value else "1").or_zero()


def lowest(value: str) -> Measure:
    return Measure((value,), combine="min")


def highest(value: str) -> Measure:
    return Measure((value,), combine="max")


def occurs(condition: str) -> Measure:
    """Test whether any row matches `condition`."""
    return highest(f"({condition}) IS TRUE")


def presence(*channels: str) -> dict[str, Measure]:
    """Build per-group `in_<channel>` flags so that set operations can run as aggregations."""
    return {
        f"in_{channel}": occurs(satisfies("channel", channel)) for channel in channels
    }


def mean(value: str) -> Measure:
    """Compute the mean as a double from an exact sum, since `avg` would round decimals."""
    return Measure((value, _non_null_indicator(value)), ratio)


def mean_key(value: str) -> Measure:
    """Build a sort key that orders by the exact mean."""
    return Measure((value, _non_null_indicator(value)), quotient_key)


def moments(value: str) -> Measure:
    """Build a struct of the exact count `n`, `total` and sum of `squares` of an integer column."""

    def build_struct(n: str, sum_expr: str, sum_squares: str) -> str:
        decimal_sum = f"CAST({sum_expr} AS DECIMAL(20,0))"
        return f"named_struct('n', coalesce({n}, 0), 'total', {decimal_sum}, 'squares', {sum_squares})"

    square = f"CAST(bigint({value}) * {value} AS DECIMAL(20,0))"
    return Measure((_non_null_indicator(value), value, square), build_struct)


def average(moments_col: str) -> str:
    """Compute the mean from a `moments` column."""
    return ratio(f"{moments_col}.total", f"{moments_col}.n")


def stddev(moments_col: str) -> str:
    """Compute the sample standard deviation from a `moments` column; null if n < 2."""
    return f"sqrt(try_divide({_variance_numerator(moments_col)}, double({moments_col}.n) * ({moments_col}.n - 1)))"


def variation(moments_col: str) -> str:
    """Compute the coefficient of variation (stddev / mean) from a `moments` column."""
    return f"try_divide({stddev(moments_col)}, {average(moments_col)})"


def variation_exceeds(moments_col: str, threshold: float) -> str:
    """Test whether `variation` exceeds a positive `threshold`, using integer arithmetic."""
    scaled_squared_sum = (
        f"{moments_col}.total * {moments_col}.total * ({moments_col}.n - 1)"
    )
    exceeds = compare(
        f"({_variance_numerator(moments_col)}) * {moments_col}.n",
        ">",
        Fraction(str(threshold)) ** 2,
        scaled_squared_sum,
    )
    return f"({moments_col}.total > 0 AND {exceeds})"


def delay_buckets(days: str) -> dict[str, Measure]:
    """Count rows in 30-day delay buckets; negative delays fall into the first bucket."""
    buckets = {
        "days_30": f"{days} <= 30",
        "days_31_60": satisfies(days, Between(31, 60)),
        "days_61_90": satisfies(days, Between(61, 90)),
        "days_91_120": satisfies(days, Between(91, 120)),
        "days_over_120": f"{days} > 120",
    }
    return {name: count().where(condition) for name, condition in buckets.items()}


def _non_null_indicator(value: str) -> str:
    return f"int(isnotnull({value}))"


def _variance_numerator(moments_col: str) -> str:
    """Compute the sample variance times n(n - 1), which is an integer."""
    return f"{moments_col}.squares * {moments_col}.n - {moments_col}.total * {moments_col}.total"
