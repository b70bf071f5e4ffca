"""Joins from facts to dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions import Between, all_of, satisfies
from tillhouse.operators.broadcasting import fits_broadcast, prevent_broadcast

# Longer IN lists cost more in query planning than they save.
MAX_LISTED_DAYS = 400
# The month of `date_sk` as yyyyMM (e.g. 200103), on calendar rows and month-partitioned facts.
MONTH = "_month"


@dataclass(frozen=True)
class Dimension:
    """A filtered and projected dimension table, ready to be joined to facts.

    `rows` is unique on `key`, which has the same name as the fact table's foreign key. A dimension
    that passed the size check is `small` and is broadcast. Any other uses a shuffle join, where
    adaptive execution splits skewed partitions.
    """

    rows: DataFrame
    key: str
    small: bool
    required: bool = True

    @staticmethod
    def of(df: DataFrame, key: str, max_bytes: int | None = None) -> Dimension:
        return Dimension(df, key, fits_broadcast(df, max_bytes))

    def via(self, key: str) -> Dimension:
        """Return a role-playing copy of the dimension that joins on the fact column `key`."""
        return replace(self, rows=self.rows.withColumnRenamed(self.key, key), key=key)

    def optional(self) -> Dimension:
        """Return a copy that is left-joined, keeping unmatched facts with null attributes."""
        return replace(self, required=False)

    def refine(self, transform: Callable[[DataFrame], DataFrame]) -> Dimension:
        """Filter or flag rows. `transform` must not add rows, so the size check stays valid."""
        return replace(self, rows=transform(self.rows))

    def keys(self) -> Dimension:
        """Return a key-only copy of the dimension for use as a filter."""
        return replace(self, rows=self.rows.select(self.key))

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.rows.columns if column != self.key]

    @property
    def only_filters(self) -> bool:
        return self.required and not self.attributes

    def attach(self, fact_df: DataFrame) -> DataFrame:
        join_type = "inner" if self.required else "left"
        if not self.small:
            # Avoid a semi join: Catalyst would push it, and its shuffle, ahead of cheaper filters.
            return fact_df.join(prevent_broadcast(self.rows), self.key, join_type)
        dim_df = broadcast(self.rows)
        return fact_df.join(
            dim_df, self.key, "left_semi" if self.only_filters else join_type
        )


@dataclass(frozen=True, kw_only=True)
class Period(Dimension):
    """A date dimension whose keys, `days`, are pushed down as a filter on the facts.

    The filter prunes partitions, Parquet row groups and JDBC reads. It replaces the join when it
    matches the days exactly and no date attributes are needed.
    """

    days: Sequence[int]
    months: Sequence[int] | None = None

    @staticmethod
    def of(df: DataFrame, key: str, max_bytes: int | None = None) -> Dimension:
        """Collect the date keys if they pass the size check; otherwise return a plain dimension."""
        dim_df = df.drop(MONTH)
        has_month = MONTH in df.columns
        if not fits_broadcast(df, max_bytes):
            return Dimension(dim_df, key, small=False)
        days = df.select(key, *[MONTH] * has_month).collect()
        months = sorted({day[MONTH] for day in days}) if has_month else None
        return Period(
            dim_df,
            key,
            small=True,
            days=sorted(day[key] for day in days),
            months=months,
        )

    def via(self, key: str) -> Dimension:
        return replace(
            super().via(key), months=self.months if key == self.key else None
        )

    def attach(self, fact_df: DataFrame) -> DataFrame:
        if not self.required:
            return super().attach(fact_df)
        if self.months is not None and MONTH in fact_df.columns:
            # The month is null for facts unioned in from a table without a month column.
            fact_df = fact_df.where(
                f"{MONTH} IS NULL OR {satisfies(MONTH, self.months)}"
            )
        key_range = Between(min(self.days, default=0), max(self.days, default=0))
        use_in_list = len(self.days) <= MAX_LISTED_DAYS
        # One outlier key defeats a row group's min/max statistics, but Parquet can still apply
        # dictionary filtering to an IN list.
        conditions = [key_range, self.days] if use_in_list else [key_range]
        fact_df = fact_df.where(
            all_of(*(satisfies(self.key, cond) for cond in conditions))
        )
        is_exact = use_in_list or len(self.days) == key_range.high - key_range.low + 1
        return fact_df if is_exact and self.only_filters else super().attach(fact_df)


def lookup(fact_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Join the dimensions in the order given; list small and selective ones first."""
    for dimension in dimensions:
        fact_df = dimension.attach(fact_df)
    return fact_df


def narrow(fact_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Prefilter facts for a later `lookup`, using only broadcast dimensions to avoid a shuffle."""
    return lookup(
        fact_df, *(dimension.keys() for dimension in dimensions if dimension.small)
    )
