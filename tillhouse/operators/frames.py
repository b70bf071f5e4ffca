"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions import literal


def project(rows: DataFrame, *columns: str, **exprs: str) -> DataFrame:
    """Select `columns`, followed by named SQL expressions."""
    return rows.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def extend(rows: DataFrame, **exprs: str) -> DataFrame:
    """Append columns given as SQL expressions."""
    return project(rows, "*", **exprs)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(frames)
    if len(dfs) < 2:
        return dfs[0]
    # Each union reanalyzes its inputs, so build a balanced tree to avoid quadratic analysis time.
    middle = len(dfs) // 2
    return stack(dfs[:middle]).unionByName(
        stack(dfs[middle:]), allowMissingColumns=True
    )


def top(rows: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows in order, nulls lowest, via per-task top-N (no full sort)."""
    return rows.orderBy(*order_by).limit(limit)


def literal_rows(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a small DataFrame from SQL literals, with a known size and no Python worker."""
    row_literals = [f"({', '.join(map(literal, row))})" for row in rows]
    values = ", ".join(row_literals) or f"({', '.join('NULL' for _ in columns)})"
    casts = (
        f"CAST(col{position} AS {sql_type}) AS `{name}`"
        for position, (name, sql_type) in enumerate(columns.items(), 1)
    )
    return spark.sql(
        f"SELECT {', '.join(casts)} FROM VALUES {values} LIMIT {len(row_literals)}"
    )
