"""Star-schema aggregation: join facts to dimensions and aggregate with minimal shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import Measure
from tillhouse.operators.dimensions import Dimension

Measures = Mapping[str, Measure]


def summarize(
    fact_df: DataFrame,
    *dimensions: Dimension,
    by: Sequence[str] = (),
    where: str | None = None,
    carry: Sequence[str] = (),
    weight: str | None = None,
    **measures: Measure,
) -> DataFrame:
    """Aggregate the named measures per `by` group, or into a single row if `by` is empty.

    Measures use fact columns; `by` may also include dimension attributes. `where` is applied
    after all joins, and `carry` lists the columns it needs from the facts and from any dimension
    but the last. `weight` names a column holding the number of rows each fact represents.

    Facts are pre-aggregated by key before joining a dimension that is too large to broadcast.
    The join then shuffles partial aggregates instead of raw facts, so hot keys cause no skew.
    """
    df, measures = _join_dimensions(
        fact_df, dimensions, [*by, *carry], weighted(measures, weight)
    )
    if where:
        df = df.where(where)
    return df.groupBy(*by).agg(*_build_agg_columns(measures))


def roll_up(
    fact_df: DataFrame,
    *dimensions: Dimension,
    by: Sequence[str],
    weight: str | None = None,
    **measures: Measure,
) -> DataFrame:
    """Aggregate like `summarize` for every prefix of `by`; `level` counts the rolled-up columns.

    The finest grain is aggregated first, so the rollup expands groups rather than raw facts.
    """
    df, measures = _join_dimensions(fact_df, dimensions, by, weighted(measures, weight))
    partial_df, measures = subtotal(df, by, measures)
    level = F.expr("bit_count(grouping_id()) AS level")
    return (
        partial_df.rollup(*by)
        .agg(level, *_build_agg_columns(measures))
        .selectExpr("level", *by, *measures)
    )


def subtotal(
    df: DataFrame, by: Sequence[str], measures: Measures, **final_measures: Measure
) -> tuple[DataFrame, Measures]:
    """Return partial aggregates per `by` group, and the measures rewritten to read from them.

    `final_measures` are fully aggregated in this step, e.g. a group's row count used as a weight.
    """
    aliases: dict[str, str] = {}
    rewritten_measures = {}
    for name, measure in measures.items():
        terms = (
            aliases.setdefault(f"{measure.combine}({term})", f"_{name}_{index}")
            for index, term in enumerate(measure.terms)
        )
        rewritten_measures[name] = replace(measure, terms=tuple(terms))
    partial_aggs = [F.expr(f"{expr} AS {alias}") for expr, alias in aliases.items()]
    return (
        df.groupBy(*by).agg(*partial_aggs, *_build_agg_columns(final_measures)),
        rewritten_measures,
    )


def weighted(measures: Measures, weight: str | None) -> Measures:
    if weight is None:
        return measures
    return {name: measure.weighted(weight) for name, measure in measures.items()}


def _join_dimensions(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    keep_cols: Sequence[str],
    measures: Measures,
) -> tuple[DataFrame, Measures]:
    for index, dimension in enumerate(dimensions):
        remaining_dims = dimensions[index + 1 :]
        # Skip pre-aggregation while two large dimensions' keys remain: it barely reduces the rows.
        if not dimension.small and all(
            d.small or d.key not in df.columns for d in remaining_dims
        ):
            required_cols = {
                *keep_cols,
                dimension.key,
                *(d.key for d in remaining_dims),
            }
            df, measures = subtotal(
                df, [c for c in df.columns if c in required_cols], measures
            )
        df = dimension.attach(df)
    return df, measures


def _build_agg_columns(measures: Measures) -> list[Column]:
    return [
        F.expr(f"{measure.aggregate()} AS {name}") for name, measure in measures.items()
    ]
