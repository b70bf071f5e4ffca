"""Column profiling for checking newly imported tables before reporting on them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import literal
from tillhouse.model import RETAIL, Schema
from tillhouse.operators import stack
from tillhouse.sources import Source, open_tables
from tillhouse.storage import Location, output_folder, write_and_read_back

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def collect_column_statistics(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Compute row, null and approximate distinct counts, plus min/max or max length, per column.

    The result is written to the new directory `target` for later runs. Each table is scanned once,
    and each task shuffles only one row of counts and fixed-size sketches.
    """
    source_tables = open_tables(spark, source, schema)
    profiles = (
        _profile_columns(source_tables.table(table.name), table.name)
        for table in schema.select(tables)
    )
    return write_and_read_back(
        stack(profiles), output_folder(spark, target, "statistics")
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    def build_stats_expr(name: str, sql_type: str) -> str:
        column = f"`{name}`"
        is_string = sql_type == "string"
        # Hash first so that one sketch function supports every data type and counts empty strings.
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        )
        stats = {
            "table_name": literal(table_name),
            "column_name": literal(name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "approx_distinct": f"nvl(hll_sketch_estimate({sketch}), 0)",
            "min_value": "string(NULL)" if is_string else f"string(min({column}))",
            "max_value": "string(NULL)" if is_string else f"string(max({column}))",
            "max_length": f"max(length({column}))" if is_string else "int(NULL)",
        }
        return f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in stats.items())})"

    stats_exprs = ", ".join(build_stats_expr(*column) for column in df.dtypes)
    return df.selectExpr(f"array({stats_exprs}) AS profile").selectExpr(
        "inline(profile)"
    )
