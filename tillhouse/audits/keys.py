"""Validate the primary and foreign key constraints that bulk loads do not enforce.

Each check writes its violations to the new directory `target`, or one under `spark.checkpoint.dir`,
and returns a summary that also includes keys with no violations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from tillhouse.audits.counts import count_rows
from tillhouse.functions import (
    Between,
    all_of,
    count,
    filled,
    highest,
    literal,
    lowest,
    satisfies,
    total,
)
from tillhouse.model import RETAIL, ForeignKey, Schema, Table
from tillhouse.operators import literal_rows, project, stack, summarize
from tillhouse.sources import Source, Tables, open_tables
from tillhouse.storage import Location, checkpoint, output_folder, write_and_read_back

_FOREIGN_KEY_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "parent_table": "string",
}


def check_primary_keys(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Count the rows with null or duplicate primary keys in each table.

    The violations table has one row per invalid key, with the key values as JSON.
    """
    source_tables = open_tables(spark, source, schema)
    pk_tables = [table for table in schema.select(tables) if table.primary_key]
    violations_df = write_and_read_back(
        stack(
            _find_primary_key_violations(source_tables.table(table.name), table)
            for table in pk_tables
        ),
        output_folder(spark, target, "primary-key-violations"),
    )
    table_dfs = {(table.name,): source_tables.table(table.name) for table in pk_tables}
    return summarize(
        stack([count_rows(spark, {"table_name": "string"}, table_dfs), violations_df]),
        by=["table_name"],
        row_count=total("row_count"),
        null_key_rows=total("occurrences").where("NOT complete").or_zero(),
        repeated_keys=count().where("complete"),
        surplus_rows=total("occurrences - 1").where("complete").or_zero(),
    )


def check_foreign_keys(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Count the null and orphan rows for each foreign key.

    The violations table has one row per orphan value. Each table is scanned once for all its keys.
    Values within a parent's contiguous key range skip the join, and the rest are pre-aggregated
    before being shuffled for the join with the parent keys.
    """
    source_tables = open_tables(spark, source, schema)
    table_names = {table.name for table in schema.select(tables)}
    foreign_keys = [key for key in schema.foreign_keys if key.table in table_names]
    if not foreign_keys:
        raise ValueError("the tables declare no foreign keys")
    declared_keys_df = _declared(spark, foreign_keys)
    unmatched_df = checkpoint(
        _count_unmatched_values(source_tables, foreign_keys).join(
            declared_keys_df, "key_no"
        )
    )
    orphans_df = unmatched_df.where(filled("value")).select(
        *_FOREIGN_KEY_SCHEMA, "value", "occurrences"
    )
    orphans_df.write.parquet(output_folder(spark, target, "foreign-key-violations"))
    return summarize(
        stack([declared_keys_df, unmatched_df]),
        by=list(_FOREIGN_KEY_SCHEMA),
        null_rows=total("occurrences").where("value IS NULL").or_zero(),
        orphan_rows=total("occurrences").where(filled("value")).or_zero(),
        orphan_keys=count("value"),
    )


def count_orphan_rows(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Count the rows that violate any foreign key as `orphan_rows`, omitting tables with none.

    Writes the same violations table as `check_foreign_keys`. Rows are grouped by their candidate
    orphan values only, and are pre-aggregated on those before any shuffle.
    """
    source_tables = open_tables(spark, source, schema)
    foreign_keys = schema.foreign_keys
    parent_keys_df, references = _build_foreign_key_lookups(source_tables, foreign_keys)

    def select_candidates(table_name: str) -> DataFrame:
        struct_exprs = (
            f"if({in_range} OR {value} IS NULL, NULL, "
            f"struct({key_no} AS key_no, {parent_no} AS parent_no, {value} AS value))"
            for in_range, key_no, parent_no, value in references[table_name]
        )
        valid_conditions = (
            f"{in_range} OR {value} IS NULL"
            for in_range, *_, value in references[table_name]
        )
        candidates_expr = f"array_compact(array({', '.join(struct_exprs)}))"
        candidates_df = source_tables.table(table_name).where(
            f"NOT {all_of(*valid_conditions)}"
        )
        return project(
            candidates_df, table_name=literal(table_name), doubtful=candidates_expr
        )

    groups_df = summarize(
        stack(map(select_candidates, references)),
        by=["table_name", "doubtful"],
        n=count(),
    )
    exploded_df = groups_df.selectExpr("*", "inline(doubtful)")
    orphans_df = checkpoint(
        exploded_df.join(parent_keys_df, ["parent_no", "value"], "left_anti")
    )
    value_counts_df = summarize(
        orphans_df, by=["key_no", "value"], occurrences=total("n")
    )
    violations_df = value_counts_df.join(_declared(spark, foreign_keys), "key_no")
    violations_df.select(*_FOREIGN_KEY_SCHEMA, "value", "occurrences").write.parquet(
        output_folder(spark, target, "foreign-key-violations")
    )
    orphan_groups_df = orphans_df.select("table_name", "doubtful", "n").distinct()
    return summarize(orphan_groups_df, by=["table_name"], orphan_rows=total("n"))


def _declared(spark: SparkSession, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    rows = [
        (key_no, key.table, key.column, key.parent_table)
        for key_no, key in enumerate(foreign_keys)
    ]
    return literal_rows(spark, {"key_no": "int", **_FOREIGN_KEY_SCHEMA}, rows)


def _find_primary_key_violations(df: DataFrame, table: Table) -> DataFrame:
    key_counts_df = project(
        summarize(df, by=table.primary_key, occurrences=count()),
        table_name=literal(table.name),
        key=f"to_json(struct({', '.join(table.primary_key)}), map('ignoreNullFields', 'false'))",
        complete=filled(*table.primary_key),
        occurrences="occurrences",
    )
    return key_counts_df.where("occurrences > 1 OR NOT complete")


def _count_unmatched_values(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count each `value`, including null, with no match in the parent of `foreign_keys[key_no]`."""
    parent_keys_df, references = _build_foreign_key_lookups(tables, foreign_keys)

    def unpivot_candidates(table_name: str) -> DataFrame:
        range_checks = [in_range for in_range, *_ in references[table_name]]
        stack_rows = [
            f"if({in_range}, NULL, {key_no}), {parent_no}, {value}"
            for in_range, key_no, parent_no, value in references[table_name]
        ]
        unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (key_no, parent_no, value)"
        return (
            tables.table(table_name)
            .where(f"{all_of(*range_checks)} IS NOT TRUE")
            .selectExpr(unpivot_expr)
        )

    candidates_df = stack(map(unpivot_candidates, references)).where(filled("key_no"))
    value_counts_df = summarize(
        candidates_df, by=["key_no", "parent_no", "value"], occurrences=count()
    )
    return value_counts_df.join(parent_keys_df, ["parent_no", "value"], "left_anti")


def _build_foreign_key_lookups(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> tuple[DataFrame, dict[str, list]]:
    """Return the parent keys and per-table (range check, key_no, parent_no, value) tuples."""
    parents = list(
        dict.fromkeys((key.parent_table, key.parent_column) for key in foreign_keys)
    )
    parent_keys_df = stack(
        project(tables.table(table_name), parent_no=literal(index), value=f"`{column}`")
        for index, (table_name, column) in enumerate(parents)
    )
    key_ranges = _find_contiguous_key_ranges(parent_keys_df)
    common_type = dict(parent_keys_df.dtypes)["value"]
    references = defaultdict(list)
    for key_no, key in enumerate(foreign_keys):
        parent_no = parents.index((key.parent_table, key.parent_column))
        value = f"`{key.column}`"
        in_range = (
            satisfies(value, key_ranges[parent_no])
            if parent_no in key_ranges
            else "FALSE"
        )
        references[key.table].append(
            (in_range, key_no, parent_no, f"CAST({value} AS {common_type})")
        )
    return parent_keys_df, references


def _find_contiguous_key_ranges(parent_keys_df: DataFrame) -> dict[int, Between]:
    """Return the range of each parent with contiguous integer keys, typical of surrogate keys."""
    if not isinstance(parent_keys_df.schema["value"].dataType, IntegralType):
        return {}
    measures = {"low": lowest("value"), "high": highest("value"), "size": count()}
    key_stats = summarize(
        parent_keys_df.dropna().distinct(), by=["parent_no"], **measures
    ).collect()
    return {
        parent_no: Between(low, high)
        for parent_no, low, high, size in key_stats
        if size == high - low + 1
    }
