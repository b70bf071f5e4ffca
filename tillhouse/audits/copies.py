"""Compare two copies of a table by primary key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import highest, literal, lowest, row_hash, total
from tillhouse.model import RETAIL, Schema, Table
from tillhouse.operators import extend, project, stack, summarize, thin
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, open_tables
from tillhouse.storage import Location, checkpoint, output_folder, write_and_read_back

COPY_SUFFIX = "_copy"


def diff_table_copies(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    other: Source | None = None,
    tables: Iterable[str] | None = None,
    schema: Schema = RETAIL,
) -> DataFrame:
    """Return the primary keys whose rows differ between a table and its copy.

    The copy is the table of the same name in `other` if given, or `<name>_copy` in the source. A
    key's `kind` is `lost` if the copy only has missing rows, `added` if it only has extra rows, and
    otherwise `changed`, with `columns` listing the columns that differ. Duplicate rows are counted
    and comparisons are null-safe. The result is written to the new folder `target`.
    """
    originals = open_tables(spark, source, schema)
    copies, suffix = (
        (open_tables(spark, other, schema), "") if other else (originals, COPY_SUFFIX)
    )
    selected_tables = [
        table
        for table in schema.select(tables)
        if tables or (table.primary_key and copies.has(table.name + suffix))
    ]
    if not selected_tables:
        raise LookupError("no table has a copy to compare it with")

    def compare_table(table: Table) -> DataFrame:
        return _diff_tables(
            originals.table(table.name), copies.table(table.name + suffix), table
        )

    diff_df = stack(run_concurrently(spark, compare_table, selected_tables))
    return write_and_read_back(diff_df, output_folder(spark, target, "diff"))


def _diff_tables(original_df: DataFrame, copy_df: DataFrame, table: Table) -> DataFrame:
    """Find differing keys by shuffling two hashes per row, then full rows for only those keys."""
    key_columns = list(table.primary_key)
    value_columns = [name for name in table.columns if name not in key_columns]
    signed_df = stack(
        project(
            df, *table.columns, _sign=sign, _key=f"xxhash64({', '.join(key_columns)})"
        )
        for df, sign in ((original_df, "1"), (copy_df.to(original_df.schema), "-1"))
    )
    hashed_df = extend(signed_df, _row=row_hash(table.columns))
    hash_deltas_df = summarize(hashed_df, by=["_key", "_row"], surplus=total("_sign"))
    candidate_keys_df = checkpoint(hash_deltas_df.where("surplus <> 0").select("_key"))
    row_deltas_df = summarize(
        thin(signed_df, candidate_keys_df, ["_key"]),
        by=[*key_columns, *value_columns],
        surplus=total("_sign"),
    )
    min_max_hashes = {
        f"{agg_func.__name__}_{name}": agg_func(row_hash({name: table.columns[name]}))
        for name in value_columns
        for agg_func in (lowest, highest)
    }
    key_diffs_df = summarize(
        row_deltas_df.where("surplus <> 0"),
        by=key_columns,
        lost_rows=total("greatest(surplus, 0)"),
        added_rows=total("greatest(-surplus, 0)"),
        **min_max_hashes,
    )
    changed_column_exprs = (
        f"if(lowest_{name} <> highest_{name}, {literal(name)}, NULL)"
        for name in value_columns
    )
    return project(
        key_diffs_df,
        table_name=literal(table.name),
        key=f"to_json(struct({', '.join(key_columns)}), map('ignoreNullFields', 'false'))",
        kind="CASE 0 WHEN added_rows THEN 'lost' WHEN lost_rows THEN 'added' ELSE 'changed' END",
        lost_rows="lost_rows",
        added_rows="added_rows",
        columns=f"concat_ws(',', array({', '.join(changed_column_exprs)}))",
    )
