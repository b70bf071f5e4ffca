"""Federated jobs that register, reconcile and report across multiple sources.

`sources` is a list of source configs, or a JSON or YAML file containing one. If it is a directory
of tables instead, the job runs on three mock sources that each expose those tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.copies import COPY_SUFFIX
from tillhouse.audits.counts import count_rows
from tillhouse.configuration import is_configuration
from tillhouse.functions import count, literal, row_hash, total
from tillhouse.model import RETAIL, Schema
from tillhouse.operators import literal_rows, project, stack, summarize
from tillhouse.plans.placement import CatalogSchemas, Placement
from tillhouse.reports.channels import channel_category_revenue
from tillhouse.session import run_concurrently
from tillhouse.sources.registry import (
    SourceConfig,
    has_persistent_catalog,
    read_sources,
    register,
    build_mock_sources,
)
from tillhouse.storage import Location, output_folder

log = logging.getLogger(__name__)

Sources = Location | Sequence[SourceConfig]

DEFAULT_SCHEMA = "public"

_REGISTERED_TABLE_COLUMNS = {"source_name": "string", "table_name": "string"}


def register_sources(
    spark: SparkSession, sources: Sources, *, schema: Schema = RETAIL
) -> DataFrame:
    """Register every source's tables and return each registered table's row and column counts."""
    if not has_persistent_catalog(spark):
        log.warning(
            "this session's catalog is kept in memory, so the names end with the process;"
            " configure a metastore, or give later commands the same list of sources"
        )
    tables = _registered_tables(spark, sources, schema)
    labeled_tables = {
        (*table_key, len(df.columns)): df for table_key, df in tables.items()
    }
    counts_df = count_rows(
        spark, {**_REGISTERED_TABLE_COLUMNS, "column_count": "int"}, labeled_tables
    )
    return counts_df.select(*_REGISTERED_TABLE_COLUMNS, "row_count", "column_count")


def reconcile_sources(
    spark: SparkSession, sources: Sources, *, schema: Schema = RETAIL
) -> DataFrame:
    """Check whether each source's copy of a table matches the first source that has the table.

    A placement is only safe while the copies match. Each is reduced to a row count and a sum of row
    hashes. This checksum ignores row order, detects duplicates and avoids shuffling the rows.
    For a directory, its `<name>_copy` tables are also compared, as the source `stored_copies`.
    """
    tables = _registered_tables(spark, sources, schema, COPY_SUFFIX)
    indexed_keys = [(index, *table_key) for index, table_key in enumerate(tables)]
    copies_df = literal_rows(
        spark, {"number": "int", **_REGISTERED_TABLE_COLUMNS}, indexed_keys
    )
    hash_dfs = (
        project(df, number=literal(index), hash=row_hash(dict(df.dtypes)))
        for index, df in enumerate(tables.values())
    )
    checksums_df = summarize(
        stack([copies_df.select("number"), *hash_dfs]),
        by=["number"],
        row_count=count("hash"),
        # Sums of 20-bit chunks cannot overflow below 2**43 rows.
        **{
            f"sum_{bit}": total(f"shiftright(hash, {bit}) & {2**20 - 1}")
            for bit in (0, 20, 40)
        },
    )
    checksum = "struct(row_count, sum_0, sum_20, sum_40)"
    matches_first = (
        f"{checksum} = first({checksum}) OVER (PARTITION BY table_name ORDER BY number)"
    )
    return project(
        checksums_df.join(copies_df, "number"),
        *_REGISTERED_TABLE_COLUMNS,
        "row_count",
        agrees=matches_first,
    )


def federated_channel_report(
    spark: SparkSession,
    sources: Sources,
    target: Location | None = None,
    *,
    mapping: CatalogSchemas | Location | None = None,
    seed: int = 0,
) -> DataFrame:
    """Report line counts and revenue by channel, year and category across federated sources.

    Each table reference reads from a random source, recorded in the new directory `target`.
    """
    placement = federate(spark, sources, mapping=mapping, seed=seed)
    report_df = channel_category_revenue(spark, placement)
    placement.record().write.parquet(output_folder(spark, target, "placement"))
    return report_df


def federate(
    spark: SparkSession,
    sources: Sources,
    *,
    mapping: CatalogSchemas | Location | None = None,
    seed: int = 0,
    schema: Schema = RETAIL,
) -> Placement:
    """Register the sources and return a placement over those in `mapping` (all by default)."""
    configs = resolve_source_configs(spark, sources, schema)
    run_concurrently(spark, lambda config: register(spark, config, schema), configs)
    default_mapping = {config.name: [DEFAULT_SCHEMA] for config in configs}
    return Placement(
        spark, default_mapping if mapping is None else mapping, seed, schema
    )


def resolve_source_configs(
    spark: SparkSession, sources: Sources, schema: Schema, copy_suffix: str = ""
) -> list[SourceConfig]:
    if not isinstance(sources, Location):
        return list(sources)
    if is_configuration(sources):
        return read_sources(sources)
    return build_mock_sources(spark, sources, schema, copy_suffix)


def _registered_tables(
    spark: SparkSession, sources: Sources, schema: Schema, copy_suffix: str = ""
) -> dict[tuple[str, str], DataFrame]:
    def register_tables(config: SourceConfig) -> dict[tuple[str, str], DataFrame]:
        namespace = register(spark, config, schema)
        return {(config.name, name): namespace.table(name) for name in config.tables}

    configs = resolve_source_configs(spark, sources, schema, copy_suffix)
    tables_per_source = run_concurrently(spark, register_tables, configs)
    return {
        table_key: df
        for tables in tables_per_source
        for table_key, df in tables.items()
    }
