"""Validate deliveries without loading them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import any_of, literal, matching
from tillhouse.loading.parsing import fault
from tillhouse.model import RETAIL, Schema
from tillhouse.operators import project
from tillhouse.sources import Source
from tillhouse.sources.deliveries import (
    LINE_KEY,
    get_invalid_lines,
    open_deliveries,
    table_paths,
)
from tillhouse.storage import Location, output_folder, write_and_read_back

DELIVERED_TABLES = ("store_sales", "inventory", "item", "customer_address")


def quarantine_bad_lines(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    tables: Iterable[str] | None = DELIVERED_TABLES,
    schema: Schema = RETAIL,
    escaped: bool = False,
) -> DataFrame:
    """Write each invalid line of the tables' chunk and combined files to the new folder `target`.

    Returns those lines, unchanged, with their provenance and the reason and column of the first
    error. All tables are validated in one pass, and only invalid lines are shuffled.
    """
    selected_tables = schema.select(tables, escaped)
    paths = {
        t.name: table_paths(t.name, chunks) + table_paths(t.name, None)
        for t in selected_tables
    }
    path_filters = {name: matching(file_path=files) for name, files in paths.items()}
    name_cases = " ".join(
        f"WHEN {path_filters[t.name]} THEN {literal(t.name)}" for t in selected_tables
    )
    error_cases = " ".join(
        f"WHEN {path_filters[t.name]} THEN {fault(t)}" for t in selected_tables
    )
    with open_deliveries(spark, source) as deliveries:
        lines = deliveries.lines(any_of(*path_filters.values()))
        table_lines = project(
            lines, *LINE_KEY, table_name=f"CASE {name_cases} END", line="line"
        )
        invalid_lines = get_invalid_lines(table_lines, f"CASE {error_cases} END")
        return write_and_read_back(
            invalid_lines, output_folder(spark, target, "quarantine")
        )
