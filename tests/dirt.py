"""Generate a copy of the sample tables with synthetic data quality issues."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.support import TABLES


def write_dirty_copy(source_dir: Path, output_dir: Path, seed: int = 7) -> Path:
    """Copy the tables, corrupting nullable columns and adding duplicate fact rows and a hot key."""
    rng = np.random.default_rng(seed)
    for name, table in TABLES.items():
        # Deduplicate before corrupting so that rows with the same key remain identical.
        source_rows = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_rows.group_by(
            source_rows.column_names, use_threads=False
        ).aggregate([])
        rows = pa.table(
            {
                column: (
                    values if column in table.required else _corrupt_values(values, rng)
                )
                for column, values in zip(rows.column_names, rows.columns, strict=True)
            }
        )
        rows = pa.table(
            {
                column: _spread_order_numbers(column, rows[column])
                for column in rows.column_names
            }
        )
        indices = np.arange(len(rows))
        if len(table.primary_key) > 1:
            duplicates = rng.choice(indices, len(rows) // 20)
            indices = np.concatenate(
                [indices, duplicates, np.full(len(rows) // 10, duplicates[0])]
            )
        pq.write_table(
            rows.take(rng.permutation(indices)), output_dir / f"{name}.parquet"
        )
    return output_dir


def _spread_order_numbers(column: str, values: pa.ChunkedArray) -> pa.ChunkedArray:
    """Scale order and ticket numbers to simulate the key range of a much larger table."""
    is_order_number = column.endswith(("_order_number", "_ticket_number"))
    return pc.multiply(values, 500) if is_order_number else values


def _corrupt_values(
    values: pa.ChunkedArray, rng: np.random.Generator
) -> pa.ChunkedArray:
    replacements = [
        pa.scalar(None, values.type),
        values.take(rng.permutation(len(values))),
    ]
    if pa.types.is_decimal(values.type) or pa.types.is_int32(values.type):
        replacements += [pa.scalar(0, values.type), pc.negate(values)]
    for replacement in replacements:
        values = pc.if_else(rng.random(len(values)) < 0.01, replacement, values)
    return values
