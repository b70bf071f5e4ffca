"""Parquet target tables that loads append to, and the audit records for each load."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import matching
from tillhouse.model import Table, column_list
from tillhouse.operators import literal_rows
from tillhouse.storage import (
    Location,
    Storage,
    escape_glob,
    folder_path,
    write_and_read_back,
)

_FILE_COLUMNS = {"batch_id": "bigint", "file_path": "string"}
_LINE_KEY_COLUMNS = {**_FILE_COLUMNS, "line_no": "bigint"}
_LOAD_ID = {"load_id": "bigint"}
# Audit records compacted into a later load's folder retain their original load ID.
_FIRST_LOAD_ID = {"first_load_id": "bigint"}
_ROWS = "parquet"
_MERGING = "merging"
_RETIRED = "retired"

MAX_LOADS = 32

# Source of each row; null for the rows that a table was created with.
PROVENANCE_COLUMNS = {**_LINE_KEY_COLUMNS, "repaired": "boolean"}

REJECTED = Table(
    "rejected",
    {
        **_LINE_KEY_COLUMNS,
        "reason": "string",
        "column_name": "string",
        "line": "string",
    },
)
FILES = Table(
    "files",
    {
        **_FILE_COLUMNS,
        "status": "string",
        "line_count": "bigint",
        "bad_lines": "bigint",
        "rows_loaded": "bigint",
        "repeats": "boolean",
        "checksum": "bigint",
        "stamp": "string",
    },
)


class TargetTable:
    """A table at `<location>/<name>.parquet` with one `load_id=N` partition per load.

    A load writes its audit records, such as `<name>.rejected/load_id=N`, and then commits its rows
    with a single rename. Audit records become visible only after that commit, so an interrupted
    load has no effect and can safely be retried.

    `compact` keeps the number of partitions bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        table: Table,
        provenance: Mapping[str, str] = PROVENANCE_COLUMNS,
    ):
        self.spark, self.table = spark, table
        self.columns = {**table.columns, **provenance}
        self._location = folder_path(location)
        self._storage = Storage(spark)

    def folder(self, suffix: str = _ROWS) -> str:
        return f"{self._location}/{self.table.name}.{suffix}"

    def loads(self) -> list[int]:
        """Return the committed load IDs, oldest first; the first one created the table."""
        folders = self._storage.glob(self.folder(), "load_id=*")
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def create_if_absent(self, df: DataFrame | None = None) -> bool:
        """Create the table if absent, empty or as a copy of `df`; return whether it was created."""
        self._finish_merging()
        if self.loads():
            return False
        if self._storage.glob(self.folder(), "[^_.]*") or self._storage.is_file(
            self.folder()
        ):
            raise FileExistsError(
                f"{self.folder()} holds data that no load has written"
            )
        with self.loading() as load:
            initial_df = (
                literal_rows(self.spark, self.table.columns) if df is None else df
            )
            load.write_rows(initial_df, keep_order=True)
        return True

    def rows(self) -> DataFrame:
        """Return the table's rows with their provenance and `load_id`."""
        return self._read(self.folder(), self.columns)

    def records(self, audit_table: Table) -> DataFrame:
        """Return the `audit_table` records from all committed loads, with their `load_id`."""
        if not self._storage.exists(self.folder(audit_table.name)):
            return literal_rows(self.spark, {**audit_table.columns, **_LOAD_ID})
        return self._records(audit_table, self.loads())

    @contextmanager
    def loading(self) -> Iterator[Load]:
        """Yield a load that commits atomically if the block writes rows and exits normally."""
        self._finish_merging()
        existing_ids = self.loads()
        load_id = max(
            time.time_ns() // 1000,
            *(existing_id + 1 for existing_id in existing_ids),
            0,
        )
        with self._storage.publishing(
            f"{self.folder()}/load_id={load_id}"
        ) as staging_path:
            yield Load(self, load_id, staging_path)
            if self.loads() != existing_ids:
                raise RuntimeError(
                    f"another job loaded {self.table.name} meanwhile; run again"
                )

    def compact(
        self,
        max_loads: int = MAX_LOADS,
        order: Sequence[str] | None = None,
        outdated: Sequence[Table] = (),
    ) -> None:
        """If there are more than `max_loads` loads, merge recent small ones, except the newest.

        Rows are sorted by `order` (the date key by default), and their rejected lines and file
        records are preserved. Records in `outdated` tables matter only for the newest load and are
        not carried over. The merged load is staged with a rename log, so the next writer completes
        an interrupted compaction. Replaced folders move to `<name>.retired`, which is never read.
        """
        self._finish_merging()
        if len(load_ids := self.loads()) <= max(max_loads, 2):
            return
        merge_ids = self._recent_small(
            load_ids[:-1], at_least=len(load_ids) - max_loads * 3 // 4
        )
        if order is None:
            order = [self.table.date_key] if self.table.date_key else []
        merge_path = self.folder(_MERGING)
        retired_path = f"{self.folder(_RETIRED)}/{time.time_ns()}"
        with self._storage.publishing(merge_path) as staging_path:
            suffixes = self._write_merged(merge_ids, order, staging_path)
            renames = [
                (
                    f"{self.folder(suffix)}/{partition}",
                    f"{retired_path}/{suffix}/{partition}",
                )
                for suffix in (*suffixes, *(table.name for table in outdated))
                for partition in (f"load_id={load_id}" for load_id in merge_ids)
                if self._storage.exists(f"{self.folder(suffix)}/{partition}")
            ]
            renames += [
                (f"{merge_path}/{s}", f"{self.folder(s)}/load_id={merge_ids[-1]}")
                for s in suffixes
            ]
            renames.append((merge_path, f"{retired_path}/{_MERGING}"))
            relative_renames = [
                [path.removeprefix(self._location) for path in pair] for pair in renames
            ]
            self._storage.write_bytes(
                f"{staging_path}/renames.json", json.dumps(relative_renames).encode()
            )
        self._finish_merging()

    def _write_merged(
        self, load_ids: list[int], order: Sequence[str], folder: str
    ) -> list[str]:
        """Write the loads' rows and audit tables to separate subfolders, and return their names."""
        df = self.rows().where(matching(load_id=load_ids)).drop("load_id")
        merged_dfs = {_ROWS: df.sortWithinPartitions(*order) if order else df}
        for audit_table in (REJECTED, FILES):
            if self._storage.exists(self.folder(audit_table.name)):
                audit_df = self._records(audit_table, load_ids)
                merged_dfs[audit_table.name] = audit_df.withColumnRenamed(
                    "load_id", "first_load_id"
                )
        for name, merged_df in merged_dfs.items():
            write_and_read_back(merged_df, f"{folder}/{name}")
        return list(merged_dfs)

    def _records(self, audit_table: Table, load_ids: list[int]) -> DataFrame:
        audit_df = self._read(
            self.folder(audit_table.name), {**audit_table.columns, **_FIRST_LOAD_ID}
        )
        filtered_df = audit_df.where(matching(load_id=load_ids))
        return filtered_df.selectExpr(
            *audit_table.columns, "nvl(first_load_id, load_id) AS load_id"
        )

    def _recent_small(self, load_ids: list[int], at_least: int) -> list[int]:
        """Select the most recent loads for compaction.

        Once the minimum count is reached, stop before a load larger than all selected loads
        combined, to limit write amplification.
        """
        selected_ids, total_size = [], 0
        for load_id in reversed(load_ids):
            size = self._storage.size(f"{self.folder()}/load_id={load_id}")
            if len(selected_ids) >= max(at_least, 2) and size > total_size:
                break
            selected_ids.insert(0, load_id)
            total_size += size
        return selected_ids

    def _finish_merging(self) -> None:
        if self._storage.exists(merge_path := self.folder(_MERGING)):
            for pair in json.loads(
                self._storage.read_bytes(f"{merge_path}/renames.json")
            ):
                old_path, new_path = (self._location + path for path in pair)
                if self._storage.exists(old_path) and not self._storage.exists(
                    new_path
                ):
                    self._storage.rename(old_path, new_path)

    def _read(self, folder: str, columns: Mapping[str, str]) -> DataFrame:
        if self._storage.exists(self.folder(_MERGING)):
            raise RuntimeError(
                f"{self.table.name} is being compacted; wait, or compact it again"
            )
        reader = self.spark.read.schema(column_list({**columns, **_LOAD_ID}))
        return reader.parquet(escape_glob(folder))


@dataclass(frozen=True)
class Load:
    """A load in progress. Its methods return the written data, read back from storage."""

    target: TargetTable
    id: int
    folder: str

    def write_rows(self, df: DataFrame, keep_order: bool = False) -> DataFrame:
        """Write rows, sorting facts by date in each file for data skipping unless `keep_order`."""
        date_key = self.target.table.date_key
        output_df = _conform_to_schema(df, self.target.columns)
        if date_key and not keep_order:
            output_df = output_df.sortWithinPartitions(date_key)
        return write_and_read_back(output_df, self.folder)

    def record(self, audit_table: Table, df: DataFrame) -> DataFrame:
        folder = f"{self.target.folder(audit_table.name)}/load_id={self.id}"
        return write_and_read_back(_conform_to_schema(df, audit_table.columns), folder)


def _conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    column_exprs = dict.fromkeys(columns, "NULL") | {
        name: f"`{name}`" for name in df.columns
    }
    return df.selectExpr(
        *(
            f"CAST({column_exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )
