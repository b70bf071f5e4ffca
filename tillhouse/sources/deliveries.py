"""Read delivered text files as numbered lines, from the landing table or directly from the files.

Each delivery has a `batch_id`. Within it, `chunk_C/T_C_N.dat` is chunk C of N for table T, and
`T.dat` is a combined file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, shiftright

from tillhouse.functions import (
    Measure,
    all_of,
    count,
    highest,
    literal,
    lowest,
    occurs,
    total,
)
from tillhouse.model import CHUNK_LINES
from tillhouse.operators import (
    broadcast_if_small,
    extend,
    fits_broadcast,
    literal_rows,
    project,
    stack,
    summarize,
)
from tillhouse.session import overridden
from tillhouse.sources.manifests import list_parts, verify_manifest
from tillhouse.sources.tables import Folder, Source, open_tables
from tillhouse.storage import Storage, Workspace, escape_glob, workspace

FILE_KEY = ["batch_id", "file_path"]
LINE_KEY = [*FILE_KEY, "line_no"]

# Extract the chunk number (null for a combined file) and a chunk's table name from `file_path`.
CHUNK_EXPR = (
    "CASE WHEN contains(file_path, '/') "
    "THEN try_cast(replace(substring_index(file_path, '/', 1), 'chunk_') AS INT) END"
)
CHUNK_TABLE_EXPR = "regexp_extract(file_path, '/(.+)_[0-9]+_[0-9]+[.]dat$')"

NO_ERROR = "CAST(NULL AS STRUCT<reason: STRING, column_name: STRING>)"

_DEFAULT_BATCH = 1
_LINES_PER_BLOCK = 4096
_DELIVERY_GLOB = "{,batch_id=*/}{,chunk_*/}*.dat{,.gz,.bz2}"
_STORED_PATH_PATTERN = r"(?:/batch_id=([0-9]+))?/(?:file_name=)?((?:chunk_[0-9]+/)?[^/]+\.dat)(?:/part-[^/]+|\.\w+)?$"
_SPLIT_KEY = ["part", "start"]
_SPLIT_ID = "xxhash64(part, start)"
# A sum of 24-bit hashes cannot overflow for files with fewer than 2**39 lines.
_LINE_HASH = f"xxhash64(line) & {2**24 - 1}"


def chunk_path(table: str, chunk: int, chunks: int) -> str:
    return f"chunk_{chunk}/{table}_{chunk}_{chunks}.dat"


def table_paths(table: str, chunks: int | None) -> list[str]:
    """Return a table's chunk paths, or the path of its combined file if `chunks` is None."""
    if chunks is None:
        return [f"{table}.dat"]
    if chunks < 1:
        raise ValueError("a table comes in at least one chunk")
    return [chunk_path(table, chunk, chunks) for chunk in range(1, chunks + 1)]


def is_chunk(chunks: int) -> str:
    """Build a SQL predicate that `file_path` is a chunk of any table split into `chunks` files."""
    pattern = rf"\Achunk_([1-9][0-9]*)/[a-z_]+_\1_{chunks}\.dat\z"
    return all_of(
        f"file_path RLIKE {literal(pattern)}", f"{CHUNK_EXPR} <= {literal(chunks)}"
    )


class ScanResult(NamedTuple):
    """The result of scanning a set of files.

    `files` needs no further scan. It holds each file's `line_count`, `first_line`, `last_line`,
    duplicate flag (`repeats`), content `checksum` and fingerprint (`stamp`). `faulty` holds one row
    per invalid line, with its `LINE_KEY`, `reason`, `column_name` and `line`. `lines` holds the
    `LINE_KEY` and `line` of every line and may contain duplicates.
    """

    files: DataFrame
    faulty: DataFrame
    lines: DataFrame


class Deliveries(Protocol):
    def batches(self) -> DataFrame:
        """Return the `batch_id` of each delivery."""

    def expect(self, table: str, chunks: int | None) -> None:
        """Raise if the table was clearly delivered in a different number of files."""

    def lines(self, path_filter: str) -> DataFrame:
        """Return only the `lines` of the `read` result."""

    def read(
        self,
        path_filter: str,
        error_expr: str = NO_ERROR,
        known_files: DataFrame | None = None,
    ) -> ScanResult:
        """Scan the files matching `path_filter`, validating each line with `error_expr`.

        Files whose `stamp` is unchanged from `known_files` are skipped without being read.
        """


class LandingTable:
    """Deliveries stored as a table with one row per line. Its files have a null `stamp`."""

    def __init__(self, rows: DataFrame, staging: Workspace):
        self._rows, self._staging = rows, staging

    def batches(self) -> DataFrame:
        return self._rows.select("batch_id").distinct()

    def expect(self, table: str, chunks: int | None) -> None:
        """Do nothing: the table may hold unrelated files, so unexpected names are not an error."""

    def lines(self, path_filter: str) -> DataFrame:
        return self._rows.where(path_filter).select(*LINE_KEY, "line")

    def read(
        self,
        path_filter: str,
        error_expr: str = NO_ERROR,
        known_files: DataFrame | None = None,
    ) -> ScanResult:
        lines = self.lines(path_filter)
        # Duplicates must not affect the checksum, so each line sets only its own bit per bit plane.
        bit_planes = (
            f"bit_or(shiftleft(bigint(getbit(hash, {bit})), int(line_no & 63)))"
            for bit in range(16)
        )
        file_stats = count_lines(
            extend(lines, hash="xxhash64(line)"),
            first_line=lowest("min(line_no)"),
            last_line=highest("max(line_no)"),
            checksum=total(f"xxhash64({', '.join(bit_planes)}) & {2**24 - 1}"),
        )
        staged_stats = self._staging.stage(extend(file_stats, stamp="string(NULL)"))
        return ScanResult(staged_stats, get_invalid_lines(lines, error_expr), lines)


class TextFiles:
    """Deliveries stored as files in a folder or in its `batch_id=N` subfolders.

    A file may be compressed, or be a folder of part files ordered by name. Large files are split
    and read in parallel. If the folder has a manifest, the part files must match it.
    """

    def __init__(self, spark: SparkSession, location: str, staging: Workspace):
        self._spark, self._staging = spark, staging
        self._names = _list_delivered_files(spark, location)
        file_rows = [(*file_key, path) for path, file_key in self._names.items()]
        columns = {"batch_id": "bigint", "file_path": "string", "stored": "string"}
        self._files = literal_rows(spark, columns, file_rows)
        parts = list_parts(spark, location, [escape_glob(path) for path in self._names])
        root = literal(f"{Storage(spark).absolute(location)}/")
        stored_path_expr = f"concat({root}, regexp_replace(path, '(?<=[.]dat)/.*', ''))"
        self._parts = staging.stage(extend(parts, stored=stored_path_expr))
        verify_manifest(spark, location, self._parts)

    def batches(self) -> DataFrame:
        return self._files.select("batch_id").distinct()

    def expect(self, table: str, chunks: int | None) -> None:
        pattern = re.compile(
            rf"{re.escape(table)}\.dat|chunk_\d+/{re.escape(table)}_\d+_\d+\.dat"
        )
        actual = {path for _, path in self._names.values() if pattern.fullmatch(path)}
        if actual and actual.isdisjoint(expected := table_paths(table, chunks)):
            raise ValueError(
                f"{table} came as {min(actual)}, but {expected[0]} was asked for"
            )

    def lines(self, path_filter: str) -> DataFrame:
        return self.read(path_filter).lines

    def read(
        self,
        path_filter: str,
        error_expr: str = NO_ERROR,
        known_files: DataFrame | None = None,
    ) -> ScanResult:
        """Count lines per split and stage the invalid ones in one pass; no other text is stored.

        A line's number is its position in its split, offset by the line counts of preceding splits.
        """
        files = self._stamped(path_filter, known_files)
        raw_lines = project(
            self._spark.read.text(
                [escape_glob(file.stored) for file in files.collect()]
            ),
            line="value",
            part="_metadata.file_path",
            start="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
        )
        validated = extend(raw_lines, fault=error_expr)
        scan_summary = summarize(
            extend(
                validated,
                bad="nvl2(fault, serial, NULL)",
                bad_line="nvl2(fault, line, NULL)",
            ),
            by=[*_SPLIT_KEY, "bad", "fault", "bad_line"],
            size=count(),
            first=lowest("serial"),
            checksum=total(_LINE_HASH),
        )
        scan_summary = self._staging.stage(scan_summary)
        sums = {"size": total("size"), "checksum": total("checksum")}
        preceding_count = "sum(size) OVER (PARTITION BY stored ORDER BY length(part), part, start) - size"
        splits = summarize(scan_summary, by=_SPLIT_KEY, first=lowest("first"), **sums)
        splits = splits.join(self._parts, "part").join(files, "stored")
        splits = self._staging.stage(
            project(
                splits,
                *FILE_KEY,
                "first",
                *sums,
                split=_SPLIT_ID,
                shift=f"{preceding_count} + 1 - first",
            )
        )
        offsets = broadcast_if_small(splits.drop("checksum"))
        file_stats = project(
            files.join(summarize(splits, by=FILE_KEY, **sums), FILE_KEY, "left"),
            *FILE_KEY,
            "stamp",
            line_count="nvl(size, 0)",
            first_line="1L",
            last_line="nvl(size, 0)",
            repeats="FALSE",
            checksum="nvl(checksum, 0)",
        )
        errors = scan_summary.where("bad IS NOT NULL").drop("first", *sums)
        invalid_lines = _assign_line_numbers(
            errors, offsets, "bad", "fault.*", "bad_line AS line"
        )
        return ScanResult(
            file_stats,
            invalid_lines,
            _assign_line_numbers(raw_lines, offsets, "serial", "line"),
        )

    def _stamped(self, path_filter: str, known_files: DataFrame | None) -> DataFrame:
        """Fingerprint the files to read by path, size and mtime; collects one row per file."""
        stats = summarize(
            self._parts, by=["stored"], bytes=total("bytes"), at=highest("modified")
        )
        files = self._files.where(path_filter).join(stats, "stored", "left")
        fingerprint = "format_string('%s, %d bytes, modified %d', stored, nvl(bytes, 0), nvl(at, 0))"
        files = project(files, *FILE_KEY, "stored", stamp=fingerprint)
        if known_files is not None:
            files = files.join(known_files, [*FILE_KEY, "stamp"], "left_anti")
        return literal_rows(self._spark, dict(files.dtypes), files.collect())


@contextmanager
def open_deliveries(spark: SparkSession, source: Source) -> Iterator[Deliveries]:
    """Open the source's landing table if it has one, otherwise the text files in its folder."""
    tables = open_tables(spark, source)
    with workspace(spark) as staging:
        if isinstance(tables, Folder) and not tables.has(CHUNK_LINES.name):
            # File splits must be identical in every pass, even if the executor count changes.
            conf_key = "spark.sql.files.minPartitionNum"
            min_partitions = spark.conf.get(conf_key, None) or str(
                spark.sparkContext.defaultParallelism
            )
            with overridden(spark, {conf_key: min_partitions}):
                yield TextFiles(spark, tables.location, staging)
        else:
            yield LandingTable(tables.table(CHUNK_LINES.name), staging)


def get_invalid_lines(lines: DataFrame, error_expr: str) -> DataFrame:
    """Return the distinct lines flagged by `error_expr`, with their `reason` and `column_name`."""
    invalid_lines = extend(lines, fault=error_expr).where("fault IS NOT NULL")
    return invalid_lines.selectExpr(
        "* EXCEPT (fault, line)", "fault.*", "line"
    ).distinct()


def count_lines(lines: DataFrame, **measures: Measure) -> DataFrame:
    """Return each file's distinct `line_count` and whether it has duplicates (`repeats`).

    Blocks of 64 line numbers are packed into a 64-bit bitmap before the shuffle. Each entry in
    `measures` rolls a per-block aggregate up to the file level.
    """
    block_aggs = [
        "bit_count(bit_or(shiftleft(1L, int(line_no & 63)))) AS different",
        "count(*) AS n",
    ]
    block_aggs += [
        f"{measure.terms[0]} AS {name}" for name, measure in measures.items()
    ]
    return summarize(
        lines.groupBy(*FILE_KEY, shiftright("line_no", 6)).agg(*map(expr, block_aggs)),
        by=FILE_KEY,
        line_count=total("different"),
        repeats=occurs("n > different"),
        **{
            name: Measure((name,), combine=measure.combine)
            for name, measure in measures.items()
        },
    )


def deduplicate_lines(lines: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the lines of `files` (from a `ScanResult`) and add each file's `columns`.

    If the file list is small enough to broadcast, only files with duplicates are shuffled.
    """
    file_info = files.select(*FILE_KEY, "repeats", *columns)
    if not fits_broadcast(file_info):
        return _join_by_line_blocks(lines, file_info).drop("repeats")
    unique, with_duplicates = (
        lines.join(broadcast(file_info.where(predicate).drop("repeats")), FILE_KEY)
        for predicate in ("NOT repeats", "repeats")
    )
    return (
        unique
        if file_info.where("repeats").isEmpty()
        else stack([unique, with_duplicates.distinct()])
    )


def _assign_line_numbers(
    df: DataFrame, offsets: DataFrame, id_col: str, *columns: str
) -> DataFrame:
    """Select each line's `LINE_KEY` and `columns`; lines not counted in the first pass raise."""
    raise_expr = "raise_error(concat(part, ' changed while it was read'))"
    line_no = f"if({id_col} >= first AND {id_col} < first + size, {id_col} + shift, {raise_expr})"
    key_exprs = (f"nvl({name}, {raise_expr}) AS {name}" for name in FILE_KEY)
    with_offsets = extend(df, split=_SPLIT_ID).join(offsets, "split", "left")
    return with_offsets.selectExpr(*key_exprs, f"{line_no} AS line_no", *columns)


def _list_delivered_files(
    spark: SparkSession, location: str
) -> dict[str, tuple[int, str]]:
    """Map each delivered file's full path to its batch ID and name."""
    file_keys = {}
    for path in Storage(spark).glob(location, _DELIVERY_GLOB):
        batch_id, name = re.search(_STORED_PATH_PATTERN, path).groups()
        file_keys[path] = int(batch_id or _DEFAULT_BATCH), name
    if not file_keys:
        raise FileNotFoundError(
            f"{location} has neither {CHUNK_LINES.name} nor .dat files"
        )
    for (batch_id, name), occurrences in Counter(file_keys.values()).items():
        if occurrences > 1:
            raise ValueError(
                f"{name} of batch {batch_id} was delivered in more than one compression or folder"
            )
    return file_keys


def _join_by_line_blocks(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join distinct lines to a large file list, salting the key by line block to avoid skew."""
    salted_lines = extend(lines, run=f"line_no DIV {_LINES_PER_BLOCK}")
    blocks = salted_lines.select(*FILE_KEY, "run").distinct().join(files, FILE_KEY)
    return salted_lines.distinct().join(blocks, [*FILE_KEY, "run"]).drop("run")
