"""Concatenate chunk files, or split them by line count, without parsing their lines.

Each output file is a folder `file_name=<name>` whose part files, in name order, make up its
content. The loaders read combined files in this layout, and a manifest lists the part files for
other programs. The target folder must be new and is published atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import count, highest, literal, total
from tillhouse.operators import (
    extend,
    number_slices,
    project,
    sorted_slices,
    stack,
    summarize,
)
from tillhouse.sources import Source
from tillhouse.sources.deliveries import (
    CHUNK_EXPR,
    CHUNK_TABLE_EXPR,
    FILE_KEY,
    LINE_KEY,
    Deliveries,
    is_chunk,
    deduplicate_lines,
    open_deliveries,
)
from tillhouse.sources.manifests import write_manifest
from tillhouse.storage import Location, Storage, checkpoint, output_folder


def combine_chunk_files(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
) -> DataFrame:
    """Write `batch_id=N/file_name=T.dat` for each delivery and table, from all its chunks in order.

    Returns every line with its position in the combined file. Large files are written in parallel.
    """
    group_keys = ["batch_id", "table_name"]
    with open_deliveries(spark, source) as deliveries:
        files, lines = _read_chunk_files(deliveries, chunks)
        deduped_lines = deduplicate_lines(lines, files, "table_name", "chunk").drop(
            "file_path"
        )
        lines = sorted_slices(deduped_lines, [*group_keys, "chunk", "line_no"])
    output_lines = extend(lines, file_name="concat(table_name, '.dat')")
    _write_text(
        output_lines,
        ["batch_id", "file_name"],
        "serial",
        output_folder(spark, target, "combine"),
    )
    return number_slices(lines, group_keys).select(*group_keys, "position", "line")


def split_table_files(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    chunks: int = 4,
    max_lines: int = 1000,
) -> DataFrame:
    """Split each table's lines, ordered across deliveries, into files of up to `max_lines` lines.

    Returns a row per file (`T_part001.dat` and so on) with its size and first source line key.
    Positions are derived from per-file line counts, so text is shuffled once, to its output file.
    """
    if max_lines < 1:
        raise ValueError("a file must be allowed at least one line")
    provenance_cols = ["batch_id", "chunk", "line_no"]
    folder = output_folder(spark, target, "split")
    with open_deliveries(spark, source) as deliveries:
        numbered_lines = extend(
            _add_line_positions(*_read_chunk_files(deliveries, chunks)),
            part_no=f"(position - 1) DIV {literal(max_lines)} + 1",
            opens_file=f"(position - 1) % {literal(max_lines)} = 0",
        )
        padded_part_no = (
            "lpad(string(part_no), greatest(3, length(string(part_no))), '0')"
        )
        output_lines = extend(
            numbered_lines,
            file_name=f"concat(table_name, '_part', {padded_part_no}, '.dat')",
        )
        _write_text(output_lines, ["file_name"], "position", folder, whole=True)
        file_stats = summarize(
            output_lines,
            by=["table_name", "part_no", "file_name"],
            line_count=count(),
            char_count=total("length(line)"),
            **{
                f"first_{column}": highest(column).where("opens_file")
                for column in provenance_cols
            },
        )
        return checkpoint(file_stats)


def _read_chunk_files(
    deliveries: Deliveries, chunks: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunk files with their table and chunk number, and a superset of their lines."""
    files, _, lines = deliveries.read("startswith(file_path, 'chunk_')")
    return (
        extend(
            files.where(is_chunk(chunks)), table_name=CHUNK_TABLE_EXPR, chunk=CHUNK_EXPR
        ),
        lines,
    )


def _add_line_positions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add each line's `position` within its table.

    Only files with gaps in their line numbers need sorting.
    """
    running_total = (
        "sum(line_count) OVER (PARTITION BY table_name ORDER BY batch_id, chunk)"
    )
    is_contiguous = "try_subtract(last_line, first_line) <=> line_count - 1"
    files = checkpoint(
        extend(files, before=f"{running_total} - line_count", gapless=is_contiguous)
    )
    file_cols = ["table_name", "chunk", "before"]
    contiguous_lines = deduplicate_lines(
        lines, files.where("gapless"), *file_cols, "first_line"
    )
    numbered_dfs = [extend(contiguous_lines, position="line_no - first_line + 1")]
    if not (files_with_gaps := files.where("NOT gapless")).isEmpty():
        sorted_lines = sorted_slices(
            deduplicate_lines(lines, files_with_gaps, *file_cols), LINE_KEY
        )
        numbered_dfs.append(number_slices(sorted_lines, FILE_KEY))
    return project(
        stack(numbered_dfs), *LINE_KEY, *file_cols, "line", position="before + position"
    )


def _write_text(
    lines: DataFrame,
    partition_cols: Sequence[str],
    sort_col: str,
    folder: str,
    whole: bool = False,
) -> None:
    """Write text partitioned by `partition_cols`; if `whole`, write one part file per partition."""
    partitioned_lines = lines.repartition(*partition_cols) if whole else lines
    sorted_lines = partitioned_lines.sortWithinPartitions(
        *partition_cols, sort_col
    ).select(*partition_cols, "line")
    # Tasks can safely commit their files directly, since the folder is not yet published.
    committer_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    with Storage(lines.sparkSession).publishing(folder) as staging_path:
        sorted_lines.write.options(**committer_options).partitionBy(
            *partition_cols
        ).text(staging_path)
        write_manifest(lines.sparkSession, staging_path)
