"""Write and verify a delivery's manifest, which lists its part files in load order.

Each output "file" is a folder of part files, which a database loader cannot open. The files in
`_manifest/table_name=T`, read in name order, contain one `path|bytes` line for each part file
of table T, with the path relative to the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import literal
from tillhouse.operators import project
from tillhouse.storage import Storage, escape_glob

MANIFEST = "_manifest"

_TABLE_NAME_PATTERN = literal(r"(\w+?)(?:_[0-9]+_[0-9]+|_part[0-9]+)?\.dat/")
# The batch, chunk and part numbers in a path; sorting numerically puts chunk 10 after chunk 9.
_PATH_NUMBER_PATTERNS = (
    r"batch_id=([0-9]+)/",
    r"chunk_([0-9]+)/",
    r"_part([0-9]+)\.dat/",
    r"/part-([0-9]+)",
)


def list_parts(spark: SparkSession, folder: str, patterns: list[str]) -> DataFrame:
    """List each non-empty file's relative `path`, `bytes`, `modified` time and full `part` path."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return project(
        reader.load(patterns),
        path=f"substring(path, {len(Storage(spark).absolute(folder)) + 2})",
        bytes="length",
        modified="unix_millis(modificationTime)",
        part="_metadata.file_path",
    )


def write_manifest(spark: SparkSession, folder: str) -> None:
    """Write a manifest of all part files in a new folder; large ones are written in parallel."""
    sort_keys = (
        f"try_cast(regexp_extract(path, {literal(pattern)}) AS BIGINT)"
        for pattern in _PATH_NUMBER_PATTERNS
    )
    entries = project(
        list_parts(spark, folder, [escape_glob(folder)]),
        table_name=f"regexp_extract(path, {_TABLE_NAME_PATTERN})",
        turn=f"array({', '.join(sort_keys)})",
        entry="concat(path, '|', bytes)",
    )
    sort_cols = ["table_name", "turn", "entry"]
    sorted_df = (
        entries.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("turn")
    )
    sorted_df.write.partitionBy("table_name").text(f"{folder}/{MANIFEST}")


def verify_manifest(spark: SparkSession, folder: str, parts: DataFrame) -> None:
    """Raise unless `parts` exactly matches the folder's manifest for the tables it lists."""
    if not (manifests := Storage(spark).glob(folder, f"{MANIFEST}/table_name=*")):
        return
    expected = spark.read.csv(
        [*map(escape_glob, manifests)], "path STRING, bytes BIGINT", sep="|"
    )
    tables = ", ".join(literal(path.rpartition("=")[2]) for path in manifests)
    is_batched = not expected.where("startswith(path, 'batch_id=')").isEmpty()
    table_filter = f"regexp_extract(path, {_TABLE_NAME_PATTERN}) IN ({tables})"
    actual = parts.where(
        f"{table_filter} AND startswith(path, 'batch_id=') = {literal(is_batched)}"
    )
    combined = expected.unionByName(actual.select(*expected.columns))
    if (
        mismatch := combined.groupBy(*expected.columns)
        .count()
        .where("count <> 2")
        .first()
    ):
        raise ValueError(
            f"{folder}/{mismatch.path} is missing, changed, or not in the manifest"
        )
