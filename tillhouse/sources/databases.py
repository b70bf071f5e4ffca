"""Read and write the tables of a database, such as PostgreSQL, MySQL or MariaDB, over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import Table

# Rows per round trip for each task, and the maximum number of concurrent connections.
JDBC_DEFAULTS = {"fetchsize": "10000", "batchsize": "10000", "numPartitions": "16"}

_BACKTICK_DIALECTS = ("jdbc:mysql:", "jdbc:mariadb:")


def is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def build_read_options(
    spark: SparkSession,
    url: str,
    name: str,
    table: Table | None,
    options: Mapping[str, str],
) -> dict[str, str]:
    """Build JDBC options for a partitioned read with one key range per task.

    The bounds only set the partition stride; rows added outside them later are still read. Without
    a declared integer key, the table is read as a single partition.
    """
    connection_options = {**JDBC_DEFAULTS, **options, "url": url}
    table_options = {**connection_options, "dbtable": name}
    key = _choose_partition_column(table) if table else None
    if key is None:
        return table_options
    (db_column,) = (
        col for col in read_table(spark, table_options).columns if col.lower() == key
    )
    quoted = (
        f"`{db_column}`" if url.startswith(_BACKTICK_DIALECTS) else f'"{db_column}"'
    )
    query = f"SELECT min({quoted}) AS low, max({quoted}) AS high FROM {name}"
    lower_bound, upper_bound = read_table(
        spark, {**connection_options, "query": query}
    ).first()
    bounds = {"lowerBound": str(lower_bound or 0), "upperBound": str(upper_bound or 0)}
    return {**table_options, "partitionColumn": db_column, **bounds}


def read_table(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).load()


def write_table(
    df: DataFrame,
    url: str,
    name: str,
    options: Mapping[str, str],
    replace: bool = False,
) -> None:
    """Create a database table and insert rows in parallel; fail if the table already exists.

    With `replace`, an existing table is truncated first and keeps its definition where the database
    supports it, so repeating a write never duplicates rows.
    """
    write_options = {
        **JDBC_DEFAULTS,
        "truncate": "true",
        **options,
        "url": url,
        "dbtable": name,
    }
    df.write.format("jdbc").options(**write_options).mode(
        "overwrite" if replace else "error"
    ).save()


def _choose_partition_column(table: Table) -> str | None:
    """Choose an integer key column, preferring order numbers as they are less skewed than items."""
    integer_keys = [
        key for key in table.primary_key if table.columns[key].endswith("int")
    ]
    return min(integer_keys, key=lambda key: not key.endswith("_number"), default=None)
