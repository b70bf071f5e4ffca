"""Read tables by name from a Parquet folder or a catalog namespace."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rtrim

from tillhouse.model import CHUNK_LINES, RETAIL, Schema, Table, column_list
from tillhouse.operators import MONTH, scanned_bytes
from tillhouse.storage import Location, Storage, escape_glob, folder_path

# The optional date partition columns of a fact table, and the month number derived from them.
MONTH_COLUMNS = ("d_year", "d_moy")
MONTH_NUMBER = f"nvl(bigint(d_year) * 100 + bigint(d_moy), 0) AS {MONTH}"


class Tables(Protocol):
    """The interface that jobs use to read tables from a source."""

    def has(self, name: str) -> bool: ...

    def table(self, name: str) -> DataFrame: ...

    def origin(self, name: str) -> str:
        """Return a table's source location and size, for change detection."""


Source = Location | Tables


class Folder:
    """Tables stored as `<location>/<name>.parquet`, each a file or a folder of files.

    Declared tables are read with an explicit schema, which avoids schema inference.
    File listings are cached, so an instance keeps returning each table as of its first read.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: Schema = RETAIL
    ):
        self._spark = spark
        self._declared = get_declared_tables(schema)
        self._opened: dict[str, tuple[DataFrame, DataFrame]] = {}
        self.location = folder_path(location)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def has(self, name: str) -> bool:
        return name in self._opened or Storage(self._spark).exists(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self._open(name)[0]

    def with_month(self, name: str) -> DataFrame:
        """Read a table, adding `MONTH` for partition pruning if it is partitioned by month."""
        return self._open(name)[1]

    def origin(self, name: str) -> str:
        path = Storage(self._spark).absolute(self.path(name))
        return f"{path}, {scanned_bytes(self.table(name))} bytes"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a declared table as a stream of its existing and newly added files."""
        columns = self._declared[name].columns
        path = escape_glob(self.path(name))
        # By default Spark ignores files with a timestamp over a week older than the latest file.
        reader = self._spark.readStream.schema(column_list(columns)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Storage(self._spark).is_file(self.path(name)):
            # A file stream rejects a path to a single file, but accepts a glob that matches one.
            path = f"{escape_glob(self.location)}/{{{name}.parquet}}"
        return reader.parquet(path).select(*columns)

    def _open(self, name: str) -> tuple[DataFrame, DataFrame]:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def _read(self, name: str) -> tuple[DataFrame, DataFrame]:
        reader = self._spark.read
        table_def = self._declared.get(name)
        if table_def:
            reader = reader.schema(column_list(table_def.columns))
        raw_df = reader.parquet(escape_glob(self.path(name)))
        is_partitioned = (
            tuple(raw_df.columns[-2:]) == MONTH_COLUMNS and name != "date_dim"
        )
        data_columns = raw_df.columns[:-2] if is_partitioned else raw_df.columns
        columns = list(table_def.columns) if table_def else data_columns
        df = raw_df if raw_df.columns == columns else raw_df.select(*columns)
        return df, raw_df.selectExpr(*columns, MONTH_NUMBER) if is_partitioned else df


class Namespace:
    """Tables registered in Spark's catalog under `schema` or `catalog.schema`.

    Tables are normalized across source systems: column names are lowercased, trailing padding is
    trimmed from CHAR columns, and columns that the schema does not declare are dropped.
    """

    def __init__(self, spark: SparkSession, name: str, schema: Schema = RETAIL):
        self._spark = spark
        self._declared = get_declared_tables(schema)
        self.name = name

    def has(self, name: str) -> bool:
        return self._spark.catalog.tableExists(f"{self.name}.{name}")

    def table(self, name: str) -> DataFrame:
        df = self._spark.table(f"{self.name}.{name}")
        trim_exprs = {
            field.name: rtrim(field.name)
            for field in df.schema
            if field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "").startswith("char(")
        }
        columns = [column.lower() for column in df.columns]
        if name in self._declared:
            columns = [
                column for column in self._declared[name].columns if column in columns
            ]
        trimmed = df.withColumns(trim_exprs) if trim_exprs else df
        return (
            trimmed
            if columns == df.columns
            else trimmed.select(*columns).toDF(*columns)
        )

    def origin(self, name: str) -> str:
        table = f"{self.name}.{name}"
        description = self._spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        metadata = (
            row[1] for row in description if row[0] in ("Location", "Table Properties")
        )
        return ", ".join(
            [table, *metadata, f"{scanned_bytes(self._spark.table(table))} bytes"]
        )


def get_declared_tables(schema: Schema) -> dict[str, Table]:
    """Return the schema's tables and the landing table, keyed by name."""
    return {table.name: table for table in (*schema.tables, CHUNK_LINES)}


def list_existing_tables(tables: Tables, schema: Schema = RETAIL) -> list[str]:
    """Return the names of the declared tables that exist in the source; raise if there are none."""
    names = [name for name in get_declared_tables(schema) if tables.has(name)]
    if not names:
        raise LookupError("the source has none of the declared tables")
    return names


def open_tables(spark: SparkSession, source: Source, schema: Schema = RETAIL) -> Tables:
    """Open a path as a `Folder`; return any other source unchanged."""
    return Folder(spark, source, schema) if isinstance(source, Location) else source
