"""Register tables from multiple sources in the Spark catalog, with one namespace per source."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tillhouse.configuration import read_configuration
from tillhouse.functions import literal
from tillhouse.model import RETAIL, Schema, column_list
from tillhouse.sources.databases import is_jdbc_url, build_read_options
from tillhouse.sources.tables import (
    Folder,
    Namespace,
    get_declared_tables,
    list_existing_tables,
)
from tillhouse.storage import Location, Storage, shared_folder

MOCK_SOURCE_NAMES = ("postgres1", "postgres2", "postgres3")
MOCK_COPIES_SOURCE_NAME = "stored_copies"

_CONNECTION_KEY = "tillhouse.connection"
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*", re.ASCII)
_LOCATION_PATTERN = re.compile(r"^Location: (.*)$", re.MULTILINE)


@dataclass(frozen=True)
class SourceConfig:
    """A named source: a folder of Parquet tables or a JDBC URL, and the tables it provides.

    `home` overrides the namespace location, which defaults to a folder in the Spark warehouse.
    In a folder source, each table is stored under its name followed by `suffix`.
    """

    name: str
    location: str = field(repr=False)
    tables: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    home: str | None = None
    suffix: str = ""

    def __post_init__(self) -> None:
        for name in (self.name, *self.tables):
            if not _IDENTIFIER_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain source or table name")

    @classmethod
    def parse(cls, entry: Mapping[str, Any]) -> SourceConfig:
        """Parse `name`, `location` (or `url`), `tables` and any JDBC `options` from a config entry.

        Credentials are `username` with either `password` or, preferably, `password_env`, the name
        of the environment variable that holds the password.
        """
        options = {key: str(value) for key, value in entry.get("options", {}).items()}
        if "username" in entry:
            options["user"] = entry["username"]
        if "password_env" in entry:
            options["password"] = os.environ[entry["password_env"]]
        elif "password" in entry:
            options["password"] = str(entry["password"])
        location = entry["url"] if "url" in entry else entry["location"]
        return cls(entry["name"], location, tuple(entry["tables"]), options)


def read_sources(path: Location) -> list[SourceConfig]:
    """Read source configurations from a JSON or YAML file."""
    return [SourceConfig.parse(entry) for entry in read_configuration(path, list)]


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether registered tables persist across processes, which requires a metastore."""
    is_custom = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"
    )
    return is_custom or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def build_mock_sources(
    spark: SparkSession,
    location: Location,
    schema: Schema = RETAIL,
    copy_suffix: str = "",
) -> list[SourceConfig]:
    """Build sources backed by a single folder, to simulate federation without database servers.

    If the folder has table copies named with `copy_suffix`, an additional source exposes them.
    """
    folder = Folder(spark, location, schema)
    tables = list_existing_tables(folder, schema)
    namespace_root = f"{shared_folder(spark)}/stand-ins"
    sources = [
        SourceConfig(name, folder.location, tables, home=f"{namespace_root}/{name}")
        for name in MOCK_SOURCE_NAMES
    ]
    copied = [name for name in tables if copy_suffix and folder.has(name + copy_suffix)]
    if copied:
        namespace_path = f"{namespace_root}/{MOCK_COPIES_SOURCE_NAME}"
        sources.append(
            SourceConfig(
                MOCK_COPIES_SOURCE_NAME,
                folder.location,
                copied,
                home=namespace_path,
                suffix=copy_suffix,
            )
        )
    return sources


def register(
    spark: SparkSession, source: SourceConfig, schema: Schema = RETAIL
) -> Namespace:
    """Create the source's namespace and external tables if they do not exist.

    No data is copied or removed. If a table's folder has moved, its location is updated. A table
    already registered from a different database or source type raises an error.
    """
    location_clause = f"LOCATION {literal(source.home)}" if source.home else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {source.name} {location_clause}")
    registered = {
        row.tableName: row.information
        for row in spark.sql(f"SHOW TABLE EXTENDED IN {source.name} LIKE '*'").collect()
        if not row.isTemporary
    }
    if is_jdbc_url(source.location):
        _register_database(spark, source, schema, registered)
    else:
        _register_folder(spark, source, schema, registered)
    return Namespace(spark, source.name, schema)


def _register_database(
    spark: SparkSession,
    source: SourceConfig,
    schema: Schema,
    registered: Mapping[str, str],
) -> None:
    # Spark redacts the URL in table descriptions, so store a digest of it as a table property.
    connection = json.dumps([source.location, source.options.get("user")])
    digest = hashlib.sha256(connection.encode()).hexdigest()
    declared = get_declared_tables(schema)
    for name in source.tables:
        table = f"{source.name}.{name}"
        if name.lower() not in registered:
            options = build_read_options(
                spark, source.location, name, declared.get(name), source.options
            )
            options_sql = ", ".join(
                f"{literal(key)} = {literal(value)}" for key, value in options.items()
            )
            properties_sql = (
                f"TBLPROPERTIES ({literal(_CONNECTION_KEY)} = {literal(digest)})"
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} USING jdbc OPTIONS ({options_sql}) {properties_sql}"
            )
        elif f"{_CONNECTION_KEY}={digest}" not in registered[name.lower()]:
            raise ValueError(
                f"{table} is registered from elsewhere; drop it or use another name"
            )


def _register_folder(
    spark: SparkSession,
    source: SourceConfig,
    schema: Schema,
    registered: Mapping[str, str],
) -> None:
    declared = get_declared_tables(schema)
    storage = Storage(spark)
    folder = Folder(spark, storage.absolute(source.location))
    for name in source.tables:
        stored_name = name + source.suffix
        table = f"{source.name}.{name}"
        path = folder.path(stored_name)
        description = registered.get(name.lower())
        if description is None:
            # With an inferred schema, Spark would not register any of the table's partitions.
            table_def = declared.get(name)
            columns = (
                table_def.columns
                if table_def
                else dict(folder.table(stored_name).dtypes)
            )
            ddl = f"{table} ({column_list(columns)}) USING parquet LOCATION {literal(path)}"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ddl}")
        elif (
            "Type: EXTERNAL" not in description
            or "Provider: parquet" not in description
        ):
            raise ValueError(f"{table} exists and is not an external Parquet table")
        elif (
            storage.absolute(unquote(_LOCATION_PATTERN.search(description)[1])) != path
        ):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(path)}")
        else:
            spark.catalog.refreshTable(table)
