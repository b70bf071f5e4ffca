"""Table definitions: the built-in retail schema, and schemas read from DDL files."""

from tillhouse.model.ddl import ddl_of, schema_from_ddl
from tillhouse.model.definitions import ForeignKey, Schema, Table, column_list
from tillhouse.model.retail import CATALOG, CHANNELS, CHUNK_LINES, RETAIL, STORE, WEB
from tillhouse.model.separate import SEPARATE, ZIP_LIST

__all__ = [
    "CATALOG",
    "CHANNELS",
    "CHUNK_LINES",
    "RETAIL",
    "SEPARATE",
    "STORE",
    "WEB",
    "ZIP_LIST",
    "ForeignKey",
    "Schema",
    "Table",
    "column_list",
    "ddl_of",
    "schema_from_ddl",
]
