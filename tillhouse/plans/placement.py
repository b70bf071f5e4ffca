"""Distribute a report's table references across sources that hold the same data."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.configuration import read_configuration
from tillhouse.model import RETAIL, Schema
from tillhouse.operators import literal_rows
from tillhouse.sources import Namespace
from tillhouse.storage import Location

CatalogSchemas = Mapping[str, Sequence[str]]


class TableBinding(NamedTuple):
    """The source a table reference resolved to; catalog and schema are None for qualified names."""

    table_name: str
    catalog: str | None
    schema: str | None


class Placement:
    """A table provider that routes each reference to a randomly chosen source from a mapping.

    The mapping lists schemas per catalog, as in `{"postgres1": ["public"]}`, and may be given as
    a JSON or YAML file. Each catalog is a Spark catalog or the name of a registered source. Source
    selection is deterministic for a given seed and sequence of references.
    """

    def __init__(
        self,
        spark: SparkSession,
        mapping: CatalogSchemas | Location,
        seed: int | str = 0,
        schema: Schema = RETAIL,
    ):
        if isinstance(mapping, Location):
            mapping = read_configuration(mapping, dict)
        self._spark = spark
        self._mapping = mapping
        self._seed = seed
        self._schema = schema
        self.namespaces = dict(sorted(_resolve_namespaces(spark, mapping).items()))
        self._sources = {
            key: Namespace(spark, name, schema) for key, name in self.namespaces.items()
        }
        self._random = random.Random(str(seed))
        self.bindings: list[TableBinding] = []

    def for_report(self, name: str) -> Placement:
        """Return a placement seeded by this seed and `name`, independent of other reports."""
        return Placement(
            self._spark, self._mapping, f"{self._seed}/{name}", self._schema
        )

    def has(self, name: str) -> bool:
        return any(source.has(name) for source in self._sources.values())

    def table(self, name: str) -> DataFrame:
        """Read the table from a random source that has it; qualified names are read directly."""
        if "." in name:
            self.bindings.append(TableBinding(name, None, None))
            return self._spark.table(name)
        candidates = [key for key, source in self._sources.items() if source.has(name)]
        if not candidates:
            raise LookupError(f"no source of the mapping has the table {name}")
        key = self._random.choice(candidates)
        self.bindings.append(TableBinding(name, *key))
        return self._sources[key].table(name)

    def origin(self, name: str) -> str:
        origins = (
            source.origin(name) for source in self._sources.values() if source.has(name)
        )
        return f"drawn with seed {self._seed} from {' or '.join(origins)}"

    def record(self) -> DataFrame:
        """Return the bindings recorded so far, numbered in reference order."""
        columns = {
            "reference_no": "int",
            **dict.fromkeys(TableBinding._fields, "string"),
        }
        rows = [
            (reference_no, *binding)
            for reference_no, binding in enumerate(self.bindings, 1)
        ]
        return literal_rows(self._spark, columns, rows)


def _resolve_namespaces(
    spark: SparkSession, mapping: CatalogSchemas
) -> dict[tuple[str, str], str]:
    namespaces = {}
    for catalog, schemas in mapping.items():
        if isinstance(schemas, str):
            raise ValueError(f"the schemas of {catalog} must be a list")
        is_catalog_plugin = (
            spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
        )
        if is_catalog_plugin or catalog == "spark_catalog":
            namespaces |= {
                (catalog, schema): f"{catalog}.{schema}" for schema in schemas
            }
        elif len(schemas) == 1 and spark.catalog.databaseExists(catalog):
            namespaces[catalog, schemas[0]] = catalog
        elif schemas:
            raise LookupError(
                f"{catalog} is neither a catalog nor a source with a single schema"
            )
    if not namespaces:
        raise ValueError("the mapping lists no schema")
    return namespaces
