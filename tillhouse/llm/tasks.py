"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse.llm.arrays import SLICE_BYTES, slice_batches
from tillhouse.storage import Storage, shared_folder

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and lower the Arrow batch size unless it is already set.

    Batches default to 64 MB, and each is held in memory several times across the JVM and Python.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_path = Path(tillhouse.__file__).parent
    # If the package is not a directory, it is an archive that spark-submit already distributes.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_path.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_path.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
        storage = Storage(spark)
        storage.write_bytes(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.absolute(zip_path))
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], dict],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a non-null column with the `added_schema` columns, computed per slice by `func`."""
    passthrough_schema = df.drop(column).schema

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column, slice_bytes):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | func(batch[column])
            )

    return map_batches(
        df,
        transform_batches,
        ", ".join(filter(None, [passthrough_schema.toDDL(), added_schema])),
    )
