"""Hadoop file system utilities and shared storage for intermediate job data."""

from __future__ import annotations

import atexit
import logging
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local, overridden

log = logging.getLogger(__name__)

Location = str | os.PathLike


class Storage:
    """File system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        file_system, hadoop_path = self._locate(path)
        return file_system.isFile(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match `pattern`."""
        file_system, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return sorted(
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or ()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        file_system, hadoop_path = self._locate(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        file_system, hadoop_path = self._locate(path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(content)

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        file_system, hadoop_path = self._locate(path)
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder, failing if the destination already exists."""
        file_system, destination = self._locate(new_path)
        if file_system.exists(destination):
            raise FileExistsError(new_path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(self._path(path), destination):
            raise OSError(f"could not rename {path} to {new_path}")

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path under `parent` and delete it recursively on exit."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            file_system, hadoop_path = self._locate(folder)
            file_system.delete(hadoop_path, True)

    @contextmanager
    def publishing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path and, on success, rename any output there to `path`."""
        parent = self._path(path).getParent().toString() or "."
        with self.own_folder(parent, "_unpublished") as staging_folder:
            yield f"{staging_folder}/data"
            if self.exists(f"{staging_folder}/data"):
                self.rename(f"{staging_folder}/data", path)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def folder_path(location: Location) -> str:
    return os.fspath(location).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a session on a single machine falls back to a temporary folder, which ends with it.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder_path(folder)


def output_folder(spark: SparkSession, target: Location | None, job_name: str) -> str:
    """Return `target` or, if it is None, a unique path for the job in the shared folder."""
    if target is None:
        target = f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        log.info("no target given; writing to %s", target)
    return folder_path(target)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse as a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def discarding_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files after each action.

    Otherwise, shuffle files from many steps accumulate on disk until garbage collection.
    Only stored or collected results should be used outside the context.
    """
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new Parquet folder and return a DataFrame that reads from it."""
    # Dictionary encoding does not pay off for high-cardinality decimals and doubles the write time.
    decimal_columns = (name for name, dtype in df.dtypes if dtype.startswith("decimal"))
    write_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in decimal_columns
    }
    df.write.options(**write_options).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class Workspace:
    """Stages a job's intermediate tables, which, unlike checkpoints, support column pruning."""

    def __init__(self, folder: str):
        self._folder = folder

    def stage(self, df: DataFrame) -> DataFrame:
        return write_and_read_back(df, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary `Workspace` in the shared folder and delete it on exit."""
    with Storage(spark).own_folder(shared_folder(spark), "workspace") as folder:
        yield Workspace(folder)
