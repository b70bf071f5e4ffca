"""Tests for shared folder configuration, workspace cleanup and atomic publishing."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from tillhouse.storage import Storage, output_folder, shared_folder, workspace


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_data_uses_configured_checkpoint_dir() -> None:
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert output_folder(session, None, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir() -> None:
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_workspace_is_removed_on_exit(spark: SparkSession) -> None:
    with workspace(spark) as staging:
        staged_file = staging.stage(spark.range(3)).inputFiles()[0]
        assert Storage(spark).exists(staged_file)
    assert not Storage(spark).exists(staged_file)


def test_publishing_does_not_overwrite_existing_path(
    spark: SparkSession, tmp_path: Path
) -> None:
    (tmp_path / "result").write_text("earlier")
    with pytest.raises(FileExistsError), Storage(spark).publishing(
        f"{tmp_path}/result"
    ) as folder:
        Path(folder).mkdir(parents=True)
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]
