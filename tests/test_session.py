from unittest.mock import Mock

import pytest

from ebbwatch.errors import ConfigurationError
from ebbwatch.session import (
    CHECKPOINT_DIR_KEY,
    new_workspace_path,
    ensure_checkpoint_dir,
)


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_checkpoints_and_workspaces_use_configured_directory():
    spark = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_workspace_path(spark, "job").startswith("hdfs:///shared/job-")
    assert new_workspace_path(spark, "job") != new_workspace_path(spark, "job")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_session_uses_default_checkpoint_dir():
    spark = make_mock_session("local[2]", {})
    checkpoint_dir = ensure_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
