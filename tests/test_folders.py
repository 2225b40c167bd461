"""Tests that scratch data is written to the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from orderstrata.sources import folders


def mock_session_without_shared_folder(master):
    """Return a mock session, since a process can have only one active SparkContext."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_directory(spark):
    df = folders.materialize(spark.range(10))
    scratch_root = folders._get_scratch_root(spark).removeprefix("file:")
    assert df.count() == 10 and all(
        f"{scratch_root}/" in file for file in df.inputFiles()
    )


def test_configured_checkpoint_directory_is_used_unchanged():
    session = mock_session_without_shared_folder("yarn")
    session.conf[folders.CHECKPOINT_SETTING] = "hdfs:///shared"
    assert folders._get_scratch_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "k8s://https://example.invalid"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders._get_scratch_root(mock_session_without_shared_folder(master))


def test_local_mode_falls_back_to_single_temp_directory():
    session = mock_session_without_shared_folder("local[2]")
    assert Path(folders._get_scratch_root(session)).is_dir()
    assert folders._get_scratch_root(session) == folders._get_scratch_root(session)
