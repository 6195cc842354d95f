"""Tests for the CLI and the session's shared directory."""

from types import SimpleNamespace
from haulcast.reports.jobs import sample_scores
from haulcast.session import CHECKPOINT_SETTING, get_shared_dir, unique_name
from tests.support import at


def make_mock_cluster_session(
    settings: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Build a mock cluster session that records each checkpoint directory set on it."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    return SimpleNamespace(sparkContext=context, conf=warehouse_conf | settings)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_mock_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_never_falls_back_to_local_dir():
    checkpoint_dirs = []
    assert [
        get_shared_dir(make_mock_cluster_session({}, checkpoint_dirs))
    ] == checkpoint_dirs
    assert checkpoint_dirs == ["hdfs:///warehouse/haulcast-scratch"]


def test_unique_name_never_starts_with_digit():
    assert not any(unique_name()[0].isdigit() for _ in range(100))
