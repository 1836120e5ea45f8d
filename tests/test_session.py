"""Tests for intermediate result storage and session config overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from crowdlens.session import (
    materialize,
    materialize_as_table,
    overridden,
    new_scratch_folder,
    get_shared_folder,
    temporary_tables,
)


def mock_session_without_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_folder(spark, "test")).parent == checkpoint_dir
    before = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - before


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    folder = Path(get_shared_folder(spark))
    outer_table = materialize_as_table(spark.range(3))
    before = set(folder.iterdir())
    with temporary_tables():
        assert materialize_as_table(outer_table).count() == 3
        assert set(folder.iterdir()) > before
    assert set(folder.iterdir()) == before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_folder(master))


def test_local_mode_falls_back_to_temp_dir():
    session = mock_session_without_folder("local[4]")
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_overridden_settings_are_restored(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.crowdlens.test": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.crowdlens.test", None) is None
