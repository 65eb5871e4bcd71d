"""Check that on a cluster, intermediate results go to the configured checkpoint directory, never to local disk."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lotline.session import (
    CHECKPOINT_SETTING,
    materialize_as_table,
    resolve_output_dir,
    session_setting,
    get_checkpoint_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession, since tests cannot start a real one on a cluster."""
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir})


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch/")
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir.startswith("hdfs:///scratch/job-") and first_dir != second_dir
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///scratch/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_local_session_creates_its_own_checkpoint_dir():
    assert Path(get_checkpoint_dir(make_mock_session("local[2]", None))).is_dir()


def test_materialized_tables_are_written_to_checkpoint_dir(spark):
    files = materialize_as_table(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]
)
def test_session_setting_is_restored_after_exception(spark, name):
    original_value = spark.conf.get(name, None)
    with pytest.raises(InterruptedError), session_setting(spark, name, "77"):
        assert spark.conf.get(name) == "77"
        raise InterruptedError
    assert spark.conf.get(name, None) == original_value
