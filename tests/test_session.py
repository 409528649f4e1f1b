"""Tests for checkpoint directory resolution and error propagation from parallel tasks."""

from unittest.mock import Mock

import pytest

from reachmart.session import run_in_parallel, get_checkpoint_dir
from reachmart.sources.warehouse import Warehouse


def mock_unconfigured_session(master: str) -> Mock:
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


def test_scratch_warehouses_use_configured_checkpoint_dir(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", str(tmp_path))
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first != second and first.location.startswith(f"{tmp_path}/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_unconfigured_session(master))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = mock_unconfigured_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_in_parallel_preserves_order_and_waits_for_all_tasks_before_raising(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda divisor: completed_counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(completed_counts) == [3, 6]
