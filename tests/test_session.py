"""Test the shared directory, session config overrides and concurrent actions."""

from unittest.mock import Mock

import pytest

from barloom.session import (
    run_concurrently,
    session_setting,
    get_shared_dir,
    new_scratch_dir,
)


def make_mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "x")
    second = new_scratch_dir(spark, "x")
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir") in first


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_cluster_session({}))


def test_setting_is_restored_after_all_overlapping_overrides_exit(spark):
    first, second = (session_setting(spark, "barloom.test", value) for value in "ab")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("barloom.test") == "b"
    assert spark.conf.get("barloom.test", None) is None


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
