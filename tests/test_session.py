from unittest.mock import Mock

import pytest

from tidewatch.session import overridden, new_scratch_path, get_shared_dir


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in new_scratch_path(spark, "x")
        != new_scratch_path(spark, "x")
    )


def test_cluster_uses_configured_shared_dir_without_local_fallback():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_overridden_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.example": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.example", None),
    ) == ("8", None)
