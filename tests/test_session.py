from unittest import mock

import pytest

from assaylake.errors import AssayLakeError
from assaylake.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    create_workspace,
    ensure_checkpoint_dir,
)


def make_stub_session(master, conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_workspaces_use_configured_directory():
    session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert create_workspace(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(AssayLakeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(make_stub_session(master, {}))


def test_concurrent_jobs_inherit_local_properties_and_propagate_exceptions(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("purpose", "nightly")
    results = run_concurrently(spark, lambda: sc.getLocalProperty("purpose"), lambda: 2)
    assert results == ["nightly", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
