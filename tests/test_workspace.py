from types import SimpleNamespace

import pytest

from milepost import files
from milepost.workspace import (
    IterationCheckpoint,
    materialize,
    scratch_scope,
    shared_folder,
)


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///ck"}))
        == "hdfs:///ck"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert files.get_base_dir(spark, shared_folder(spark)) in inner_file
    assert not files.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_iteration_checkpoint_keeps_only_latest_version(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.replace(spark.range(1, numPartitions=1))
    [first_file] = first_df.inputFiles()
    second_df = checkpoint.replace(first_df.selectExpr("id + 1 AS id"))
    assert not files.exists(spark, first_file)
    assert second_df.first().id == 1
