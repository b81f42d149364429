"""Tests that scratch folders use the shared checkpoint directory and cleanup deletes nothing else."""

from types import SimpleNamespace

import pytest

from shoptrail import scratch
from shoptrail.parallel import run_in_parallel
from shoptrail.sources.files import Folder


def test_cleanup_removes_only_folders_created_inside_context(spark):
    outer_folder = Folder(spark, scratch.create_scratch_folder(spark, "kept"))
    with scratch.cleaned_up():
        inner_folders = run_in_parallel(
            spark,
            lambda label: Folder(spark, scratch.create_scratch_folder(spark, label)),
            "ab",
        )
        assert all(folder.exists() for folder in inner_folders)
    assert outer_folder.exists()
    assert not any(folder.exists() for folder in inner_folders)


def test_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={"spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(fake_spark, "table")


def test_materialize_truncates_lineage(spark):
    materialized_df, row_count = scratch.materialize_counted(
        spark.range(50).selectExpr("uuid() AS value")
    )
    assert row_count == 50
    assert materialized_df.inputFiles()
    assert materialized_df.union(materialized_df).distinct().count() == 50
