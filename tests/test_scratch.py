from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillbook.sources import scratch


def get_storage_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert get_storage_dir(materialized_df).is_relative_to(
        urlparse(scratch.shared_folder(spark)).path
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(5))
    with scratch.scratch_scope(spark):
        inner_dir = get_storage_dir(scratch.materialize(outer_df))
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 5


def test_loop_scope_retains_tables_from_at_most_two_iterations(spark):
    storage_dirs = []
    with scratch.loop_scope(spark) as next_iteration:
        df = scratch.materialize(spark.range(5))
        for _ in range(4):
            storage_dirs.append(get_storage_dir(df))
            next_iteration()
            df = scratch.materialize(df.selectExpr("id + 1 AS id"))
            assert [path for path in storage_dirs if path.exists()] == storage_dirs[-1:]
    assert not any(path.exists() for path in storage_dirs)
    assert sorted(row.id for row in df.collect()) == [4, 5, 6, 7, 8]


def test_cluster_requires_shared_checkpoint_dir():
    # Stub a Spark session running on a cluster.
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(session) == "hdfs:///shared"
