from types import SimpleNamespace

import pytest

from rarecast import runtime


def test_shared_dir_uses_session_checkpoint_dir(spark):
    shared_dir = runtime.get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert runtime.new_scratch_dir(spark, "job") != runtime.new_scratch_dir(
        spark, "job"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_cached_unpersists_on_error(spark):
    df = spark.range(77)
    with pytest.raises(KeyError), runtime.cached(df):
        raise KeyError
    assert not df.storageLevel.useMemory


def test_shared_cache_persists_until_last_context_exits(spark):
    with runtime.cached(spark.range(78)) as shared_df:
        with runtime.cached(spark.range(78)), runtime.cached(
            spark.range(79)
        ) as other_df:
            pass
        assert shared_df.storageLevel.useMemory and not other_df.storageLevel.useMemory
    assert not shared_df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(3).count, spark.range(2).count
    ) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_partition_count_scales_with_data_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        runtime.choose_partition_count(spark, n_rows, 100)
        for n_rows in (0, 10**6, 10**12)
    ] == [1, cores, 500_000]
