from types import SimpleNamespace

import pytest

from aerolag.errors import ConfigurationError, OutputError
from aerolag.runtime import cached, run_concurrently, scratch_path
from aerolag.sources.csv_files import write_csv
from aerolag.sources.output import store


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_is_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch_path(session, "step")
    second_path = scratch_path(session, "step")
    assert first_path.startswith("hdfs:///shared/step-") and first_path != second_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "step")


def test_writers_overwrite_only_library_managed_output(spark, tmp_path):
    store(spark.range(5), f"{tmp_path}/own")
    assert store(spark.range(2), f"{tmp_path}/own").count() == 2

    spark.range(3).write.parquet(f"{tmp_path}/foreign")
    for write in (store, write_csv):
        with pytest.raises(OutputError, match="foreign"):
            write(spark.range(1), f"{tmp_path}/foreign")
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 3


def test_cached_unpersists_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "nightly")
    try:
        results = run_concurrently(
            spark, spark.range(4).count, lambda: sc.getLocalProperty("test.owner")
        )
        assert results == [4, "nightly"]
    finally:
        sc.setLocalProperty("test.owner", None)
