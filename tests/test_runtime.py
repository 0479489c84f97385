from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyleaf import runtime
from tallyleaf.sources.tables import read_table


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.make_temp_path(session, "test").startswith(
        "hdfs:///shared/tallyleaf/test-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_fake_cluster_session())


def test_default_setting_is_temporary_and_does_not_override_session_conf(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with runtime.default_setting(spark, set_key, "3"), runtime.default_setting(
        spark, unset_key, "3"
    ):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_scratch_folder_is_deleted_on_exit(spark):
    with runtime.scratch_folder(spark, "test") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert Path(scratch_dir.removeprefix("file:")).is_dir()
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="the codebook has more than 5 rows"):
        runtime.collect_bounded(spark.range(10**9), 5, "the codebook")


def test_only_scans_with_few_files_are_repartitioned(spark, small_dir, tmp_path):
    cores = runtime.get_parallelism(spark)
    single_file_df = read_table(spark, small_dir, "child_test")
    assert runtime.spread(single_file_df).rdd.getNumPartitions() == cores
    spark.range(1000, numPartitions=cores).write.parquet(str(tmp_path / "many"))
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert runtime.spread(multi_file_df) is multi_file_df


def test_partition_count_scales_with_file_size(spark, monkeypatch, tmp_path):
    cores = runtime.get_parallelism(spark)
    data_dir = tmp_path / "one file"
    spark.range(10_000, numPartitions=1).write.parquet(str(data_dir))
    (file_size,) = (part.stat().st_size for part in data_dir.glob("*.parquet"))
    monkeypatch.setattr(runtime, "_SPREAD_BYTES_PER_TASK", file_size / cores / 2.5)
    assert (
        runtime.spread(spark.read.parquet(str(data_dir))).rdd.getNumPartitions()
        == 3 * cores
    )


def test_checkpoint_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_PARTITION", 100)
    cores = runtime.get_parallelism(spark)
    for n_rows, n_partitions in ((10, cores), (250 * cores, 3 * cores)):
        result_df = runtime.checkpoint_by_key(spark.range(n_rows), "id")
        assert (result_df.count(), result_df.rdd.getNumPartitions()) == (
            n_rows,
            n_partitions,
        )
