"""Test cleanup of temporary files written during form preprocessing."""

import time
from pathlib import Path

from tallyleaf import runtime


def test_checkpoint_removes_upstream_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    checkpointed_df = runtime.checkpoint(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(1000))
