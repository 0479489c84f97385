"""Session configuration, shared temporary storage and utilities for running Spark jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every id seen, so it must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which wide projections easily exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site per expression dominates planning on tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Roughly 100 MB per partition at 100 features per row.
ROWS_PER_PARTITION = 125_000

# This much compressed columnar data expands to roughly 100 MB of shuffled rows.
_SPREAD_BYTES_PER_TASK = 8 << 20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("tallyleaf")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyleaf-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tallyleaf/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``make_temp_path`` and delete it recursively on exit."""
    temp_dir = make_temp_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses to access ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        # A DataFrame captures this setting at creation time.
        cleanup_enabled_df = df.select("*")
    return cleanup_enabled_df.checkpoint()


def materialise_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` to a new zstd Parquet table, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_by_key(df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by its unique key, with bounded partition sizes.

    MLlib samples per partition, so this makes training independent of how the input was split
    into files and tasks. Pass ``n_rows`` if ``df`` is expensive to count.
    """
    parallelism = get_parallelism(df.sparkSession)
    n_rows = df.count() if n_rows is None else n_rows
    partitions_per_core = max(math.ceil(n_rows / ROWS_PER_PARTITION / parallelism), 1)
    return checkpoint(
        df.repartition(parallelism * partitions_per_core, key).sortWithinPartitions(key)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A table with many files or splits already has enough parallelism and is not shuffled.
    An input of a few large files gets several partitions per core to keep task size bounded.
    """
    parallelism = get_parallelism(df.sparkSession)
    input_files = df.inputFiles()
    if len(input_files) >= parallelism or count_scan_partitions(df) > 2 * parallelism:
        return df
    resolved_paths = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in input_files
    )
    total_bytes = sum(
        fs.getFileStatus(path).getLen()
        for fs, path in resolved_paths
        if fs.exists(path)
    )
    return df.repartition(
        parallelism
        * max(math.ceil(total_bytes / _SPREAD_BYTES_PER_TASK / parallelism), 1)
    )


def count_scan_partitions(df: DataFrame) -> int:
    """Return the number of partitions planned for a file scan."""
    return df.select().rdd.getNumPartitions()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted state, via Arrow to avoid Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions, ``at_once`` at a time (default all), and return the results."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
