"""Read and write Parquet tables and JSON documents by folder and name."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyleaf.runtime import resolve_hadoop_path, run_concurrently, create_small_df


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read a Parquet table."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table in overwrite mode and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    write_with_success_marker(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_actions), strict=True))


def write_with_success_marker(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files, then the ``_SUCCESS`` marker that ``list_completed_folders`` checks."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.mode("overwrite").parquet(path)


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and contain a ``_SUCCESS`` marker."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        marker.getPath().getParent().toString()
        for marker in fs.globStatus(marker_glob) or []
    ]


def write_json(spark: SparkSession, content: Any, folder: str, name: str) -> None:
    """Write settings or fitted state as JSON to ``folder`` on any Hadoop-compatible file system."""
    json_df = create_small_df(spark, [(json.dumps(content),)], "value string")
    json_df.write.mode("overwrite").text(f"{folder}/{name}.json")


def read_json(spark: SparkSession, folder: str, name: str) -> Any:
    """Load a JSON document saved by ``write_json``."""
    return json.loads(spark.read.text(f"{folder}/{name}.json").first().value)
