"""DataFrame helpers for materializing intermediate tables and joining on skewed keys."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.runtime import (
    resolve_hadoop_path,
    make_temp_path,
    get_parallelism,
    scratch_folder,
    materialise_table,
)

# Roughly 60 MB as a hash table with a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

_SALTS = 64
_REPARTITION_BYTES_PER_CORE = 16 << 20

Materializer = Callable[..., DataFrame]


def store(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Materialize ``df`` as a new table in shared storage and return a DataFrame that reads it.

    The table survives executor loss, so the upstream shuffle files are released immediately.
    """
    return materialise_table(
        df, path or make_temp_path(df.sparkSession, "corpus"), **options
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with scratch_folder(spark, "corpus-scratch") as scratch_dir:
        yield lambda df, **options: store(
            df, f"{scratch_dir}/{uuid.uuid4().hex}", **options
        )


def repartition_small_files(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` reads a few small files; otherwise return it as is."""
    input_files = df.inputFiles()
    cores = get_parallelism(df.sparkSession)
    if not 0 < 2 * len(input_files) <= cores:
        return df
    resolved_paths = (resolve_hadoop_path(df.sparkSession, uri) for uri in input_files)
    sizes = [
        fs.getFileStatus(path).getLen()
        for fs, path in resolved_paths
        if fs.exists(path)
    ]
    is_small = (
        len(sizes) == len(input_files)
        and sum(sizes) <= cores * _REPARTITION_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df


def shard_count(spark: SparkSession, total_size: float, max_shard_size: float) -> int:
    """Return the number of shards needed to respect ``max_shard_size`` and use all cores."""
    return max(math.ceil(total_size / max_shard_size), get_parallelism(spark))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8, which Python rejects, with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(col_name))


def row_key() -> Column:
    """Hash the id and text. With the id, this distinguishes rows with null or duplicate ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and add a ``row_key`` column."""
    return select_texts(docs).withColumn("row_key", row_key())


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str
) -> tuple[DataFrame, Callable[[str], Column]]:
    """Join documents to their annotations on ``doc_id`` and ``row_key``.

    Also returns an accessor for the annotation columns, which are prefixed to avoid collisions
    with columns in ``docs``.
    """
    prefix = f"found_{uuid.uuid4().hex}"
    prefixed = annotations.toDF(
        *[f"{prefix}_{col_name}" for col_name in annotations.columns]
    )

    def get_annotation(col_name: str) -> Column:
        return F.col(f"{prefix}_{col_name}")

    same_id = F.col("doc_id").cast("long").eqNullSafe(get_annotation("doc_id"))
    return (
        docs.join(prefixed, same_id & (row_key() == get_annotation("row_key")), how),
        get_annotation,
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs``, preserving all columns."""
    keys = broadcast_if_small(store(excluded_docs.select("doc_id", "row_key")))
    return join_annotations(docs, keys, "left_anti")[0]


class SaltedAggregator:
    """Aggregate rows by non-null keys and join the results back, using salting to handle skew.

    Each group's rows are distributed over up to 64 salts. The aggregation records which salts a
    group uses, and its result is replicated only to those. A hot key is therefore joined by many
    tasks, which adaptive query execution can split further, while a small group adds no extra rows.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_by: Column | str):
        self._keys = list(keys)
        self._rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), _SALTS).cast("int")
        )

    def agg(self, **exprs: Column) -> DataFrame:
        """Return one row per group. Callers may filter or add columns, but must keep ``salts``."""
        salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("salts")
        aliased_exprs = [expr.alias(name) for name, expr in exprs.items()]
        return self._rows.groupBy(*self._keys).agg(salt_mask, *aliased_exprs)

    def join(self, aggregates: DataFrame, how: str = "inner") -> DataFrame:
        """Join the input rows to ``aggregates``, which must be derived from ``agg``."""
        all_salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
        used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
        replicated = aggregates.withColumn("_salt", F.explode(used_salts)).drop("salts")
        return self._rows.join(replicated, [*self._keys, "_salt"], how).drop("_salt")
