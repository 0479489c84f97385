"""Tagged unions, joins by key or position, and per-key top-k selection and deduplication."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.operators.ordering import number_rows
from tallyleaf.runtime import checkpoint, get_parallelism, run_concurrently

HOT_KEY_ROWS = 1000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def tagged_union(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, with the source table's name in a leading column ``tag_col``.

    Duplicates are preserved, and columns missing from a table are filled with null.
    """
    tagged = [df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def split_by_tag(df: DataFrame, tag_col: str, tags: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per tag, without ``tag_col``. On a union, each scans only its source."""
    return [df.filter(F.col(tag_col) == tag).drop(tag_col) for tag in tags]


def join_on_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join the tables on their unique ``key``, with nulls for unmatched sides."""
    return reduce(lambda left, right: left.join(right, key, "full"), tables)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a large ``lookup_df`` that is unique on ``keys``, salting hot keys.

    Rows with hot keys are distributed across all cores by a hash of ``salt_by``, and only the
    lookup rows for those keys are replicated. ``lookup_df`` is eagerly checkpointed, so it is
    computed only once.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    hot_key_counts = df.groupBy(key_hash).count().filter(F.col("count") >= HOT_KEY_ROWS)
    hot_keys, lookup_df = run_concurrently(
        spark,
        hot_key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect,
        partial(checkpoint, lookup_df),
    )
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    n_salts = F.when(
        key_hash.isin([r[0] for r in hot_keys]), get_parallelism(spark)
    ).otherwise(1)
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(key_hash, *map(quoted, salt_by)), n_salts)
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def zip_by_position(left: DataFrame, right: DataFrame, order_by: str) -> DataFrame:
    """Join two DataFrames by row number, each ordered by its own unique column ``order_by``.

    A 1-based ``row_no`` replaces that column. Raises ``ValueError`` if the row counts differ.
    """
    spark = left.sparkSession
    n_left, n_right = run_concurrently(spark, left.count, right.count)
    if n_left != n_right:
        raise ValueError(f"cannot pair {n_left} rows with {n_right} rows by position")
    left_numbered, right_numbered = run_concurrently(
        spark, *[partial(number_rows, df, [order_by], "row_no") for df in (left, right)]
    )
    return left_numbered.drop(order_by).join(right_numbered.drop(order_by), "row_no")


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, treating null as earliest.

    Columns named in ``aggregates`` are computed over all of the key's rows instead. Partial
    aggregation runs before the shuffle, so keys with many versions do not cause skew.
    """
    value_cols = [
        quoted(name) for name in df.columns if name != key and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    deduped = df.groupBy(key).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return deduped.select(key, "_latest.*", *aggregates).select(
        *map(quoted, df.columns)
    )
