"""Exact deduplication, using a Bloom filter to avoid shuffling documents known to be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.llm.common.frames import (
    SaltedAggregator,
    store,
    select_texts,
    text_or_empty,
)
from tallyleaf.llm.dedup.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from tallyleaf.operators.combine import top_k_per_key


def find_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by identical text, treating null as empty. Each group keeps its largest ID,
    with null ordered lowest. Repeated rows each count towards the group size and get the same
    result. ``filter_bytes`` limits the size of the broadcast filter and does not affect the output.
    """
    digests = store(
        select_texts(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    )
    is_candidate = build_duplicate_filter(
        digests, F.xxhash64("text_sha256"), filter_bytes
    )
    singleton_cols = {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    by_text = SaltedAggregator(digests.filter(is_candidate), ["text_sha256"], "doc_id")
    grouped = by_text.join(
        by_text.agg(keep_id=F.max("doc_id"), group_size=F.count("*"))
    )
    return grouped.unionByName(
        digests.filter(~is_candidate).withColumns(singleton_cols)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one unmodified row per distinct text, from those ``find_exact_duplicates`` marks as kept."""
    is_candidate = build_duplicate_filter(
        docs, F.xxhash64(text_or_empty()), filter_bytes
    )
    candidates = docs.filter(is_candidate).select(
        F.sha2(text_or_empty(), 256).alias("digest"),
        F.struct(*map(quoted, docs.columns)).alias("row"),
    )
    deduplicated = top_k_per_key(
        candidates, ["digest"], [F.col("row.doc_id").desc()], 1
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))
