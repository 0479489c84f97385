"""Near-duplicate detection based on the weighted Jaccard similarity of word shingles.

Documents that share an LSH band of their BagMinHash signatures are candidates. To avoid all-pairs
comparison, each is first verified against its bucket's pivot (the most central document), which
links most duplicates. For buckets that still span multiple clusters, an exact prefix filter (Xiao
et al., 2008) generates the remaining candidate pairs. These are verified in rounds of increasing
size, skipping pairs that are already connected, so no candidate link is lost in any bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import (
    list_array,
    matrix_to_list_array,
    lengths_to_offsets,
)
from tallyleaf.llm.common.components import (
    connected_components,
    map_to_roots,
    update_components,
)
from tallyleaf.llm.common.frames import (
    SaltedAggregator,
    Materializer,
    broadcast_if_small,
    valid_utf8_text,
    select_keyed_texts,
    scratch_tables,
    shard_count,
    store,
    select_texts,
)
from tallyleaf.llm.common.utf8 import rechunk_batches
from tallyleaf.llm.dedup.bags import (
    Bags,
    lsh_band_keys,
    minhash_signatures,
    weighted_jaccard,
)

_TOLERANCE = 1e-12

# Approximate number of documents per shingle to compare against in round one, and its growth per round.
_FIRST_ROUND_SIZE = 64
_ROUND_GROWTH_FACTOR = 16

# ID tables are much smaller than the text data that the session's shuffle partitions are sized for.
_DOCUMENTS_PER_FILE = 10_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, similarity threshold and LSH banding parameters.

    A pair at the threshold shares no band with probability ``(1 - threshold ** rows) ** bands``,
    which is 3 in a million by default and falls steeply above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each row.

    Texts are linked if the case-insensitive weighted Jaccard similarity of their shingle counts
    meets the threshold. Each connected component is a cluster; its smallest ID is the ``class_id``
    and is kept. A text shorter than one shingle matches only texts with the same words, so empty,
    blank and null texts form one cluster. Rows with the same ID are treated as one document and get
    the same result. A row with a null ID is never linked: it has a null ``class_id`` and is kept.
    """
    roots = broadcast_if_small(_find_cluster_roots(docs, similarity))
    joined = select_texts(docs).join(roots, F.col("doc_id") == F.col("node"), "left")
    cluster_id = F.coalesce("root", "doc_id").alias("class_id")
    return joined.select("doc_id", cluster_id, F.isnull("root").alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the unmodified rows that ``find_near_duplicates`` marks as kept."""
    roots = broadcast_if_small(_find_cluster_roots(docs, similarity))
    return docs.join(roots, docs["doc_id"] == roots["node"], "left_anti")


def _find_cluster_roots(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Map each non-root document (``node``) to the smallest ID in its cluster (``root``)."""
    keyed_docs = (
        select_keyed_texts(docs)
        .filter(F.isnotnull("doc_id"))
        .withColumn("text", valid_utf8_text())
    )
    with scratch_tables(docs.sparkSession) as materialize:
        schema = "doc_id long, digest array<long>, bands array<long>"
        signatures = materialize(
            keyed_docs.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        n_files = shard_count(
            docs.sparkSession, signatures.count(), _DOCUMENTS_PER_FILE
        )

        def compact(ids: DataFrame) -> DataFrame:
            return materialize(ids.coalesce(n_files))

        duplicates = compact(
            _non_pivot_rows(
                signatures.select("doc_id", "digest"), "digest", F.min("doc_id")
            )
        )
        distinct_signatures = signatures.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )
        collisions = compact(_find_colliding_buckets(distinct_signatures))
        candidate_ids = broadcast_if_small(
            compact(collisions.select("doc_id").distinct())
        )
        candidates = materialize(keyed_docs.join(candidate_ids, "doc_id", "left_semi"))

        def verify_and_merge(pairs: DataFrame, current_roots: DataFrame) -> DataFrame:
            edges = _verified(compact(pairs.distinct()), candidates, similarity)
            return update_components(current_roots, compact(edges), compact)

        most_central = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id"))
        members = compact(_non_pivot_rows(collisions, "bucket", most_central))
        roots = connected_components(
            duplicates.select("pivot", "doc_id").toDF("a", "b"), compact
        )
        roots = verify_and_merge(members.select("pivot", "doc_id"), roots)
        unresolved = broadcast_if_small(compact(_unresolved_documents(members, roots)))
        prefixes = compact(
            _build_prefix_index(
                candidates.join(unresolved, "doc_id"), similarity, materialize
            )
        )
        rank_range = range(_FIRST_ROUND_SIZE)
        while (max_rank := prefixes.agg(F.max("turn")).first()[0]) is not None:
            roots = verify_and_merge(
                _generate_candidate_pairs(prefixes, rank_range, similarity), roots
            )
            if max_rank < rank_range.stop:
                break
            rank_range = range(rank_range.stop, rank_range.stop * _ROUND_GROWTH_FACTOR)
            prefixes = compact(_unresolved_prefixes(prefixes, roots, rank_range))
        return store(roots)


def _compute_signatures(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches):
        bags = Bags.of(chunk["text"], similarity.shingle_words)
        bands = lsh_band_keys(
            minhash_signatures(bags, similarity.bands * similarity.rows),
            similarity.bands,
        )
        hashes = [
            matrix_to_list_array(values.view(np.int64))
            for values in (bags.digests(), bands)
        ]
        yield pa.record_batch([chunk["doc_id"], *hashes], ["doc_id", "digest", "bands"])


def _non_pivot_rows(rows: DataFrame, key: str, pivot: Column) -> DataFrame:
    """Attach each key's pivot ID, chosen by the ``pivot`` aggregate, and drop the pivot's own rows."""
    groups = SaltedAggregator(rows, [key], "doc_id")
    pivots = groups.agg(pivot=pivot, rows=F.count("*")).filter(F.col("rows") > 1)
    return groups.join(pivots.drop("rows")).filter(F.col("doc_id") != F.col("pivot"))


def _find_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return each document's non-singleton LSH buckets, with their total size as ``company``."""
    banded = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    groups = SaltedAggregator(banded, ["bucket"], "doc_id")
    collisions = groups.join(groups.agg(rows=F.count("*")).filter(F.col("rows") > 1))
    total_bucket_size = F.sum("rows").over(Window.partitionBy("doc_id"))
    return collisions.select("bucket", "doc_id", total_bucket_size.alias("company"))


def _verified(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ID pairs whose texts meet the threshold. The first ID may be heavily skewed."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, ["text_a", "text_b"]):
            bags = [
                Bags.of(chunk[text_col], similarity.shingle_words)
                for text_col in ("text_a", "text_b")
            ]
            is_similar = weighted_jaccard(*bags) >= similarity.threshold - _TOLERANCE
            yield chunk.select(["a", "b"]).filter(is_similar)

    texts_a, texts_b = (
        candidates.select("doc_id", "text").toDF(x, f"text_{x}") for x in "ab"
    )
    by_first_id = SaltedAggregator(pairs.toDF("a", "b"), ["a"], "b")
    text_pairs = by_first_id.join(by_first_id.agg().join(texts_a, "a")).join(
        texts_b, "b"
    )
    return text_pairs.mapInArrow(verify, "a long, b long")


def _with_cluster_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return map_to_roots(rows.withColumn("class_id", F.col("doc_id")), "class_id", roots)


def _has_multiple_clusters() -> Column:
    return F.min("class_id") != F.max("class_id")


def _unresolved_documents(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return document and current cluster IDs for buckets whose non-pivot members span clusters."""
    by_bucket = SaltedAggregator(
        _with_cluster_ids(members, roots), ["bucket"], "doc_id"
    )
    unresolved_buckets = by_bucket.agg(mixed=_has_multiple_clusters()).filter("mixed")
    return by_bucket.join(unresolved_buckets).select("doc_id", "class_id").distinct()


def _unresolved_prefixes(
    prefixes: DataFrame, roots: DataFrame, rank_range: range
) -> DataFrame:
    """Update cluster IDs in the prefix index and keep shingles that could still merge clusters."""
    by_shingle = SaltedAggregator(
        _with_cluster_ids(prefixes, roots), ["shingle"], "doc_id"
    )
    is_unresolved = _has_multiple_clusters() & (F.max("turn") >= rank_range.start)
    return by_shingle.join(
        by_shingle.agg(is_open=is_unresolved).filter("is_open")
    ).drop("is_open")


def _build_prefix_index(
    docs: DataFrame, similarity: SimilaritySettings, materialize: Materializer
) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a near duplicate.

    Shingles are ordered by ascending document frequency. ``remaining`` counts a document's shingles
    from the current one onward, which bounds its overlap with any document that shares no rarer
    shingle. ``turn`` is a pseudorandom rank among the documents containing the shingle.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            bags = Bags.of(chunk["text"], similarity.shingle_words)
            shingles = list_array(
                bags.occurrences().view(np.int64), lengths_to_offsets(bags.sizes)
            )
            yield chunk.select(["doc_id", "row_key", "class_id"]).append_column(
                "all", shingles
            )

    schema = "doc_id long, row_key long, class_id long, all array<long>"
    shingle_sets = materialize(docs.mapInArrow(compute_shingles, schema))
    exploded = shingle_sets.withColumns(
        {"size": F.size("all"), "shingle": F.explode("all")}
    ).drop("all")
    by_shingle = SaltedAggregator(exploded, ["shingle"], "doc_id")
    shingle_stats = by_shingle.agg(
        holders=F.count("*"), least_size=F.min("size"), mixed=_has_multiple_clusters()
    )
    random_rank = F.floor(
        F.pmod(F.xxhash64("row_key"), 1 << 40) / (1 << 40) * F.col("holders")
    )
    frequency_window = Window.partitionBy("doc_id", "row_key").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        by_shingle.join(shingle_stats.filter(F.col("holders") > 1))
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(
            F.col("mixed")
            & _meets_similarity_threshold(
                F.col("remaining"), "size", "least_size", similarity
            )
        )
        .filter(
            _meets_similarity_threshold(
                F.col("remaining"), "size", "remaining", similarity
            )
        )
        .select(
            "shingle",
            "class_id",
            "doc_id",
            "size",
            "remaining",
            random_rank.alias("turn"),
        )
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, rank_range: range, similarity: SimilaritySettings
) -> DataFrame:
    """Generate one round of cross-cluster candidate pairs, pruned by the overlap upper bound.

    The smaller document of a pair is joined to per-cluster statistics first, then only to members
    of clusters that could meet the threshold. Documents in the same cluster are never paired.
    """
    round_prefixes = (
        prefixes.filter(F.col("turn").between(rank_range.start, rank_range.stop - 1))
        .select("shingle", "class_id", "doc_id", "size", "remaining")
        .toDF("shingle", "other_class", "other_id", "other_size", "other_remaining")
    )
    cluster_stats = round_prefixes.groupBy("shingle", "other_class").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_remaining").alias("most_remaining"),
    )
    smaller_doc_prefixes = prefixes.filter(
        _meets_similarity_threshold(F.col("remaining"), "size", "size", similarity)
    )
    by_shingle = SaltedAggregator(smaller_doc_prefixes, ["shingle"], "doc_id")
    max_cluster_overlap = F.least("remaining", "most_remaining")
    max_pair_overlap = F.least("remaining", "other_remaining")
    return (
        by_shingle.join(by_shingle.agg().join(cluster_stats, "shingle"))
        .filter(F.col("class_id") != F.col("other_class"))
        .filter(
            _meets_similarity_threshold(max_cluster_overlap, "size", "size", similarity)
        )
        .filter(
            _meets_similarity_threshold(
                max_cluster_overlap, "size", "least_size", similarity
            )
        )
        .join(round_prefixes, ["shingle", "other_class"])
        .filter(F.col("size") <= F.col("other_size"))
        .filter(
            _meets_similarity_threshold(
                max_pair_overlap, "size", "other_size", similarity
            )
        )
        .select("other_id", "doc_id")
    )


def _meets_similarity_threshold(
    overlap: Column, size: str, other_size: str, similarity: SimilaritySettings
) -> Column:
    """Check whether bags of the given sizes meet the threshold if they share ``overlap`` shingles."""
    union_size = F.col(size).cast("long") + F.col(other_size) - overlap
    return overlap >= union_size * (similarity.threshold - 2 * _TOLERANCE)
