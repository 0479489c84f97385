"""Exact substring deduplication using distributed suffix sorting.

The full suffix array is never built on one machine. Suffixes are bucketed by the anchor of their
leading window, which co-locates identical windows, and are shuffled as text segments. Suffixes with
a unique anchor skip the shuffle, and identical segments are sent only once. Each task then sorts
the suffixes in its buckets and compares adjacent ones byte for byte.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import concat_ranges, find_runs
from tallyleaf.llm.common.frames import (
    MAX_BROADCAST_ROWS,
    SaltedAggregator,
    Materializer,
    broadcast_if_small,
    join_annotations,
    select_keyed_texts,
    scratch_tables,
    shard_count,
    store,
    select_texts,
)
from tallyleaf.llm.common.spans import SPANS_SCHEMA, assign_span_groups, span
from tallyleaf.llm.common.utf8 import Texts, rechunk_batches
from tallyleaf.llm.dedup.anchors import Segments, segments
from tallyleaf.llm.dedup.suffix_array import repeated_windows

# Anchor length as a fraction of the window: initially, then for each split of an oversized bucket.
_ANCHOR_FRACTIONS = (0.25, 0.8, 0.96, 1.0)

_Batches = Iterator[pa.RecordBatch]
_Segmenter = Callable[[Texts], Segments]


@dataclass(frozen=True)
class PassageSettings:
    """``min_bytes`` is the minimum duplicate length. The other settings only limit task memory."""

    min_bytes: int = 200
    task_bytes: int = 4 << 20
    bucket_segments: int = 10_000


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` bytes and remaining ``text``.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-long substring that also occurs at
    another position in any document. All occurrences are removed, including every copy in duplicate
    rows. Spans are maximal and use zero-based byte offsets. A partially removed character becomes
    U+FFFD in ``text``. Null text is treated as empty, and a null ID is treated like any other ID.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        repeated_spans = _repeats(
            _bucketed_segments(select_keyed_texts(docs), settings, materialize),
            settings,
        )
        span_groups = assign_span_groups(repeated_spans).groupBy(
            "doc_id", "row_key", "run"
        )
        doc_spans = store(
            span_groups.agg(span(F.min("start"), F.max("end")).alias("span"))
            .groupBy("doc_id", "row_key")
            .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        )
    is_small = (
        doc_spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS
    joined, get_annotation = join_annotations(
        select_texts(docs), F.broadcast(doc_spans) if is_small else doc_spans, "left"
    )
    spans = F.coalesce(get_annotation("spans"), F.array().cast(SPANS_SCHEMA))
    remaining_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        F.col("text").cast("binary"), spans
    )
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    ).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _bucketed_segments(
    docs: DataFrame, settings: PassageSettings, materialize: Materializer
) -> DataFrame:
    """Assign segments that may contain a repeated window to buckets small enough for one task.

    Oversized buckets, such as those caused by a common line, are split using longer anchors. These
    extend into the varying text around the line, so most are unique and their windows are pruned.
    The final anchor is the whole window, which leaves one distinct segment per bucket.
    """
    fragments = docs.withColumns(
        {"piece": F.col("row_key"), "starts": F.array(F.lit(0))}
    )
    within_limit_dfs = []
    for anchor_fraction in _ANCHOR_FRACTIONS:
        segmenter = partial(
            segments, window=settings.min_bytes, anchor_share=anchor_fraction
        )
        candidates = materialize(_shared_segments(fragments, segmenter, materialize))
        bucket_sizes = candidates.groupBy("bucket").agg(
            F.count_distinct("digest").alias("segments")
        )
        oversized = bucket_sizes.filter(F.col("segments") > settings.bucket_segments)
        if anchor_fraction == 1 or (oversized := materialize(oversized)).isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        within_limit_dfs.append(candidates.join(oversized, "bucket", "left_anti"))
        fragments = candidates.join(oversized, "bucket", "left_semi").select(
            "doc_id",
            "row_key",
            F.col("segment").alias("text"),
            F.xxhash64("row_key", "digest").alias("piece"),
            "starts",
        )
    return reduce(DataFrame.unionByName, within_limit_dfs, candidates)


def _shared_segments(
    fragments: DataFrame, cut: _Segmenter, materialize: Materializer
) -> DataFrame:
    """Return each fragment's distinct segments with a non-unique anchor, and their ``starts``.

    A fragment (keyed by ``piece``) is a ``text`` that occurs in a document at each of its ``starts``.
    """
    anchor_counts = fragments.mapInArrow(
        partial(_count_anchors, cut), "piece long, anchor long, n long"
    )
    by_anchor = SaltedAggregator(materialize(anchor_counts), ["anchor"], "piece")
    repeated_anchors = by_anchor.join(
        by_anchor.agg(total=F.sum("n")).filter(F.col("total") > 1)
    )
    fragment_anchors = materialize(
        repeated_anchors.groupBy("piece").agg(F.collect_set("anchor").alias("anchors"))
    )
    schema = "doc_id long, row_key long, bucket long, segment binary, starts array<int>"
    candidates = fragments.join(fragment_anchors, "piece").mapInArrow(
        partial(_extract_segments, cut), schema
    )
    return candidates.withColumns(
        {"digest": F.xxhash64("segment"), "size": F.length("segment")}
    )


def _count_anchors(cut: _Segmenter, batches: _Batches) -> _Batches:
    for chunk in rechunk_batches(batches):
        chunk_segments = cut(Texts.of(chunk["text"]))
        order = np.lexsort([chunk_segments.anchor, chunk_segments.owner])
        run_starts, counts = find_runs(
            chunk_segments.owner[order], chunk_segments.anchor[order]
        )
        row_idx = chunk_segments.owner[order[run_starts]]
        anchor = chunk_segments.anchor[order[run_starts]]
        counts = counts * pc.list_value_length(chunk["starts"]).to_numpy()[row_idx]
        yield pa.record_batch(
            {"piece": chunk["piece"].take(row_idx), "anchor": anchor, "n": counts}
        )


def _extract_segments(cut: _Segmenter, batches: _Batches) -> _Batches:
    for chunk in rechunk_batches(batches):
        chunk_segments = cut(Texts.of(chunk["text"]))
        is_candidate = np.isin(
            chunk_segments.anchor, chunk["anchors"].flatten().to_numpy()
        )
        contents = chunk["text"].cast(pa.large_binary()).to_pylist()
        fragment_offsets = chunk["starts"].to_pylist()
        starts = defaultdict(list)
        for row_idx, start, end, anchor in np.stack(chunk_segments, axis=1)[
            is_candidate
        ].tolist():
            segment = contents[row_idx][start:end]
            starts[row_idx, anchor, segment] += [
                offset + start for offset in fragment_offsets[row_idx]
            ]
        row_indices = pa.array([row_idx for row_idx, _, _ in starts], pa.int64())
        yield (
            chunk.select(["doc_id", "row_key"])
            .take(row_indices)
            .append_column(
                "bucket", pa.array([anchor for _, anchor, _ in starts], pa.int64())
            )
            .append_column(
                "segment", pa.array([segment for _, _, segment in starts], pa.binary())
            )
            .append_column("starts", pa.array(starts.values(), pa.list_(pa.int32())))
        )


def _repeats(places: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the repeated byte spans in each document. Spans may overlap."""
    total_bytes = places.agg(F.sum("size")).first()[0] or 0
    n_shards = shard_count(places.sparkSession, total_bytes, settings.task_bytes)
    by_segment = SaltedAggregator(places, ["bucket", "digest"], "row_key")
    segment_spans = (
        by_segment.agg(segment=F.first("segment"), copies=F.sum(F.size("starts")))
        .withColumn("shard", F.pmod("bucket", n_shards))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_repeated_spans(shard, settings.min_bytes),
            "bucket long, digest long, salts long, first long, stop long",
        )
    )
    segment_offset = F.col("at")
    return (
        by_segment.join(segment_spans)
        .withColumn("at", F.explode("starts"))
        .withColumns(
            {
                "start": segment_offset + F.col("first"),
                "end": segment_offset + F.col("stop"),
            }
        )
        .select("doc_id", "row_key", "start", "end")
    )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Find the spans covered by repeated windows in each distinct segment.

    Segments in singleton buckets have no others to compare against, so they skip the suffix sort.
    """
    _, bucket_idx, bucket_sizes = np.unique(
        shard["bucket"].to_numpy(), False, True, True
    )
    shares_bucket = bucket_sizes[bucket_idx] > 1
    shard = shard.take(np.argsort(~shares_bucket, kind="stable"))
    texts = Texts.of(shard["segment"])
    n_windows = texts.lengths - window + 1
    end = texts.offsets[shares_bucket.sum()]
    starts = concat_ranges(texts.offsets[:-1], n_windows)
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[:end] = repeated_windows(texts.data[:end], starts[starts < end], window)
    is_repeated[starts] |= np.repeat(shard["copies"].to_numpy() > 1, n_windows)
    runs = texts.runs_of(is_repeated)
    row_idx = np.repeat(np.arange(len(shard)), runs.counts)
    span_starts = runs.starts - texts.offsets[row_idx]
    return (
        shard.select(["bucket", "digest", "salts"])
        .take(row_idx)
        .append_column("first", pa.array(span_starts))
        .append_column("stop", pa.array(span_starts + runs.lengths + window - 1))
    )


def _remove_byte_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(content: bytes, byte_spans: list[dict]) -> bytes:
        starts = [0, *(byte_span["end"] for byte_span in byte_spans)]
        ends = [*(byte_span["start"] for byte_span in byte_spans), len(content)]
        return b"".join(
            content[start:end] for start, end in zip(starts, ends, strict=True)
        )

    return pa.array(
        map(remove_spans, contents.to_pylist(), spans.to_pylist()), pa.binary()
    )
