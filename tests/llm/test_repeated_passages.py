import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyleaf.llm import jobs
from tallyleaf.llm.common.utf8 import Texts
from tallyleaf.llm.dedup import passages
from tallyleaf.llm.dedup.anchors import segments
from tallyleaf.llm.dedup.passages import PassageSettings, remove_repeated_passages
from tallyleaf.llm.dedup.suffix_array import DIFFERENCE_COVER, PERIOD, sorted_buckets
from tallyleaf.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    sort_rows,
    prose,
    collect_sorted_tuples,
)

PIECES = [b"\0", b"a", b"ab", b"\xffa\0"]


def brute_force_remove_repeats(rows, length):
    """Yield each row's ID, size, removed spans and retained bytes by counting every window."""
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    for (doc_id, _), content in zip(rows, contents, strict=True):
        keep_mask = bytearray(b"\1" * len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(content), spans, bytes(itertools.compress(content, keep_mask))


def to_sorted_tuples(rows):
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(PIECES), st.integers(1, 150)), max_size=6))
def test_buckets_concatenate_to_the_suffix_array(runs):
    content = b"".join(piece * n_repeats for piece, n_repeats in runs)
    buckets = sorted_buckets(
        np.frombuffer(content, np.uint8), np.arange(len(content)), 32
    )
    suffix_array = [start for bucket in buckets for start in bucket.tolist()]
    assert suffix_array == sorted(
        range(len(content)), key=lambda start: content[start:]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=40).map(b"".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 25),
    st.sampled_from([0.25, 0.8, 0.96, 1.0]),
)
def test_segments_cover_each_window_once_with_consistent_anchors(
    contents, window, fraction
):
    result = segments(Texts.of(pa.array(contents, pa.binary())), window, fraction)
    positions, anchors = [], {}
    for doc_index, start, end, anchor in np.stack(result, axis=1).tolist():
        for i in range(start, end - window + 1):
            positions.append((doc_index, i))
            assert (
                anchors.setdefault(contents[doc_index][i : i + window], anchor)
                == anchor
            )
    assert positions == [
        (n, i) for n, c in enumerate(contents) for i in range(len(c) - window + 1)
    ]


@pytest.mark.parametrize(
    "chosen",
    [PassageSettings(), PassageSettings(200, 20_000, 3), PassageSettings(21, 50_000)],
    ids=["default", "crowded", "short"],
)
def test_removal_matches_brute_force(spark, chosen):
    passage, other = prose(1, 60), prose(2, 60)
    texts = [
        f"{prose(n, n)} {passage[: 9 * n]} {prose(n + 99, 30)}" for n in range(5, 45)
    ]
    texts += EDGE_CASE_TEXTS
    texts += [
        f"<{other[:200]}>",
        f"[{other[:200]}]",
        f"<{other[250:449]}>",
        f"[{other[250:449]}]",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "ab " * 900,
        f"é{prose(3, 40)}é",
        f"©{prose(3, 40)}è",
    ]
    full_text = prose(4, 40)[:300]
    texts += [full_text[:150], full_text[150:], full_text]
    texts += [replace_words(prose(70, 200), n % 4, n) for n in range(20)]
    rows = [
        *enumerate(texts),
        (None, prose(80, 40_000) + passage),
        *[(999, prose(90, 50))] * 2,
    ]
    actual = remove_repeated_passages(documents(spark, rows), chosen).collect()
    assert to_sorted_tuples(actual) == sort_rows(
        brute_force_remove_repeats(rows, chosen.min_bytes)
    )
    assert all(row.text == row.kept.decode(errors="replace") for row in actual)


def test_bucket_size_and_shuffle_bytes_are_bounded_for_frequent_text(
    spark, monkeypatch
):
    line, passage = prose(1, 12), prose(2, 30)
    texts = [
        f"{prose(n, 30)}{line}{prose(-n, 30)[::-1]}{passage}{n}" for n in range(10, 410)
    ]
    rows = [*enumerate(texts), (999, texts[0] * 3)]
    original_repeats, buckets = passages._repeats, []

    def record_bucket_sizes(segments_df, *args):
        size_aggs = F.count_distinct("segment").alias("segments"), F.sum("size").alias(
            "bytes"
        )
        buckets.extend(segments_df.groupBy("bucket").agg(*size_aggs).collect())
        return original_repeats(segments_df, *args)

    monkeypatch.setattr(passages, "_repeats", record_bucket_sizes)
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageSettings(bucket_segments=20)
    )
    assert to_sorted_tuples(result_df.collect()) == sort_rows(
        brute_force_remove_repeats(rows, 200)
    )
    assert max(bucket.segments for bucket in buckets) <= 20
    assert sum(bucket.bytes for bucket in buckets) < 8 * sum(map(len, texts))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_documents(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_remove_repeats(rows, 200)
    ]
    assert collect_sorted_tuples(
        jobs.repeated_passages(spark, medium_dir), "*"
    ) == sort_rows(expected)
