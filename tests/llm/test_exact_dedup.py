import hashlib

import pytest
from pyspark.sql import functions as F

from tallyleaf.llm import jobs, jobs_sql
from tallyleaf.llm.dedup.bloom import build_duplicate_filter
from tallyleaf.llm.dedup.exact import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples

LONG_TEXT = "é" * 500_000
ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (6, "a"),
    (6, "a"),
    (None, "a"),
]
ROWS += [(None, "alone"), (7, LONG_TEXT), (8, LONG_TEXT), (9, LONG_TEXT + "!")]
ROWS += [(n, "hot" if n % 3 else f"text {n}") for n in range(100, 1000)]


def test_bloom_filter_passes_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000, numPartitions=5).select(
        (F.col("id") % 55_000).alias("value")
    )
    candidates_df = df.filter(build_duplicate_filter(df, F.xxhash64("value")))
    assert candidates_df.filter("value < 5000").count() == 10_000
    assert candidates_df.filter("value >= 5000").count() < 500


def test_unique_rows_do_not_saturate_bloom_filter(spark):
    df = spark.range(2_004_000).select((F.col("id") % 2_000_000).alias("value"))
    candidates_df = df.filter(
        build_duplicate_filter(df, F.xxhash64("value"), max_bytes=8192)
    )
    assert candidates_df.filter("value < 4000").count() == 8000
    assert candidates_df.filter("value >= 4000").count() < 20_000


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_duplicates_match_brute_force_even_with_saturated_filter(spark, filter_bytes):
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(group_ids, key=lambda member_id: member_id or 0)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest)
        )
    docs = documents(spark, ROWS)
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, filter_bytes), "*"
    ) == sort_rows(expected)
    deduplicated_df = drop_exact_duplicates(docs, filter_bytes)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row for row, result in zip(ROWS, expected, strict=True) if result[3]
    }
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        canonical_rows
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_dedup_job_matches_sql(spark, medium_dir):
    actual = jobs.exact_copies(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_sql(jobs_sql.EXACT_DUPLICATES, medium_dir))
