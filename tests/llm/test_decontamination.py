import re

import pytest

from tallyleaf.llm import jobs, jobs_sql
from tallyleaf.llm.decontamination import (
    OverlapRule,
    remove_overlap_spans,
    drop_contaminated,
    find_overlap,
)
from tallyleaf.runtime import create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_tuples,
)

BENCHMARK_ITEMS = [
    (2, prose(1, 30)),
    (10, prose(1, 14)),
    (10, prose(1, 14)),
    (3, "É é"),
    (4, None),
]
BENCHMARK_ITEMS += [
    (5, "?"),
    (None, "nameless item here"),
    (6, "la la la"),
    (7, "X"),
    (8, "la la a b"),
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (
        10,
        f"{prose(2, 50)} {prose(1, 30).upper().replace(' ', ',_')} {prose(3, 9)} {prose(1, 13)}",
    ),
    (11, prose(1, 12)),
    (12, f"{prose(1, 13)} {prose(4, 247)}"),
    (13, f"{prose(1, 13)} {prose(4, 248)}"),
    (14, "é É"),
    (16, "x la la a b x la la"),
    *[(15, "Nameless item, here!")] * 2,
    (15, "another text under that id"),
    (None, "la " * 50_000),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def compute_expected_overlap(doc_id, text):
    def tokenize(raw_text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (raw_text or "").encode().lower())

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        n = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        }
        for start in (
            i for i in range(len(doc_tokens)) if tuple(doc_tokens[i : i + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_tokens),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens),
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(broadcast_bytes=1000)])
def test_overlap_matches_brute_force(spark, rule):
    overlap_df = find_overlap(documents(spark, DOCS), benchmark(spark), rule)
    rows = collect_sorted_tuples(
        overlap_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    )
    assert rows == sort_rows(compute_expected_overlap(*doc) for doc in DOCS)


def test_drops_contaminated_documents_and_preserves_others(spark):
    docs = documents(spark, DOCS)
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        doc for doc in DOCS if not compute_expected_overlap(*doc)[-1]
    )


def test_removes_only_overlapping_words(spark):
    rows = [(1, "» (Keep, LA la-la la; THIS) la la la."), (2, None), (3, "la la")]
    docs = documents(spark, rows)
    clean_df = remove_overlap_spans(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "» (Keep, THIS) "),
        (2, None),
        (3, "la la"),
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_sorted_tuples(
        find_overlap(docs, benchmark(spark, [])), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_overlap(docs.limit(0), benchmark(spark)).collect() == []


def test_overlap_job_matches_sql_without_python_udfs(spark, medium_dir):
    overlap_df = jobs.benchmark_overlap(spark, medium_dir)
    assert_same_rows(
        overlap_df.toArrow(), run_sql(jobs_sql.BENCHMARK_OVERLAP, medium_dir)
    )
    plan = overlap_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortMergeJoin", plan)
