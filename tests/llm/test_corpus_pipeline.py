import pytest

import corpus_pipeline
from tallyleaf.llm.common.frames import store
from tallyleaf.runtime import create_small_df
from tallyleaf.sources.tables import read_table, write_table
from tests.llm.corpus import documents, replace_words, prose

CLEAN = [(n, prose(n, 150), "abc"[n % 3]) for n in range(40)]
# Deliberately corrupted for the test.
LOW_QUALITY_DOCS = [
    (n, prose(n, 150).replace(" ", "$$$ "), "a") for n in range(100, 130)
]
INJECTED_DOCS = [
    (200, prose(0, 150), "a"),
    (201, replace_words(prose(1, 150), 1, 0), "b"),
    (202, f"{prose(202, 120)} {prose(777, 30)}", "c"),
    (None, prose(203, 30_000), None),
    (204, None, "a"),
    (205, "", None),
    CLEAN[5],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS))
        for row in CLEAN + LOW_QUALITY_DOCS + INJECTED_DOCS
    ]
    write_table(
        documents(spark, CLEAN + LOW_QUALITY_DOCS + INJECTED_DOCS, "source string"),
        path,
        "documents",
    )
    write_table(
        create_small_df(spark, labels, "doc_id long, quality int"), path, "labels"
    )
    benchmark_items = [(1, prose(777, 30))]
    write_table(
        create_small_df(spark, benchmark_items, "item_id long, text string"),
        path,
        "benchmark",
    )
    return path


def test_each_stage_drops_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    dropped_ids_by_stage = [
        {row[0] for row in LOW_QUALITY_DOCS},
        {0, 204},
        {201},
        {202},
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        filtered_df = store(stage(spark, docs, folder))
        ids_before, ids_after = (
            {row[0] for row in df.select("doc_id").collect()}
            for df in (docs, filtered_df)
        )
        assert (filtered_df.columns, ids_before - ids_after) == (docs.columns, expected)
        docs = filtered_df
    assert docs.count() == 42
    mixed_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        .select("doc_id", "epoch")
        .collect()
    )
    assert set(
        corpus_pipeline.run(spark, folder).select("doc_id", "epoch").collect()
    ) == set(mixed_rows)
    assert {row.epoch for row in mixed_rows} == {1, 2, 3}


def test_quality_stage_classifies_unlabelled_documents(spark, folder):
    docs = documents(spark, [(900, prose(900, 150)), (901, LOW_QUALITY_DOCS[0][1])])
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert [row.doc_id for row in filtered_df.collect()] == [900]


def test_each_stage_handles_empty_input(spark, folder):
    docs = store(read_table(spark, folder, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
