import pytest
from pyspark.sql import functions as F

from tallyleaf.llm import jobs
from tallyleaf.llm.mixing import (
    MixSettings,
    cycled_weights,
    mix_sources,
    named_weights,
    compute_sampling_plan,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_tuples


def test_caps_targets_and_redistributes_excess(spark):
    doc_counts = {"B": 900, "a": 10, "é": 150, None: 140}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    docs = documents(
        spark, [(n, "a b", s) for n, s in enumerate(sources)], "source string"
    )
    plan = compute_sampling_plan(docs, cycled_weights([1, 2, 3]))
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert {row[0]: row[1:] for row in totals.collect()} == {
        "B": (1800, 720.0, 720, 0, 1),
        "a": (20, 60.0, 60, 3, 3),
        "é": (300, 900.0, 900, 3, 3),
        None: (280, 720.0, 720, 2, 3),
    }
    small_range_settings = MixSettings(rows_per_range=1)
    repartitioned_plan = compute_sampling_plan(
        docs.repartition(7), cycled_weights([1, 2, 3]), settings=small_range_settings
    )
    assert collect_sorted_tuples(
        repartitioned_plan, "doc_id", "taken"
    ) == collect_sorted_tuples(plan, "doc_id", "taken")


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text")
    )
    quality = F.col("doc_id") % 2 * 3 + 1
    plan = compute_sampling_plan(
        docs.withColumn("source", F.lit("s")),
        named_weights({"s": 1}),
        quality,
        MixSettings(0.05),
    )
    n_low_quality, n_high_quality = (
        row[1] for row in sorted(plan.groupBy(quality).sum("taken").collect())
    )
    assert n_low_quality + n_high_quality == 2000
    assert n_high_quality / n_low_quality == pytest.approx(3.87, rel=0.15)


def test_handles_edge_case_rows(spark):
    rows = [(n, text, "s", float("nan")) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "s", None), *[(20, "twice here", "s", -1.0)] * 2]
    rows += [(21, "w " * 200_000, "unwanted", 1.0), (22, None, "", 0.0)]
    docs = documents(spark, rows, "source string, epoch double")
    mix_args = named_weights({"s": 1, "": 5}), F.col("epoch")
    plan = {
        row.doc_id: (row.size, row.copies)
        for row in compute_sampling_plan(docs, *mix_args).collect()
    }
    sizes = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    assert plan == {
        doc_id: (size, 0 if doc_id in (21, 22) else 3) for doc_id, size in sizes.items()
    }
    mixed_df = mix_sources(docs, *mix_args)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    assert collect_sorted_tuples(mixed_df.groupBy("epoch").count(), "*") == [
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    assert mix_sources(docs.limit(0), cycled_weights([1])).collect() == []


def test_source_mix_job_meets_targets_within_half_a_document(spark, medium_dir):
    plan = jobs.source_mix(spark, medium_dir).toPandas()
    source_stats = plan.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (plan.taken <= 3 * plan["size"]).all()
