"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four stages only filter rows and
preserve any extra columns. See each operator for its handling of nulls, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyleaf.llm.common.frames import (
    Materializer,
    scratch_tables,
    repartition_small_files,
    store,
    text_or_empty,
)
from tallyleaf.llm.decontamination import drop_contaminated
from tallyleaf.llm.dedup.exact import drop_exact_duplicates
from tallyleaf.llm.dedup.near import drop_near_duplicates
from tallyleaf.llm.jobs import SOURCE_WEIGHTS, fit_quality
from tallyleaf.llm.mixing import cycled_weights, mix_sources, plain_prose_weight
from tallyleaf.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir``, so ``docs`` needs no labels."""
    return fit_quality(spark, sf_dir).keep(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight, returning one row per copy, numbered by ``epoch``."""
    return mix_sources(
        docs, cycled_weights(SOURCE_WEIGHTS), plain_prose_weight(text_or_empty())
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    return _run_materialized_stages(spark, sf_dir, len(STAGES), store)


def _run_materialized_stages(
    spark: SparkSession, sf_dir: str, n_stages: int, materialize: Materializer
) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each intermediate table once it is consumed."""
    if not n_stages:
        return repartition_small_files(read_table(spark, sf_dir, "documents"))
    _, stage = STAGES[n_stages - 1]
    with scratch_tables(spark) as scratch:
        return materialize(
            stage(
                spark,
                _run_materialized_stages(spark, sf_dir, n_stages - 1, scratch),
                sf_dir,
            )
        )
