"""Test that every corpus job handles invalid UTF-8 and recovers from executor loss."""

import pytest
from pyspark.sql import functions as F

from tallyleaf.llm import jobs
from tallyleaf.sources.tables import read_table, write_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def damaged_dir(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("damaged"))
    # Deliberately invalid UTF-8: a lone continuation byte and a truncated multibyte sequence.
    invalid_utf8 = F.lit(b" \x80 \xe2\x82").cast("string")
    for name, column in {
        "documents": "text",
        "pages": "html",
        "benchmark": "text",
    }.items():
        df = read_table(spark, small_dir, name)
        write_table(
            df.withColumn(column, F.concat(column, invalid_utf8)), output_dir, name
        )
    write_table(read_table(spark, small_dir, "labels"), output_dir, "labels")
    return output_dir


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.main_texts, ["pages"]),
        (jobs.languages, ["pages", "documents"]),
        (jobs.source_mix, ["documents"]),
        (jobs.benchmark_overlap, ["documents"]),
        (jobs.language_model_scores, ["documents"]),
        (jobs.secret_findings, ["documents"]),
        (jobs.quality_scores, ["documents"]),
        (jobs.exact_copies, ["documents"]),
        (jobs.near_copy_classes, ["documents"]),
        (jobs.repeated_passages, ["documents"]),
    ],
)
def test_job_returns_same_rows_after_executor_loss(spark, damaged_dir, job, tables):
    result_df = job(spark, damaged_dir)
    expected = result_df.toArrow()
    assert expected.num_rows == sum(
        read_table(spark, damaged_dir, name).count() for name in tables
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, expected)
