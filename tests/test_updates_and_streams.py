from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyleaf.plans import updates, updates_sql
from tallyleaf.plans.inputs import Survey, pack_form_columns
from tallyleaf.sources.tables import read_table, write_table
from tests.compare import assert_same_rows, run_sql


def counts(spark, *pairs):
    return spark.createDataFrame(pairs, "key string, n bigint")


def sum_counts_by_key(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


def test_updates_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    survey = Survey(spark, awkward_dir)
    batches = list(updates.iter_arrival_batches(survey.updates, 3))
    assert sum(batch_df.count() for batch_df in batches) == survey.updates.count()
    for batch_df in [*reversed(batches), batches[1]]:
        child_table = updates.ChildTable(str(tmp_path), survey.test)
        child_table.apply(batch_df)
    assert_same_rows(
        pack_form_columns(child_table.read()),
        run_sql(updates_sql.MERGED_FORMS, awkward_dir),
    )
    updates.merge_updates(spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "children").iterdir())) == 1 + len(batches)


def test_updates_with_null_child_id_are_quarantined(spark, awkward_dir, tmp_path):
    updates.merge_updates(spark, awkward_dir, str(tmp_path))
    expected = run_sql("FROM child_updates WHERE child_id IS NULL", awkward_dir)
    assert_same_rows(read_table(spark, str(tmp_path), "quarantine"), expected)


def test_refresh_rescores_only_changed_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_result = updates.refresh_result_table(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    second_result_df = updates.refresh_result_table(spark, awkward_dir, str(tmp_path))
    assert_same_rows(second_result_df, first_result)
    _, changes_path = sorted((tmp_path / "results").iterdir())
    assert (
        spark.read.parquet(str(changes_path)).count()
        == second_result_df.filter("rescored").count()
    )
