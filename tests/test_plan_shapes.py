"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tallyleaf.plans import cleaning, derived, encoding, insights, scaling, stored_model
from tests.compare import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        cleaning.parse_dates,
        cleaning.clean_markup_labels,
        derived.row_features,
        derived.date_features,
        derived.family_null_counts,
        encoding.ordinal_encode,
        scaling.standard_scale,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow|from_json", physical_plan(job(spark, small_dir))
    )


def test_scans_prune_unused_columns(spark, small_dir, session_conf):
    session_conf("spark.sql.maxMetadataStringLength", "10000")
    session_conf("spark.sql.debug.maxToStringFields", "1000")
    for job, n_columns in ((derived.date_features, 6), (stored_model.tree_shap, 25)):
        read_schemas = re.findall(
            "ReadSchema: struct<(.*)>", physical_plan(job(spark, small_dir))
        )
        assert {len(schema.split(",")) for schema in read_schemas} == {n_columns}


@pytest.mark.parametrize(
    "job",
    [
        stored_model.tree_shap,
        stored_model.top_features_absolute,
        stored_model.model_error_by_group,
        insights.global_feature_importance,
        insights.top_feature_frequency,
        insights.facility_factors,
        insights.family_contributions,
    ],
)
def test_model_is_evaluated_once_per_row(spark, small_dir, job):
    assert (
        len(
            re.findall(
                r"(?:explain|predict)\(array", physical_plan(job(spark, small_dir))
            )
        )
        == 1
    )


def test_district_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = physical_plan(insights.lowest_scores_by_district(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
