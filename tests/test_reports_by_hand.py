"""Test the reports against hand-calculated values for a synthetic survey of nine children.

The model has two decision stumps. The books stump outputs 8 for more than 10 books (a quarter of
the children) and 0 otherwise, so its SHAP value is 6 or -2. The age stump outputs 30 for an age
over 50 (half of the children) and 10 otherwise, so its SHAP value is 10 or -10. The base value
is 22.
"""

import math

import pyarrow.parquet as pq
import pytest

from tallyleaf.plans import insights, quality, stored_model
from tallyleaf.questionnaire import MEASURE_COLUMNS
from tests.tables import copy_tables

COLUMNS = "child_id id_facility district_code province child_age obs_books child_height".split()
TRAIN = [
    (
        "t1",
        1,
        1,
        "N",
        40.0,
        5.0,
        100.0,
        {"target": 12.0, "urban": "Urban", "child_dob": "soon"},
    ),
    (
        "t2",
        1,
        1,
        "N",
        60.0,
        5.0,
        110.0,
        {"target": 30.0, "urban": "Urban", "pra_class_size": 0.0},
    ),
    ("t3", None, 1, None, 60.0, 20.0, 120.0, {"target": 34.0, "urban": "urban"}),
    ("e", 2, 1, "n", None, 30.0, None, {"target": 14.0, "plan": "Full"}),
]
TEST = [
    ("a", 1, 7, "N", 60.0, 20.0, 118.0, {"plan": "<b>Full.</b>"}),
    ("b", 1, 7, "N", 50.0, 5.0, 104.0, {"teacher_duration": 2683.0}),
    ("c", None, 7, None, 50.0, 10.0, None, {"teacher_duration": 2682.0}),
    ("d", None, None, None, 70.0, math.inf, None, {}),
    ("e", 2, None, "N", None, None, None, {}),
]
NODES = [
    (3, 1, False, "child_age", 50.0, 0.0, 4),
    (3, 2, True, "", 0.0, 10.0, 2),
    (3, 3, True, "", 0.0, 30.0, 2),
    (9, 1, False, "obs_books", 10.0, 0.0, 4),
    (9, 2, True, "", 0.0, 0.0, 3),
    (9, 3, True, "", 0.0, 8.0, 1),
]
RULES = [("plan", 1, "Convert to Ordinal (Clean First)", None)]
CODEBOOK_ROWS = [
    ("urban", "Urban", 1),
    ("urban", "Rural", 0),
    ("plan", "Full", 2),
    ("gone", "Yes", 1),
]


def write_survey(small_dir, output_dir, test_rows=TEST) -> str:
    def override_forms(rows):
        return lambda _: [
            dict(zip(COLUMNS, row, strict=False)) | row[-1] for row in rows
        ]

    def override_table(name, rows):
        columns = pq.read_schema(f"{small_dir}/{name}.parquet").names
        return lambda _: [dict(zip(columns, row, strict=True)) for row in rows]

    rows_by_table = {
        "tree_nodes": NODES,
        "variable_rules": RULES,
        "codebook": CODEBOOK_ROWS,
    }
    transforms = {
        name: override_table(name, rows) for name, rows in rows_by_table.items()
    }
    return copy_tables(
        small_dir,
        output_dir,
        child_train=override_forms(TRAIN),
        child_test=override_forms(test_rows),
        **transforms,
    )


@pytest.fixture(scope="module")
def report(spark, small_dir, tmp_path_factory):
    survey_dir = write_survey(small_dir, tmp_path_factory.mktemp("by-hand"))

    def run_report(job, condition="true"):
        rows = job(spark, survey_dir).filter(condition).collect()
        assert len(rows) == len(set(rows))
        return {round_floats(*row) for row in rows}

    return run_report


def round_floats(*values) -> tuple:
    return tuple(
        round(value, 9) if isinstance(value, float) else value for value in values
    )


def test_facility_factors_break_ties_by_column_order(report):
    zero_factor = "pra_class_space", 0
    assert report(insights.facility_factors) == {
        (1, 2, 24, "obs_books", 2, *zero_factor),
        (None, 2, 20, *zero_factor, "obs_books", -2),
        (2, 1, 10, *zero_factor, "obs_books", -2),
    }


def test_family_contributions(report):
    unused_families = ["pra", "pri", "teacher", "pqa", "other"]
    assert report(insights.family_contributions) == {
        round_floats("N", "child", 3, -10 / 3, 10),
        round_floats("N", "obs", 3, 2 / 3, 10 / 3),
        (None, "child", 2, 0, 10),
        (None, "obs", 2, -2, 2),
        *(
            (province, family, n, 0, 0)
            for province, n in (("N", 3), (None, 2))
            for family in unused_families
        ),
    }


def test_equal_values_share_a_dependence_bin(report):
    assert report(
        insights.feature_dependence, "feature IN ('child_age', 'obs_rooms')"
    ) == {
        ("child_age", 0, 1, None, None, -10),
        ("child_age", 1, 2, 50, 50, -10),
        ("child_age", 6, 1, 60, 60, 10),
        ("child_age", 8, 1, 70, 70, 10),
        ("obs_rooms", 0, 5, None, None, 0),
    }


def test_interventions_only_increase_values_below_the_floor(report):
    assert report(insights.intervention_effects) == {
        ("obs_books", 25, 5, 0, 0, None),
        ("obs_books", 50, 5, 0, 0, None),
        ("obs_books", 75, 20, 2, 2, 8),
        *(("pra_class_size", percentile, 0, 0, 0, None) for percentile in (25, 50, 75)),
    }


def test_zero_contribution_features_rank_in_column_order(report):
    assert report(insights.top_feature_frequency, "rank_no IN (1, 2, 15)") == {
        ("child_age", 1, 2, 0),
        ("child_height", 1, 3, 3),
        ("obs_books", 2, 1, 0),
        ("child_height", 2, 1, 1),
        ("child_weight", 2, 3, 3),
        (MEASURE_COLUMNS[13], 15, 1, 1),
        (MEASURE_COLUMNS[14], 15, 1, 1),
        (MEASURE_COLUMNS[15], 15, 3, 3),
    }


def test_lowest_scores_break_ties_by_id(report):
    assert report(insights.lowest_scores_by_district) == {
        (7, 1, "b", 10, "child_age", -10, 20),
        (7, 2, "c", 10, "child_age", -10, 21),
        (7, 3, "a", 38, "child_height", 0, 21),
        (None, 1, "e", 10, "child_age", -10, 24),
        (None, 2, "d", 30, "obs_books", -2, 23),
    }


def test_model_error_by_group(report):
    overall_metrics = round_floats(4, 1.5, 2.5, 3.0)
    two_row_metrics = round_floats(2, -1.0, 1.0, math.sqrt(2))
    one_row_metrics = (1, 4, 4, 4)
    assert report(stored_model.model_error_by_group) == {
        ("all", None, *overall_metrics),
        ("child_gender", None, *overall_metrics),
        ("province", "N", *two_row_metrics),
        ("province", "n", *one_row_metrics),
        ("province", None, *one_row_metrics),
        ("id_facility", "1", *two_row_metrics),
        ("id_facility", "2", *one_row_metrics),
        ("id_facility", None, *one_row_metrics),
    }


def test_staged_error_breaks_ties_by_fewest_trees(report):
    assert report(stored_model.staged_error) == {(1, 3, 3, True), (2, 9, 3, False)}


def test_survey_validation_reports_each_error_type(report):
    assert report(quality.survey_validation) == {
        ("train", "t1", "child_dob", "unreadable_date"),
        ("train", "t2", "pra_class_size", "zero_divisor"),
        ("train", "t3", "urban", "unlisted_answer"),
        ("train", "e", "plan", "no_markup"),
        ("train", "e", "child_id", "id_in_both"),
        ("test", "e", "child_id", "id_in_both"),
        ("test", "b", "teacher_duration", "out_of_range"),
        ("test", "d", "obs_books", "not_finite"),
    }


def test_codebook_coverage(report):
    assert report(
        quality.codebook_coverage, "variable_name IN ('urban', 'plan', 'gone')"
    ) == {
        ("urban", "Urban", 1, 2, 0, 21),
        ("urban", "urban", None, 1, 0, 34),
        ("urban", "Rural", 0, 0, 0, None),
        ("urban", "missing", None, 1, 5, 14),
        ("plan", "Full", 2, 0, 1, None),
        ("plan", "missing", None, 4, 4, 22.5),
    }


def test_missingness_counts_infinity_and_ignores_the_null_facility(report):
    assert report(
        quality.missingness_profile, "column_name IN ('obs_books', 'province')"
    ) == {
        ("train", "obs_books", 4, 0, 0, 0),
        ("test", "obs_books", 5, 2, 0.4, 1),
        ("train", "province", 4, 1, 0.25, 0),
        ("test", "province", 5, 2, 0.4, 0),
    }
