import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyleaf.functions.numbers import finite_array
from tallyleaf.operators.profiling import (
    compute_label_correlations,
    drift,
    estimate_level_counts,
)
from tallyleaf.operators.reshape import melt_numbers, map_positions_to_names
from tallyleaf.operators.scaling import Scaler
from tallyleaf.operators.statistics import (
    merge_moments,
    compute_feature_stats,
    quantiles,
)
from tallyleaf.plans import quality, scaling
from tallyleaf.plans.inputs import Survey
from tallyleaf.sources.tables import read_table
from tests.compare import assert_same_rows, collect_column

SCHEMA = "id int, x double, constant double, empty double"
FEATURE_NAMES = ["x", "constant", "empty"]


@pytest.fixture
def train(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf]
    return spark.createDataFrame(
        [(i, x, 0.1, None) for i, x in enumerate(values)], SCHEMA
    )


@pytest.mark.parametrize(
    ("fit", "expected"),
    [(Scaler.fit_standard, 0.565685), (Scaler.fit_robust, 1.166667)],
)
def test_unseen_rows_are_scaled_with_training_statistics(spark, train, fit, expected):
    test_df = spark.createDataFrame(
        [(1, 6.0, 2.1, 5.0), (2, math.nan, 0.1, None)], SCHEMA
    )
    first, second = fit(train, FEATURE_NAMES).transform(test_df).orderBy("id").collect()
    assert first == pytest.approx((1, expected, 2.0, None), abs=1e-6)
    assert second == (2, None, 0.0, None)


def test_require_values_rejects_all_null_column(train):
    with pytest.raises(ValueError, match="empty"):
        Scaler.fit_standard(train, FEATURE_NAMES).require_values()


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.none() | st.floats(-1e4, 1e4, width=32), min_size=1, max_size=30)
)
def test_reloaded_scaler_inverts_transform(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    scaler = Scaler.fit_standard(df, ["x"])
    restored_df = Scaler.from_table(scaler.to_table(spark)).inverse_transform(
        scaler.transform(df)
    )
    assert collect_column(restored_df, "x") == pytest.approx(values, abs=1e-9)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_quantiles_are_exact_on_skewed_data(spark, interpolate, method):
    values = np.concatenate(
        [np.random.default_rng(1).normal(size=2000), np.full(1000, 0.25)]
    )
    probabilities = [0.0, 0.125, 0.5, 0.875, 1.0]
    df = spark.createDataFrame([(float(x),) for x in values], "x double")
    (actual,) = quantiles(df, ["x"], probabilities, interpolate).collect()
    assert actual.n_values == 3000
    assert actual.quantiles == pytest.approx(
        np.quantile(values, probabilities, method=method), abs=1e-12
    )


def test_merged_partial_moments_match_full_dataset(train):
    partials = [
        compute_feature_stats(train.filter(condition), FEATURE_NAMES)
        for condition in ("id < 1", "id IN (1, 2, 3)", "id > 3")
    ]
    assert_same_rows(
        merge_moments(partials[0].union(partials[1]).union(partials[2])),
        compute_feature_stats(train, FEATURE_NAMES),
    )


def test_undefined_profile_statistics_are_null(train):
    drift_by_feature = {
        row.feature: row
        for row in drift(train, train.filter("id > 0"), FEATURE_NAMES).collect()
    }
    assert drift_by_feature["empty"] == ("empty", 0, 0, None, None, None)
    assert drift_by_feature["x"].max_gap == pytest.approx(0.25)
    correlations = compute_label_correlations(
        train, "id", finite_array(FEATURE_NAMES), FEATURE_NAMES, "id"
    ).collect()
    assert sorted(correlations)[:2] == [
        ("constant", 7, None, None),
        ("empty", 0, None, None),
    ]
    assert max(correlations).spearman == pytest.approx(1.0)


def test_measures_are_restored_from_saved_scaler(spark, awkward_dir, tmp_path):
    survey = Survey(spark, awkward_dir)
    scaler = scaling.fit_scales(survey.train, str(tmp_path))
    restored_df = scaling.unscale_measures(scaler.transform(survey.test), str(tmp_path))
    expected_df = map_positions_to_names(
        melt_numbers(survey.test, scaler.names, ["child_id"]), scaler.names
    )
    assert_same_rows(
        restored_df.selectExpr("child_id", "feature", "restored AS value"), expected_df
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir, tmp_path):
    train = pq.read_table(f"{medium_dir}/child_train.parquet")
    rows = scaling.robust_scale_approx(spark, medium_dir, str(tmp_path)).collect()
    scaled = (
        read_table(spark, str(tmp_path), "scaled_train").orderBy("line_no").toArrow()
    )
    assert len(rows) == 24
    for row in rows:
        column = train.sort_by("line_no")[row.feature].to_numpy()
        values = column[np.isfinite(column)]
        assert row.n_values == len(values)
        for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
        assert row.divisor == (row.q75 - row.q25 or 1.0)
        np.testing.assert_allclose(
            scaled[row.feature].to_numpy(), (column - row.q50) / row.divisor
        )


def test_approx_distinct_counts_are_within_tolerance_and_include_empty_strings(
    spark, awkward_dir
):
    tables = [
        pq.read_table(f"{awkward_dir}/child_{split}.parquet")
        for split in ("train", "test")
    ]
    rows = quality.level_counts_approx(spark, awkward_dir).collect()
    assert len(rows) == 88
    for name, n_present, n_levels in rows:
        values = [
            value for table in tables for value in table[name].drop_null().to_pylist()
        ]
        assert n_present == len(values)
        assert n_levels == pytest.approx(len(set(values)), rel=0.05, abs=2)
    large_df = spark.range(300_000).selectExpr(
        "id", "'' AS blank", "CAST(NULL AS STRING) AS empty"
    )
    blank_stats, null_stats, id_stats = sorted(
        estimate_level_counts(large_df, large_df.columns).collect()
    )
    assert (blank_stats.n_levels, null_stats.n_levels) == (1, 0)
    assert id_stats.n_levels == pytest.approx(300_000, rel=0.05)
