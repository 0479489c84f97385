import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from tallyleaf.operators.imputation import KnnImputer, MixedImputer
from tallyleaf.sources.tables import read_table
from tests.compare import assert_same_rows

FEATURE_NAMES = list("abcde")


def make_edge_case_points(seed: int, n_rows: int) -> np.ndarray:
    """Generate points with missing values, ties, an outlier, a sparse column and all-NaN rows.

    About a third of the rows are duplicates.
    """
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_rows, len(FEATURE_NAMES)))
    points[:, 1] = points[:, 1].round()
    points[rng.random(points.shape) < 0.25] = np.nan
    points[n_rows // 20 + 3 :, 4] = np.nan
    points[1] = [400.0, 1.0, 0.5, 0.1, 2.0]
    points[::3] = [0.5, 1.0, np.nan, -0.2, np.nan]
    points[5::50] = np.nan
    return points


def points_to_df(spark, points: np.ndarray, **extra_columns):
    columns = {
        "id": np.arange(len(points)),
        **dict(zip(FEATURE_NAMES, points.T, strict=False)),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def df_to_points(df, columns=FEATURE_NAMES) -> np.ndarray:
    return np.array(df.orderBy("id").select(*columns).collect(), dtype=float)


def test_donors_are_selected_per_missing_value(spark):
    nan = np.nan
    train = np.array(
        [
            [1, 10, 100],
            [2, 20, nan],
            [3, nan, 300],
            [4, 40, 400],
            [6, 50, 520],
            [10, 70, 610],
            [20, 200, 2000],
            [nan, 30, 250],
        ]
    )
    test = np.array([[5, nan, nan], [nan, nan, nan], [18, 180, np.inf]])
    imputer = KnnImputer.fit(points_to_df(spark, train), FEATURE_NAMES[:3], "id")
    expected = [[5, 38, 386], [6.571429, 60, 597.142857], [18, 180, 766]]
    np.testing.assert_allclose(
        df_to_points(imputer.transform(points_to_df(spark, test)), "abc"), expected
    )


def test_duplicate_donors_are_capped_at_k(spark):
    donors_df = KnnImputer.fit(
        points_to_df(spark, np.ones((1000, 5))), FEATURE_NAMES, "id"
    ).index.donors
    assert sorted(row.donor_id for row in donors_df.collect()) == [0, 1, 2, 3, 4]


def test_complete_and_empty_tables_pass_through(spark):
    df = points_to_df(spark, np.arange(50.0).reshape(10, 5))
    imputer = KnnImputer.fit(df, FEATURE_NAMES, "id")
    assert_same_rows(imputer.transform(df), df)
    assert imputer.transform(df.limit(0)).count() == 0


def test_all_missing_column_error_includes_column_name(spark):
    points = make_edge_case_points(5, 30)
    points[:, 2] = np.nan
    with pytest.raises(ValueError, match="columns: c$"):
        KnnImputer.fit(points_to_df(spark, points), FEATURE_NAMES, "id")


def test_mixed_imputer_fills_by_column_type_and_excludes_label(spark):
    df = spark.createDataFrame(
        [(1, None, 1, True, None), (2, "", None, None, 9.0), (3, "b", 4, False, 1.0)],
        "id int, kind string, n int, ok boolean, label double",
    )
    imputed_df = (
        MixedImputer.fit(df, "id", excluding=["label"]).transform(df).orderBy("id")
    )
    assert imputed_df.columns == ["n", "kind", "id", "ok", "label"]
    assert imputed_df.take(2) == [
        (1.0, "missing", 1, True, None),
        (2.5, "", 2, None, 9.0),
    ]


def compute_pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_diffs = (left[:, None] - right[None]) ** 2
    n_shared = np.count_nonzero(~np.isnan(squared_diffs), axis=2)
    return (
        np.nansum(squared_diffs, axis=2)
        * left.shape[1]
        / np.where(n_shared, n_shared, np.nan)
    )
