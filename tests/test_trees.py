import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyleaf.operators.arrays import to_lists
from tallyleaf.operators.attribution import (
    estimate_feature_importance,
    importance,
    top_feature_columns,
)
from tallyleaf.operators.clustering import cluster_rows
from tallyleaf.operators.columns import MissingColumnError
from tallyleaf.operators.trees import ensemble
from tallyleaf.operators.trees.ensemble import TreeEnsemble
from tallyleaf.operators.trees.shapley import ShapleyTables
from tallyleaf.operators.trees.tree import Node, Tree
from tallyleaf.plans import insights
from tallyleaf.plans.inputs import Survey
from tallyleaf.plans.stored_model import explain_test_forms
from tallyleaf.sources.models import read_ensemble, write_ensemble
from tests import brute_force
from tests.compare import collect_column

# Splits on a at the root and on b in both branches. Feature c is unused.
TWO_LEVEL_TREE = Tree(
    {
        1: Node(0, 0.5, 0.0, 100),
        2: Node(1, 0.5, 0.0, 60),
        3: Node(1, 0.5, 0.0, 40),
        4: Node(None, 0.0, 0.0, 40),
        5: Node(None, 0.0, 10.0, 20),
        6: Node(None, 0.0, 20.0, 10),
        7: Node(None, 0.0, 50.0, 30),
    }
)
MODEL = TreeEnsemble(("a", "b", "c"), {1: TWO_LEVEL_TREE})


def make_random_tree(rng: random.Random, n_features: int) -> Tree:
    nodes = {}

    def build_subtree(node_no: int, cover: int) -> None:
        if cover < 2 or node_no >= 64 or rng.random() < 0.2:
            nodes[node_no] = Node(None, 0.0, rng.uniform(-5, 5), cover)
            return
        nodes[node_no] = Node(
            rng.randrange(n_features), float(rng.randint(-2, 2)), 0.0, cover
        )
        left_cover = rng.randint(1, cover - 1)
        build_subtree(2 * node_no, left_cover)
        build_subtree(2 * node_no + 1, cover - left_cover)

    build_subtree(1, 10_000)
    return Tree(nodes)


def test_contributions_and_rankings_of_a_known_tree(spark):
    df = spark.createDataFrame(
        [(0, 0, 0, 1), (1, 0, 1, 1), (2, 1, 0, 1), (3, 1, 1, 1)], ["id", *"abc"]
    )
    explained_df = MODEL.explain(df)
    assert MODEL.base_value == 19
    assert collect_column(explained_df, "prediction") == [0, 10, 20, 50]
    expected = [
        [-71 / 6, -43 / 6, 0],
        [-95 / 6, 41 / 6, 0],
        [17.75, -16.75, 0],
        [23.75, 7.25, 0],
    ]
    np.testing.assert_allclose(collect_column(explained_df, "contributions"), expected)

    def get_rankings(absolute: bool) -> list[str]:
        rows = top_feature_columns(
            explained_df, MODEL.features, ["id"], 3, absolute
        ).collect()
        return ["".join(row[1:]) for row in sorted(rows)]

    assert get_rankings(absolute=False) == ["cba", "bca", "acb", "abc"]
    assert get_rankings(absolute=True) == ["abc"] * 4


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(3)
    trees = [
        Tree({1: Node(None, 0.0, 7.0, 5)}),
        *[make_random_tree(rng, 4) for _ in range(8)],
    ]
    model = TreeEnsemble(tuple("abcde"), {}).extended(trees)
    feature_values = [None, math.nan, math.inf, -2.0, -0.5, 0.0, 1.0, 2.0, 3.0]
    rows = [[rng.choice(feature_values) for _ in range(5)] for _ in range(12)]
    df = spark.createDataFrame(list(enumerate(rows)), "id int, inputs array<double>")
    for row in model.explain(df, F.col("inputs")).collect():
        expected = sum(brute_force.shapley_values(tree, rows[row.id]) for tree in trees)
        np.testing.assert_allclose(row.contributions, expected, atol=1e-9)
        assert row.contributions[4] == 0
        assert model.base_value + sum(row.contributions) == pytest.approx(
            row.prediction
        )
        assert all(np.abs(row.contributions) <= model.contribution_limits())


def test_contributions_do_not_depend_on_batch_size(spark, session_conf, monkeypatch):
    rng = random.Random(4)
    model = TreeEnsemble(tuple("abc"), {}).extended(
        [make_random_tree(rng, 3) for _ in range(9)]
    )
    df = spark.range(60, numPartitions=1).selectExpr(
        "id", "id % 3 a", "id % 4 - 2 b", "id % 5 c"
    )
    single_batch_rows = model.explain(df).collect()
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(ensemble, "_VALUES_AT_ONCE", 50)
    assert model.explain(df).collect() == single_batch_rows


def test_large_ensemble_builds_shapley_tables_once_across_batches(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    trees = [make_random_tree(rng, 4) for _ in range(1000)]
    write_ensemble(
        spark, TreeEnsemble(tuple("abcd"), {}).extended(trees), str(tmp_path)
    )
    model = read_ensemble(spark, str(tmp_path))
    build_calls = []
    assert max(tree.depth for tree in trees) == 6

    def shapley_tables_spy(tree):
        build_calls.append(tree)
        return ShapleyTables(tree)

    monkeypatch.setattr(ensemble, "ShapleyTables", shapley_tables_spy)
    batches = np.random.default_rng(5).normal(size=(12, 50, 4))
    explanations = pa.concat_arrays(
        [*model.explain_batches(map(to_lists, batches))]
    ).to_pylist()
    assert (len(build_calls), len(explanations)) == (1000, 600)
    totals = [model.base_value + sum(row["contributions"]) for row in explanations]
    np.testing.assert_allclose(
        totals, [row["prediction"] for row in explanations], atol=1e-8
    )


def test_model_write_read_round_trip(spark, tmp_path):
    write_ensemble(spark, MODEL, str(tmp_path))
    assert read_ensemble(spark, str(tmp_path)) == MODEL


def test_invalid_models_and_missing_features_raise_descriptive_errors(spark):
    with pytest.raises(MissingColumnError, match="features: b"):
        TreeEnsemble.from_table(MODEL.to_table(spark), ["a"])
    with pytest.raises(MissingColumnError, match="lacks: b"):
        MODEL.inputs(spark.range(1).selectExpr("id AS a", "id AS c"))
    with pytest.raises(ValueError, match="both children"):
        TreeEnsemble.from_table(
            MODEL.to_table(spark).where("node_no < 7"), MODEL.features
        )


def test_sampled_importance_is_within_tolerance_and_deterministic(spark):
    df = spark.range(200_000).selectExpr(
        "id", "id % 2 AS a", "CAST(id % 7 = 0 AS INT) AS b", "0 AS c"
    )
    exact = {
        row.feature: row.mean_abs
        for row in importance(MODEL.explain(df), "abc").collect()
    }
    estimates = estimate_feature_importance(
        df, ["id"], MODEL, first_sample=2_000
    ).collect()
    assert (
        estimates
        == estimate_feature_importance(df, ["id"], MODEL, first_sample=2_000).collect()
    )
    assert [(row.feature, row.n_rows) for row in estimates] == [
        (name, 200_000) for name in "abc"
    ]
    assert {row.feature: row.mean_abs for row in estimates} == pytest.approx(
        exact, rel=0.05
    )
    assert estimates[0].mean_abs != pytest.approx(exact["a"], rel=1e-9)


def test_importance_job_covers_both_tables(spark, awkward_dir):
    survey = Survey(spark, awkward_dir)
    model = survey.stored_model
    exact = {
        row.feature: row.mean_abs
        for row in importance(model.explain(survey.forms), model.features).collect()
    }
    rows = insights.global_importance_approx(spark, awkward_dir).collect()
    assert {row.n_children for row in rows} == {430}
    assert {row.feature: row.mean_abs for row in rows} == pytest.approx(exact, rel=0.05)


def test_explanations_form_six_compact_clusters(spark, medium_dir):
    explained_df = explain_test_forms(Survey(spark, medium_dir))
    points = np.array(collect_column(explained_df, "contributions", "child_id"))
    clusters_pdf = (
        insights.explanation_clusters(spark, medium_dir).orderBy("child_id").toPandas()
    )
    labels = clusters_pdf.cluster_no.to_numpy() - 1
    sizes = np.bincount(labels)
    assert (
        len(sizes) == 6 and sizes[-1] > 0 and list(sizes) == sorted(sizes, reverse=True)
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        clusters_pdf.sq_distance,
        sq_distances[np.arange(len(points)), labels],
        atol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        clusters_pdf.sq_distance.sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([0.1] * 7 + [5.0] * 2, [7, 2]),
        ([0.0] * 50 + [1e-9, 1e-6, 1e-3, 1.0, 1e6], [50, 1, 1, 1, 1, 1]),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, values, sizes
):
    df = spark.createDataFrame(
        [(row_id, [x]) for row_id, x in enumerate(values)], "id int, p array<double>"
    )
    assert (
        list(
            np.bincount(collect_column(cluster_rows(df, "id", "p", 6), "cluster_no"))[
                1:
            ]
        )
        == sizes
    )
