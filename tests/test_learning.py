from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from tallyleaf.operators.trees.stumps import fit_boosted_stumps
from tallyleaf.sources.tables import read_table
from tests import brute_force
from tests.compare import rms


def load_labelled_data(data_dir: str) -> tuple[list[dict], np.ndarray]:
    table = pq.read_table(f"{data_dir}/child_train.parquet")
    return table.to_pylist(), table["target"].to_numpy()


def staged_errors(nodes: list[dict], rows: list[dict]) -> np.ndarray:
    tree_outputs, _ = brute_force.traverse_trees(nodes, rows)
    return np.array(
        [
            rms(stage - [row["target"] for row in rows])
            for stage in tree_outputs.cumsum(axis=0)
        ]
    )


def assert_covers_match_row_counts(nodes: list[dict], rows: list[dict]) -> None:
    _, row_counts = brute_force.traverse_trees(nodes, rows)
    assert {
        (node["tree_id"], node["node_no"]): node["cover"] for node in nodes
    } == row_counts
    assert min(row_counts.values()) > 0


def test_stumps_break_ties_by_column_order_and_require_a_candidate_split(spark):
    rows = [(1.0, 1.0, 7.0, 5.0), (2.0, 2.0, None, 5.0), (3.0, 3.0, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    (stump,) = fit_boosted_stumps(df, ["b", "a"], "y", 1, 0.5)
    assert stump == ("b", 1.0, 1, 0.0, 0.0, 0.0)
    assert fit_boosted_stumps(df, ["c"], "y", 3, 0.5) == []
