"""Brute-force reference implementations for testing the distributed algorithms on small inputs."""

import itertools
import math

import numpy as np

from tallyleaf.operators.trees.tree import Tree


def rank_donors(row: np.ndarray, train: np.ndarray) -> list[tuple[int, float]]:
    """Return (index, squared distance) for training rows with a defined distance, nearest first."""
    is_constant = np.nanmin(train, axis=0) == np.nanmax(train, axis=0)
    squared_diffs = (
        (train - row) / np.where(is_constant, 1.0, np.nanstd(train, axis=0))
    ) ** 2
    n_shared = np.count_nonzero(~np.isnan(squared_diffs), axis=1)
    sums = np.nansum(squared_diffs, axis=1)
    donors = [
        (int(i), len(row) * sums[i] / n_shared[i]) for i in np.flatnonzero(n_shared)
    ]
    return sorted(donors, key=lambda donor: (round(donor[1], 9), donor[0]))


def impute_knn(
    rows: np.ndarray, train: np.ndarray, k: int = 5, donor_filter=None
) -> np.ndarray:
    result = rows.copy()
    for i, row in enumerate(rows):
        donor_indices = [
            d
            for d, _ in rank_donors(row, train)
            if donor_filter is None or donor_filter(i, d)
        ]
        for column in np.flatnonzero(np.isnan(row)):
            values = train[donor_indices, column]
            values = values[~np.isnan(values)][:k]
            result[i, column] = (
                values.mean() if len(values) else np.nanmean(train[:, column])
            )
    return result


def goes_left(value: float | None, threshold: float) -> bool:
    return value is None or not math.isfinite(value) or value <= threshold


def compute_expected_output(tree: Tree, row, known_features, node_id: int = 1) -> float:
    """Return the expected output given ``known_features``, weighting other splits by cover."""
    node = tree.nodes[node_id]
    if node.feature is None:
        return node.value
    if node.feature in known_features:
        branch = 0 if goes_left(row[node.feature], node.threshold) else 1
        return compute_expected_output(tree, row, known_features, 2 * node_id + branch)
    children = (2 * node_id, 2 * node_id + 1)
    weighted = [
        tree.nodes[c].cover * compute_expected_output(tree, row, known_features, c)
        for c in children
    ]
    return sum(weighted) / node.cover


def shapley_values(tree: Tree, row) -> np.ndarray:
    """Return each feature's marginal contribution, averaged over all feature permutations."""
    permutations = list(itertools.permutations(range(len(row))))
    contributions = np.zeros(len(row))
    for order in permutations:
        outputs = [
            compute_expected_output(tree, row, order[:size])
            for size in range(len(row) + 1)
        ]
        contributions[list(order)] += np.diff(outputs)
    return contributions / len(permutations)


def traverse_trees(nodes: list[dict], rows: list[dict]) -> tuple[np.ndarray, dict]:
    """Given a node table, return each tree's output per row and the row count at each node."""
    nodes_by_key = {(node["tree_id"], node["node_no"]): node for node in nodes}
    tree_ids = sorted({node["tree_id"] for node in nodes})
    outputs = np.zeros((len(tree_ids), len(rows)))
    visit_counts = dict.fromkeys(nodes_by_key, 0)
    for (t, tree_id), (r, row) in itertools.product(
        enumerate(tree_ids), enumerate(rows)
    ):
        node_id = 1
        while True:
            node = nodes_by_key[tree_id, node_id]
            visit_counts[tree_id, node_id] += 1
            if node["is_leaf"]:
                outputs[t, r] = node["leaf_value"]
                break
            node_id = 2 * node_id + (
                not goes_left(row[node["feature"]], node["threshold"])
            )
    return outputs, visit_counts


def fit_stumps(features: np.ndarray, labels: np.ndarray, n_stumps: int) -> list[tuple]:
    features = np.where(np.isfinite(features), features, -np.inf)
    residuals, stumps = labels - labels.mean(), []
    for _ in range(n_stumps):
        candidates = []
        for feature_idx, column in enumerate(features.T):
            for threshold in np.unique(column[np.isfinite(column)])[:-1]:
                sides = residuals[column <= threshold], residuals[column > threshold]
                candidates.append(
                    (
                        sum(s.var() * len(s) for s in sides) / len(labels),
                        feature_idx,
                        threshold,
                    )
                )
        min_loss = min(candidates)[0]
        feature_idx, threshold = min(
            c[1:] for c in candidates if c[0] <= min_loss + 1e-9
        )
        left_mask = features[:, feature_idx] <= threshold
        leaf_values = residuals[left_mask].mean() / 2, residuals[~left_mask].mean() / 2
        residuals = residuals - np.where(left_mask, *leaf_values)
        stumps.append(
            (
                feature_idx,
                threshold,
                left_mask.sum(),
                *leaf_values,
                np.sqrt(np.mean(residuals**2)),
            )
        )
    return stumps
