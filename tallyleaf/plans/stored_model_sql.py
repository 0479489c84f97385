"""DuckDB SQL reference queries for the jobs in ``stored_model``."""

from tallyleaf.plans.shared_sql import FORMS_CTE, MEASURES_CTE, each

TEST_FORMS_CTE = "forms AS (SELECT 'test' AS split, * FROM child_test)"

# For each leaf and each feature on its decision path: the value bounds and the cover fraction.
LEAF_CONDITIONS_CTE = """conditions AS (
    SELECT leaf.tree_id, leaf.node_no AS leaf_no, leaf.leaf_value, parent.feature,
        max(parent.threshold) FILTER (step.node_no % 2 = 1) AS above,
        min(parent.threshold) FILTER (step.node_no % 2 = 0) AS at_most,
        product(step.cover / parent.cover) AS share
    FROM tree_nodes leaf, range(0, 10) AS steps(up), tree_nodes step, tree_nodes parent
    WHERE leaf.is_leaf AND step.tree_id = leaf.tree_id AND step.node_no = leaf.node_no >> up
        AND parent.tree_id = leaf.tree_id AND parent.node_no = step.node_no // 2
    GROUP BY ALL
)"""

# Traverses every tree for each child in ``measured``. Requires WITH RECURSIVE.
PREDICTIONS_CTE = """walk AS (
    SELECT DISTINCT split, child_id, tree_id, node_no FROM measured, tree_nodes
    WHERE place = 1 AND node_no = 1
    UNION ALL
    SELECT split, child_id, tree_id, 2 * node_no + coalesce(value > threshold, false)::INT
    FROM walk JOIN tree_nodes USING (tree_id, node_no)
    JOIN measured USING (split, child_id, feature)
),
reached AS (SELECT * FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE is_leaf),
predicted AS (SELECT split, child_id, sum(leaf_value) AS prediction FROM reached GROUP BY ALL)"""

# Computes the Shapley weights by integrating a polynomial of degree at most five with Boole's rule.
EXPLANATIONS_CTE = f"""{LEAF_CONDITIONS_CTE}, {PREDICTIONS_CTE},
followed AS (
    SELECT split, child_id, tree_id, leaf_no,
        list(
            (above IS NULL OR coalesce(value > above, false)) AND coalesce(value <= at_most, true)
            ORDER BY feature
        )::INT[] AS follows
    FROM measured JOIN conditions USING (feature) GROUP BY ALL
),
paths AS (
    SELECT tree_id, leaf_no, leaf_value,
        list(feature ORDER BY feature) AS features, list(share ORDER BY feature) AS shares
    FROM conditions GROUP BY ALL
),
parts AS (
    SELECT tree_id, leaf_no, follows, features[i] AS feature,
        sum(leaf_value * (follows[i] - shares[i]) * weight / 90 * list_product(list_transform(
            shares, lambda share, j: if(j = i, 1, share + t * (follows[j] - share))
        ))) AS part
    FROM (SELECT DISTINCT tree_id, leaf_no, follows FROM followed)
    JOIN paths USING (tree_id, leaf_no),
        range(1, 7) AS players(i),
        (VALUES (0, 7), (0.25, 32), (0.5, 12), (0.75, 32), (1, 7)) AS rule(t, weight)
    WHERE i <= len(features) GROUP BY ALL
),
totals AS (
    SELECT split, child_id, feature, sum(part) AS total
    FROM followed JOIN parts USING (tree_id, leaf_no, follows) GROUP BY ALL
),
explained AS (
    SELECT child_id, place, feature, value, prediction, coalesce(total, 0) AS contribution,
        row_number() OVER (PARTITION BY child_id ORDER BY round(contribution, 9) DESC, place)::INT
            AS signed_rank
    FROM measured JOIN predicted USING (split, child_id)
    LEFT JOIN totals USING (split, child_id, feature)
),
results AS (
    SELECT child_id, prediction AS target,
        {each("max(feature) FILTER (signed_rank = @) AS feature_@", map(str, range(1, 16)))}
    FROM explained GROUP BY child_id, prediction
)"""

WITH_EXPLAINED = f"WITH RECURSIVE {TEST_FORMS_CTE}, {MEASURES_CTE}, {EXPLANATIONS_CTE}"
WITH_PREDICTED = f"WITH RECURSIVE {FORMS_CTE}, {MEASURES_CTE}, {PREDICTIONS_CTE}"

PREDICTIONS = f"{WITH_PREDICTED} SELECT * FROM predicted"

CONTRIBUTIONS = f"""{WITH_EXPLAINED}
SELECT child_id, feature, contribution, (
    SELECT sum(node.leaf_value * node.cover / root.cover)
    FROM tree_nodes node JOIN tree_nodes root ON node.tree_id = root.tree_id AND root.node_no = 1
    WHERE node.is_leaf
) AS base_value
FROM explained"""

LARGEST_EFFECTS = f"""{WITH_EXPLAINED}
SELECT child_id,
    row_number() OVER (PARTITION BY child_id ORDER BY round(abs(contribution), 9) DESC, place)::INT
        AS rank_no,
    feature, contribution, value AS feature_value
FROM explained QUALIFY rank_no <= 15"""

RESULT_FILE = f"""{WITH_EXPLAINED}
SELECT * FROM (SELECT child_id FROM result_template) LEFT JOIN results USING (child_id)"""

ERRORS_BY_GROUP = f"""{WITH_PREDICTED},
errors AS (
    SELECT unnest(['all', 'province', 'child_gender', 'id_facility']) AS group_kind,
        unnest([NULL, province, child_gender, id_facility::VARCHAR]) AS group_value,
        prediction - target AS miss
    FROM forms JOIN predicted USING (split, child_id) WHERE split = 'train'
)
SELECT group_kind, group_value, count(*) AS n_children,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL"""

STAGED_ERRORS = f"""{WITH_PREDICTED},
errors AS (
    SELECT tree_id, sum(leaf_value) OVER (PARTITION BY child_id ORDER BY tree_id) - target AS miss
    FROM reached JOIN forms USING (split, child_id) WHERE split = 'train'
)
SELECT row_number() OVER (ORDER BY tree_id)::INT AS n_trees, tree_id, rmse,
    row_number() OVER (ORDER BY round(rmse, 9), tree_id) = 1 AS is_best
FROM (SELECT tree_id, sqrt(avg(miss * miss)) AS rmse FROM errors GROUP BY ALL)"""
