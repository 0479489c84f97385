"""DuckDB reference queries for the jobs in ``preparation``."""

from tallyleaf.plans.imputation_sql import (
    DERIVED_FEATURES_CTE,
    IMPUTATION_CTE,
    build_distances_cte,
)
from tallyleaf.plans.shared_sql import ENCODED_ANSWERS_CTE, LEVEL_ORDER, sql_string_list
from tallyleaf.questionnaire import ORDINAL_COLUMNS

_LAYOUT_CTE = f"""labels AS (SELECT *, coalesce(text_value, 'missing') AS level_text FROM labelled),
entries AS (
    SELECT DISTINCT 1 AS part, place, 0 AS level_no, feature, 'numeric' AS kind,
        feature AS source_column
    FROM measured
    UNION ALL
    SELECT DISTINCT 2, place, 0, column_name, 'ordinal', column_name
    FROM labels WHERE column_name IN {sql_string_list(ORDINAL_COLUMNS)}
    UNION ALL
    SELECT 3, place, row_number() OVER (PARTITION BY place ORDER BY {LEVEL_ORDER}) AS level_no,
        column_name || '_' || level_text, 'indicator', column_name
    FROM (SELECT DISTINCT place, column_name, level_text FROM labels)
    WHERE column_name NOT IN {sql_string_list(ORDINAL_COLUMNS)} QUALIFY level_no > 1
),
layout AS (
    SELECT row_number() OVER (ORDER BY part, place, level_no)::INT AS feature_no,
        feature, kind, source_column
    FROM entries
)"""

FEATURE_LAYOUT = f"WITH {DERIVED_FEATURES_CTE}, {_LAYOUT_CTE} SELECT * FROM layout"

FEATURE_MATRIX = f"""WITH {DERIVED_FEATURES_CTE}, {_LAYOUT_CTE}, {ENCODED_ANSWERS_CTE}, {build_distances_cte()}, {IMPUTATION_CTE},
feature_values AS (
    SELECT split, child_id, feature, filled AS feature_value FROM completed
    UNION ALL SELECT split, child_id, variable_name, code FROM coded
    UNION ALL SELECT split, child_id, column_name || '_' || level_text, 1 FROM labels
)
SELECT split, child_id, feature_no, feature, feature_value
FROM feature_values JOIN layout USING (feature)"""
