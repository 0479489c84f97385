"""DuckDB SQL reference queries for the final tables in ``forms``, with the feed as one batch."""

from tallyleaf.plans.derived_sql import DATE_FEATURES_CTE, ROW_FEATURES_CTE
from tallyleaf.plans.imputation_sql import (
    IMPUTED_MEASURE_EXPRS,
    IMPUTATION_CTE,
    build_distances_cte,
)
from tallyleaf.plans.shared_sql import (
    CELLS_CTE,
    ENCODED_ANSWERS_CTE,
    MEASURES_CTE,
    PACKED_FORM_PROJECTION,
)
from tallyleaf.plans.stored_model_sql import EXPLANATIONS_CTE
from tallyleaf.plans.updates_sql import LATEST_UPDATES_CTE

# Treat each update as a test form keyed by its update id; ``_join_update_ids`` restores both ids.
_UPDATES_AS_FORMS = """SELECT DISTINCT 'test' AS split, NULL::DOUBLE AS target,
    * REPLACE (update_id::VARCHAR AS child_id) FROM child_updates"""


def _join_update_ids(subquery: str) -> str:
    return f"""SELECT ids.*, computed.* EXCLUDE (child_id)
FROM (SELECT DISTINCT update_id, child_id FROM child_updates) ids
JOIN ({subquery}) computed ON computed.child_id = update_id::VARCHAR"""


LATEST_FORMS = f"""WITH {LATEST_UPDATES_CTE}
SELECT child_id, update_id, edited_at, first_received_at, n_versions, {PACKED_FORM_PROJECTION}
FROM winners JOIN (
    SELECT child_id, min(received_at) AS first_received_at, count(DISTINCT update_id) AS n_versions
    FROM child_updates GROUP BY ALL
) USING (child_id)"""

ENCODED_FORMS = _join_update_ids(
    f"""WITH forms AS ({_UPDATES_AS_FORMS}), {CELLS_CTE}, {ROW_FEATURES_CTE}, {DATE_FEATURES_CTE}, {ENCODED_ANSWERS_CTE}
SELECT * EXCLUDE (split) FROM by_row JOIN by_date USING (split, child_id) JOIN (
    SELECT child_id, list(code ORDER BY place) AS ordinal_codes FROM coded GROUP BY ALL
) USING (child_id)"""
)

IMPUTED_FORMS = _join_update_ids(
    f"""WITH forms AS (SELECT 'train' AS split, * FROM child_train UNION ALL BY NAME {_UPDATES_AS_FORMS}),
{MEASURES_CTE}, {build_distances_cte("split = 'test'")}, {IMPUTATION_CTE}
SELECT child_id, {IMPUTED_MEASURE_EXPRS}, count(*) FILTER (was_missing)::INT AS n_filled
FROM completed WHERE split = 'test' GROUP BY child_id"""
)

EXPLAINED_FORMS = _join_update_ids(
    f"WITH RECURSIVE forms AS ({_UPDATES_AS_FORMS}), {MEASURES_CTE}, {EXPLANATIONS_CTE} SELECT * FROM results"
)
