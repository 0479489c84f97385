"""DuckDB SQL reference queries for the jobs in ``updates``."""

from tallyleaf.plans.shared_sql import (
    MEASURES_CTE,
    PACKED_FORM_PROJECTION,
    each,
    sql_finite_or_null,
)
from tallyleaf.plans.stored_model_sql import EXPLANATIONS_CTE
from tallyleaf.questionnaire import MEASURE_COLUMNS

LATEST_UPDATES_CTE = """winners AS (
    SELECT * FROM child_updates WHERE child_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY child_id ORDER BY edited_at DESC NULLS LAST, update_id DESC
    ) = 1
)"""

_MERGED_CTE = f"""{LATEST_UPDATES_CTE},
merged AS (
    SELECT *, if(child_id IN (SELECT child_id FROM child_test), 'updated', 'inserted') AS outcome
    FROM winners
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM child_test ANTI JOIN winners USING (child_id)
)"""

MERGED_FORMS = f"WITH {_MERGED_CTE} SELECT child_id, outcome, update_id, {PACKED_FORM_PROJECTION} FROM merged"

_INPUTS_PROJECTION = (
    f"child_id, [{each(sql_finite_or_null('@'), MEASURE_COLUMNS)}] AS inputs"
)

REFRESHED_RESULTS = f"""WITH RECURSIVE
forms AS (WITH {_MERGED_CTE} SELECT 'test' AS split, * FROM merged), {MEASURES_CTE}, {EXPLANATIONS_CTE}
SELECT child_id, latest.inputs IS DISTINCT FROM original.inputs AS rescored,
    results.* EXCLUDE (child_id)
FROM results JOIN (SELECT {_INPUTS_PROJECTION} FROM forms) latest USING (child_id)
LEFT JOIN (SELECT {_INPUTS_PROJECTION} FROM child_test) original USING (child_id)"""
