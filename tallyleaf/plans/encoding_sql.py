"""DuckDB reference queries for the jobs in ``encoding``."""

from tallyleaf.plans.shared_sql import (
    ENCODED_ANSWERS_CTE,
    FORMS_CTE,
    LEVEL_ORDER,
    sql_unpivot,
)
from tallyleaf.questionnaire import NOMINAL_COLUMNS

_NOMINAL_CELLS = sql_unpivot(NOMINAL_COLUMNS, "@::VARCHAR", "column_name")
_LEVEL_NO = f"row_number() OVER (PARTITION BY column_name ORDER BY {LEVEL_ORDER})::INT AS level_no"

ORDINAL_CODES = f"""WITH {FORMS_CTE}, {ENCODED_ANSWERS_CTE}
SELECT split, child_id, list(code ORDER BY place) AS ordinal_codes FROM coded GROUP BY ALL"""

CATEGORY_LEVELS = f"""WITH {FORMS_CTE},
counts AS (
    SELECT column_name, value AS level_text,
        count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM (SELECT split, {_NOMINAL_CELLS} FROM forms) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, {_LEVEL_NO}, level_text, n_train, n_test FROM counts"""

ACTIVE_INDICATORS = f"""WITH {FORMS_CTE},
labels AS (
    SELECT split, child_id, column_name, coalesce(value, 'missing') AS level_text
    FROM (SELECT split, child_id, {_NOMINAL_CELLS} FROM forms)
),
levels AS (SELECT *, {_LEVEL_NO} FROM (SELECT DISTINCT column_name, level_text FROM labels))
SELECT split, child_id, column_name, column_name || '_' || level_text AS feature,
    level_no - 1 AS indicator_no
FROM labels JOIN levels USING (column_name, level_text) WHERE level_no > 1"""

UPDATE_INDICATORS = f"""WITH
levels AS (
    SELECT *, {_LEVEL_NO} FROM (
        SELECT DISTINCT column_name, coalesce(value, 'missing') AS level_text
        FROM (SELECT {_NOMINAL_CELLS} FROM child_train)
    )
),
labels AS (
    SELECT DISTINCT update_id, column_name, coalesce(value, 'missing') AS level_text
    FROM (SELECT update_id, {_NOMINAL_CELLS} FROM child_updates)
)
SELECT update_id, column_name, level_text, level_no IS NULL AS unseen,
    CASE WHEN level_no > 1 THEN column_name || '_' || level_text END AS feature
FROM labels LEFT JOIN levels USING (column_name, level_text)"""
