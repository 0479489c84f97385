"""DuckDB reference queries for the jobs in ``cleaning``."""

from tallyleaf.plans.shared_sql import (
    ACTIONS_CTE,
    CELLS_CTE,
    FORMS_CTE,
    cleaned,
    each,
    extracted,
    sql_parse_timestamp,
    sql_unpivot,
)
from tallyleaf.questionnaire import DATE_COLUMNS, MARKUP_COLUMNS

RULE_ACTIONS = f"""WITH {ACTIONS_CTE}
SELECT column_name AS variable_name, row_number() OVER (ORDER BY line_no)::INT AS rule_no,
    rule_action,
    column_name IN (SELECT column_name FROM (DESCRIBE child_train)) AS in_train,
    column_name IN (SELECT column_name FROM (DESCRIBE child_test)) AS in_test,
    rule_action <> 'none' AND column_name NOT IN ('child_id', 'line_no', 'target')
        AND column_name NOT IN (
            SELECT column_name FROM (DESCRIBE child_train)
            INTERSECT SELECT column_name FROM (DESCRIBE child_test)
        ) AS is_error
FROM actions"""

CLEANED_CELLS = f"""WITH {FORMS_CTE}, {CELLS_CTE}
SELECT split, child_id, column_name, num_value, text_value, time_value
FROM cells WHERE num_value IS NOT NULL OR text_value IS NOT NULL OR time_value IS NOT NULL"""

PARSED_DATES = f"""WITH {FORMS_CTE}
SELECT split, child_id, {each(sql_parse_timestamp("@") + " AS @", DATE_COLUMNS)},
    {each(f"(@ IS NOT NULL AND {sql_parse_timestamp('@')} IS NULL)::INT", DATE_COLUMNS, " + ")} AS n_unreadable
FROM forms"""

PRESENCE_FLAGS = f"""WITH {FORMS_CTE}, {CELLS_CTE}
SELECT split, child_id, column_name || '_flag' AS flag_name, (given IS NOT NULL)::INT AS flag
FROM ruled_cells WHERE act = 'flag_and_drop'"""

MARKUP_LABELS = f"""WITH {FORMS_CTE}
SELECT split, child_id, column_name,
    {extracted("value")} AS extracted, {cleaned("value")} AS cleaned
FROM (SELECT split, child_id, {sql_unpivot(MARKUP_COLUMNS, "@", "column_name")} FROM forms)"""
