"""DuckDB reference queries for the jobs in ``combining``."""

from tallyleaf.plans.shared_sql import FORMS_CTE, PACKED_FORM_PROJECTION
from tallyleaf.plans.stored_model_sql import WITH_PREDICTED

STACKED_FORMS = f"WITH {FORMS_CTE} SELECT split, child_id, line_no, {PACKED_FORM_PROJECTION}, target FROM forms"

PAIRED_BY_POSITION = f"""{WITH_PREDICTED}
SELECT * FROM (SELECT row_number() OVER (ORDER BY line_no) AS row_no, child_id FROM result_template)
JOIN (
    SELECT row_number() OVER (ORDER BY line_no) AS row_no,
        child_id AS scored_child_id, prediction AS target
    FROM forms JOIN predicted USING (split, child_id) WHERE split = 'test'
) USING (row_no)"""

SIDE_BY_SIDE = f"""
SELECT child_id,
    CASE WHEN t.line_no IS NULL THEN 'test_only' WHEN c.line_no IS NULL THEN 'template_only'
        ELSE 'both' END AS found_in,
    t.line_no AS template_line_no, target AS placeholder, c.line_no AS test_line_no, {PACKED_FORM_PROJECTION}
FROM result_template t FULL JOIN child_test c USING (child_id)"""
