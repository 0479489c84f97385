"""DuckDB reference queries for the jobs in ``scaling``."""

from tallyleaf.plans.shared_sql import FORMS_CTE, MEASURES_CTE, SCALES_CTE, each
from tallyleaf.questionnaire import MEASURE_COLUMNS

_SCALED = f"""
SELECT split, child_id,
    {each("max((value - centre) / spread) FILTER (feature = '@') AS @", MEASURE_COLUMNS)}
FROM measured JOIN scales USING (place, feature) GROUP BY split, child_id"""

STANDARDISED = f"WITH {FORMS_CTE}, {MEASURES_CTE}, {SCALES_CTE} {_SCALED}"

ROBUSTLY_SCALED = f"""WITH {FORMS_CTE}, {MEASURES_CTE},
scales AS (
    SELECT place, feature, quantile_cont(value, 0.5) AS centre,
        coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS spread
    FROM measured WHERE split = 'train' GROUP BY ALL
) {_SCALED}"""
