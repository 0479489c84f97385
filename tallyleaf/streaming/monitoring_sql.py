"""DuckDB batch queries that compute the final tables of the ``monitoring`` streaming jobs."""

from tallyleaf.plans.ingest_sql import RECORDS_CTE
from tallyleaf.plans.shared_sql import (
    MEASURES_CTE,
    SCALES_CTE,
    sql_finite_or_null,
    sql_unpivot,
)
from tallyleaf.questionnaire import MEASURE_COLUMNS

_UNPIVOTED_MEASURES = sql_unpivot(MEASURE_COLUMNS, sql_finite_or_null("@"))

TRAINING_STATISTICS = f"""WITH {RECORDS_CTE},
added AS (SELECT DISTINCT ON (record_text) * FROM checked WHERE reason IS NULL)
SELECT feature, count(value) AS n_present, count(*) - count(value) AS n_missing,
    avg(value) AS mean_value, stddev_pop(value) AS std_value,
    min(value) AS low_value, max(value) AS high_value
FROM (SELECT {_UNPIVOTED_MEASURES} FROM child_train UNION ALL SELECT {_UNPIVOTED_MEASURES} FROM added) GROUP BY feature"""

DAILY_DRIFT = f"""WITH forms AS (SELECT 'train' AS split, * FROM child_train), {MEASURES_CTE}, {SCALES_CTE},
arrived AS (
    SELECT coalesce(edited_at, received_at)::DATE AS edit_day, {_UNPIVOTED_MEASURES}
    FROM (SELECT DISTINCT * FROM child_updates)
)
SELECT edit_day, feature, count(*) AS n_forms, count(*) - count(value) AS n_missing,
    avg((value - centre) / spread) AS mean_z,
    count(*) FILTER (abs((value - centre) / spread) > 3) AS n_extreme
FROM arrived JOIN scales USING (feature) GROUP BY ALL"""
