"""DuckDB reference queries for the exact (non-approximate) jobs in ``quality``."""

from tallyleaf.plans.shared_sql import (
    ENCODED_ANSWERS_CTE,
    FORMS_CTE,
    MEASURES_CTE,
    SCALES_CTE,
    sql_parse_timestamp,
    sql_string_list,
    sql_unpivot,
)
from tallyleaf.questionnaire import (
    DATE_COLUMNS,
    FORM_COLUMNS,
    MEASURE_COLUMNS,
    ORDINAL_COLUMNS,
)

VALIDATION_ERRORS = f"""WITH {FORMS_CTE}, {ENCODED_ANSWERS_CTE},
checked AS (
    SELECT split, child_id, feature AS column_name,
        if(value IS NOT NULL AND {sql_parse_timestamp("value")} IS NULL, 'unreadable_date', NULL) AS problem
    FROM (SELECT split, child_id, {sql_unpivot(DATE_COLUMNS, "@")} FROM forms)
    UNION ALL
    SELECT split, child_id, feature,
        CASE
            WHEN NOT isfinite(value) THEN 'not_finite'
            WHEN feature = 'teacher_duration' AND value NOT BETWEEN 0 AND 2682 THEN 'out_of_range'
            WHEN feature = 'pra_class_size' AND value = 0 THEN 'zero_divisor'
        END
    FROM (SELECT split, child_id, {sql_unpivot(MEASURE_COLUMNS, "@")} FROM forms)
    UNION ALL
    SELECT split, child_id, variable_name,
        CASE
            WHEN is_marked_up AND NOT contains(entered, '<b>') THEN 'no_markup'
            WHEN code IS NULL THEN 'unlisted_answer'
        END
    FROM coded WHERE entered IS NOT NULL
    UNION ALL
    SELECT split, child_id, 'child_id', 'id_in_both'
    FROM forms QUALIFY count(*) OVER (PARTITION BY child_id) = 2
)
SELECT * FROM checked WHERE problem IS NOT NULL"""

MISSINGNESS = f"""WITH {FORMS_CTE},
by_facility AS (
    SELECT split, column_name, id_facility, count(*) AS n,
        count(*) FILTER (
            value IS NULL
            OR column_name IN {sql_string_list(MEASURE_COLUMNS)} AND NOT isfinite(try_cast(value AS DOUBLE))
        ) AS gaps
    FROM (
        SELECT split, id_facility, {sql_unpivot(FORM_COLUMNS, "@::VARCHAR", "column_name")} FROM forms
    )
    GROUP BY ALL
)
SELECT split, column_name, sum(n)::BIGINT AS n_rows, sum(gaps)::BIGINT AS n_missing,
    sum(gaps) / sum(n) AS missing_share,
    count(id_facility) FILTER (gaps = n) AS n_facilities_skipped
FROM by_facility GROUP BY split, column_name"""

CODEBOOK_COVERAGE = f"""WITH {FORMS_CTE}, {ENCODED_ANSWERS_CTE}
SELECT variable_name, answer, code, count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test, avg(target) AS mean_target
FROM answers FULL JOIN codebook USING (variable_name, answer)
WHERE variable_name IN {sql_string_list(ORDINAL_COLUMNS)} GROUP BY ALL"""

DRIFT = f"""WITH {FORMS_CTE}, {MEASURES_CTE}, {SCALES_CTE},
sides AS (
    SELECT feature, value,
        if(split = 'train', value, NULL) AS a, if(split = 'test', value, NULL) AS b
    FROM measured
),
shares AS (
    SELECT *, b < min(a) OVER whole OR b > max(a) OVER whole AS is_outside,
        count(a) OVER up_to / nullif(count(a) OVER whole, 0)
            - count(b) OVER up_to / nullif(count(b) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(a) AS n_train, count(b) AS n_test, (avg(b) - centre) / spread AS mean_shift,
    max(abs(gap)) AS max_gap, sum(is_outside::INT)::BIGINT AS n_outside
FROM shares JOIN scales USING (feature) GROUP BY feature, centre, spread"""

TARGET_CORRELATIONS = f"""WITH forms AS (SELECT 'train' AS split, * FROM child_train),
{MEASURES_CTE}, {ENCODED_ANSWERS_CTE},
pairs AS (
    SELECT feature, value, target FROM measured JOIN forms USING (child_id)
    UNION ALL SELECT variable_name, code, target FROM coded
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + count(*) OVER (PARTITION BY feature, value) / 2 AS value_rank,
        rank() OVER (PARTITION BY feature ORDER BY target)
            + count(*) OVER (PARTITION BY feature, target) / 2 AS target_rank
    FROM pairs WHERE value IS NOT NULL
),
measures AS (
    SELECT feature, count(value) AS n_rows,
        min(value) < max(value) AND min(target) < max(target) AS varies,
        corr(value, target) AS linear, corr(value_rank, target_rank) AS by_rank
    FROM (SELECT DISTINCT feature FROM pairs) LEFT JOIN ranked USING (feature) GROUP BY feature
)
SELECT feature, n_rows, if(varies, linear, NULL) AS pearson, if(varies, by_rank, NULL) AS spearman
FROM measures"""
