"""DuckDB reference queries for the jobs in ``derived``."""

from tallyleaf.plans.derived import OBSERVED_BEHAVIOURS
from tallyleaf.plans.shared_sql import (
    CELLS_CTE,
    FORMS_CTE,
    each,
    sql_finite_or_null,
    sql_parse_timestamp,
)
from tallyleaf.questionnaire import DATE_COLUMNS, COLUMN_FAMILIES, MEASURE_COLUMNS

BEHAVIOUR_SCORE = "(list_position(['Almost never', 'Sometimes', 'Often', 'Almost always'], child_observe_@) - 1)"
_OBSERVATION_TOTAL_EXPR = (
    f"({each(f'coalesce({BEHAVIOUR_SCORE}, 0)', OBSERVED_BEHAVIOURS, ' + ')})::DOUBLE"
)
_FAMILY_NULL_COUNT_EXPR = """count(*) FILTER (
    contains(column_name, '@_') AND num_value IS NULL AND text_value IS NULL AND time_value IS NULL
)::INT AS @_nulls"""
_UNIX_SECONDS_EXPR = "epoch(date_trunc('second', @))::BIGINT AS @_unix"

NULL_COUNTS_CTE = f"""null_counts AS (
    SELECT split, child_id, {each(_FAMILY_NULL_COUNT_EXPR, COLUMN_FAMILIES)} FROM cells GROUP BY split, child_id
)"""

ROW_FEATURES_CTE = f"""{NULL_COUNTS_CTE},
by_row AS (
    SELECT split, child_id, {_OBSERVATION_TOTAL_EXPR} AS child_observe_total, pra_nulls,
        longitude - 18.4233 AS capetown_lon_diff,
        longitude - 28.332347 AS lesotho_lon_diff,
        coalesce(contains(child_languages, '+'), false)::INT AS dual_lang,
        teacher_social_total * pqa_score_teaching AS social_PQAteach,
        CASE WHEN teacher_duration IS NOT NULL THEN least(greatest(teacher_duration, 0), 2682) END
            AS teacher_duration,
        pra_class_space / nullif(pra_class_size, 0) AS space_per_child
    FROM (SELECT * REPLACE ({each(sql_finite_or_null("@") + " AS @", MEASURE_COLUMNS)}) FROM forms)
    JOIN null_counts USING (split, child_id)
)"""

DATE_FEATURES_CTE = f"""by_date AS (
    SELECT split, child_id, month(child_date)::INT AS child_month_elom,
        dayname(child_date) AS child_day_elom, month(child_dob)::INT AS child_month_dob,
        {each(_UNIX_SECONDS_EXPR, ("child_date", "obs_date", "pri_date", "pra_date"))}
    FROM (SELECT split, child_id, {each(sql_parse_timestamp("@") + " AS @", DATE_COLUMNS)} FROM forms)
)"""

OBSERVATION_TOTALS = f"""WITH {FORMS_CTE}
SELECT split, child_id, {each(BEHAVIOUR_SCORE + " AS @", OBSERVED_BEHAVIOURS)},
    {_OBSERVATION_TOTAL_EXPR} AS child_observe_total
FROM forms"""

FAMILY_NULL_COUNTS = (
    f"WITH {FORMS_CTE}, {CELLS_CTE}, {NULL_COUNTS_CTE} SELECT * FROM null_counts"
)

ROW_FEATURES = f"WITH {FORMS_CTE}, {CELLS_CTE}, {ROW_FEATURES_CTE} SELECT * FROM by_row"

DATE_FEATURES = f"WITH {FORMS_CTE}, {DATE_FEATURES_CTE} SELECT * FROM by_date"
