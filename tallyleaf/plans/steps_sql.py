"""DuckDB SQL reference queries for the jobs in ``steps``.

SQL cannot read its column list from a table, so where the data dictionary determines the output
schema, these queries assume the default dictionary: codes cast to categoricals, dates parsed,
markup stripped, and the facility and note columns dropped.
"""

from tallyleaf.plans.derived import OBSERVED_BEHAVIOURS
from tallyleaf.plans.derived_sql import (
    BEHAVIOUR_SCORE,
    DATE_FEATURES_CTE,
    ROW_FEATURES_CTE,
)
from tallyleaf.plans.shared_sql import (
    CELLS_CTE,
    FORMS_CTE,
    cleaned,
    each,
    extracted,
    sql_finite_or_null,
    sql_parse_timestamp,
)
from tallyleaf.plans.stored_model_sql import WITH_EXPLAINED, WITH_PREDICTED
from tallyleaf.questionnaire import (
    CODE_COLUMNS,
    DATE_COLUMNS,
    MARKUP_COLUMNS,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
    NOTE_COLUMNS,
    ORDINAL_COLUMNS,
)

_PRESENCE_FLAG_EXPR = "(@ IS NOT NULL)::INT AS @_flag"
_FINITE_FORMS_SUBQUERY = f"(SELECT * REPLACE ({each(sql_finite_or_null('@') + ' AS @', MEASURE_COLUMNS)}) FROM forms)"


def _build_form_query(columns: str, source: str = _FINITE_FORMS_SUBQUERY) -> str:
    return f"WITH {FORMS_CTE} SELECT split, child_id, {columns} FROM {source}"


def _build_row_feature_query(
    input_columns: list[str], output_columns: list[str]
) -> str:
    columns = [
        *[f"entered.{name} AS entered_{name}" for name in input_columns],
        *[f"by_row.{name}" for name in output_columns],
    ]
    return f"""WITH {FORMS_CTE}, {CELLS_CTE}, {ROW_FEATURES_CTE}
SELECT split, child_id, {", ".join(columns)}
FROM {_FINITE_FORMS_SUBQUERY} entered JOIN by_row USING (split, child_id)"""


def _build_date_feature_query(columns: str) -> str:
    return f"""WITH {FORMS_CTE}, {DATE_FEATURES_CTE}
SELECT split, child_id, {columns} FROM forms JOIN by_date USING (split, child_id)"""


TRAINING_LABELS = "SELECT child_id, target FROM child_train"
UNLABELLED_SIDE = f"SELECT child_id, {each(sql_finite_or_null('@') + ' AS @', MEASURE_COLUMNS)} FROM child_test"
CATEGORICAL_CODES = _build_form_query(each("@::VARCHAR AS @", CODE_COLUMNS))
CONVERTED_DATES = _build_form_query(
    each(sql_parse_timestamp("@") + " AS @", DATE_COLUMNS)
)
NOTE_FLAGS = _build_form_query(each(_PRESENCE_FLAG_EXPR, NOTE_COLUMNS))
UNDROPPED_COLUMNS = _build_form_query(
    f"* EXCLUDE (split, child_id, id_facility, {each('@', NOTE_COLUMNS)})"
)
ANONYMOUS_FORMS = f"WITH {FORMS_CTE} SELECT * EXCLUDE (child_id, {each('@', DATE_COLUMNS)}) FROM {_FINITE_FORMS_SUBQUERY}"
PRACTITIONER_COLUMNS = _build_form_query("COLUMNS('pra_')")
NUMERIC_COLUMNS = _build_form_query(
    f"{each('@', MEASURE_COLUMNS)}, {each(_PRESENCE_FLAG_EXPR, NOTE_COLUMNS[:3])}"
)
TAGGED_CATEGORIES = _build_form_query(
    each("coalesce(@::VARCHAR, 'missing') AS @", (*NOMINAL_COLUMNS, *ORDINAL_COLUMNS)),
    f"(SELECT * REPLACE ({each(cleaned('@') + ' AS @', MARKUP_COLUMNS)}) FROM forms)",
)
BOLD_ANSWERS = _build_form_query(each(extracted("@") + " AS @", MARKUP_COLUMNS))
UNPUNCTUATED_ANSWERS = _build_form_query(each(cleaned("@") + " AS @", MARKUP_COLUMNS))
BEHAVIOUR_SCORES = _build_form_query(
    f"{each('child_observe_@', OBSERVED_BEHAVIOURS)}, "
    f"{each(BEHAVIOUR_SCORE + ' AS child_observe_@_score', OBSERVED_BEHAVIOURS)}"
)

OBSERVATION_TOTALS = _build_row_feature_query(
    ["child_observe_total"], ["child_observe_total"]
)
LANGUAGE_FLAGS = _build_row_feature_query(["child_languages"], ["dual_lang"])
PRACTITIONER_GAPS = _build_row_feature_query([], ["pra_nulls"])
LONGITUDE_OFFSETS = _build_row_feature_query(
    ["longitude"], ["capetown_lon_diff", "lesotho_lon_diff"]
)
SOCIAL_TEACHING_PRODUCTS = _build_row_feature_query(
    ["teacher_social_total", "pqa_score_teaching"], ["social_PQAteach"]
)
CAPPED_DURATIONS = _build_row_feature_query(["teacher_duration"], ["teacher_duration"])
SPACE_RATIOS = _build_row_feature_query(
    ["pra_class_space", "pra_class_size"], ["space_per_child"]
)

_VISIT_DATE_COLUMNS = ("child_date", "obs_date", "pri_date", "pra_date")
MONTHS = _build_date_feature_query(
    "child_date, child_dob, child_month_elom, child_month_dob"
)
WEEKDAYS = _build_date_feature_query("child_date, child_day_elom")
VISIT_SECONDS = _build_date_feature_query(
    f"{each('@', _VISIT_DATE_COLUMNS)}, {each('@_unix', _VISIT_DATE_COLUMNS)}"
)

UNLABELLED_PREDICTIONS = f"""{WITH_PREDICTED}
SELECT child_id, prediction FROM predicted WHERE split = 'test'"""

SIGNED_RANKINGS = f"""{WITH_EXPLAINED}
SELECT child_id, signed_rank AS rank_no, feature, contribution FROM explained WHERE rank_no <= 15"""

RANKING_COLUMNS = f"{WITH_EXPLAINED} SELECT * EXCLUDE (target) FROM results"

RESULT_ROWS = f"""{WITH_EXPLAINED}
SELECT * FROM (SELECT child_id, line_no FROM result_template) LEFT JOIN results USING (child_id)"""
