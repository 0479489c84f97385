"""Building blocks of the DuckDB statements that the tests compare the jobs with.

Constants are common table expressions, and functions give scalar expressions. The statements favour
the plainest wording over speed, and share nothing with the jobs but lists of column names.
"""

from collections.abc import Iterable

from tallyleaf.questionnaire import (
    CATEGORY_COLUMNS,
    CODE_COLUMNS,
    DATE_COLUMNS,
    FACILITY,
    FORM_COLUMNS,
    MEASURE_COLUMNS,
    NOTE_COLUMNS,
    ORDINAL_COLUMNS,
)


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """A template repeated for every name, which stands where the template has ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def sql_string_list(names: Iterable[str]) -> str:
    """A list literal of text."""
    return "[" + each("'@'", names) + "]"


def sql_finite_or_null(value: str) -> str:
    """The number if it is finite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def sql_parse_timestamp(text: str) -> str:
    """The timestamp of a readable date."""
    layout = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    readable = f"regexp_full_match({text}, '{layout}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {readable} THEN try_cast({text} AS TIMESTAMP) END"


def extracted(text: str) -> str:
    """The answer inside bold markup."""
    space = r"[\pZ\t-\r\x{85}]+"
    stripped = (
        f"regexp_replace(string_split({text}, '<b>')[2], '^{space}|{space}$', '', 'g')"
    )
    return f"string_split({stripped}, '</b>')[1]"


def cleaned(text: str) -> str:
    """That answer without punctuation."""
    return f"regexp_replace({extracted(text)}, '[.():,]', '', 'g')"


def sql_unpivot(names: Iterable[str], value: str, name_to: str = "feature") -> str:
    """Select-list items that give one row per name: ``place`` from 1, the name and ``value``."""
    names = list(names)
    return (
        f"unnest(range(1, {len(names) + 1})) AS place, unnest({sql_string_list(names)}) AS {name_to}, "
        f"unnest([{each(value, names)}]) AS value"
    )


PACKED_FORM_PROJECTION = (
    f"{each('@', (FACILITY, *CODE_COLUMNS, *DATE_COLUMNS))}, [{each('@', MEASURE_COLUMNS)}] AS measures, "
    f"{each('@', CATEGORY_COLUMNS)}, [{each('@', ORDINAL_COLUMNS)}] AS ordinals, {each('@', NOTE_COLUMNS)}"
)

FORMS_CTE = """forms AS (
    SELECT 'train' AS split, * FROM child_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM child_test
)"""

MEASURES_CTE = f"measured AS (SELECT split, child_id, {sql_unpivot(MEASURE_COLUMNS, sql_finite_or_null('@'))} FROM forms)"

SCALES_CTE = """scales AS (
    SELECT place, feature, avg(value) AS centre,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
    FROM measured WHERE split = 'train' GROUP BY ALL
)"""

ACTIONS_CTE = """actions AS (
    SELECT variable_name AS column_name, line_no,
        CASE
            WHEN transformations = 'Convert to Categorical' THEN 'categorical'
            WHEN transformations = 'Convert to Date' THEN 'date'
            WHEN transformations = 'Convert to Ordinal (Clean First)' THEN 'clean'
            WHEN transformations = 'Drop' AND ideas = 'Clean up before using' THEN 'flag_and_drop'
            WHEN transformations = 'Drop' THEN 'drop'
            ELSE 'none'
        END AS rule_action
    FROM variable_rules
)"""

_NUMERIC_COLUMNS = (FACILITY, *CODE_COLUMNS, *MEASURE_COLUMNS)

# Every cell, null or not, that the dictionary leaves: its ``kind``, ``place`` and typed value.
CELLS_CTE = f"""{ACTIONS_CTE},
raw_cells AS (
    SELECT split, child_id, {sql_unpivot(FORM_COLUMNS, "@::VARCHAR", "column_name")} FROM forms
),
ruled_cells AS (
    SELECT split, child_id, column_name, place, line_no, coalesce(rule_action, 'none') AS act,
        column_name IN {sql_string_list(_NUMERIC_COLUMNS)} AS is_number,
        CASE WHEN NOT is_number OR isfinite(value::DOUBLE) THEN value END AS given
    FROM raw_cells LEFT JOIN actions USING (column_name)
),
cells AS (
    SELECT split, child_id, column_name, place,
        CASE WHEN act = 'date' THEN 'time' WHEN is_number AND act = 'none' THEN 'num' ELSE 'text'
        END AS kind,
        CASE WHEN kind = 'num' THEN given::DOUBLE END AS num_value,
        CASE
            WHEN act = 'clean' THEN {cleaned("given")}
            WHEN kind = 'text' AND is_number THEN regexp_replace(given, '\\.0$', '')
            WHEN kind = 'text' THEN given
        END AS text_value,
        CASE WHEN kind = 'time' THEN {sql_parse_timestamp("given")} END AS time_value
    FROM ruled_cells WHERE act NOT IN ('drop', 'flag_and_drop')
    UNION ALL
    SELECT split, child_id, column_name || '_flag', 1000 + dense_rank() OVER (ORDER BY line_no),
        'num', (given IS NOT NULL)::INT, NULL, NULL
    FROM ruled_cells WHERE act = 'flag_and_drop'
)"""

# Every ranked answer as it is looked up, and its code.
ENCODED_ANSWERS_CTE = f"""answers AS (
    SELECT split, child_id, target, place, variable_name, value AS entered,
        coalesce(transformations = 'Convert to Ordinal (Clean First)', false) AS is_marked_up,
        coalesce(if(is_marked_up, {cleaned("value")}, value), 'missing') AS answer
    FROM (SELECT split, child_id, target, {sql_unpivot(ORDINAL_COLUMNS, "@", "variable_name")} FROM forms)
    LEFT JOIN variable_rules USING (variable_name)
),
coded AS (SELECT * FROM answers LEFT JOIN codebook USING (variable_name, answer))"""

LEVEL_ORDER = (
    f"CASE WHEN column_name IN {sql_string_list(_NUMERIC_COLUMNS)} THEN try_cast(level_text AS DOUBLE) END "
    "NULLS LAST, level_text"
)
