"""DuckDB reference queries for the jobs in ``ingest``."""

from tallyleaf.plans.shared_sql import (
    PACKED_FORM_PROJECTION,
    each,
    sql_finite_or_null,
    sql_string_list,
)
from tallyleaf.questionnaire import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    NOTE_COLUMNS,
    ORDINAL_COLUMNS,
    RECORD_SCHEMA,
)
from tallyleaf.sources.csv_files import MISSING_MARKS

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_FIELD_TYPES = {field.name: field.dataType.simpleString() for field in RECORD_SCHEMA}
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(_FIELD_TYPES.items(), 1)
)
_NULL_IF_MISSING_EXPR = (
    f"CASE WHEN NOT list_contains({sql_string_list(MISSING_MARKS)}, @) THEN @ END"
)
ROUND_TRIP_PROJECTION = (
    f"* REPLACE ({each(sql_finite_or_null('@') + ' AS @', MEASURE_COLUMNS)}, "
    f"{each(_NULL_IF_MISSING_EXPR + ' AS @', (KEY, *DATE_COLUMNS, *CATEGORY_COLUMNS, *ORDINAL_COLUMNS, *NOTE_COLUMNS))})"
)

RECORDS_CTE = rf"""raw_fields AS (
    SELECT record_id, unnest(range(1, {len(_FIELD_TYPES) + 1})) AS column_no,
        unnest({sql_string_list(_FIELD_TYPES)}) AS column_name, unnest({sql_string_list(_FIELD_TYPES.values())}) AS kind,
        unnest(regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)) AS raw
    FROM survey_records
    WHERE regexp_full_match(record_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(_FIELD_TYPES) - 1}}}')
),
record_fields AS (
    SELECT *, if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS unquoted,
        {each(_NULL_IF_MISSING_EXPR, ["unquoted"])} AS field,
        regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_whole,
        regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_number,
        field IS NOT NULL
            AND (kind = 'bigint' AND NOT is_whole OR kind = 'double' AND NOT is_number) AS is_bad
    FROM raw_fields
),
sound AS (
    SELECT record_id, list(field ORDER BY column_no) AS fields,
        min(column_no) FILTER (is_bad) AS first_bad
    FROM record_fields GROUP BY ALL
),
checked AS (
    SELECT record_id, record_text, {_TYPED_FIELDS},
        CASE
            WHEN coalesce(record_text, '') = '' THEN 'empty'
            WHEN fields IS NULL THEN 'malformed'
            WHEN first_bad IS NOT NULL THEN 'bad_number'
            WHEN fields[1] IS NULL THEN 'no_id'
            WHEN fields[-1] IS NULL THEN 'no_target'
        END AS reason,
        {sql_string_list(_FIELD_TYPES)}[first_bad] AS column_name, fields[first_bad] AS field_text
    FROM survey_records LEFT JOIN sound USING (record_id)
)"""

ACCEPTED_RECORDS = f"""WITH {RECORDS_CTE}
SELECT record_id, child_id, {PACKED_FORM_PROJECTION}, target FROM checked WHERE reason IS NULL"""

REJECTED_RECORDS = f"""WITH {RECORDS_CTE}
SELECT record_id, reason, column_name, field_text FROM checked WHERE reason IS NOT NULL"""

INFERRED_TYPES = f"""WITH {RECORDS_CTE}
SELECT column_no::INT AS column_no, column_name,
    count(*) FILTER (field IS NULL) AS n_missing,
    count(field) FILTER (is_whole) AS n_whole,
    count(field) FILTER (is_number AND NOT is_whole) AS n_decimal,
    count(field) FILTER (NOT is_number) AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_whole > 0 AND n_decimal = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM record_fields GROUP BY 1, 2"""

ROUND_TRIP_TEST_FORMS = f"""
SELECT child_id, line_no, {PACKED_FORM_PROJECTION} FROM (SELECT {ROUND_TRIP_PROJECTION} FROM child_test)"""
