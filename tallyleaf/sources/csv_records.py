"""Parsing of CSV records stored one per row, as delivered by raw exports and message feeds.

Spark's parser silently repairs malformed quoting. These functions validate each record first, so
a corrupt record is rejected with a reason instead of loading with shifted fields. They are plain
projections and also work on streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyleaf.functions.basics import (
    column,
    constant_array,
    name_at,
    pushdown_barrier,
    quoted,
)
from tallyleaf.sources.csv_files import MISSING_MARKS, parse_field, unmarked

REJECTION_COLUMNS = ("reason", "column_name", "field_text")

# Matches a quoted field with doubled inner quotes, or an unquoted field. It never backtracks, so
# matching takes linear time and constant stack space on fields of any length.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def split_record(text: Column, n_fields: int) -> Column:
    """Split a record into an array of unquoted fields, replacing missing-value markers with null.

    Return null unless the quoting is valid and there are exactly ``n_fields`` fields.
    """
    null_markers = constant_array(MISSING_MARKS, "string")

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.transform(
        F.transform(raw_fields, unquote_field),
        lambda field: unmarked(field, null_markers),
    )
    return F.when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}+\z"),
        fields,
    )


def with_fields(df: DataFrame, text_column: str, n_fields: int) -> DataFrame:
    """Add a ``fields`` column containing the result of ``split_record``."""
    return df.select(
        "*",
        pushdown_barrier(split_record(column(text_column), n_fields)).alias("fields"),
    )


def parse_records(
    df: DataFrame,
    text_column: str,
    schema: StructType,
    required_fields: Mapping[str, str],
) -> DataFrame:
    """Add each record's typed fields and the ``REJECTION_COLUMNS``, which are null if it is valid.

    ``reason`` is the first failed check: ``empty``, ``malformed``, ``bad_number`` (with the first
    invalid field's name and text), then the reason in ``required_fields`` for a missing field.
    The typed fields of a rejected record are undefined.
    """
    fields = F.col("fields")
    raw_values = {name: F.get(fields, index) for index, name in enumerate(schema.names)}
    typed_values = [
        raw_values[field.name].try_cast(field.dataType.simpleString())
        for field in schema
    ]
    first_invalid_index = pushdown_barrier(_find_first_invalid_field(fields, schema))
    validated_df = with_fields(df, text_column, len(schema)).withColumn(
        "_bad", first_invalid_index
    )

    text = column(text_column)
    reason = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(fields.isNull(), "malformed")
        .when(F.col("_bad") >= 0, "bad_number")
    )
    for name, missing_reason in required_fields.items():
        reason = reason.when(raw_values[name].isNull(), missing_reason)
    rejection_exprs = [reason, name_at(schema.names, "_bad"), F.get(fields, "_bad")]
    parsed_df = validated_df.select(
        *map(quoted, df.columns), *typed_values, *rejection_exprs
    )
    return parsed_df.toDF(*df.columns, *schema.names, *REJECTION_COLUMNS)


def _find_first_invalid_field(fields: Column, schema: StructType) -> Column:
    """Return the index of the first field that cannot be parsed as its type, or -1 if none."""
    data_types = [field.dataType for field in schema]

    def is_invalid(text: Column, type_name: Column) -> Column:
        invalid_expr = F.when(text.isNull(), False)
        for data_type in dict.fromkeys(data_types):
            invalid_expr = invalid_expr.when(
                type_name == data_type.simpleString(),
                parse_field(text, data_type).isNull(),
            )
        return invalid_expr

    type_names = constant_array(
        [data_type.simpleString() for data_type in data_types], "string"
    )
    return (
        F.array_position(F.zip_with(fields, type_names, is_invalid), True).cast("int")
        - 1
    )
