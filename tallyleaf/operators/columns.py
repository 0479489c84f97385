"""Select, drop and cast columns. Each operator is a single projection."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyleaf.functions.basics import column, quoted
from tallyleaf.functions.dates import DateRules
from tallyleaf.functions.numbers import finite
from tallyleaf.functions.text import number_as_text, require_parsed

# Metadata key marking string columns cast from numbers, whose levels sort numerically.
_NUMERIC_LEVELS_KEY = "from_numbers"


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], step_name: str) -> None:
    """Raise ``MissingColumnError`` listing any of ``names`` not in ``df`` (case-sensitive)."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnError(
            f"{step_name} needs columns the table lacks: {', '.join(missing)}"
        )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns, quoting their names to handle special characters."""
    return df.select(*map(quoted, names))


def split_features_and_labels(
    df: DataFrame, key: str, label: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into features and keyed labels to prevent label leakage in preprocessing."""
    return drop_columns(df, [label]), select_columns(df, [key, label])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, raising ``MissingColumnError`` if any do not exist."""
    require_columns(df, names, "drop_columns")
    return drop_if_present(df, names)


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    to_drop = set(names)
    return select_columns(df, [name for name in df.columns if name not in to_drop])


def names_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name)]


def names_of_type(
    df: DataFrame, dtype: type[DataType], excluding: Iterable[str] = ()
) -> list[str]:
    """Return column names by type, e.g. ``NumericType``, or ``StringType`` for categoricals."""
    excluded = set(excluding)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in excluded
    ]


def select_by_regex(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, followed by the columns whose names contain a match for ``pattern``."""
    return select_columns(df, dict.fromkeys([*keep, *names_matching(df, pattern)]))


def select_by_type(
    df: DataFrame, dtype: type[DataType], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, followed by the columns of type ``dtype``."""
    return select_columns(df, [*keep, *names_of_type(df, dtype, excluding=keep)])


def pack_columns(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns with one array, at the position of the group's first column."""
    arrays = {
        names[0]: F.array(*map(quoted, names)).alias(alias)
        for alias, names in groups.items()
    }
    to_drop = {name for names in groups.values() for name in names[1:]}
    output_cols = [name for name in df.columns if name not in to_drop]
    return df.select(*[arrays.get(name, quoted(name)) for name in output_cols])


def is_floating(field: StructField) -> bool:
    """Return whether a column is floating-point, and so can hold NaN or infinity."""
    return isinstance(field.dataType, DoubleType | FloatType)


def finite_or_null(field: StructField) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return finite(column(field.name)) if is_floating(field) else column(field.name)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {f.name: finite_or_null(f) for f in df.schema if is_floating(f)}
    )


def has_numeric_levels(field: StructField) -> bool:
    """Return whether a categorical column is numeric, or was before ``to_categorical``."""
    return (
        isinstance(field.dataType, NumericType) or _NUMERIC_LEVELS_KEY in field.metadata
    )


def as_category(field: StructField) -> Column:
    """Convert a column's values to string category labels."""
    value = column(field.name)
    if isinstance(field.dataType, NumericType):
        return number_as_text(value)
    return value if isinstance(field.dataType, StringType) else value.cast("string")


def category_column(field: StructField, missing: str | None = None) -> Column:
    """Apply ``as_category`` and keep the column name, filling nulls with ``missing`` if given."""
    label = as_category(field)
    if missing is not None:
        label = F.coalesce(label, F.lit(missing))
    if has_numeric_levels(field):
        return label.alias(field.name, metadata={_NUMERIC_LEVELS_KEY: True})
    return label.alias(field.name)


def to_categorical(
    df: DataFrame, names: Sequence[str], missing: str | None = None
) -> DataFrame:
    """Convert the named columns to category labels using ``category_column``."""
    require_columns(df, names, "to_categorical")
    return df.select(
        *[
            category_column(f, missing) if f.name in names else quoted(f.name)
            for f in df.schema
        ]
    )


def as_timestamp(field: StructField, rules: DateRules = DateRules()) -> Column:
    """Convert a column's values to ``timestamp_ntz``.

    Unparseable strings become null. In strict mode they fail the job with an error that names
    the column.
    """
    if is_temporal(field):
        return column(field.name).cast("timestamp_ntz")
    text = as_category(field)
    if rules.strict:
        return require_parsed(
            rules.parse(text), text, f"unreadable date in column {field.name}"
        )
    return rules.parse(text)


def is_temporal(field: StructField) -> bool:
    """Return whether a column has a date or timestamp type."""
    return isinstance(field.dataType, DateType | TimestampNTZType | TimestampType)


def to_timestamp(
    df: DataFrame, names: Sequence[str], rules: DateRules = DateRules()
) -> DataFrame:
    """Convert the named columns to timestamps using ``as_timestamp``."""
    require_columns(df, names, "to_timestamp")
    return df.withColumns(
        {name: as_timestamp(df.schema[name], rules) for name in names}
    )
