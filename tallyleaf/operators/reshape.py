"""Unpivoting from wide to long format, with one row per cell.

Statistics over many columns are computed in long format: one small aggregate, grouped by position,
generates far less code than hundreds of separate aggregates, and still combines map-side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from tallyleaf.functions.basics import constant_array, name_at, quoted
from tallyleaf.functions.numbers import finite, number_array


def melt_numbers(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``position`` in ``names`` and ``value`` (null unless finite)."""
    long_df = df.select(
        *id_cols, F.posexplode(number_array(names)).alias("position", "value")
    )
    return long_df.withColumn("value", finite(F.col("value")))


def melt(
    df: DataFrame, value_cols: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_cols`` of a single type to ``id_cols``, ``column_name`` and ``value``."""
    long_df = df.select(
        *id_cols, F.posexplode(F.array(*value_cols.values())).alias("position", "value")
    )
    return map_positions_to_names(long_df, list(value_cols), "column_name")


def melt_by_type(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot mixed-type columns to a row per non-null cell, with ``id_cols`` and ``column_name``.

    The value is in ``num_value``, ``text_value`` or ``time_value``, and the other two are null.
    """
    numeric_cols = [n for n in names if isinstance(df.schema[n].dataType, NumericType)]
    timestamp_cols = [
        n for n in names if isinstance(df.schema[n].dataType, TimestampNTZType)
    ]
    groups = {
        "num_value": ("double", numeric_cols),
        "text_value": (
            "string",
            [n for n in names if n not in numeric_cols + timestamp_cols],
        ),
        "time_value": ("timestamp_ntz", timestamp_cols),
    }
    ordered_cols, arrays, values = [], [], {}
    for target, (dtype, cols) in groups.items():
        arrays.append(F.array(*map(quoted, cols)).cast(f"array<{dtype}>").alias(target))
        values[target] = F.get(target, F.col("position") - len(ordered_cols))
        ordered_cols += cols
    position = F.explode(constant_array(range(len(ordered_cols)), "int")).alias(
        "position"
    )
    long_df = (
        df.select(*id_cols, *arrays)
        .select(*id_cols, position, *groups)
        .withColumns(values)
    )
    return map_positions_to_names(
        long_df.dropna("all", subset=list(groups)), ordered_cols, "column_name"
    )


def map_positions_to_names(
    df: DataFrame, names: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace the ``position`` column with ``output_col``, the matching entry of ``names``."""
    named_df = df.withColumn("position", name_at(names, "position"))
    return named_df.withColumnRenamed("position", output_col)
