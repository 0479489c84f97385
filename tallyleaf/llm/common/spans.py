"""Half-open spans, represented as Spark structs of ``start`` and an exclusive ``end``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct for ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def covered_length(spans: Column) -> Column:
    """Sum the lengths of the disjoint spans in an array."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )


def assign_span_groups(spans: DataFrame) -> DataFrame:
    """Add a ``run`` id that groups transitively overlapping or adjacent spans in each document.

    Requires the columns ``doc_id``, ``row_key``, ``start`` and ``end``.
    """
    doc_window = Window.partitionBy("doc_id", "row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = spans.withColumn(
        "run", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    cumulative_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_start_flag.withColumn("run", F.sum("run").over(cumulative_window))
