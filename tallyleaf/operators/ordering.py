"""Distributed running totals and row numbers for groups of any size.

A plain window would sort each group in one task. Here the rows are range-partitioned, each
partition is summed independently, and the totals of preceding partitions are added as offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.runtime import checkpoint


def running_totals(
    df: DataFrame, group: str, order_by: Sequence[Column | str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    ``group`` must be non-null and low-cardinality, such as one value per column of a table.
    ``order_by`` must be unique within a group, so aggregate ties first; that also removes hot keys.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(group, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_ranges = _preceding_rows(Window.partitionBy(group).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(group, "_range")
        .agg(*[F.sum(weight).alias(weight) for weight in weights])
        .select(
            group,
            "_range",
            *[_sum_over(w, preceding_ranges).alias(f"{w}_offset") for w in weights],
            *[
                _sum_over(w, Window.partitionBy(group)).alias(f"{w}_total")
                for w in weights
            ],
        )
    )
    preceding_in_range = _preceding_rows(
        Window.partitionBy(group, "_range").orderBy(*order_by)
    )
    # Safe to broadcast: ranges and groups share one ordering, so offset rows < ranges + groups.
    return partitioned_df.join(F.broadcast(offsets_df), [group, "_range"]).select(
        *map(quoted, df.columns),
        *[
            (F.col(f"{w}_offset") + _sum_over(w, preceding_in_range)).alias(
                f"{w}_before"
            )
            for w in weights
        ],
        *[f"{w}_total" for w in weights],
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, group: str | None = None
) -> DataFrame:
    """Add a 1-based bigint row number, ordered by ``order_by`` within each ``group``."""
    weighted_df = df.withColumns(
        {"_group": F.col(group) if group else F.lit(0), "_rows": F.lit(1)}
    )
    totals_df = running_totals(weighted_df, "_group", order_by, ["_rows"])
    return totals_df.select(
        *map(quoted, df.columns), (F.col("_rows_before") + 1).alias(name)
    )


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_over(weight: str, window) -> Column:
    return F.coalesce(F.sum(weight).over(window), F.lit(0))
