"""Per-column statistics of numeric tables: mergeable moments and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyleaf.operators.ordering import running_totals
from tallyleaf.operators.reshape import melt_numbers, map_positions_to_names


def compute_feature_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute counts, mean, population stddev and range of each ``feature``'s finite values."""
    stats_df = (
        melt_numbers(df, names)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_present"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
    )
    return _correct_constant_stats(map_positions_to_names(stats_df, names))


def merge_moments(parts: DataFrame) -> DataFrame:
    """Merge a union of partial ``compute_feature_stats`` results into whole-table statistics."""
    n = F.col("n_present")
    mean = F.col("mean_value")
    std = F.col("std_value")
    window = Window.partitionBy("feature")
    overall_mean = F.try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    sq_deviations = n * (std**2 + (mean - F.col("overall_mean")) ** 2)
    merged_df = (
        parts.withColumn("overall_mean", overall_mean)
        .groupBy("feature")
        .agg(
            F.sum(n).alias("n_present"),
            F.sum("n_missing").alias("n_missing"),
            F.max("overall_mean").alias("mean_value"),
            F.sqrt(F.try_divide(F.sum(sq_deviations), F.sum(n))).alias("std_value"),
            F.min("low_value").alias("low_value"),
            F.max("high_value").alias("high_value"),
        )
    )
    return _correct_constant_stats(merged_df)


def quantiles(
    df: DataFrame,
    names: Sequence[str],
    shares: Sequence[float],
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact ``quantiles`` and ``n_values`` for each ``feature`` that has a finite value.

    With ``interpolate``, quantile p lies at zero-based index p(n - 1) of the sorted values.
    Otherwise, it is the smallest value with at least a fraction p of the values at or below it.
    Unlike Spark's ``percentile``, this never collects a column's values in one task.
    """
    values_df = melt_numbers(df, names).filter(F.isnotnull("value"))
    counts_df = values_df.groupBy("position", "value").agg(F.count("*").alias("n"))
    ranked_df = running_totals(counts_df, "position", ["value"], ["n"])
    total = F.col("n_total")

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("n_before") + F.col("n") > index, F.col("value")))

    def quantile(probability: float) -> Column:
        if not interpolate:
            return value_at(F.ceil(total * probability) - 1)
        index = (total - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    quantiles_df = ranked_df.groupBy("position", "n_total").agg(
        F.array(*map(quantile, shares)).alias("quantiles")
    )
    return map_positions_to_names(quantiles_df, names).withColumnRenamed(
        "n_total", "n_values"
    )


def approximate_quantiles(
    df: DataFrame,
    names: Sequence[str],
    shares: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate ``quantiles`` with one-pass sketches, to a relative rank error of ``rank_error``."""
    sketch = F.percentile_approx("value", list(shares), round(1 / rank_error))
    quantiles_df = (
        melt_numbers(df, names)
        .filter(F.isnotnull("value"))
        .groupBy("position")
        .agg(F.count("*").alias("n_values"), sketch.alias("quantiles"))
    )
    return map_positions_to_names(quantiles_df, names)


def _correct_constant_stats(stats_df: DataFrame) -> DataFrame:
    """Remove floating-point error from the mean and standard deviation of constant columns."""
    is_constant = F.col("low_value") == F.col("high_value")
    return stats_df.withColumns(
        {
            "mean_value": F.when(is_constant, F.col("low_value")).otherwise(
                F.col("mean_value")
            ),
            "std_value": F.when(is_constant, 0.0).otherwise(F.col("std_value")),
        }
    )
