"""Profiling for wide tables: missing values, cardinality, drift and label correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import column
from tallyleaf.functions.numbers import clip
from tallyleaf.operators.columns import finite_or_null
from tallyleaf.operators.combine import salted_left_join
from tallyleaf.operators.ordering import running_totals
from tallyleaf.operators.reshape import melt_numbers, map_positions_to_names
from tallyleaf.operators.statistics import compute_feature_stats
from tallyleaf.runtime import checkpoint

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.5%.
_SKETCH_BITS = 15


def missingness(df: DataFrame, names: Sequence[str], by: str, unit: str) -> DataFrame:
    """Count missing values, and units with no value at all, per ``by`` group and column."""
    present_counts = F.array(
        *[F.count(finite_or_null(df.schema[name])) for name in names]
    )
    per_unit_df = df.groupBy(by, column(unit).alias("_unit")).agg(
        F.count("*").alias("n"), present_counts.alias("answered")
    )
    long_df = per_unit_df.select(
        by, "_unit", "n", F.posexplode("answered").alias("position", "present")
    )
    n_missing = F.sum(F.col("n") - F.col("present"))
    profile_df = long_df.groupBy(by, "position").agg(
        F.sum("n").alias("n_rows"),
        n_missing.alias("n_missing"),
        (n_missing / F.sum("n")).alias("missing_share"),
        F.count_if(F.isnotnull("_unit") & (F.col("present") == 0)).alias(
            "n_units_skipped"
        ),
    )
    return map_positions_to_names(profile_df, names, "column_name")


def estimate_level_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_present`` and approximate distinct count ``n_levels``."""
    string_values = F.array(*[column(name).cast("string") for name in names])
    # Hash the values first, because the sketch ignores empty strings.
    hashed = F.when(F.isnotnull("value"), F.xxhash64("value"))
    counts_df = (
        df.select(F.posexplode(string_values).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.count("value").alias("n_present"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "n_levels"
            ),
        )
    )
    return map_positions_to_names(counts_df, names, "column_name")


def drift(train: DataFrame, test: DataFrame, names: Sequence[str]) -> DataFrame:
    """Measure the distribution drift of each column's finite values from ``train`` to ``test``.

    ``mean_shift`` is in training standard deviations, ``max_gap`` is the exact Kolmogorov-Smirnov
    distance, and ``n_outside`` counts test values outside the training range.
    """
    is_train = F.col("is_train")
    value_counts_df = (
        melt_numbers(train, names)
        .withColumn("is_train", F.lit(True))
        .unionByName(melt_numbers(test, names).withColumn("is_train", F.lit(False)))
        .groupBy("position", "value")
        .agg(
            F.count_if(is_train & F.isnotnull("value")).alias("train"),
            F.count_if(~is_train & F.isnotnull("value")).alias("test"),
        )
    )

    def ecdf(split: str) -> Column:
        return F.try_divide(F.col(f"{split}_before") + F.col(split), f"{split}_total")

    is_outside = (ecdf("train") == 0) | (F.col("train_before") == F.col("train_total"))
    comparison_df = (
        running_totals(value_counts_df, "position", ["value"], ["train", "test"])
        .groupBy("position")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("test").alias("n_test"),
            F.try_divide(F.sum(F.col("test") * F.col("value")), F.sum("test")).alias(
                "test_mean"
            ),
            F.max(F.abs(ecdf("train") - ecdf("test"))).alias("max_gap"),
            F.sum(F.when(is_outside, F.col("test")).otherwise(0)).alias("n_outside"),
        )
    )
    train_std = F.when(F.col("std_value") > 0, F.col("std_value")).otherwise(1.0)
    return (
        map_positions_to_names(comparison_df, names)
        .join(compute_feature_stats(train, names), "feature", "left")
        .select(
            "feature",
            "n_train",
            "n_test",
            ((F.col("test_mean") - F.col("mean_value")) / train_std).alias(
                "mean_shift"
            ),
            "max_gap",
            F.when(F.isnotnull("max_gap"), F.col("n_outside")).alias("n_outside"),
        )
    )


def compute_label_correlations(
    df: DataFrame, key: str, features: Column, names: Sequence[str], label: str
) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlation of each array element with a label.

    Each feature and the label are ranked over the rows where that feature is not null.
    Ranks are computed per distinct value and joined back, so no column is sorted in one task.
    """
    input_df = checkpoint(
        df.select(key, F.col(label).alias("y"), features.alias("features"))
    )
    long_df = input_df.select("y", F.posexplode("features").alias("position", "x"))
    paired_y = F.when(F.isnotnull("x"), F.col("y"))
    has_variance = (F.min("x") < F.max("x")) & (F.min(paired_y) < F.max(paired_y))
    pearson = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop(paired_y)
    )
    pearson_df = long_df.groupBy("position").agg(
        F.count("x").alias("n_rows"),
        F.when(has_variance, clip(pearson, -1.0, 1.0)).alias("pearson"),
    )

    # The average rank of tied values, shifted and scaled so that ranks have mean zero.
    rank = F.try_divide(F.col("n_before") + F.col("n") / 2, "n_total") - 0.5
    y_counts_df = long_df.groupBy("position", "y").agg(F.count("x").alias("n"))
    ranks_by_position = F.sort_array(
        F.collect_list(F.struct("position", rank.alias("rank")))
    )
    y_totals_df = running_totals(y_counts_df, "position", ["y"], ["n"])
    y_ranks_df = y_totals_df.groupBy("y").agg(
        ranks_by_position["rank"].alias("y_ranks")
    )
    y_rank = F.get("y_ranks", "position")
    x_stats_df = (
        salted_left_join(input_df, y_ranks_df, ["y"], salt_by=[key])
        .select("y_ranks", F.posexplode("features").alias("position", "x"))
        .filter(F.isnotnull("x"))
        .groupBy("position", "x")
        .agg(
            F.count("*").alias("n"),
            F.sum(y_rank).alias("sum"),
            F.sum(y_rank**2).alias("squares"),
        )
    )
    spearman = F.try_divide(
        F.sum(rank * F.col("sum")),
        F.sqrt(F.sum(F.col("n") * rank**2) * F.sum("squares")),
    )
    spearman_df = (
        running_totals(x_stats_df, "position", ["x"], ["n"])
        .groupBy("position")
        .agg(clip(spearman, -1.0, 1.0).alias("spearman"))
    )
    return map_positions_to_names(
        pearson_df.join(spearman_df, "position", "left"), names
    )
