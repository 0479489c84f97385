"""Summaries of per-row feature contributions, the array column from ``TreeEnsemble.explain``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import constant_array
from tallyleaf.functions.numbers import TIE_DECIMALS, finite_array, rounded_sort_key
from tallyleaf.functions.ranking import names_of, ranks_to_columns, row_top_k
from tallyleaf.operators.ordering import running_totals
from tallyleaf.operators.reshape import map_positions_to_names
from tallyleaf.operators.trees.ensemble import TreeEnsemble
from tallyleaf.runtime import create_small_df, spread

TOP_FEATURES = 15


def melt_contributions(
    explained: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot to ``keep``, ``position`` and ``contribution`` for each input row and feature."""
    # A non-outer explode adds an inferred filter, making Spark compute the contributions twice.
    exploded = F.posexplode_outer("contributions").alias("position", "contribution")
    return explained.select(*keep, exploded)


def top_feature_columns(
    explained: DataFrame,
    features: Sequence[str],
    keep: Sequence[Column | str],
    k: int = TOP_FEATURES,
    absolute: bool = False,
) -> DataFrame:
    """Select ``keep`` and each row's top feature names as ``feature_1`` to ``feature_k``.

    Features are ranked by descending signed contribution, or by magnitude if ``absolute`` is set.
    """
    top = names_of(row_top_k(F.col("contributions"), k, absolute), features)
    return explained.withColumn("_top", top).select(
        *keep, *ranks_to_columns(F.col("_top"), k)
    )


def importance(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's rank and its mean absolute, mean signed, min and max contribution."""
    summary = (
        melt_contributions(explained)
        .groupBy("position")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs"),
            F.avg("contribution").alias("mean_signed"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
        )
    )
    entry = F.struct(
        (-rounded_sort_key(F.col("mean_abs"))).alias("key"), *summary.columns
    )
    ranked = summary.agg(
        F.sort_array(F.collect_list(entry)).alias("one_per_feature")
    ).select(F.posexplode("one_per_feature").alias("place", "entry"))
    metric_cols = [f"entry.{name}" for name in summary.columns[1:]]
    result = ranked.select(
        "entry.position", (F.col("place") + 1).alias("rank_no"), *metric_cols
    )
    return map_positions_to_names(result, features)


def estimate_feature_importance(
    df: DataFrame,
    keys: Sequence[str],
    model: TreeEnsemble,
    relative_error: float = 0.05,
    absolute_error: float = 0.005,
    first_sample: int = 100_000,
    failure_probability: float = 1e-6,
) -> DataFrame:
    """Estimate each feature's mean absolute contribution by adaptive sampling.

    Rows are sampled by a hash of ``keys``. The sample grows until the empirical Bernstein bound
    (Audibert et al., 2009) puts every estimate within the sum of the relative and absolute
    tolerances. The bound accounts for rare, large contributions not seen in the sample.
    """
    n_rows = df.count()
    limits = model.contribution_limits()
    log_term = math.log(3 / failure_probability)

    def has_converged(position: int, count: int, mean: float, stddev: float) -> bool:
        error = stddev * math.sqrt(2 * log_term / count)
        error += 3 * limits[position] * log_term / count
        return error <= relative_error * max(mean - error, 0.0) + absolute_error

    sample_size = first_sample
    abs_col = F.abs("contribution")
    while True:
        sample = spread(
            df.filter(F.pmod(F.xxhash64(*keys), max(n_rows, 1)) < sample_size)
        )
        by_feature = melt_contributions(model.explain(sample)).groupBy("position")
        summary = by_feature.agg(
            F.count("*"), F.avg(abs_col).alias("mean"), F.stddev_pop(abs_col)
        )
        stats = summary.collect()
        if sample_size >= n_rows or (
            stats and all(has_converged(*row) for row in stats)
        ):
            break
        sample_size *= 4
    # Round off floating-point noise from summation order so that estimates are reproducible.
    ranked = sorted((-round(row.mean, TIE_DECIMALS), row.position) for row in stats)
    return create_small_df(
        df.sparkSession,
        [
            (model.features[pos], n_rows, -mean, rank)
            for rank, (mean, pos) in enumerate(ranked, 1)
        ],
        "feature string, n_rows bigint, mean_abs double, rank_no int",
    )


def dependence_by_quantile(
    explained: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each feature's mean contribution per exact quantile bin of its values.

    Tied values share a bin, so some bins may be empty. Missing values go in bin 0.
    """
    melted = melt_contributions(
        explained.withColumn("_values", finite_array(features)), ["_values"]
    )
    by_value = melted.groupBy(
        "position", F.get("_values", "position").alias("value")
    ).agg(F.count("*").alias("n_rows"), F.sum("contribution").alias("total"))
    n_non_null = F.when(F.isnotnull("value"), F.col("n_rows")).otherwise(0)
    ranked = running_totals(
        by_value.withColumn("n", n_non_null), "position", ["value"], ["n"]
    )
    bin_no = F.when(F.isnull("value"), 0).otherwise(
        1 + F.expr(f"{n_bins} * n_before DIV n_total")
    )
    bin_stats = ranked.groupBy("position", bin_no.cast("int").alias("band_no")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
        (F.sum("total") / F.sum("n_rows")).alias("mean_contribution"),
    )
    return map_positions_to_names(bin_stats, features)


def floor_effects(
    df: DataFrame, model: TreeEnsemble, floors: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Measure how predictions change when one feature at a time is clipped to a lower bound.

    Returns one row per ``feature`` and ``floor_no``, the floor's index in its list. Missing values
    are not clipped.
    """
    scenarios = [
        {
            "position": model.features.index(name),
            "floor_no": floor_no,
            "floor_value": floor,
        }
        for name, values in floors.items()
        for floor_no, floor in enumerate(values)
    ]
    exploded_scenarios = F.inline(
        constant_array(
            scenarios, "struct<position: int, floor_no: int, floor_value: double>"
        )
    )
    keys = ["position", "floor_no", "floor_value"]
    pos = F.col("position")
    floor = F.col("floor_value")
    clipped_inputs = F.concat(
        F.slice("inputs", 1, pos),
        F.array(floor),
        F.slice("inputs", pos + 2, len(model.features)),
    )
    changes = (
        df.select(finite_array(model.features).alias("inputs"))
        .withColumn("before", model.predict(F.col("inputs")))
        .select("*", exploded_scenarios)
        .filter(F.get("inputs", pos) < floor)
        .select(
            *keys, (model.predict(clipped_inputs) - F.col("before")).alias("change")
        )
    )
    # Add one row with a null change per scenario, so scenarios that affect no rows still appear.
    placeholders = df.sparkSession.range(1).select(exploded_scenarios)
    effects = (
        changes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("change").alias("n_raised"),
            F.count_if(F.col("change") > 10.0**-TIE_DECIMALS).alias("n_improved"),
            F.avg("change").alias("mean_change"),
        )
    )
    return map_positions_to_names(effects, model.features)
