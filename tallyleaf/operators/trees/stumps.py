"""Boosted decision stumps with exact split finding: every observed value is a candidate."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyleaf.functions.numbers import TIE_DECIMALS, finite_array
from tallyleaf.operators.ordering import running_totals
from tallyleaf.runtime import checkpoint


class Stump(NamedTuple):
    """A single split, its two leaf values, and the training RMSE after adding it."""

    feature: str
    threshold: float
    n_left: int
    left_value: float
    right_value: float
    rmse: float


def fit_boosted_stumps(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_stumps: int,
    learning_rate: float,
) -> list[Stump]:
    """Fit up to ``n_stumps`` stumps to the residuals, starting from the mean label.

    Missing values go left. Ties are broken by column order, then by the lower threshold.
    """
    train_df = checkpoint(
        df.select(
            finite_array(feature_cols).alias("values"), F.col(label_col).alias("label")
        )
    )
    mean, mse = train_df.agg(F.avg("label"), F.var_pop("label")).first()
    residual = F.col("label") - F.lit(mean)
    stumps: list[Stump] = []
    while len(stumps) < n_stumps and (
        split := _find_best_split(train_df.withColumn("residual", residual))
    ):
        left = learning_rate * split.left_mean
        right = learning_rate * split.right_mean
        goes_right = F.get("values", split.position) > split.value
        residual -= F.when(goes_right, right).otherwise(left)
        mse = max(mse - learning_rate * (2 - learning_rate) * split.gain, 0.0)
        feature = feature_cols[split.position]
        stumps.append(
            Stump(feature, split.value, split.n_left, left, right, math.sqrt(mse))
        )
    return stumps


def _find_best_split(df: DataFrame) -> Row | None:
    """Return the split with the highest ``gain`` (reduction in mean squared residual), if any."""
    value_stats_df = (
        df.select("residual", F.posexplode("values").alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"), F.sum("residual").alias("sum"))
    )
    n_left = F.col("n_before") + F.col("n")
    sum_left = F.col("sum_before") + F.col("sum")
    n_right = F.col("n_total") - n_left
    sum_right = F.col("sum_total") - sum_left
    left_mean = sum_left / n_left
    right_mean = F.try_divide(sum_right, n_right)
    candidates_df = (
        running_totals(value_stats_df, "position", ["value"], ["n", "sum"])
        .filter(F.isnotnull("value") & (n_right > 0))
        .select(
            "position",
            "value",
            n_left.alias("n_left"),
            left_mean.alias("left_mean"),
            right_mean.alias("right_mean"),
            ((sum_left * left_mean + sum_right * right_mean) / F.col("n_total")).alias(
                "gain"
            ),
        )
    )
    top_splits = candidates_df.orderBy(F.desc("gain")).take(2)
    if not top_splits:
        return None
    tie_threshold = top_splits[0].gain - 10.0**-TIE_DECIMALS
    if top_splits[-1].gain < tie_threshold:
        return top_splits[0]
    return (
        candidates_df.filter(F.col("gain") >= tie_threshold)
        .orderBy("position", "value")
        .first()
    )
