"""Analyses of the stored model's feature contributions by programme, location and cohort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.basics import name_at
from tallyleaf.functions.numbers import missing_count, row_total, rounded_sort_key
from tallyleaf.functions.ranking import row_top_k
from tallyleaf.operators.attribution import (
    dependence_by_quantile,
    estimate_feature_importance,
    floor_effects,
    importance,
)
from tallyleaf.operators.clustering import cluster_rows
from tallyleaf.operators.combine import top_k_per_key
from tallyleaf.operators.reshape import melt, map_positions_to_names
from tallyleaf.operators.statistics import quantiles
from tallyleaf.plans.inputs import Survey
from tallyleaf.plans.stored_model import explain_test_forms, rank_contributions
from tallyleaf.questionnaire import (
    FACILITY,
    COLUMN_FAMILIES,
    KEY,
    MEASURE_COLUMNS,
    PROGRAMME_FACTORS,
    SPLIT,
)
from tallyleaf.runtime import spread


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their mean absolute contribution to test set predictions."""
    return importance(explain_test_forms(Survey(spark, data_dir)), MEASURE_COLUMNS)


def global_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance over both splits, to within 5% plus 0.005 score points."""
    survey = Survey(spark, data_dir)
    estimates = estimate_feature_importance(
        survey.forms, [SPLIT, KEY], survey.stored_model
    )
    return estimates.withColumnRenamed("n_rows", "n_children")


def top_feature_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and non-positive contributions for each feature and rank."""
    ranked = rank_contributions(explain_test_forms(Survey(spark, data_dir)))
    counts = ranked.groupBy("position", "rank_no").agg(
        F.count("*").alias("n_children"),
        F.count_if(rounded_sort_key(F.col("contribution")) <= 0).alias(
            "n_not_positive"
        ),
    )
    return map_positions_to_names(counts, MEASURE_COLUMNS)


def facility_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's mean prediction and top and bottom contributing programme factors."""
    means = [
        F.avg(F.get("contributions", MEASURE_COLUMNS.index(name)))
        for name in PROGRAMME_FACTORS
    ]
    facilities = (
        explain_test_forms(Survey(spark, data_dir))
        .groupBy(FACILITY)
        .agg(
            F.count("*").alias("n_children"),
            F.avg("prediction").alias("mean_prediction"),
            F.array(*means).alias("contributions"),
        )
    )
    extremes = [
        *_get_extreme_contribution("best", PROGRAMME_FACTORS),
        *_get_extreme_contribution("worst", PROGRAMME_FACTORS),
    ]
    return facilities.select(FACILITY, "n_children", "mean_prediction", *extremes)


def family_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature contributions by province and column family (source questionnaire)."""
    columns_by_family: dict[str, list[Column]] = {}
    for index, name in enumerate(MEASURE_COLUMNS):
        family = next(
            (family for family in COLUMN_FAMILIES if f"{family}_" in name), "other"
        )
        columns_by_family.setdefault(family, []).append(F.get("contributions", index))
    family_totals = {
        family: row_total(columns) for family, columns in columns_by_family.items()
    }
    return (
        melt(explain_test_forms(Survey(spark, data_dir)), family_totals, ["province"])
        .groupBy("province", F.col("column_name").alias("family"))
        .agg(
            F.count("*").alias("n_children"),
            F.avg("value").alias("mean_signed"),
            F.avg(F.abs("value")).alias("mean_abs"),
        )
    )


def feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean contribution for each decile of its values."""
    deciles = dependence_by_quantile(
        explain_test_forms(Survey(spark, data_dir)), MEASURE_COLUMNS
    )
    return deciles.withColumnRenamed("n_rows", "n_children")


def intervention_effects(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (25, 50, 75)
) -> DataFrame:
    """Simulate how predictions change when one programme factor is raised to a training percentile.

    The results reflect associations learned by the model, not causal effects.
    """
    survey = Survey(spark, data_dir)
    probabilities = [percent / 100 for percent in percents]
    quantile_rows = quantiles(
        survey.train, PROGRAMME_FACTORS, probabilities, interpolate=False
    ).collect()
    floors = {row.feature: row.quantiles for row in quantile_rows}
    effects = floor_effects(spread(survey.test), survey.stored_model, floors)
    percent = F.get(F.lit(list(percents)), "floor_no")
    return effects.withColumn("floor_no", percent).withColumnRenamed(
        "floor_no", "floor_pct"
    )


def lowest_scores_by_district(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the ``k`` lowest predictions per district, each with its lowest-contributing feature.

    All rows are scored, but contributions only need to be computed for the selected rows.
    """
    survey = Survey(spark, data_dir)
    model = survey.stored_model
    children = survey.test.select("district_code", KEY, *MEASURE_COLUMNS)
    scored = children.withColumn(
        "score", rounded_sort_key(model.predict(model.inputs(children)))
    )
    bottom_k = top_k_per_key(scored, ["district_code"], ["score", KEY], k)
    n_missing = missing_count(MEASURE_COLUMNS).alias("n_missing")
    return model.explain(bottom_k).select(
        "district_code",
        "rank_no",
        KEY,
        "prediction",
        *_get_extreme_contribution("worst", MEASURE_COLUMNS),
        n_missing,
    )


def explanation_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster test set children by their feature contributions to help plan interventions."""
    return cluster_rows(
        explain_test_forms(Survey(spark, data_dir)), KEY, "contributions", k
    )


def _get_extreme_contribution(
    extreme: str, feature_names: tuple[str, ...]
) -> list[Column]:
    """Return the name and value of the highest (``best``) or lowest (``worst``) contribution."""
    index = F.get(row_top_k(F.col("contributions"), 1, lowest=extreme == "worst"), 0)
    return [
        name_at(feature_names, index).alias(f"{extreme}_feature"),
        F.get("contributions", index).alias(f"{extreme}_contribution"),
    ]
