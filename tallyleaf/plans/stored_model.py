"""Scoring, explanation and evaluation jobs for the stored tree ensemble over the measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.numbers import TIE_DECIMALS, finite_array
from tallyleaf.functions.ranking import row_top_k
from tallyleaf.operators.attribution import TOP_FEATURES, melt_contributions
from tallyleaf.operators.columns import require_columns
from tallyleaf.operators.reshape import map_positions_to_names
from tallyleaf.plans.inputs import Survey
from tallyleaf.plans.results import explained_rows, write_result_file
from tallyleaf.questionnaire import FACILITY, KEY, LABEL, MEASURE_COLUMNS, SPLIT
from tallyleaf.runtime import make_temp_path, create_small_df, spread

ERROR_GROUP_COLUMNS = ("province", "child_gender", FACILITY)


def explain_test_forms(survey: Survey) -> DataFrame:
    """Return the test forms with the stored model's ``prediction`` and ``contributions``."""
    return survey.stored_model.explain(spread(survey.test))


def rank_contributions(explained_df: DataFrame, absolute: bool = False) -> DataFrame:
    """Explode each child's top features into ``rank_no``, ``position`` and ``contribution``."""
    top_positions = row_top_k(F.col("contributions"), TOP_FEATURES, absolute)
    return explained_df.select(
        "*", F.posexplode_outer(top_positions).alias("rank_no", "position")
    ).withColumns(
        {
            "rank_no": F.col("rank_no") + 1,
            "contribution": F.get("contributions", "position"),
        }
    )


def stored_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every child with the stored model, using the raw measures."""
    survey = Survey(spark, data_dir)
    model = survey.stored_model
    forms_df = survey.forms
    for split_df in (survey.train, survey.test):
        require_columns(split_df, model.features, "the model")
    return forms_df.select(
        SPLIT, KEY, model.predict(model.inputs(forms_df)).alias("prediction")
    )


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test child's prediction into a base value and one SHAP value per feature."""
    survey = Survey(spark, data_dir)
    contributions_df = map_positions_to_names(
        melt_contributions(explain_test_forms(survey), [KEY]), MEASURE_COLUMNS
    )
    return contributions_df.withColumn(
        "base_value", F.lit(survey.stored_model.base_value)
    )


def top_features_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test child's top 15 features by absolute contribution, with their values."""
    explained_df = explain_test_forms(Survey(spark, data_dir))
    with_values_df = explained_df.select(
        KEY, "contributions", finite_array(MEASURE_COLUMNS).alias("values")
    )
    top_features_df = rank_contributions(with_values_df, absolute=True).select(
        KEY,
        "rank_no",
        "position",
        "contribution",
        F.get("values", "position").alias("feature_value"),
    )
    return map_positions_to_names(top_features_df, MEASURE_COLUMNS)


def stored_model_result_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored model's results for the template to ``result.csv`` and return its rows."""
    survey = Survey(spark, data_dir)
    results_df = explained_rows(spread(survey.test), survey.stored_model, [KEY])
    return write_result_file(
        survey.template, results_df, output_dir or make_temp_path(spark, "result")
    )


def model_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training set bias, MAE and RMSE, overall and by province, gender and facility."""
    survey = Survey(spark, data_dir)
    model, error = survey.stored_model, F.col("error")
    errors_df = survey.train.select(
        *[F.col(name).cast("string") for name in ERROR_GROUP_COLUMNS],
        (model.predict(model.inputs(survey.train)) - F.col(LABEL)).alias("error"),
    )
    group_kind_exprs = [
        F.when(F.grouping(name) == 0, name) for name in ERROR_GROUP_COLUMNS
    ]
    metrics_df = errors_df.groupingSets(
        [[], *[[name] for name in ERROR_GROUP_COLUMNS]], *ERROR_GROUP_COLUMNS
    ).agg(
        F.coalesce(*group_kind_exprs, F.lit("all")).alias("group_kind"),
        F.coalesce(*ERROR_GROUP_COLUMNS).alias("group_value"),
        F.count("*").alias("n_children"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
    )
    return metrics_df.drop(*ERROR_GROUP_COLUMNS)


def staged_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE after each tree and flag the best number of trees."""
    survey = Survey(spark, data_dir)
    model = survey.stored_model
    train_df = spread(survey.train)
    stage_errors = sorted(
        model.staged_errors(train_df, model.inputs(train_df), F.col(LABEL)).collect()
    )
    best_stage = min(
        stage_errors, key=lambda row: round(row.rmse or 0.0, TIE_DECIMALS), default=None
    )
    rows = [
        (row.n_trees, tree_id, row.rmse, row is best_stage)
        for row, tree_id in zip(stage_errors, model.trees, strict=False)
    ]
    return create_small_df(
        spark, rows, "n_trees int, tree_id bigint, rmse double, is_best boolean"
    )
