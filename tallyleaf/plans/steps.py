"""Individual pipeline steps as standalone jobs, showing their inputs alongside their outputs.

Use these to debug unexpected feature values or results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallyleaf.functions.dates import date_month, epoch_seconds, weekday_name
from tallyleaf.functions.numbers import presence_flag
from tallyleaf.functions.text import clean_label, extract_between, map_values
from tallyleaf.operators.attribution import top_feature_columns
from tallyleaf.operators.columns import (
    drop_columns,
    drop_if_present,
    split_features_and_labels,
    null_non_finite,
    select_by_regex,
    select_by_type,
    to_categorical,
    to_timestamp,
)
from tallyleaf.operators.combine import split_by_tag
from tallyleaf.operators.dictionary import Action, flag_name
from tallyleaf.operators.encoding import fill_category
from tallyleaf.operators.reshape import map_positions_to_names
from tallyleaf.plans.derived import (
    DATE_FEATURES,
    OBSERVATION_SCORES,
    OBSERVED_BEHAVIOURS,
    add_date_features,
    add_row_features,
)
from tallyleaf.plans.inputs import Survey
from tallyleaf.plans.results import explained_rows, fill_template
from tallyleaf.plans.stored_model import explain_test_forms, rank_contributions
from tallyleaf.questionnaire import (
    DATE_COLUMNS,
    KEY,
    LABEL,
    LINE,
    MARKUP_COLUMNS,
    MEASURE_COLUMNS,
    NOTE_COLUMNS,
    SPLIT,
    TEST,
)
from tallyleaf.runtime import spread

_ID_COLUMNS = (SPLIT, KEY)
_BEHAVIOUR_COLUMNS = tuple(f"child_observe_{name}" for name in OBSERVED_BEHAVIOURS)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's training label, separated from the features."""
    _, labels = split_features_and_labels(Survey(spark, data_dir).train, KEY, LABEL)
    return labels


def unlabelled_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the test split's measures from the unioned forms."""
    (test_df,) = split_by_tag(Survey(spark, data_dir).forms, SPLIT, [TEST])
    return null_non_finite(test_df.select(KEY, *MEASURE_COLUMNS))


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the data dictionary's categorical columns to strings."""
    survey = Survey(spark, data_dir)
    columns = _get_columns_for_action(survey, Action.CATEGORICAL)
    return to_categorical(survey.forms.select(*_ID_COLUMNS, *columns), columns)


def converted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data dictionary's date columns as timestamps."""
    survey = Survey(spark, data_dir)
    columns = _get_columns_for_action(survey, Action.DATE)
    return to_timestamp(survey.forms.select(*_ID_COLUMNS, *columns), columns)


def note_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each free-text note is present."""
    flags = [presence_flag(F.col(name)).alias(flag_name(name)) for name in NOTE_COLUMNS]
    return Survey(spark, data_dir).forms.select(*_ID_COLUMNS, *flags)


def undropped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forms without the columns that the data dictionary drops."""
    survey = Survey(spark, data_dir)
    columns = survey.dictionary.columns(Action.DROP, Action.FLAG_AND_DROP)
    return null_non_finite(drop_columns(survey.ruled_forms, columns))


def anonymous_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the child ID and raw date columns, which are not model inputs."""
    return null_non_finite(
        drop_if_present(Survey(spark, data_dir).forms, [KEY, *DATE_COLUMNS])
    )


def practitioner_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the practitioner questionnaire columns by name pattern."""
    return null_non_finite(
        select_by_regex(Survey(spark, data_dir).forms, "pra_", _ID_COLUMNS)
    )


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned numeric columns, which are used in the nearest-neighbour search."""
    return select_by_type(
        _load_cleaned_forms(spark, data_dir).drop(LINE, LABEL), NumericType, _ID_COLUMNS
    )


def tagged_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the cleaned string columns and fill nulls with ``missing``."""
    string_df = select_by_type(
        _load_cleaned_forms(spark, data_dir), StringType, _ID_COLUMNS
    )
    return fill_category(string_df, string_df.columns[len(_ID_COLUMNS) :])


def bold_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text inside the bold tags of each quality rating."""
    answers = [extract_between(F.col(name)).alias(name) for name in MARKUP_COLUMNS]
    return Survey(spark, data_dir).forms.select(*_ID_COLUMNS, *answers)


def unpunctuated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each quality rating's bold text and strip punctuation for the codebook lookup."""
    answers = [clean_label(F.col(name)).alias(name) for name in MARKUP_COLUMNS]
    return Survey(spark, data_dir).forms.select(*_ID_COLUMNS, *answers)


def behaviour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four observed behaviours and their scores."""
    scores = [
        map_values(F.col(name), OBSERVATION_SCORES).alias(f"{name}_score")
        for name in _BEHAVIOUR_COLUMNS
    ]
    return Survey(spark, data_dir).forms.select(
        *_ID_COLUMNS, *_BEHAVIOUR_COLUMNS, *scores
    )


def observation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually entered observation total and the total recomputed from the answers."""
    return _select_row_features(
        spark, data_dir, ["child_observe_total"], ["child_observe_total"]
    )


def language_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's languages and a multilingual flag."""
    return _select_row_features(spark, data_dir, ["child_languages"], ["dual_lang"])


def practitioner_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing practitioner answers in each form."""
    return _select_row_features(spark, data_dir, [], ["pra_nulls"])


def longitude_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's longitude and its signed offsets from Cape Town and Lesotho."""
    return _select_row_features(
        spark, data_dir, ["longitude"], ["capetown_lon_diff", "lesotho_lon_diff"]
    )


def social_teaching_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social and teaching scores and their interaction term (product)."""
    input_cols = ["teacher_social_total", "pqa_score_teaching"]
    return _select_row_features(spark, data_dir, input_cols, ["social_PQAteach"])


def capped_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teacher duration before and after clipping to its plausible range."""
    return _select_row_features(
        spark, data_dir, ["teacher_duration"], ["teacher_duration"]
    )


def space_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class space, class size and space per child."""
    return _select_row_features(
        spark, data_dir, ["pra_class_space", "pra_class_size"], ["space_per_child"]
    )


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessment and birth dates and their months."""
    return _select_date_features(spark, data_dir, date_month)


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessment date and its day of the week."""
    return _select_date_features(spark, data_dir, weekday_name)


def visit_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four visit dates and their Unix timestamps in seconds."""
    return _select_date_features(spark, data_dir, epoch_seconds)


def unlabelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each child in the test set with the stored model."""
    survey = Survey(spark, data_dir)
    model = survey.stored_model
    return survey.test.select(
        KEY, model.predict(model.inputs(survey.test)).alias("prediction")
    )


def signed_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 signed contributions for each child in the test set, in long format."""
    ranked = rank_contributions(explain_test_forms(Survey(spark, data_dir)))
    return map_positions_to_names(
        ranked.select(KEY, "rank_no", "position", "contribution"), MEASURE_COLUMNS
    )


def ranking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test set child's top features as the columns ``feature_1`` to ``feature_15``."""
    return top_feature_columns(
        explain_test_forms(Survey(spark, data_dir)), MEASURE_COLUMNS, [KEY]
    )


def result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's result rows with template line numbers, without writing the file."""
    survey = Survey(spark, data_dir)
    results = explained_rows(spread(survey.test), survey.stored_model, [KEY])
    return fill_template(survey.template, results).filter(F.isnotnull(LINE))


def _get_columns_for_action(survey: Survey, action: Action) -> list[str]:
    return [
        name
        for name in survey.ruled_forms.columns
        if survey.dictionary.actions.get(name) == action
    ]


def _load_cleaned_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = Survey(spark, data_dir)
    return survey.dictionary.apply(survey.ruled_forms)


def _select_row_features(
    spark: SparkSession, data_dir: str, input_cols: list[str], output_cols: list[str]
) -> DataFrame:
    original_values = F.struct(
        *[F.col(name).alias(f"entered_{name}") for name in input_cols]
    )
    forms = _load_cleaned_forms(spark, data_dir).withColumn("_entered", original_values)
    return add_row_features(forms).select(*_ID_COLUMNS, "_entered.*", *output_cols)


def _select_date_features(spark: SparkSession, data_dir: str, extractor) -> DataFrame:
    source_by_feature = {
        name: source
        for name, (func, source) in DATE_FEATURES.items()
        if func is extractor
    }
    forms = add_date_features(Survey(spark, data_dir).forms)
    return forms.select(*_ID_COLUMNS, *source_by_feature.values(), *source_by_feature)
