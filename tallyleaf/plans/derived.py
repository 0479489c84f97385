"""Engineered features for survey forms. Each is computed from a single row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.basics import quoted
from tallyleaf.functions.dates import DateRules, date_month, epoch_seconds, weekday_name
from tallyleaf.functions.numbers import (
    clip,
    interaction,
    offset_from,
    ratio,
    row_null_count,
)
from tallyleaf.functions.text import contains_flag, map_values, scale_total
from tallyleaf.operators.columns import as_timestamp, names_matching, require_columns
from tallyleaf.operators.dictionary import Action, DataDictionary
from tallyleaf.plans.inputs import Survey
from tallyleaf.questionnaire import METADATA_COLUMNS, COLUMN_FAMILIES, KEY, SPLIT

# The four observed behaviours, and the score each answer adds to the observation total.
OBSERVED_BEHAVIOURS = ("attentive", "concentrated", "diligent", "interested")
OBSERVATION_SCORES = {"Almost never": 0, "Sometimes": 1, "Often": 2, "Almost always": 3}

# Reference longitudes, in degrees east, for the site offset features.
CAPE_TOWN_LONGITUDE = 18.4233
LESOTHO_LONGITUDE = 28.332347

# The plausible range, in seconds, of the time a teacher spends on the questionnaire.
DURATION_RANGE = (0.0, 2682.0)

ROW_FEATURES = (
    "child_observe_total",
    "pra_nulls",
    "capetown_lon_diff",
    "lesotho_lon_diff",
    "dual_lang",
    "social_PQAteach",
    "teacher_duration",
    "space_per_child",
)

DATE_FEATURES = {
    "child_month_elom": (date_month, "child_date"),
    "child_day_elom": (weekday_name, "child_date"),
    "child_month_dob": (date_month, "child_dob"),
    "child_date_unix": (epoch_seconds, "child_date"),
    "obs_date_unix": (epoch_seconds, "obs_date"),
    "pri_date_unix": (epoch_seconds, "pri_date"),
    "pra_date_unix": (epoch_seconds, "pra_date"),
}


def count_family_nulls(forms_df: DataFrame, family: str) -> Column:
    """Count nulls per row across one questionnaire's column family."""
    family_cols = [
        name
        for name in names_matching(forms_df, f"{family}_")
        if name not in METADATA_COLUMNS
    ]
    return row_null_count([quoted(name) for name in family_cols])


def add_row_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the ``ROW_FEATURES`` to forms already cleaned with the data dictionary.

    Overwrites the manually entered ``child_observe_total`` and the raw ``teacher_duration``.
    """

    def require_col(name: str) -> Column:
        require_columns(cleaned_df, [name], "a derived feature")
        return F.col(name)

    behaviours = [require_col(f"child_observe_{name}") for name in OBSERVED_BEHAVIOURS]
    social = require_col("teacher_social_total")
    teaching = require_col("pqa_score_teaching")
    return cleaned_df.withColumns(
        {
            "child_observe_total": scale_total(behaviours, OBSERVATION_SCORES),
            "pra_nulls": count_family_nulls(cleaned_df, "pra"),
            "capetown_lon_diff": offset_from(
                require_col("longitude"), CAPE_TOWN_LONGITUDE
            ),
            "lesotho_lon_diff": offset_from(
                require_col("longitude"), LESOTHO_LONGITUDE
            ),
            "dual_lang": contains_flag(require_col("child_languages"), "+"),
            "social_PQAteach": interaction(social, teaching),
            "teacher_duration": clip(require_col("teacher_duration"), *DURATION_RANGE),
            "space_per_child": ratio(
                require_col("pra_class_space"), require_col("pra_class_size")
            ),
        }
    )


def add_date_features(
    forms_df: DataFrame, date_rules: DateRules = DateRules()
) -> DataFrame:
    """Add the ``DATE_FEATURES``. Source date columns may be strings and are left unchanged."""
    source_cols = [source for _, source in DATE_FEATURES.values()]
    require_columns(forms_df, source_cols, "a derived feature")
    timestamps = {
        source: as_timestamp(forms_df.schema[source], date_rules)
        for source in source_cols
    }
    return forms_df.withColumns(
        {
            name: extract(timestamps[source])
            for name, (extract, source) in DATE_FEATURES.items()
        }
    )


def clean_and_derive(
    forms_df: DataFrame, dictionary: DataDictionary, date_rules: DateRules = DateRules()
) -> DataFrame:
    """Run all steps before imputation: dictionary rules, then row features, then date features."""
    derived_df = add_date_features(
        add_row_features(dictionary.apply(forms_df, date_rules)), date_rules
    )
    return derived_df.drop(*dictionary.columns(Action.DROP, Action.FLAG_AND_DROP))


def observe_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the four observed behaviours and recompute the observation total from them."""
    answers = {name: F.col(f"child_observe_{name}") for name in OBSERVED_BEHAVIOURS}
    return Survey(spark, data_dir).forms.select(
        SPLIT,
        KEY,
        *[
            map_values(answer, OBSERVATION_SCORES).alias(name)
            for name, answer in answers.items()
        ],
        scale_total(list(answers.values()), OBSERVATION_SCORES).alias(
            "child_observe_total"
        ),
    )


def family_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's null count per column family after cleaning."""
    survey = Survey(spark, data_dir)
    cleaned_df = survey.dictionary.apply(survey.ruled_forms)
    counts = [
        count_family_nulls(cleaned_df, family).alias(f"{family}_nulls")
        for family in COLUMN_FAMILIES
    ]
    return cleaned_df.select(SPLIT, KEY, *counts)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``ROW_FEATURES`` for every form."""
    survey = Survey(spark, data_dir)
    cleaned_df = survey.dictionary.apply(survey.ruled_forms)
    return add_row_features(cleaned_df).select(SPLIT, KEY, *ROW_FEATURES)


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``DATE_FEATURES`` for every form."""
    return add_date_features(Survey(spark, data_dir).forms).select(
        SPLIT, KEY, *DATE_FEATURES
    )
