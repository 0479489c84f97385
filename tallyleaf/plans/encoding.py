"""Ordinal and one-hot encoding jobs for survey forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.numbers import finite_array
from tallyleaf.functions.vectors import feature_vector
from tallyleaf.operators.dictionary import DataDictionary
from tallyleaf.operators.encoding import Codebook, fill_category
from tallyleaf.operators.levels import LevelTable, numbered_levels
from tallyleaf.plans.inputs import Survey, split_train_test
from tallyleaf.questionnaire import (
    KEY,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
    ORDINAL_COLUMNS,
    SPLIT,
    TEST,
    TRAIN,
    UPDATE_KEY,
)
from tallyleaf.runtime import make_temp_path
from tallyleaf.sources.tables import write_tables


def ordinal_codes(dictionary: DataDictionary, codebook: Codebook) -> Column:
    """Encode all ordinal columns of a raw form as a single array of codes."""
    return codebook.code_array(ORDINAL_COLUMNS, dictionary.answers(ORDINAL_COLUMNS))


def encode_answers(survey: Survey) -> Column:
    """Encode a raw form's ``ANSWER_COLUMNS`` as a numeric array, with nulls for missing values."""
    codes = ordinal_codes(survey.dictionary, survey.codebook)
    return F.concat(finite_array(MEASURE_COLUMNS), codes.cast("array<double>"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ordinal answer to its codebook rank, or null if it is not in the codebook."""
    survey = Survey(spark, data_dir)
    codes = ordinal_codes(survey.dictionary, survey.codebook)
    return survey.forms.select(SPLIT, KEY, codes.alias("ordinal_codes"))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of each categorical column with their train and test counts."""
    counts = [
        F.count_if(F.col(SPLIT) == split).alias(f"n_{split}") for split in (TRAIN, TEST)
    ]
    return numbered_levels(
        Survey(spark, data_dir).forms, NOMINAL_COLUMNS, [SPLIT], counts
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode train and test with shared levels, and return the active indicators.

    Writes ``levels``, ``indicators`` (indexed by vector position) and ``encoded_<split>``, which
    has one row per child with all indicators in a ``features`` vector.
    """
    forms_df = fill_category(
        Survey(spark, data_dir).forms.select(SPLIT, KEY, *NOMINAL_COLUMNS),
        NOMINAL_COLUMNS,
    )
    encoder = LevelTable.fit(forms_df, NOMINAL_COLUMNS)
    vector = feature_vector(
        encoder.n_indicators, F.array().cast("array<double>"), F.col("ones")
    )
    encoded_df = encoder.with_ones(forms_df, "ones", salt_by=[KEY])
    tables = split_train_test(
        encoded_df.select(SPLIT, KEY, vector.alias("features")), "encoded"
    )
    metadata_tables = {"levels": encoder.levels, "indicators": encoder.indicators()}
    write_tables(
        {**tables, **metadata_tables}, output_dir or make_temp_path(spark, "encoded")
    )
    return (
        encoder.encode(forms_df, [SPLIT, KEY])
        .filter(F.isnotnull("feature"))
        .select(
            SPLIT,
            KEY,
            "column_name",
            "feature",
            (F.col("level_no") - 1).alias("indicator_no"),
        )
    )


def one_hot_train_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode form updates using the training levels, flagging unseen levels."""
    survey = Survey(spark, data_dir)
    encoder = LevelTable.fit(
        fill_category(survey.train.select(*NOMINAL_COLUMNS), NOMINAL_COLUMNS),
        NOMINAL_COLUMNS,
    )
    updates_df = fill_category(
        survey.updates.select(UPDATE_KEY, *NOMINAL_COLUMNS).distinct(), NOMINAL_COLUMNS
    )
    return encoder.encode(updates_df, [UPDATE_KEY]).select(
        UPDATE_KEY,
        "column_name",
        "level_text",
        F.isnull("level_no").alias("unseen"),
        "feature",
    )
