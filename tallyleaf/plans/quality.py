"""Data quality checks and profiling to run before modelling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.basics import constant_array
from tallyleaf.functions.dates import is_unparseable_date
from tallyleaf.functions.numbers import finite, number_array
from tallyleaf.functions.text import BOLD_OPEN
from tallyleaf.operators.dictionary import Action
from tallyleaf.operators.encoding import MISSING_LABEL
from tallyleaf.operators.profiling import (
    compute_label_correlations,
    drift,
    estimate_level_counts,
    missingness,
)
from tallyleaf.operators.reshape import map_positions_to_names
from tallyleaf.plans.derived import DURATION_RANGE
from tallyleaf.plans.encoding import encode_answers, ordinal_codes
from tallyleaf.plans.inputs import Survey
from tallyleaf.questionnaire import (
    ANSWER_COLUMNS,
    DATE_COLUMNS,
    FACILITY,
    FORM_COLUMNS,
    KEY,
    LABEL,
    MEASURE_COLUMNS,
    ORDINAL_COLUMNS,
    SPLIT,
    TEST,
    TRAIN,
)
from tallyleaf.runtime import make_temp_path, spread
from tallyleaf.sources.tables import write_table


def survey_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the forms, then write and return the ``faults`` table.

    Reports values that preparation would nullify, clip or fail to encode, and IDs in both splits.
    """
    survey = Survey(spark, data_dir)
    error_codes = F.concat(
        _validate_dates(), _validate_measures(), _validate_answers(survey)
    )
    cells = survey.forms.select(
        SPLIT, KEY, F.posexplode(error_codes).alias("position", "problem")
    )
    invalid_cells = map_positions_to_names(
        cells.dropna(),
        [*DATE_COLUMNS, *MEASURE_COLUMNS, *ORDINAL_COLUMNS],
        "column_name",
    )
    overlapping_ids = survey.train.select(KEY).join(survey.test.select(KEY), KEY)
    split_col = F.explode(F.lit([TRAIN, TEST]))
    errors = invalid_cells.union(
        overlapping_ids.select(split_col, KEY, F.lit(KEY), F.lit("id_in_both"))
    )
    return write_table(
        errors, output_dir or make_temp_path(spark, "validation"), "faults"
    )


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, and facilities with no values at all, per column and split."""
    profile = missingness(Survey(spark, data_dir).forms, FORM_COLUMNS, SPLIT, FACILITY)
    return profile.withColumnRenamed("n_units_skipped", "n_facilities_skipped")


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, per-split counts and mean target of each answer in the data or codebook."""
    survey = Survey(spark, data_dir)
    answers = survey.dictionary.answers(ORDINAL_COLUMNS)
    cells = survey.forms.select(
        SPLIT, LABEL, F.posexplode(answers).alias("position", "answer")
    )
    answer_stats = (
        cells.fillna(MISSING_LABEL, "answer")
        .groupBy("position", "answer")
        .agg(
            *[
                F.count_if(F.col(SPLIT) == split).alias(f"n_{split}")
                for split in (TRAIN, TEST)
            ],
            F.avg(LABEL).alias("mean_target"),
        )
    )
    codebook_df = survey.table("codebook").filter(
        F.col("variable_name").isin(*ORDINAL_COLUMNS)
    )
    return (
        codebook_df.select("variable_name", "answer", "code")
        .join(
            map_positions_to_names(answer_stats, ORDINAL_COLUMNS, "variable_name"),
            ["variable_name", "answer"],
            "full",
        )
        .fillna(0, ["n_train", "n_test"])
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift between the train and test sets for each measure."""
    survey = Survey(spark, data_dir)
    return drift(survey.train, survey.test, MEASURE_COLUMNS)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each measure and encoded answer with the target (Pearson and Spearman)."""
    survey = Survey(spark, data_dir)
    return compute_label_correlations(
        spread(survey.train), KEY, encode_answers(survey), ANSWER_COLUMNS, LABEL
    )


def level_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-measure column's cardinality to detect IDs and free text before encoding."""
    columns = [KEY, *[name for name in FORM_COLUMNS if name not in MEASURE_COLUMNS]]
    return estimate_level_counts(Survey(spark, data_dir).forms, columns)


def _validate_dates() -> Column:
    dates = F.array(*DATE_COLUMNS)
    return F.transform(
        dates, lambda text: F.when(is_unparseable_date(text), "unreadable_date")
    )


def _validate_measures() -> Column:
    def get_error_code(name: Column, value: Column) -> Column:
        return (
            F.when(value.isNotNull() & finite(value).isNull(), "not_finite")
            .when(
                (name == "teacher_duration") & ~value.between(*DURATION_RANGE),
                "out_of_range",
            )
            .when((name == "pra_class_size") & (value == 0), "zero_divisor")
        )

    return F.zip_with(
        constant_array(MEASURE_COLUMNS, "string"),
        number_array(MEASURE_COLUMNS),
        get_error_code,
    )


def _validate_answers(survey: Survey) -> Column:
    markup_columns = survey.dictionary.columns(Action.CLEAN)
    cells = F.arrays_zip(
        F.array(*ORDINAL_COLUMNS).alias("text"),
        constant_array(
            [name in markup_columns for name in ORDINAL_COLUMNS], "boolean"
        ).alias("is_marked_up"),
        ordinal_codes(survey.dictionary, survey.codebook).alias("code"),
    )

    def get_error_code(cell: Column) -> Column:
        lacks_markup = cell["is_marked_up"] & ~cell["text"].contains(BOLD_OPEN)
        is_unmapped = cell["text"].isNotNull() & cell["code"].isNull()
        return F.when(lacks_markup, "no_markup").when(is_unmapped, "unlisted_answer")

    return F.transform(cells, get_error_code)
