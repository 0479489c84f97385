"""Jobs that clean the raw forms according to the data dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.dates import DateRules, is_unparseable_date
from tallyleaf.functions.numbers import presence_flag, row_total
from tallyleaf.functions.text import extract_between, strip_chars
from tallyleaf.operators.columns import finite_or_null, to_timestamp
from tallyleaf.operators.dictionary import Action, flag_name, rule_action
from tallyleaf.operators.ordering import number_rows
from tallyleaf.operators.reshape import melt, melt_by_type
from tallyleaf.plans.inputs import Survey, union_train_test, split_train_test
from tallyleaf.questionnaire import (
    METADATA_COLUMNS,
    DATE_COLUMNS,
    KEY,
    LABEL,
    LINE,
    MARKUP_COLUMNS,
    SPLIT,
)
from tallyleaf.runtime import make_temp_path
from tallyleaf.sources.tables import write_tables


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dictionary rule's action and whether a missing column would fail the job."""
    survey = Survey(spark, data_dir)
    name = F.col("variable_name")
    action = rule_action(F.col("transformations"), F.col("ideas"))
    in_train = name.isin(survey.train.columns)
    in_test = name.isin(survey.test.columns)
    is_active = (action != Action.NONE.value) & ~name.isin(KEY, LINE, LABEL)
    return number_rows(survey.table("variable_rules"), [LINE], "rule_no").select(
        name,
        F.col("rule_no").cast("int"),
        action.alias("rule_action"),
        in_train.alias("in_train"),
        in_test.alias("in_test"),
        (is_active & ~(in_train & in_test)).alias("is_error"),
    )


def apply_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_rules: DateRules = DateRules(),
) -> DataFrame:
    """Write ``cleaned_train``, ``cleaned_test`` and ``unreadable_dates``; return non-null cells.

    With strict ``date_rules``, an unparseable date fails the job instead of becoming null.
    """
    survey = Survey(spark, data_dir)
    forms_df = survey.ruled_forms
    tables = {
        **split_train_test(survey.dictionary.apply(forms_df, date_rules), "cleaned"),
        "unreadable_dates": survey.dictionary.unreadable_dates(
            forms_df, [SPLIT, KEY], date_rules
        ),
    }
    written_tables = write_tables(
        tables, output_dir or make_temp_path(spark, "cleaned")
    )
    cleaned_df = union_train_test(
        written_tables["cleaned_train"], written_tables["cleaned_test"]
    )
    return melt_by_type(
        cleaned_df,
        [c for c in cleaned_df.columns if c not in METADATA_COLUMNS],
        [SPLIT, KEY],
    )


def parse_dates(
    spark: SparkSession, data_dir: str, rules: DateRules = DateRules()
) -> DataFrame:
    """Parse dates to timestamps and count failures per form. Strict rules fail the job instead."""
    n_unparseable = row_total(
        [is_unparseable_date(F.col(name), rules).cast("int") for name in DATE_COLUMNS]
    )
    dates_df = Survey(spark, data_dir).forms.select(
        SPLIT, KEY, *DATE_COLUMNS, n_unparseable.alias("n_unreadable")
    )
    return to_timestamp(dates_df, DATE_COLUMNS, rules)


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 presence flag for each form and each ``FLAG_AND_DROP`` column."""
    survey = Survey(spark, data_dir)
    forms_df = survey.forms
    flagged_cols = survey.dictionary.columns(Action.FLAG_AND_DROP)
    flags = {
        flag_name(f.name): presence_flag(finite_or_null(f))
        for f in forms_df.schema
        if f.name in flagged_cols
    }
    return melt(forms_df, flags, [SPLIT, KEY]).select(
        SPLIT,
        KEY,
        F.col("column_name").alias("flag_name"),
        F.col("value").cast("int").alias("flag"),
    )


def clean_markup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each quality rating's label from its markup, with and without punctuation."""
    long_df = melt(
        Survey(spark, data_dir).forms,
        {c: F.col(c) for c in MARKUP_COLUMNS},
        [SPLIT, KEY],
    )
    extracted_df = long_df.withColumn(
        "extracted", extract_between(F.col("value"))
    ).drop("value")
    return extracted_df.withColumn("cleaned", strip_chars(F.col("extracted")))
