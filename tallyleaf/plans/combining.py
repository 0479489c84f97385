"""Jobs that union and join the survey tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.operators import combine
from tallyleaf.plans.inputs import Survey, pack_form_columns, split_train_test
from tallyleaf.questionnaire import FORM_COLUMNS, KEY, LABEL, LINE
from tallyleaf.runtime import make_temp_path
from tallyleaf.sources.tables import write_tables


def tagged_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union train and test forms with a ``split`` column, and write each as ``child_<split>``."""
    forms_df = Survey(spark, data_dir).forms
    write_tables(
        split_train_test(forms_df, "child"),
        output_dir or make_temp_path(spark, "forms"),
    )
    return pack_form_columns(forms_df)


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join template rows to the stored model's test predictions by row position.

    Use this for files that share a row order but have no reliable join key. Both ids are returned.
    """
    survey = Survey(spark, data_dir)
    model = survey.stored_model
    test_df = survey.test.select(
        LINE,
        F.col(KEY).alias("scored_child_id"),
        model.inputs(survey.test).alias("inputs"),
    )
    joined_df = combine.zip_by_position(
        survey.template.select(LINE, KEY), test_df, LINE
    )
    return joined_df.withColumn(LABEL, model.predict(F.col("inputs"))).drop("inputs")


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the template and test forms on id; ``found_in`` marks unmatched rows."""
    survey = Survey(spark, data_dir)
    template_df = survey.template.withColumnsRenamed(
        {LINE: "template_line_no", LABEL: "placeholder"}
    )
    test_df = survey.test.withColumnRenamed(LINE, "test_line_no")
    found_in = (
        F.when(F.isnull("template_line_no"), "test_only")
        .when(F.isnull("test_line_no"), "template_only")
        .otherwise("both")
    )
    joined_df = combine.join_on_key([template_df, test_df], KEY).withColumn(
        "found_in", found_in
    )
    leading_cols = (KEY, "found_in", "template_line_no", "placeholder", "test_line_no")
    return pack_form_columns(joined_df.select(*leading_cols, *FORM_COLUMNS))
