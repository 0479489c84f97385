"""Feature scaling for the measures of both splits, fitted on the training set only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.operators.reshape import map_positions_to_names
from tallyleaf.operators.scaling import QUARTILES, Scaler
from tallyleaf.operators.statistics import approximate_quantiles
from tallyleaf.plans.inputs import Survey, split_train_test
from tallyleaf.questionnaire import KEY, MEASURE_COLUMNS, SPLIT
from tallyleaf.runtime import make_temp_path, create_small_df
from tallyleaf.sources.tables import read_table, write_table, write_tables


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures using the training mean and standard deviation."""
    survey = Survey(spark, data_dir)
    scaler = Scaler.fit_standard(survey.train, MEASURE_COLUMNS)
    return scaler.transform(survey.forms.select(SPLIT, KEY, *MEASURE_COLUMNS))


def fit_scales(train_df: DataFrame, scales_dir: str) -> Scaler:
    """Fit a standard scaler on the measures and write its parameters to the ``scales`` table."""
    scaler = Scaler.fit_standard(train_df, MEASURE_COLUMNS)
    write_table(
        scaler.to_table(train_df.sparkSession).coalesce(1), scales_dir, "scales"
    )
    return scaler


def unscale_measures(scaled_df: DataFrame, scales_dir: str) -> DataFrame:
    """Inverse-transform each standardised value using only the parameters saved by ``fit_scales``."""
    scaler = Scaler.from_table(read_table(scaled_df.sparkSession, scales_dir, "scales"))
    mean, stddev = scaler.scale_at(F.col("position"))
    unscaled_df = scaler.inverse_transform(
        scaled_df.withColumn("z_values", F.array(*MEASURE_COLUMNS))
    )
    cells = unscaled_df.select(
        KEY,
        "z_values",
        F.posexplode(F.array(*MEASURE_COLUMNS)).alias("position", "restored"),
    ).select(
        KEY,
        "position",
        mean.alias("centre"),
        stddev.alias("spread"),
        F.get("z_values", "position").alias("z_value"),
        "restored",
    )
    return map_positions_to_names(cells, MEASURE_COLUMNS)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the measures using the exact training median and interquartile range."""
    survey = Survey(spark, data_dir)
    scaler = Scaler.fit_robust(survey.train, MEASURE_COLUMNS)
    return scaler.transform(survey.forms.select(SPLIT, KEY, *MEASURE_COLUMNS))


def robust_scale_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the measures using approximate training quartiles, and return the quartiles.

    Writes the scaled forms to ``scaled_train`` and ``scaled_test``.
    """
    survey = Survey(spark, data_dir)
    quantile_rows = approximate_quantiles(
        survey.train, MEASURE_COLUMNS, QUARTILES
    ).collect()
    counts = {row.feature: row.n_values for row in quantile_rows}
    quartiles = {row.feature: row.quantiles for row in quantile_rows}
    scaler = Scaler.from_quartiles(MEASURE_COLUMNS, quartiles)
    scaled_tables = split_train_test(scaler.transform(survey.forms), "scaled")
    write_tables(scaled_tables, output_dir or make_temp_path(spark, "scaled"))
    rows = [
        (name, counts.get(name, 0), *quartiles.get(name, [None] * 3), scale.spread)
        for name, scale in scaler.scales.items()
    ]
    schema = "feature string, n_values bigint, q25 double, q50 double, q75 double, divisor double"
    return create_small_df(spark, rows, schema)
