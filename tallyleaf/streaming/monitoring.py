"""Incrementally updated statistics for streaming data.

Each micro-batch is reduced to a few partial aggregates per measure and merged into a persisted
table, so the cost per batch does not grow with the stream's history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyleaf.operators.reshape import melt_numbers, map_positions_to_names
from tallyleaf.operators.scaling import Scaler
from tallyleaf.operators.statistics import merge_moments, compute_feature_stats
from tallyleaf.plans.ingest import check_records, refused_records
from tallyleaf.plans.inputs import Survey
from tallyleaf.questionnaire import EDITED_AT, MEASURE_COLUMNS, RECEIVED_AT, UPDATE_KEY
from tallyleaf.runtime import make_temp_path, run_concurrently
from tallyleaf.sources.batch_table import BatchTable
from tallyleaf.sources.csv_records import REJECTION_COLUMNS
from tallyleaf.streaming.feed import first_deliveries, for_each_batch, replay

# Values more than this many training standard deviations from the training mean are outliers.
OUTLIER_Z_THRESHOLD = 3.0


def statistics_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of per-measure moments maintained by ``start_statistics``."""
    path = f"{output_dir}/statistics"
    return BatchTable(spark, path, ["feature"], merge_moments, snapshot_every=1)


def start_statistics(
    records: DataFrame,
    train_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges raw labelled records into the statistics of ``train_df``.

    Valid records are deduplicated by text. Every rejected record is written to ``quarantine``.
    """
    statistics_table(train_df.sparkSession, output_dir).start(
        compute_feature_stats(train_df, MEASURE_COLUMNS)
    )
    is_valid = F.isnull("reason")
    dedup_key = F.when(is_valid, F.col("digest")).otherwise(
        F.col("record_id").cast("string")
    )
    validated_df = check_records(
        records.withColumn("digest", F.sha2("record_text", 256))
    ).select(
        dedup_key.alias("identity"),
        "record_id",
        "record_text",
        *REJECTION_COLUMNS,
        *MEASURE_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_stats_df = compute_feature_stats(
            batch_df.filter(is_valid), MEASURE_COLUMNS
        )
        quarantine = BatchTable(spark, f"{output_dir}/quarantine")
        run_concurrently(
            spark,
            lambda: statistics_table(spark, output_dir).commit(
                batch_id + 1, batch_stats_df
            ),
            lambda: quarantine.commit(batch_id, refused_records(batch_df)),
        )

    return for_each_batch(
        first_deliveries(validated_df, "identity"), output_dir, process_batch, interval
    )


def daily_drift_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table maintained by ``start_daily_drift``, with one row per day and measure."""
    keys = ["edit_day", "feature"]

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        n_present = F.col("n_forms") - F.col("n_missing")
        return partials_df.groupBy(*keys).agg(
            F.sum("n_forms").alias("n_forms"),
            F.sum("n_missing").alias("n_missing"),
            F.try_divide(F.sum(n_present * F.col("mean_z")), F.sum(n_present)).alias(
                "mean_z"
            ),
            F.sum("n_extreme").alias("n_extreme"),
        )

    return BatchTable(
        spark, f"{output_dir}/daily_drift", keys, merge_partials, snapshot_every=1
    )


def start_daily_drift(
    updates: DataFrame, scaler: Scaler, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates drift metrics by edit date, with no cutoff for late data."""
    edit_day = F.coalesce(EDITED_AT, RECEIVED_AT).cast("date").alias("edit_day")
    centre, scale = scaler.scale_at(F.col("position"))
    z_score = (F.col("value") - centre) / scale

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_stats_df = (
            melt_numbers(batch_df, scaler.names, ["edit_day"])
            .groupBy("edit_day", "position")
            .agg(
                F.count("*").alias("n_forms"),
                F.count_if(F.isnull("value")).alias("n_missing"),
                F.avg(z_score).alias("mean_z"),
                F.count_if(F.abs(z_score) > OUTLIER_Z_THRESHOLD).alias("n_extreme"),
            )
        )
        table = daily_drift_table(batch_df.sparkSession, output_dir)
        table.commit(batch_id, map_positions_to_names(daily_stats_df, scaler.names))

    deduplicated_df = first_deliveries(
        updates.select(UPDATE_KEY, edit_day, *scaler.names)
    )
    return for_each_batch(deduplicated_df, output_dir, process_batch, interval)


def stream_training_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return scaling statistics over the training table and all valid raw records."""
    survey = Survey(spark, data_dir)
    job_dir = output_dir or make_temp_path(spark, "statistics")
    records = replay(survey, "survey_records", job_dir)
    start_statistics(records, survey.train, job_dir).awaitTermination()
    return statistics_table(spark, job_dir).read()


def stream_daily_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily missing-value counts and drift from the training data for incoming forms."""
    survey = Survey(spark, data_dir)
    job_dir = output_dir or make_temp_path(spark, "drift")
    scaler = Scaler.fit_standard(survey.train, MEASURE_COLUMNS)
    updates = replay(survey, "child_updates", job_dir)
    start_daily_drift(updates, scaler, job_dir).awaitTermination()
    return daily_drift_table(spark, job_dir).read()
