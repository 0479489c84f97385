"""Upsert corrected and new forms into the child table and incrementally refresh the results."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.numbers import finite_array
from tallyleaf.operators.combine import latest_per_key
from tallyleaf.operators.trees.ensemble import TreeEnsemble
from tallyleaf.plans.inputs import Survey, pack_form_columns
from tallyleaf.plans.results import explained_rows
from tallyleaf.questionnaire import (
    EDITED_AT,
    FORM_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    RECEIVED_AT,
    UPDATE_KEY,
)
from tallyleaf.runtime import checkpoint, make_temp_path, spread
from tallyleaf.sources.batch_table import BatchTable
from tallyleaf.sources.tables import write_table

# The latest edit wins regardless of arrival time. Both columns are null for original forms.
VERSION_ORDER = (EDITED_AT, UPDATE_KEY)


class ChildTable:
    """Persisted table of children to score. Updates are idempotent and order-independent."""

    def __init__(self, folder: str, original_df: DataFrame) -> None:
        """Open the table in ``folder``, initialising it from ``original_df`` if it is new."""
        self._table = BatchTable(
            original_df.sparkSession, f"{folder}/children", [KEY], self._merge
        )
        unversioned_df = original_df.withColumns(
            {
                EDITED_AT: F.lit(None).cast("timestamp_ntz"),
                UPDATE_KEY: F.lit(None).cast("bigint"),
            }
        )
        self._table.start(self._stored(unversioned_df, is_original=True))

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert one batch of updates, ignoring rows with a null child id.

        The batch id is derived from the update ids, so a replayed batch is not written again.
        """
        valid_df = updates_df.filter(F.isnotnull(KEY))
        checksum_expr = F.sum(F.xxhash64(UPDATE_KEY).cast("decimal(38, 0)"))
        n_rows, checksum = valid_df.agg(F.count("*"), checksum_expr).first()
        if n_rows:
            batch_id = f"{n_rows}x{int(checksum) % 2**64:016x}"
            self._table.append(self._stored(valid_df, is_original=False), batch_id)

    def read(self) -> DataFrame:
        """Return each child's current form with its source ``update_id`` and merge ``outcome``."""
        outcome = (
            F.when(F.isnull(UPDATE_KEY), "kept")
            .when(F.col("is_original"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            KEY, outcome.alias("outcome"), UPDATE_KEY, *FORM_COLUMNS
        )

    @staticmethod
    def _stored(forms_df: DataFrame, is_original: bool) -> DataFrame:
        original_flag = F.lit(is_original).alias("is_original")
        return forms_df.select(KEY, original_flag, *VERSION_ORDER, *FORM_COLUMNS)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, KEY, VERSION_ORDER, is_original=F.bool_or("is_original")
        )


class ResultTable:
    """Persisted table of predictions with their explanations and input features."""

    def __init__(
        self, folder: str, model: TreeEnsemble, original_df: DataFrame
    ) -> None:
        """Open the table in ``folder``, initialising it from ``original_df`` if it is new."""
        self._model = model
        self._table = BatchTable(
            original_df.sparkSession,
            f"{folder}/results",
            [KEY],
            lambda df: latest_per_key(df, KEY, ["revision"]),
        )
        self._table.start(self._scored(self._inputs(original_df), revision=0))

    def refresh(self, forms_df: DataFrame) -> None:
        """Score the forms that are new or whose features changed. Expects one row per child."""
        existing_df = self._table.read().select(
            KEY, F.col("inputs").alias("known_inputs")
        )
        joined_df = self._inputs(forms_df).join(existing_df, KEY, "left")
        changed_df = checkpoint(
            joined_df.filter(~F.col("inputs").eqNullSafe(F.col("known_inputs")))
        )
        if not changed_df.isEmpty():
            revision = self._table.batch_numbers()[-1] + 1
            self._table.commit(revision, self._scored(changed_df, revision))

    def read(self) -> DataFrame:
        """Return each child's result and whether it was ``rescored`` after the initial load."""
        results_df = self._table.read().withColumn("revision", F.col("revision") > 0)
        return results_df.withColumnRenamed("revision", "rescored").drop("inputs")

    def _inputs(self, forms_df: DataFrame) -> DataFrame:
        return forms_df.select(KEY, finite_array(self._model.features).alias("inputs"))

    def _scored(self, df: DataFrame, revision: int) -> DataFrame:
        df = df.withColumn("revision", F.lit(revision))
        return explained_rows(
            df, self._model, [KEY, "revision", "inputs"], F.col("inputs")
        )


def iter_arrival_batches(updates_df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield the updates in ``n_batches`` equal intervals of arrival time, earliest first."""
    min_received_at, max_received_at = updates_df.agg(
        F.min(RECEIVED_AT), F.max(RECEIVED_AT)
    ).first()
    if min_received_at is None:
        return
    for batch_number in range(1, n_batches):
        cutoff = min_received_at + (max_received_at - min_received_at) * (
            batch_number / n_batches
        )
        is_in_batch = F.col(RECEIVED_AT) <= F.lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        yield updates_df.filter(is_in_batch)
        updates_df = updates_df.filter(~is_in_batch)
    yield updates_df


def merge_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the update feed into the child table, keeping the latest edit for each child.

    Updates with a null child id are written to ``quarantine``.
    """
    survey = Survey(spark, data_dir)
    folder = output_dir or make_temp_path(spark, "children")
    child_table = ChildTable(folder, survey.test)
    write_table(survey.updates.filter(F.isnull(KEY)), folder, "quarantine")
    for batch_df in iter_arrival_batches(survey.updates, n_batches):
        child_table.apply(batch_df)
    return pack_form_columns(child_table.read())


def refresh_result_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the result table, scoring only children who are new or whose features changed."""
    survey = Survey(spark, data_dir)
    folder = output_dir or make_temp_path(spark, "results")
    result_table = ResultTable(folder, survey.stored_model, spread(survey.test))
    versions_df = survey.updates.filter(F.isnotnull(KEY)).select(
        KEY, *VERSION_ORDER, *MEASURE_COLUMNS
    )
    result_table.refresh(latest_per_key(versions_df, KEY, VERSION_ORDER))
    return result_table.read()
