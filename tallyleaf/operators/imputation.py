"""Missing value imputation: KNN for numeric columns and a dedicated level for categoricals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallyleaf.functions.basics import column
from tallyleaf.functions.numbers import finite, number_array, row_total
from tallyleaf.operators.columns import names_of_type, select_columns
from tallyleaf.operators.encoding import fill_category
from tallyleaf.operators.neighbours import QUERY_ID, DonorIndex, SearchSettings
from tallyleaf.operators.reshape import melt_numbers, map_positions_to_names

N_NEIGHBOURS = 5


@dataclass(frozen=True)
class KnnImputer:
    """Imputes each missing numeric value with the unweighted mean of its nearest donors.

    Donors are training rows where that column is observed, so they can differ between columns of
    the same row. Values with no donor fall back to the training mean. Imputed values are never
    used in distances or other imputations, and observed values pass through unchanged.
    """

    index: DonorIndex

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        names: Sequence[str],
        key: str,
        k: int = N_NEIGHBOURS,
        settings: SearchSettings = SearchSettings(),
        allow_empty: bool = False,
    ) -> "KnnImputer":
        """Index ``train`` as donors. Raises on an all-missing column unless ``allow_empty``."""
        index = DonorIndex.fit(train, names, key, k, settings)
        if not allow_empty:
            index.scaler.require_values()
        return cls(index)

    @property
    def names(self) -> list[str]:
        """The columns that are imputed and used to compute distances."""
        return self.index.scaler.names

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns as doubles. Triggers the neighbour search."""
        imputed = {name: F.get("_complete", pos) for pos, name in enumerate(self.names)}
        return (
            self.with_complete_array(df, "_complete")
            .withColumns(imputed)
            .drop("_complete")
        )

    def with_complete_array(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the fitted columns with missing values imputed.

        The source columns are unchanged. Triggers the neighbour search.
        """

        def impute(value: Column, position: Column) -> Column:
            return F.coalesce(finite(value), self._fill_at(position)[0])

        values = F.transform(number_array(self.names), impute)
        return self._with_fills(df).withColumn(output_col, values).drop("_fills")

    def filled_cells(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per imputed value: ``keys``, ``feature``, ``filled`` and ``n_donors``.

        Triggers the neighbour search.
        """
        melted = melt_numbers(self._with_fills(df), self.names, [*keys, "_fills"])
        fill_value, n_donors = self._fill_at(F.col("position"))
        imputed = melted.filter(F.isnull("value")).select(
            *keys, "position", fill_value.alias("filled"), n_donors.alias("n_donors")
        )
        return map_positions_to_names(imputed, self.names)

    def recovery_errors(
        self, df: DataFrame, name: str, k_values: Sequence[int]
    ) -> DataFrame:
        """Mask one column's observed values, impute them, and measure the error for each k.

        All ``k_values`` share one search and must not exceed the fitted number of neighbours.
        """
        if max(k_values) > self.index.k:
            raise ValueError(
                f"fitted for {self.index.k} neighbours, not {max(k_values)}"
            )
        masked = df.withColumns(
            {"_truth": finite(column(name)), name: F.lit(None).cast("double")}
        )
        masked = masked.filter(F.isnotnull("_truth"))
        donor_values = F.sort_array(F.collect_list(F.struct("rank_no", "value")))[
            "value"
        ]
        neighbours = self.index.search(
            masked,
            [name],
            lambda hits: hits.groupBy(*QUERY_ID).agg(donor_values.alias("_values")),
        )
        mean = F.lit(self.index.scaler.scales[name].centre).cast("double")

        def evaluate(k: int) -> Column:
            top_k = F.slice("_values", 1, k)
            total = F.aggregate(top_k, F.lit(0.0), lambda acc, x: acc + x)
            error = F.coalesce(total / F.size(top_k), mean) - F.col("_truth")
            return F.struct(
                F.lit(k).alias("k"),
                F.count("*").alias("n_cells"),
                F.sqrt(F.avg(error**2)).alias("rmse"),
                F.avg(F.abs(error)).alias("mae"),
                F.sqrt(F.avg((mean - F.col("_truth")) ** 2)).alias("baseline_rmse"),
            )

        joined = self.index.attach(masked, neighbours)
        return joined.agg(F.array(*map(evaluate, k_values)).alias("by_k")).select(
            F.inline("by_k")
        )

    def _with_fills(self, df: DataFrame) -> DataFrame:
        """Add ``_fills``, mapping each missing position that has donors to their mean and count."""
        # Sum in rank order so that the mean is bit-for-bit reproducible across runs.
        rank = F.col("rank_no")
        n_donors = F.count("*").cast("int")
        ranked = [
            F.max(F.when(rank == n + 1, F.col("value"))) for n in range(self.index.k)
        ]
        fill = F.struct(
            (row_total(ranked) / n_donors).alias("mean"), n_donors.alias("n_donors")
        )
        fill_map = F.map_from_entries(F.collect_list(F.struct("position", "fill")))

        def aggregate_fills(rankings: DataFrame) -> DataFrame:
            by_position = rankings.groupBy(*QUERY_ID, "position").agg(
                fill.alias("fill")
            )
            return by_position.groupBy(*QUERY_ID).agg(fill_map.alias("_fills"))

        return self.index.attach(df, self.index.search(df, self.names, aggregate_fills))

    def _fill_at(self, position: Column) -> tuple[Column, Column]:
        """Return the imputed value and donor count for the feature at ``position``."""
        fill = F.try_element_at("_fills", position)
        training_mean, _ = self.index.scaler.scale_at(position)
        return F.coalesce(fill["mean"], training_mean), F.coalesce(
            fill["n_donors"], F.lit(0)
        )


@dataclass(frozen=True)
class MixedImputer:
    """Imputes a whole table by column type. Dates and booleans pass through."""

    numbers: KnnImputer
    categories: Sequence[str]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        excluding: Sequence[str] = (),
        settings: SearchSettings = SearchSettings(),
    ) -> "MixedImputer":
        """Fit on numeric and string columns except ``key`` and ``excluding`` (e.g. the label)."""
        numeric_cols = names_of_type(train, NumericType, [key, *excluding])
        categorical_cols = names_of_type(train, StringType, [key, *excluding])
        return cls(
            KnnImputer.fit(train, numeric_cols, key, settings=settings),
            categorical_cols,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the imputed numeric columns, then the imputed string columns, then the rest."""
        order = dict.fromkeys([*self.numbers.names, *self.categories, *df.columns])
        return select_columns(
            fill_category(self.numbers.transform(df), self.categories), order
        )
