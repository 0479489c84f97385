"""Scalers, fitted on one table and applied to any other: ``(value - centre) / spread``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.basics import column, item_at
from tallyleaf.functions.numbers import finite
from tallyleaf.operators.columns import require_columns
from tallyleaf.operators.statistics import (
    approximate_quantiles,
    compute_feature_stats,
    quantiles,
)
from tallyleaf.runtime import collect_bounded, create_small_df

QUARTILES = (0.25, 0.5, 0.75)
MAX_COLUMNS = 100_000


class ScalingStats(NamedTuple):
    """One column's scaling statistics. Both are None if the column had no training values."""

    centre: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Scaler:
    """A per-column scaler. Zero spread is treated as 1, and missing values stay missing."""

    scales: Mapping[str, ScalingStats]

    @classmethod
    def fit_standard(cls, df: DataFrame, names: Sequence[str]) -> "Scaler":
        """Fit the mean and population standard deviation of all columns in one pass."""
        require_columns(df, names, "the scaler")
        scales = dict.fromkeys(names, ScalingStats())
        for row in compute_feature_stats(df, names).collect():
            if row.n_present:
                scales[row.feature] = ScalingStats(row.mean_value, row.std_value or 1.0)
        return cls(scales)

    @classmethod
    def fit_robust(
        cls, df: DataFrame, names: Sequence[str], exact: bool = True
    ) -> "Scaler":
        """Fit the median and interquartile range, which are robust to outliers."""
        require_columns(df, names, "the scaler")
        quantile_fn = quantiles if exact else approximate_quantiles
        rows = quantile_fn(df, names, QUARTILES).collect()
        return cls.from_quartiles(names, {row.feature: row.quantiles for row in rows})

    @classmethod
    def from_quartiles(
        cls, names: Sequence[str], quartiles: Mapping[str, Sequence[float]]
    ) -> "Scaler":
        """Build a robust scaler from precomputed quartiles."""
        scales = dict.fromkeys(names, ScalingStats())
        for name, (lower, median, upper) in quartiles.items():
            scales[name] = ScalingStats(median, upper - lower or 1.0)
        return cls(scales)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from the output of ``to_table``."""
        rows = collect_bounded(table, MAX_COLUMNS, "the table of scales")
        rows.sort(key=lambda row: row.position)
        return cls({row.feature: ScalingStats(row.centre, row.spread) for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per column."""
        rows = [
            (i, name, *scale) for i, (name, scale) in enumerate(self.scales.items())
        ]
        return create_small_df(
            spark, rows, "position int, feature string, centre double, spread double"
        )

    @property
    def names(self) -> list[str]:
        """The names of the scaled columns, in order."""
        return list(self.scales)

    def scale_at(self, position: Column) -> tuple[Column, Column]:
        """Look up the centre and spread by column position, for tables in long format."""
        centres, spreads = zip(*self.scales.values(), strict=True)
        return item_at(centres, position, "double"), item_at(
            spreads, position, "double"
        )

    def require_values(self) -> None:
        """Raise a ``ValueError`` listing any columns that had no training values."""
        empty_cols = [
            name for name, scale in self.scales.items() if scale.centre is None
        ]
        if empty_cols:
            raise ValueError(f"no training value in columns: {', '.join(empty_cols)}")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its scaled values."""
        require_columns(df, self.scales, "the scaler")
        return df.withColumns(
            {
                name: (finite(column(name)) - _nullable_double(centre))
                / _nullable_double(spread)
                for name, (centre, spread) in self.scales.items()
            }
        )

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert scaled values back to their original units."""
        require_columns(df, self.scales, "the scaler")
        return df.withColumns(
            {
                name: column(name) * _nullable_double(spread) + _nullable_double(centre)
                for name, (centre, spread) in self.scales.items()
            }
        )


def _nullable_double(value: float | None) -> Column | float:
    return F.lit(None).cast("double") if value is None else value
