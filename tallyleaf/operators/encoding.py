"""Categorical encoding: ordinal codes from a codebook and one-hot encoding of fitted levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.functions.basics import column, constant_array, deduplicate_names, quoted
from tallyleaf.functions.text import text_array
from tallyleaf.operators.columns import require_columns, to_categorical
from tallyleaf.operators.levels import level_order, melt_levels
from tallyleaf.runtime import collect_bounded

MISSING_LABEL = "missing"
MAX_CODEBOOK_ROWS = 100_000
MAX_LEVELS = 50_000


class TooManyLevelsError(ValueError):
    """Raised when column cardinality is too high for a dense encoding."""


def fill_category(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert columns to categorical and fill nulls with ``missing``, preserving empty strings."""
    return to_categorical(df, names, missing=MISSING_LABEL)


@dataclass(frozen=True)
class Codebook:
    """A fixed answer-to-code mapping for each ordinal column. Requires no fitting."""

    scales: Mapping[str, Mapping[str, int]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebook":
        """Load ``(variable_name, answer, code)`` rows."""
        entries = table.select("variable_name", "answer", "code")
        scales: dict[str, dict[str, int]] = {}
        for name, answer, code in collect_bounded(
            entries, MAX_CODEBOOK_ROWS, "the codebook"
        ):
            scales.setdefault(name, {})[answer] = code
        return cls(scales)

    def code_array(self, names: Sequence[str], answers: Column | None = None) -> Column:
        """Encode the named columns, or an array of their ``answers``, as an array of ordinal codes.

        Null is looked up as ``missing``, and unknown answers map to null. One loop over the array
        is much faster than dozens of separate lookups, which exceed the JIT compiler's size limit.
        """
        scales = constant_array(
            [self.scales.get(name, {}) for name in names], "map<string,int>"
        )
        if answers is None:
            answers = text_array(names)
        return F.zip_with(
            scales,
            answers,
            lambda scale, answer: F.try_element_at(
                scale, F.coalesce(answer, F.lit(MISSING_LABEL))
            ),
        )

    def transform(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Replace the answers in the named columns with their ordinal codes."""
        require_columns(df, names, "the codebook")
        encoded = df.withColumn("_codes", self.code_array(names))
        code_cols = {name: F.get("_codes", pos) for pos, name in enumerate(names)}
        return encoded.withColumns(code_cols).drop("_codes")


class Indicator(NamedTuple):
    """A binary feature indicating whether a categorical column equals a given level."""

    source: str
    level: str

    @property
    def name(self) -> str:
        return f"{self.source}_{self.level}"


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder that drops the first of each column's sorted levels.

    The first level, nulls and levels unseen during fitting all encode as zeros.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> "OneHotEncoder":
        """Collect the distinct levels of the named columns in a single pass.

        Each indicator becomes a column, so exceeding ``max_levels`` in total raises
        ``TooManyLevelsError`` naming the highest-cardinality column. ``LevelTable``, which the
        survey jobs use, has no such limit.
        """
        require_columns(df, names, "the one-hot encoder")
        pairs = melt_levels(df, names).distinct()
        rows = (
            pairs.select("column_name", *level_order(df, names))
            .limit(max_levels + 1)
            .collect()
        )
        if len(rows) > max_levels:
            top_col, n = (
                pairs.groupBy("column_name").count().orderBy(F.desc("count")).first()
            )
            raise TooManyLevelsError(
                f"over {max_levels:,} levels to encode; {top_col} has {n:,}"
            )
        levels: dict[str, list[str]] = {name: [] for name in names}
        for name, *_, level in sorted(rows):
            levels[name].append(level)
        return cls(levels)

    @property
    def indicators(self) -> list[Indicator]:
        """All indicators, ordered by column and then by level."""
        return [
            Indicator(n, level)
            for n, levels in self.levels.items()
            for level in levels[1:]
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the categorical columns and append binary ``<column>_<level>`` indicators.

        Case-insensitive name collisions are resolved by adding a numeric suffix to the later name.
        """
        categorical_df = to_categorical(df, list(self.levels))
        other_cols = [name for name in df.columns if name not in self.levels]
        indicators = self.indicators
        names = deduplicate_names(
            [indicator.name for indicator in indicators], taken=other_cols
        )
        flags = [
            column(source).eqNullSafe(level).cast("int") for source, level in indicators
        ]
        return categorical_df.select(*map(quoted, other_cols), *flags).toDF(
            *other_cols, *names
        )
