"""Apply per-column data dictionary rules to a wide table in a single projection."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyleaf.functions.basics import column, constant_array, quoted
from tallyleaf.functions.dates import DateRules, is_unparseable_date
from tallyleaf.functions.numbers import presence_flag
from tallyleaf.functions.text import clean_label
from tallyleaf.operators.columns import (
    as_category,
    as_timestamp,
    category_column,
    is_temporal,
    is_floating,
    finite_or_null,
    require_columns,
)
from tallyleaf.runtime import collect_bounded

MAX_RULES = 100_000


class Action(StrEnum):
    """The transformation that a rule applies to its column."""

    CATEGORICAL = "categorical"
    DATE = "date"
    CLEAN = "clean"
    DROP = "drop"
    FLAG_AND_DROP = "flag_and_drop"
    NONE = "none"


# Rule text must match exactly; any other text is a no-op. A drop rule whose remark is
# FLAG_REMARK replaces the column with a presence flag.
ACTION_BY_RULE_TEXT = {
    "Convert to Categorical": Action.CATEGORICAL,
    "Convert to Date": Action.DATE,
    "Convert to Ordinal (Clean First)": Action.CLEAN,
    "Drop": Action.DROP,
}
FLAG_REMARK = "Clean up before using"


def rule_action(rule_text: Column, remark: Column) -> Column:
    """Map a rule's text and remark to the string value of its ``Action``."""
    cases = [
        F.when(rule_text == text, action.value)
        for text, action in ACTION_BY_RULE_TEXT.items()
    ]
    action = F.coalesce(*cases, F.lit(Action.NONE.value))
    needs_flag = (action == Action.DROP.value) & (remark == FLAG_REMARK)
    return F.when(needs_flag, Action.FLAG_AND_DROP.value).otherwise(action)


def flag_name(name: str) -> str:
    """Return the name of the presence flag that replaces a dropped column."""
    return f"{name}_flag"


@dataclass(frozen=True)
class DataDictionary:
    """Actions keyed by column name, in file order, excluding no-op rules."""

    actions: Mapping[str, Action]

    @classmethod
    def from_table(
        cls, rules: DataFrame, protected: Iterable[str] = ()
    ) -> "DataDictionary":
        """Load ``(variable_name, line_no, transformations, ideas)`` rows.

        Rules for ``protected`` columns, such as the key and the label, are ignored.
        """
        action = rule_action(F.col("transformations"), F.col("ideas"))
        rows = collect_bounded(
            rules.select("line_no", "variable_name", action),
            MAX_RULES,
            "the data dictionary",
        )
        protected_cols = set(protected)
        return cls(
            {
                name: Action(action)
                for _, name, action in sorted(rows, key=lambda row: row.line_no)
                if action != Action.NONE and name not in protected_cols
            }
        )

    def columns(self, *actions: Action) -> list[str]:
        """Return the names of columns with any of the given actions, in file order."""
        return [name for name, action in self.actions.items() if action in actions]

    def apply(self, df: DataFrame, date_rules: DateRules = DateRules()) -> DataFrame:
        """Cast, clean, flag and drop columns. Flags are appended in rule order.

        NaN and infinite values become null. Unparseable dates become null too, or fail the job if
        ``date_rules`` is strict. Raises ``MissingColumnError`` if a rule's column is not in ``df``.
        """
        require_columns(df, self.actions, "the data dictionary")
        to_drop = self.columns(Action.DROP, Action.FLAG_AND_DROP)
        output_cols = [
            self._converted(f, date_rules) for f in df.schema if f.name not in to_drop
        ]
        flags = [
            presence_flag(finite_or_null(df.schema[name])).alias(flag_name(name))
            for name in self.columns(Action.FLAG_AND_DROP)
        ]
        return df.select(*output_cols, *flags)

    def answers(self, names: Sequence[str]) -> Column:
        """Pack string columns into an array, stripping markup from those with a ``CLEAN`` rule."""
        to_clean = self.columns(Action.CLEAN)
        return F.array(
            *[clean_label(column(n)) if n in to_clean else quoted(n) for n in names]
        )

    def unreadable_cells(
        self, df: DataFrame, date_rules: DateRules = DateRules()
    ) -> Column:
        """Return each row's unparseable dates as an array of ``(column_name, value)`` structs."""
        require_columns(df, self.actions, "the data dictionary")
        names = [
            name
            for name in self.columns(Action.DATE)
            if not is_temporal(df.schema[name])
        ]
        values = F.array(*[as_category(df.schema[name]) for name in names]).cast(
            "array<string>"
        )
        cells = F.zip_with(
            constant_array(names, "string"),
            values,
            lambda name, value: F.struct(
                name.alias("column_name"), value.alias("value")
            ),
        )
        return F.filter(cells, lambda cell: is_unparseable_date(cell.value, date_rules))

    def unreadable_dates(
        self, df: DataFrame, keys: Sequence[str], date_rules: DateRules = DateRules()
    ) -> DataFrame:
        """Return one row per unparseable date, with ``keys``, ``column_name`` and ``value``."""
        return df.select(*keys, F.inline(self.unreadable_cells(df, date_rules)))

    def _converted(self, field: StructField, date_rules: DateRules) -> Column | str:
        match self.actions.get(field.name):
            case Action.CATEGORICAL:
                return category_column(field)
            case Action.DATE:
                return as_timestamp(field, date_rules).alias(field.name)
            case Action.CLEAN:
                return clean_label(as_category(field)).alias(field.name)
        return (
            finite_or_null(field).alias(field.name)
            if is_floating(field)
            else quoted(field.name)
        )
