"""Survey input tables and DataFrame helpers shared by all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyleaf.operators.columns import pack_columns, require_columns
from tallyleaf.operators.combine import split_by_tag, tagged_union
from tallyleaf.operators.dictionary import DataDictionary
from tallyleaf.operators.encoding import Codebook
from tallyleaf.operators.trees.ensemble import TreeEnsemble
from tallyleaf.questionnaire import (
    METADATA_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    ORDINAL_COLUMNS,
    SPLIT,
    TEST,
    TRAIN,
)
from tallyleaf.sources.tables import read_table


@dataclass(frozen=True)
class Survey:
    """A directory of Parquet tables, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def train(self) -> DataFrame:
        """The labelled training forms."""
        return self.table("child_train")

    @cached_property
    def test(self) -> DataFrame:
        """The unlabelled test forms to score."""
        return self.table("child_test")

    @cached_property
    def forms(self) -> DataFrame:
        """The union of the train and test forms, tagged with a ``split`` column."""
        return union_train_test(self.train, self.test)

    @cached_property
    def ruled_forms(self) -> DataFrame:
        """``forms``, after validating that both splits have the data dictionary's required columns."""
        forms = self.forms
        for split_df in (self.train, self.test):
            require_columns(split_df, self.dictionary.actions, "the data dictionary")
        return forms

    @cached_property
    def template(self) -> DataFrame:
        """The template defining the result file's required IDs and row order."""
        return self.table("result_template")

    @cached_property
    def updates(self) -> DataFrame:
        """Late-arriving new and corrected forms, which may contain duplicates."""
        return self.table("child_updates")

    @cached_property
    def records(self) -> DataFrame:
        """Labelled forms as unparsed CSV records."""
        return self.table("survey_records")

    @cached_property
    def dictionary(self) -> DataDictionary:
        """The data dictionary of transformation rules for form columns."""
        return DataDictionary.from_table(
            self.table("variable_rules"), protected=METADATA_COLUMNS
        )

    @cached_property
    def codebook(self) -> Codebook:
        """The answer-to-code mappings for ordinal columns."""
        return Codebook.from_table(self.table("codebook"))

    @cached_property
    def stored_model(self) -> TreeEnsemble:
        """The tree ensemble trained on the measure columns in a previous year."""
        return TreeEnsemble.from_table(self.table("tree_nodes"), MEASURE_COLUMNS)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test forms, tagging each row with its split."""
    return tagged_union({TRAIN: train_df, TEST: test_df}, SPLIT)


def split_train_test(forms: DataFrame, prefix: str) -> Mapping[str, DataFrame]:
    """Split unioned forms into ``<prefix>_train`` and an unlabelled ``<prefix>_test``."""
    train_df, test_df = split_by_tag(forms, SPLIT, [TRAIN, TEST])
    return {f"{prefix}_{TRAIN}": train_df, f"{prefix}_{TEST}": test_df.drop(LABEL)}


def pack_form_columns(forms: DataFrame) -> DataFrame:
    """Pack the measure and ordinal columns into one array each for readability."""
    return pack_columns(
        forms, {"measures": MEASURE_COLUMNS, "ordinals": ORDINAL_COLUMNS}
    )
