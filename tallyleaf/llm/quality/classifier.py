"""Train a quality classifier on labelled documents and use it to score a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import matrix_to_list_array
from tallyleaf.llm.common.frames import (
    broadcast_if_small,
    scratch_tables,
    select_texts,
    text_or_empty,
)
from tallyleaf.llm.common.utf8 import rechunk_batches
from tallyleaf.llm.quality.statistics import FEATURE_NAMES, text_statistics
from tallyleaf.llm.quality.trees import FlatTrees, TreeSettings

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a document from 0 (low quality) to 1 (high quality) using only its text."""

    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        settings: TreeSettings = TreeSettings(),
    ) -> "QualityClassifier":
        """Train on ``docs`` joined to ``labels`` (``doc_id``, and ``quality`` 0 or 1).

        At most ``max_examples`` labelled documents are sampled by id hash. Null ids, null labels
        and labels with no matching document are ignored. Duplicate ids are merged into one example
        with the mean of their labels. With no training examples, every text scores 0.5.
        """
        valid_labels = labels.filter(F.col("quality").isin(0, 1))
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("label")
        )
        matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")

        @F.arrow_udf("array<double>")
        def compute_features(column: pa.Array) -> pa.Array:
            return matrix_to_list_array(_extract_features(column))

        with scratch_tables(docs.sparkSession) as materialize:
            sampled_labels = materialize(
                matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                    max_examples
                )
            )
            examples = (
                select_texts(docs)
                .join(broadcast_if_small(sampled_labels), "doc_id")
                .select("doc_id", "label", compute_features("text").alias("row"))
                .groupBy("doc_id", "label")
                .agg(F.min("row").alias("row"))
                .toArrow()
                .sort_by("doc_id")
            )
        features = (
            pc.list_flatten(examples["row"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
        )
        return cls(FlatTrees.fit(features, examples["label"].to_numpy(), settings))

    def score(self, text_col: str = "text") -> Column:
        """Score each full text in ``text_col``, treating null as empty. Requires no shuffle."""

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(_extract_features(column)))

        return quality(text_or_empty(text_col))

    def keep(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.filter(self.score() >= min_score)


def _extract_features(column: pa.Array) -> np.ndarray:
    features = [
        text_statistics(chunk["text"])
        for chunk in rechunk_batches([pa.record_batch({"text": column})])
    ]
    return np.concatenate([np.zeros((0, len(FEATURE_NAMES))), *features])
