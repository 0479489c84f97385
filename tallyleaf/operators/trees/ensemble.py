"""Additive tree ensemble, stored as a node table and applied to rows without a shuffle."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyleaf.functions.numbers import number_array
from tallyleaf.operators.arrays import to_lists, to_matrix
from tallyleaf.operators.columns import MissingColumnError, require_columns
from tallyleaf.operators.trees.shapley import ShapleyTables
from tallyleaf.operators.trees.tree import Node, Tree
from tallyleaf.runtime import collect_bounded, create_small_df

NODE_SCHEMA = (
    "tree_id bigint, node_no bigint, is_leaf boolean, feature string, "
    "threshold double, leaf_value double, cover bigint"
)

# The model is serialized to every task. This limit is about 8,000 full depth-6 trees, or ~40 MB.
MAX_NODES = 1_000_000

# Input values (100 MB) a task buffers so that each tree's lookup tables are built once per buffer.
_VALUES_AT_ONCE = 12_000_000


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees in ascending id order. ``features`` defines the element order of input arrays."""

    features: Sequence[str]
    trees: Mapping[int, Tree]

    @classmethod
    def from_table(cls, nodes_df: DataFrame, features: Sequence[str]) -> "TreeEnsemble":
        """Load a ``NODE_SCHEMA`` table. Raise if a split uses a feature not in ``features``."""
        node_cols = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
        rows = collect_bounded(
            nodes_df.select(*node_cols), MAX_NODES, "the table of tree nodes"
        )
        feature_indices = {name: idx for idx, name in enumerate(features)}
        missing = sorted(
            {row.feature for row in rows if not row.is_leaf} - set(feature_indices)
        )
        if missing:
            raise MissingColumnError(
                f"the model uses absent features: {', '.join(missing)}"
            )
        trees: dict[int, dict[int, Node]] = {}
        for tree_id, node_no, is_leaf, feature, threshold, value, cover in sorted(rows):
            node = Node(
                None if is_leaf else feature_indices[feature], threshold, value, cover
            )
            trees.setdefault(tree_id, {})[node_no] = node
        return cls(
            tuple(features), {tree_id: Tree(tree) for tree_id, tree in trees.items()}
        )

    def rows(self) -> list[tuple]:
        """Return one ``NODE_SCHEMA`` row per node. Leaves have an empty feature name."""
        return [
            (
                tree_id,
                node_no,
                idx is None,
                "" if idx is None else self.features[idx],
                *fields,
            )
            for tree_id, tree in self.trees.items()
            for node_no, (idx, *fields) in sorted(tree.nodes.items())
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with ``NODE_SCHEMA``."""
        return create_small_df(spark, self.rows(), NODE_SCHEMA)

    def extended(self, trees: Sequence[Tree]) -> "TreeEnsemble":
        """Return a new ensemble with ``trees`` appended after the highest existing id."""
        new_trees = dict(enumerate(trees, start=max(self.trees, default=0) + 1))
        return TreeEnsemble(self.features, {**self.trees, **new_trees})

    def __len__(self) -> int:
        return len(self.trees)

    def __getitem__(self, tree_slice: slice) -> "TreeEnsemble":
        return TreeEnsemble(self.features, dict(list(self.trees.items())[tree_slice]))

    @property
    def base_value(self) -> float:
        """The mean training prediction. Adding a row's contributions gives its prediction."""
        return sum((tree.mean_value for tree in self.trees.values()), 0.0)

    def contribution_limits(self) -> list[float]:
        """Return an upper bound on each feature's absolute contribution for any row."""
        limits = [0.0] * len(self.features)
        for tree in self.trees.values():
            leaf_values = [
                node.value for node in tree.nodes.values() if node.feature is None
            ]
            for feature_idx in {node.feature for node in tree.nodes.values()} - {None}:
                limits[feature_idx] += max(leaf_values) - min(leaf_values)
        return limits

    def inputs(self, df: DataFrame) -> Column:
        """Assemble the feature columns of ``df`` into the model's input array."""
        require_columns(df, self.features, "the model")
        return number_array(self.features)

    def predict(self, inputs: Column) -> Column:
        """Score an input array column. Null and non-finite values go left at every split."""

        @F.arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(self._predict(self._columns(batch)))

        return predict(inputs)

    def explain(self, df: DataFrame, inputs: Column | None = None) -> DataFrame:
        """Add ``prediction`` and ``contributions``, an array with each feature's Shapley value."""

        @F.arrow_udf("prediction double, contributions array<double>")
        def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self.explain_batches(batches)

        inputs = self.inputs(df) if inputs is None else inputs
        explained_df = df.withColumn("_explained", explain(inputs))
        return explained_df.select("*", "_explained.*").drop("_explained")

    def explain_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Explain a task's Arrow batches, holding only one tree's lookup tables at a time."""
        matrices = map(self._columns, batches)
        while buffer := _collect_batch_arrays(matrices):
            batch_pairs = [(columns, np.zeros_like(columns)) for columns in buffer]
            for tables in map(ShapleyTables, self.trees.values()):
                for columns, contributions in batch_pairs:
                    tables.add_contributions(columns, contributions)
            for columns, contributions in batch_pairs:
                arrays = [pa.array(self._predict(columns)), to_lists(contributions.T)]
                yield pa.StructArray.from_arrays(
                    arrays, ["prediction", "contributions"]
                )

    def staged_errors(self, df: DataFrame, inputs: Column, label: Column) -> DataFrame:
        """Compute ``rmse`` against ``label`` at each stage, using the first ``n_trees`` trees."""

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse, n_rows = np.zeros(len(self)), 0
            for batch in batches:
                columns = self._columns(batch["inputs"])
                residual = batch["label"].to_numpy(zero_copy_only=False, writable=True)
                n_rows += len(batch)
                for stage, tree in enumerate(self.trees.values()):
                    residual -= tree.predict(columns)
                    sse[stage] += residual @ residual
            n_trees = np.arange(1, len(self) + 1, dtype=np.int32)
            arrays = [n_trees, sse, np.full(len(self), n_rows)]
            yield pa.record_batch(arrays, ["n_trees", "squares", "n_rows"])

        return (
            df.select(inputs.alias("inputs"), label.cast("double").alias("label"))
            .mapInArrow(
                sum_squared_errors, "n_trees int, squares double, n_rows bigint"
            )
            .groupBy("n_trees")
            .agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_rows"))).alias("rmse"))
        )

    def _columns(self, batch: pa.Array) -> np.ndarray:
        columns = np.array(to_matrix(batch, len(self.features)).T, order="C")
        columns[~np.isfinite(columns)] = -np.inf
        return columns

    def _predict(self, columns: np.ndarray) -> np.ndarray:
        predictions = np.zeros(columns.shape[1])
        for tree in self.trees.values():
            predictions += tree.predict(columns)
        return predictions


def _collect_batch_arrays(batches: Iterator[np.ndarray]) -> list[np.ndarray]:
    buffer, n_values = [], 0
    while n_values < _VALUES_AT_ONCE and (columns := next(batches, None)) is not None:
        buffer.append(columns)
        n_values += columns.size
    return buffer
