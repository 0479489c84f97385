"""Persist tree ensembles as a table of nodes and a table of ordered feature names."""

from pyspark.sql import SparkSession

from tallyleaf.operators.trees.ensemble import MAX_NODES, TreeEnsemble
from tallyleaf.runtime import collect_bounded, create_small_df
from tallyleaf.sources.tables import read_table, write_tables


def write_ensemble(spark: SparkSession, model: TreeEnsemble, folder: str) -> None:
    """Write the ``tree_nodes`` and ``feature_names`` tables, overwriting any existing model."""
    feature_names_df = create_small_df(
        spark, enumerate(model.features, 1), "feature_no int, feature string"
    )
    tables = {"tree_nodes": model.to_table(spark), "feature_names": feature_names_df}
    write_tables({name: df.coalesce(1) for name, df in tables.items()}, folder)


def read_ensemble(spark: SparkSession, folder: str) -> TreeEnsemble:
    """Load a model saved by ``write_ensemble``."""
    feature_names_df = read_table(spark, folder, "feature_names")
    features = [
        name
        for _, name in sorted(
            collect_bounded(feature_names_df, MAX_NODES, "the feature list")
        )
    ]
    return TreeEnsemble.from_table(read_table(spark, folder, "tree_nodes"), features)
