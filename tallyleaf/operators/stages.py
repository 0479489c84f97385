"""Adapters that wrap this library's operators as ``pyspark.ml.Pipeline`` stages.

A tuner such as ``CrossValidator`` then refits scalers, imputers and encoders inside every fold::

    Pipeline(stages=[
        EstimatorStage(KnnImputer.fit, ["age", "height"], key="id"),
        FunctionStage(fill_category, ["province"]),
        EstimatorStage(OneHotEncoder.fit, ["province"]),
    ])
"""

from collections.abc import Callable
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame


class FunctionStage(Transformer):
    """A transformer that calls ``operator(df, *args, **kwargs)``."""

    def __init__(
        self, operator: Callable[..., DataFrame], *args: Any, **kwargs: Any
    ) -> None:
        super().__init__()
        self._apply = lambda df: operator(df, *args, **kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(dataset)


class EstimatorStage(Estimator):
    """An estimator that calls ``fit(df, *args, **kwargs)`` and wraps the result's ``transform``."""

    def __init__(self, fit: Callable[..., Any], *args: Any, **kwargs: Any) -> None:
        super().__init__()
        self._learn = lambda df: fit(df, *args, **kwargs)

    def _fit(self, dataset: DataFrame) -> FunctionStage:
        return FunctionStage(self._learn(dataset).transform)
