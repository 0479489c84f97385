from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from tallyleaf.operators.encoding import OneHotEncoder, fill_category
from tallyleaf.operators.imputation import KnnImputer
from tallyleaf.operators.scaling import Scaler
from tallyleaf.operators.stages import EstimatorStage, FunctionStage


def test_operators_fit_and_transform_as_mllib_pipeline_stages(spark):
    schema = "id int, a double, b double, kind string"
    train_df = spark.createDataFrame(
        [(1, 0.0, 10.0, "home"), (2, 2.0, 30.0, None)], schema
    )
    test_df = spark.createDataFrame([(3, 3.0, None, None)], schema)
    stages = [
        EstimatorStage(KnnImputer.fit, ["a", "b"], key="id", k=1),
        EstimatorStage(Scaler.fit_standard, ["a"]),
        FunctionStage(fill_category, ["kind"]),
        EstimatorStage(OneHotEncoder.fit, ["kind"]),
        VectorAssembler(inputCols=["a", "b", "kind_missing"], outputCol="features"),
    ]
    assert list(
        Pipeline(stages=stages).fit(train_df).transform(test_df).first().features
    ) == [2, 30, 1]
