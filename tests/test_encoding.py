import pytest
from tallyleaf.operators.columns import to_categorical
from tallyleaf.operators.encoding import Codebook, OneHotEncoder, fill_category
from tallyleaf.plans import encoding
from tallyleaf.sources.tables import read_table
from tests.compare import assert_same_rows, collect_column


def make_single_column_df(spark, dtype, values):
    return spark.createDataFrame(list(enumerate(values)), f"id int, x {dtype}")


def test_codebook_encodes_null_as_missing_and_unknown_values_as_null(spark):
    df = make_single_column_df(
        spark, "string", ["None", "Some", "missing", None, "some"]
    )
    codebook = Codebook({"x": {"missing": -1, "None": 0, "Some": 1}})
    assert collect_column(codebook.transform(df, ["x"]), "x") == [0, 1, -1, -1, None]
    assert collect_column(Codebook({}).transform(df, ["x"]), "x") == [None] * 5


def test_numeric_levels_sort_numerically_with_missing_last(spark):
    df = fill_category(
        to_categorical(make_single_column_df(spark, "int", [10, None, 2, -1]), ["x"]),
        ["x"],
    )
    assert OneHotEncoder.fit(df, ["x"]).levels == {"x": ["-1", "2", "10", "missing"]}


def test_string_levels_sort_by_code_point(spark):
    df = fill_category(
        make_single_column_df(spark, "string", ["z", None, "10", "2", "🙂", "～", ""]),
        ["x"],
    )
    assert OneHotEncoder.fit(df, ["x"]).levels == {
        "x": ["", "10", "2", "missing", "z", "～", "🙂"]
    }


def test_reference_unseen_and_null_levels_encode_as_all_zeros(spark):
    encoder = OneHotEncoder.fit(
        make_single_column_df(spark, "string", ["a", "b", "c"]), ["x"]
    )
    df = make_single_column_df(spark, "string", ["a", "c", "new", None])
    assert sorted(encoder.transform(df).collect()) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_single_level_produces_no_indicator_columns(spark):
    df = make_single_column_df(spark, "string", ["a", "a"])
    assert OneHotEncoder.fit(df, ["x"]).transform(df).columns == ["id"]


def test_edge_case_levels_produce_unique_parquet_safe_column_names(spark, tmp_path):
    df = make_single_column_df(spark, "string", ["1.0", "1.5", "Yes", "`2`", "yes"])
    OneHotEncoder.fit(df, ["x"]).transform(df).write.parquet(str(tmp_path / "encoded"))
    encoded_df = spark.read.parquet(str(tmp_path / "encoded"))
    assert encoded_df.columns == ["id", "x_1.5", "x_Yes", "x_`2`", "x_yes__2"]
    assert encoded_df.filter("id = 4").first() == (4, 0, 0, 0, 1)


def test_high_cardinality_error_includes_column_name(spark):
    df = spark.range(100).selectExpr("CAST(id AS STRING) AS serial", "'a' AS x")
    with pytest.raises(ValueError, match="serial has 100"):
        OneHotEncoder.fit(df, ["x", "serial"], max_levels=50)


def test_encoding_job_writes_same_tables_for_any_feature_count(
    spark, awkward_dir, wide_dir, tmp_path
):
    for input_dir in (awkward_dir, wide_dir, awkward_dir):
        result_df = encoding.one_hot_encode(spark, input_dir, str(tmp_path))
        table_names = {path.stem for path in tmp_path.iterdir()}
        assert table_names == {"encoded_train", "encoded_test", "indicators", "levels"}
        indicators_df = read_table(spark, str(tmp_path), "indicators")
        for split in ("train", "test"):
            encoded_df = read_table(spark, str(tmp_path), f"encoded_{split}")
            n_children = read_table(spark, input_dir, f"child_{split}").count()
            sizes = collect_column(encoded_df, "features.size", "child_id")
            assert sizes == [indicators_df.count()] * n_children
            exploded_df = encoded_df.selectExpr(
                "child_id", "explode(features.ones) AS position"
            )
            assert_same_rows(
                exploded_df.join(indicators_df, "position").select(
                    "child_id", "feature"
                ),
                result_df.filter(result_df.split == split).select(
                    "child_id", "feature"
                ),
            )
