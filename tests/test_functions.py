import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyleaf.functions import dates, numbers, text
from tallyleaf.functions.basics import deduplicate_names, name_at


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values of a given Spark SQL type."""

    def apply(function, dtype, values):
        df = spark.createDataFrame(list(enumerate(values)), f"id int, value {dtype}")
        return [
            row[0]
            for row in df.orderBy("id").select(function(F.col("value"))).collect()
        ]

    return apply


def test_markup_is_trimmed_before_label_extraction(evaluate):
    cases = {
        "x <b> Good:</b> y": ("Good:", "Good"),
        "<b>(Basic). </b>": ("(Basic). ", "Basic "),
        "<b>A</b><b>B</b>": ("A", "A"),
        "<b>\xa0 open\n": ("open", "open"),
        "<b></b>late": ("", ""),
        "<B>loud</B>": (None, None),
        None: (None, None),
    }
    assert evaluate(text.extract_between, "string", cases) == [
        a for a, _ in cases.values()
    ]
    assert evaluate(text.clean_label, "string", cases) == [b for _, b in cases.values()]


def test_contains_flag_is_zero_for_null(evaluate):
    values = ["en+fr", "en", None]
    assert evaluate(lambda c: text.contains_flag(c, "+"), "string", values) == [1, 0, 0]
    regex_flags = evaluate(
        lambda c: text.contains_flag(c, "n$", regex=True), "string", values
    )
    assert regex_flags == [0, 1, 0]


def test_map_values_requires_exact_match(evaluate):
    codes = {"None": 0, "1 – 2": 1, 'it’s "x"': 2}
    values = ["None", "none", "1 – 2", "1 - 2", 'it’s "x"', None]
    actual = evaluate(lambda c: text.map_values(c, codes), "string", values)
    assert actual == [0, None, 1, None, 2, None]


def test_scale_total_skips_unscored_answers(evaluate):
    def sum_scores(answers):
        return text.scale_total(
            [answers[i] for i in range(3)], {"Often": 2, "Sometimes": 1}
        )

    rows = [["Often", "Sometimes", "Unsure"], [None, None, None]]
    assert evaluate(sum_scores, "array<string>", rows) == [3.0, 0.0]


def test_numbers_are_parsed_strictly(evaluate):
    values = [
        "+12",
        ".5",
        "300.",
        "1.2e3",
        "12d",
        " 1",
        "1\n",
        "1,5",
        "1e999",
        "9" * 20,
        "٣",
    ]
    assert evaluate(text.parse_whole_number, "string", values) == [12, *[None] * 10]
    expected_decimals = [12.0, 0.5, 300.0, 1200.0, *[None] * 5, 1e20, None]
    assert evaluate(text.parse_decimal_number, "string", values) == expected_decimals


def test_integral_values_are_formatted_without_decimal_or_exponent(evaluate):
    values = [3.0, 2.5, 7e9, -0.0, math.nan, None]
    expected = ["3", "2.5", "7000000000", "0", None, None]
    assert evaluate(text.number_as_text, "double", values) == expected


def test_clip_and_finite_preserve_nulls(evaluate):
    values = [-5.0, 100.0, 9000.0, None]
    assert evaluate(lambda c: numbers.clip(c, 0, 2682), "double", values) == [
        0,
        100,
        2682,
        None,
    ]
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite, "double", values) == [1.0, None, None, None, None]


def test_ratio_and_interaction(evaluate):
    pairs = [[30, 4], [30, 0], [0, 0], [None, 4], [2**30, 2**30]]
    ratios = evaluate(lambda c: numbers.ratio(c[0], c[1]), "array<int>", pairs)
    assert ratios == [7.5, None, None, None, 1.0]
    products = evaluate(lambda c: numbers.interaction(c[0], c[1]), "array<int>", pairs)
    assert products == [120.0, 0.0, 0.0, None, 2.0**60]


def test_row_null_count_handles_many_or_no_columns(evaluate):
    assert evaluate(lambda c: numbers.row_null_count([c] * 600), "int", [1, None]) == [
        0,
        600,
    ]
    assert evaluate(lambda c: numbers.row_null_count([]), "int", [None]) == [0]


def test_parse_timestamp_requires_valid_date_and_exact_format(evaluate):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2021-03-14 02:30:00.25": datetime(2021, 3, 14, 2, 30, 0, 250_000),
    }
    invalid = [
        "2021-02-30",
        "31/03/2021",
        "",
        "2021",
        " 2021-01-01",
        "2021-01-01T10:00:00",
    ]
    actual = evaluate(dates.parse_timestamp, "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_timestamp_with_custom_format(evaluate):
    actual = evaluate(
        lambda c: dates.parse_timestamp(c, "dd/MM/yyyy"),
        "string",
        ["31/03/2021", "31/02/2021", "x"],
    )
    assert actual == [datetime(2021, 3, 31), None, None]


def test_date_parts_ignore_session_time_zone(evaluate):
    def extract_parts(value):
        ts = dates.parse_timestamp(value)
        return F.struct(
            dates.date_month(ts), dates.weekday_name(ts), dates.epoch_seconds(ts)
        )

    cases = {
        "2021-03-01": (3, "Monday", 1614556800),
        "1969-12-31 23:59:59.5": (12, "Wednesday", -1),
        "2021-03-14 02:30:00": (3, "Sunday", 1615689000),
        "9999-12-31": (12, "Friday", 253402214400),
        None: (None, None, None),
    }
    assert [tuple(row) for row in evaluate(extract_parts, "string", cases)] == list(
        cases.values()
    )


def test_name_lookup_and_deduplication(evaluate):
    assert evaluate(lambda c: name_at(["a'\\", "🙂"], c), "int", [0, 1, 2]) == [
        "a'\\",
        "🙂",
        None,
    ]
    assert deduplicate_names(["x_Yes", "x_yes", "id"], taken=["ID"]) == [
        "x_Yes",
        "x_yes__2",
        "id__2",
    ]
