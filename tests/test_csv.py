import csv
import io

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType
from tallyleaf.sources.csv_records import parse_records

# Synthetic text that exercises CSV parsing edge cases.
EDGE_CASE_TEXT = st.text(alphabet='aN A,"\\\n\r\t#\x00é🙂\ufeff\uffff', max_size=6)
ROWS = st.lists(
    st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=40, max_size=60
)


def test_invalid_records_report_first_rejection_reason(spark):
    cases = {
        'a,1,"2.5"': (None, None, None),
        '"' + 'long ""text"" ' * 20_000 + '",1,2': (None, None, None),
        "": ("empty", None, None),
        "a,1": ("malformed", None, None),
        'a"b,1,2': ("malformed", None, None),
        '"a"b,1,2': ("malformed", None, None),
        '"a,1,2': ("malformed", None, None),
        "a,1,2\n": ("malformed", None, None),
        'NA,2022.0,"1,5"': ("bad_number", "year", "2022.0"),
        'a,1," 1"': ("bad_number", "score", " 1"),
        '"NA",1,': ("no_id", None, None),
        "None,,nan": ("no_score", None, None),
    }
    df = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
    schema = StructType.fromDDL("key string, year bigint, score double")
    parsed_df = parse_records(
        df, "text", schema, {"key": "no_id", "score": "no_score"}
    ).orderBy("id")
    assert parsed_df.select("reason", "column_name", "field_text").collect() == list(
        cases.values()
    )
    assert parsed_df.select(*schema.names).first() == ("a", 1, 2.5)
