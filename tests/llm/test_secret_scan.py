"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from hypothesis import settings

from tallyleaf.llm import jobs
from tallyleaf.sources.tables import read_table
from tests.llm.corpus import documents, prose, collect_sorted_tuples

HEX = "9f86d081884c7d659a2feaa0c55ad015"


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    docs_df = documents(spark, [(1, f"é Token = '{HEX}'")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "assign:2:43,hex:11:43"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert jobs.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_job_matches_reference_regexes_on_sample_documents(spark, medium_dir):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    actual = {
        row.doc_id: row for row in jobs.secret_findings(spark, medium_dir).collect()
    }
    for doc in read_table(spark, medium_dir, "documents").collect():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(patterns.items())
            for match in re.finditer(pattern, doc.text)
            if len(match[1]) >= min_length
        )
        expected_spans = ",".join(span[2] for span in spans)
        assert (
            actual[doc.doc_id].base_sha256
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        assert actual[doc.doc_id].spans == expected_spans
