import csv
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyleaf import cli
from tallyleaf.plans import stored_model
from tallyleaf.sources.tables import read_table
from tests.compare import run_sql
from tests.tables import copy_tables

RANK_COLUMNS = [f"feature_{rank}" for rank in range(1, 16)]


def read_result_rows(output_dir: Path) -> list[dict]:
    rows = []
    for part in sorted((output_dir / "result.csv").glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_template_ids(data_dir: str) -> list[str]:
    return run_sql("SELECT child_id FROM result_template ORDER BY line_no", data_dir)[
        0
    ].to_pylist()


@pytest.fixture(scope="module")
def many_levels_dir(awkward_dir, tmp_path_factory) -> str:
    """Copy the tables, dropping rules so a date and a note column stay high-cardinality strings."""

    def drop_rules(rules):
        return [
            rule
            for rule in rules
            if rule["variable_name"] not in ("child_dob", "child_notes")
        ]

    return copy_tables(
        awkward_dir, tmp_path_factory.mktemp("levels"), variable_rules=drop_rules
    )


def test_rerun_overwrites_corrupt_output(spark, small_dir, tmp_path):
    (tmp_path / "result.csv").mkdir()
    (tmp_path / "result.csv" / "part-99999.csv").write_text("child_id\nleft over\n")
    stored_model.stored_model_result_file(spark, small_dir, str(tmp_path))
    assert [row["child_id"] for row in read_result_rows(tmp_path)] == read_template_ids(
        small_dir
    )


def test_cli_splittable_flag_reads_csv_in_multiple_partitions(
    spark, tmp_path, session_conf, monkeypatch
):
    for name in ("child_train", "child_test"):
        (tmp_path / f"{name}.csv").write_text(
            "child_id,child_age\n" + "someone,50\n" * 1000
        )
    session_conf("spark.sql.files.maxPartitionBytes", "2000")
    train_dfs = []
    monkeypatch.setattr(
        cli, "fit_model", lambda survey, *_: train_dfs.append(survey.train)
    )
    for options in ([], ["--splittable"]):
        cli.main(["fit", "--csv", str(tmp_path), "unused", *options])
    assert [(df.rdd.getNumPartitions(), df.count()) for df in train_dfs] == [
        (1, 1000),
        (6, 1000),
    ]
