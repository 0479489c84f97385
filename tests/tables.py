"""Helpers for writing modified copies of the survey tables. All corrupted values are synthetic."""

import math
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyleaf.questionnaire import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FORM_COLUMNS,
    MARKUP_COLUMNS,
    MEASURE_COLUMNS,
    NOTE_COLUMNS,
)

TABLES = (
    "child_train",
    "child_test",
    "child_updates",
    "result_template",
    "survey_records",
    "variable_rules",
    "codebook",
    "tree_nodes",
)

EDGE_CASE_VALUES = {
    **dict.fromkeys(
        MEASURE_COLUMNS[:-1], [math.nan, math.inf, -math.inf, -0.0, 123456.789]
    ),
    **dict.fromkeys(
        CATEGORY_COLUMNS, ["", "NA", "missing", "a.b", "`", "\U0001f642", "～"]
    ),
    **dict.fromkeys(
        NOTE_COLUMNS, ["", '"', "a\r\nb", "ends in \\", "null", " x ", "y" * 30_000]
    ),
    **dict.fromkeys(
        MARKUP_COLUMNS, ["<b>", "<b>missing</b>", "<b>\u3000Fair\u2028", "</b>"]
    ),
    **dict.fromkeys(
        DATE_COLUMNS,
        [
            "0001-01-01",
            "0000-01-01",
            "1582-10-10",
            "1969-12-31 23:59:59.5",
            "2021-03-14 02:30:00",
            "2021-01-01 24:00:00",
            "2021-01-01\n",
            "2021-1-1",
        ],
    ),
    "district_code": [-3, 100],
    "id_facility": [-7],
}


def copy_tables(
    source_dir: str, output_dir: Path, **transforms: Callable[[list[dict]], list[dict]]
) -> str:
    """Copy all tables, applying any ``transforms`` (keyed by table name) to their rows."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in transforms:
            table = pa.Table.from_pylist(
                transforms[name](table.to_pylist()), table.schema
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_skewed_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables, injecting edge cases and data skew.

    A third of the forms become duplicates of one form, and a third of the updates share a child ID.
    """
    rng = random.Random(7)

    def corrupt_forms(rows: list[dict]) -> list[dict]:
        for row in rows:
            for name in FORM_COLUMNS:
                if rng.random() < 0.04:
                    row[name] = rng.choice([None, *EDGE_CASE_VALUES.get(name, [])])
        duplicate_form = {name: rows[0][name] for name in FORM_COLUMNS} | {
            "child_height": None
        }
        return [
            row | duplicate_form if i % 3 == 0 else row for i, row in enumerate(rows)
        ]

    def corrupt_updates(rows: list[dict]) -> list[dict]:
        unique_updates = corrupt_forms(
            list({row["update_id"]: row for row in rows}.values())
        )
        for i, row in enumerate(unique_updates):
            if i % 3 == 1:
                row["child_id"] = unique_updates[0]["child_id"]
            if i % 7 == 2:
                row[rng.choice(["child_id", "edited_at"])] = None
        return unique_updates + unique_updates[::4]

    def append_edge_case_records(rows: list[dict]) -> list[dict]:
        text = rows[0]["record_text"]
        key, facility, rest = text.split(",", 2)
        edge_cases = [
            None,
            "",
            text,
            text + "\n",
            text + ",",
            '"' + text,
            f"NA,{facility},{rest}",
            f'"{key}","+{facility}",{rest}',
            f"{key},9223372036854775808,{rest}",
            text.rpartition(",")[0] + ",1e999",
            text.rpartition(",")[0] + ",#N/A",
        ]
        return rows + [
            {"record_id": -n, "record_text": t} for n, t in enumerate(edge_cases, 1)
        ]

    copy_tables(
        source_dir,
        output_dir,
        child_train=corrupt_forms,
        child_test=corrupt_forms,
        child_updates=corrupt_updates,
        survey_records=append_edge_case_records,
    )
