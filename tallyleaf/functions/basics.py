"""Expression helpers for column names, array literals and evaluation order."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return F.col(quoted(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array of ``element_type`` from a single JSON literal that Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def item_at(values: Iterable, index: Column | str, element_type: str) -> Column:
    """Return the list element at a zero-based index, or null if out of bounds."""
    return F.get(constant_array(values, element_type), index)


def name_at(names: Iterable[str], index: Column | str) -> Column:
    """Return the name at a zero-based index, or null if out of bounds."""
    return item_at(names, index, "string")


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Otherwise the optimizer would duplicate an expensive or very wide expression into the filter.
    """
    return F.explode(F.array(value))


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append ``__2``, ``__3``, ... to names that collide in Spark's case-insensitive resolution."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}__{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result
