"""NaN-aware distances between rows: exact for selected pairs, approximate for a whole matrix.

The approximation is a float32 matrix product that can give false positives but no false negatives.
"""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from tallyleaf.functions.numbers import TIE_DECIMALS

# Screening clips coordinates so that their squares cannot overflow. This only reduces distances.
CLIP = 1e12
_NO_LIMIT = 1e30

Reach = TypeVar("Reach", np.ndarray, Column)


def add_tie_tolerance(sq_radius: Reach) -> Reach:
    """Widen a squared search radius to include every donor that could tie at its boundary."""
    return sq_radius * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS


def sq_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared distance between corresponding rows, or NaN if they share no column."""
    sq_diffs = np.square(left - right)
    n_shared = np.einsum("ij->i", ~np.isnan(sq_diffs), dtype=np.int32)
    total = np.einsum("ij->i", np.fmax(sq_diffs, 0.0, out=sq_diffs))
    return total * sq_diffs.shape[1] / np.where(n_shared, n_shared, np.nan)


def donor_terms(donors: np.ndarray) -> np.ndarray:
    """Build the donor matrix of the screening product."""
    present, values, margin = _screening_parts(donors)
    return np.hstack([present, values, (1 - margin) * values**2], dtype=np.float32)


def query_terms(queries: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
    """Build rows whose product with ``donor_terms`` is negative for every donor within the radius.

    The product is the sum, over shared columns, of ``(x - y)**2 - sq_radius / n_columns``.
    """
    present, values, margin = _screening_parts(queries)
    offsets = present * (
        (1 - margin) * values**2
        - (1 + margin) * mean_sq_thresholds(sq_radius, queries.shape[1])
    )
    return np.hstack([offsets, -2 * values, present], dtype=np.float32)


def mean_sq_thresholds(sq_radius: np.ndarray, n_columns: int) -> np.ndarray:
    """Return a column vector of each radius's maximum mean squared difference on shared columns."""
    return np.minimum(add_tie_tolerance(sq_radius) / n_columns, _NO_LIMIT)[:, None]


def rounding_margin(n_terms: int) -> float:
    """Return an upper bound on the relative error of a float32 dot product of this length."""
    return 2 * (n_terms + 4) * float(np.finfo(np.float32).eps)


def _screening_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the non-missing mask, clipped zero-filled values and the product's rounding margin."""
    present = ~np.isnan(rows)
    margin = rounding_margin(3 * rows.shape[1])
    return present, np.where(present, np.clip(rows, -CLIP, CLIP), 0.0), margin
