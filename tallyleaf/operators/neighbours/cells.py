"""Spatial partitioning of rows into cells, so that a query can skip cells that are too far away.

Every split has three branches: at most a threshold, above it, and missing. A cell thus determines
which columns are present or missing in its rows, giving a valid lower bound on distances to them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyleaf.operators.neighbours.distances import CLIP

_ROUNDING_TOLERANCE = 4 * float(np.finfo(np.float32).eps)

# A squared standardised gap of this size already prunes most rows, so larger gaps score no higher.
_DECISIVE_GAP = 4.0

# Scores a median split of each column, given the sorted columns and their medians.
SplitCriterion = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compactness(ordered: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Score splits by column spread, so that a cell's rows end up close to its centre."""
    present_fraction = np.count_nonzero(~np.isnan(ordered), axis=0) / len(ordered)
    return np.nansum(np.abs(ordered - medians), axis=0) * present_fraction**5


def separation(ordered: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Score splits by each side's distance from the other's range. Binary columns score well."""
    is_low = ordered <= medians
    is_high = ordered > medians
    min_high = np.where(is_high, ordered, CLIP).min(axis=0)
    gaps = np.where(is_high, ordered - medians, min_high - ordered)
    n_low = is_low.sum(axis=0)
    n_high = is_high.sum(axis=0)
    weighted_gaps = np.fmin(gaps**2, _DECISIVE_GAP) * (
        is_low * n_high + is_high * n_low
    )
    return weighted_gaps.sum(axis=0) * ((n_low + n_high) / len(ordered)) ** 3


class Bounds(NamedTuple):
    """Bounding boxes: the value range and an all-missing flag for each region and column.

    A column that is missing in only some of a region's rows has an infinite range.
    """

    low: np.ndarray
    high: np.ndarray
    absent: np.ndarray

    @classmethod
    def around(cls, rows: np.ndarray, starts: np.ndarray) -> "Bounds":
        """Return the minimum bounding boxes of the row segments that begin at ``starts``."""
        low = np.minimum.reduceat(rows, starts)
        high = np.maximum.reduceat(rows, starts)
        absent = np.logical_and.reduceat(np.isnan(rows), starts)
        return cls(np.fmax(low, -np.inf), np.fmin(high, np.inf), absent)

    def floors(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance between each region and each query.

        The bound is NaN for a region that shares no column with the query.
        """
        # float32 is safe because the ranges are widened, and the sum reduced, by its rounding error.
        lows, highs, points = (
            np.clip(x.T, -CLIP, CLIP) for x in (self.low, self.high, queries)
        )
        lows, highs = lows - _ROUNDING_TOLERANCE * np.abs(
            lows
        ), highs + _ROUNDING_TOLERANCE * np.abs(highs)
        by_column = (x.astype(np.float32, order="C") for x in (lows, highs, points))
        is_bounded = (np.isfinite(self.low) | np.isfinite(self.high)).T
        total = np.zeros((len(self.low), len(queries)), np.float32)
        for low, high, values, idx in zip(
            *by_column, map(np.flatnonzero, is_bounded), strict=True
        ):
            gaps = low[idx, None] - values
            np.maximum(gaps, values - high[idx, None], out=gaps)
            np.fmax(gaps, np.zeros_like(values), out=gaps)
            total[idx] += np.square(gaps, out=gaps)
        n_shared = (~self.absent).astype(np.float32) @ (~np.isnan(points)).astype(
            np.float32
        )
        n_shared[n_shared == 0] = np.nan
        total *= len(points) * (1 - (len(points) + 4) * _ROUNDING_TOLERANCE)
        return np.divide(total, n_shared, out=total)


@dataclass(frozen=True)
class CellTree:
    """A partition tree stored as per-node arrays. Its leaf cells are numbered left to right."""

    column: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray
    cell: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        rows_per_cell: int,
        max_cells: int,
        criterion: SplitCriterion = separation,
    ) -> "CellTree":
        """Split until no cell holds more than ``rows_per_cell`` distinct rows of ``sample``."""
        queue, nodes, leaves = [(sample, ())], [], []
        while len(nodes) < len(queue):
            rows, path = queue[len(nodes)]
            queue[len(nodes)] = None
            can_split = len(rows) > rows_per_cell and len(queue) + 2 < max_cells
            split = _find_best_split(rows, criterion) if can_split else None
            if split is None:
                leaves.append((path, len(nodes)))
                nodes.append((0, 0.0, 0))
                continue
            column, threshold = split
            nodes.append((column, threshold, len(queue)))
            values = rows[:, column]
            branch_masks = values <= threshold, values > threshold, np.isnan(values)
            queue += [
                (rows[mask], (*path, branch))
                for branch, mask in enumerate(branch_masks)
            ]
        cell = np.full(len(nodes), -1)
        cell[[node for _, node in sorted(leaves)]] = np.arange(len(leaves))
        return cls(*map(np.array, zip(*nodes, strict=True)), cell)

    def __len__(self) -> int:
        return int(self.cell.max()) + 1

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the cell index of each row."""
        node = np.zeros(len(rows), np.intp)
        while len(active_rows := np.flatnonzero(self.cell[node] < 0)):
            current = node[active_rows]
            values = rows[active_rows, self.column[current]]
            branch = np.where(np.isnan(values), 2, values > self.threshold[current])
            node[active_rows] = self.first_child[current] + branch
        return self.cell[node]


def _find_best_split(
    rows: np.ndarray, criterion: SplitCriterion
) -> tuple[int, float] | None:
    """Return the best-scoring column and its median, or None. Sparse columns score low."""
    ordered = np.sort(rows, axis=0)
    columns = np.arange(rows.shape[1])
    counts = np.count_nonzero(~np.isnan(rows), axis=0)
    n_below_max = np.count_nonzero(ordered < ordered[counts - 1, columns], axis=0)
    medians = ordered[np.minimum((counts - 1) // 2, n_below_max - 1), columns]
    scores = np.where(n_below_max > 0, criterion(ordered, medians), 0.0)
    best = int(scores.argmax())
    return (best, float(medians[best])) if scores[best] > 0 else None
