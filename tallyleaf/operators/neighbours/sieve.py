"""A bitmap index that finds the donors close to a query in every column without a full scan.

No single column can differ by more than the search radius allows. The donors whose value in a
column is missing or at most some limit are stored as a bitmask, so one operation filters 64 donors.
Each query uses its own most selective columns, whereas bounding boxes use the same splits for all
queries. With more donors, the radius shrinks and fewer of them pass the filter.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np

from tallyleaf.operators.arrays import iter_row_batches
from tallyleaf.operators.neighbours.cells import Bounds, CellTree
from tallyleaf.operators.neighbours.distances import (
    CLIP,
    mean_sq_thresholds,
    rounding_margin,
    add_tie_tolerance,
)

# Donors are grouped into blocks of similar rows, whose bitmasks fit in the CPU cache.
_BLOCK_ROWS = 8192
_SAMPLE_STRIDE = 16
_WORDS_PER_BATCH = 1 << 15
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 2048

# A uniform lookup grid maps each value to a bin. Each bin has a bitmask.
_GRID_SIZE = 1024
_OFF_GRID = 0.002
_LEVELS = 48

# Each query uses only its most selective bitmasks.
_MASKS_PER_QUERY = 20

# Bounding-box search is faster if more than this fraction of donors is expected to pass the filter.
_MAX_EXPECTED_SELECTIVITY = 1 / 32

# A query also falls back to it once this fraction has passed. A ranked donor counts as several.
_MAX_SELECTIVITY = 1 / 16
_RANKING_COST = 8


class BitmapIndex:
    """Blocks of standardised donors, with a bitmask for each side and bin.

    A *side* is a column or its negation, so that every bound on a value is an upper bound.
    """

    def __init__(self, donors: np.ndarray) -> None:
        sample = np.clip(donors[::_SAMPLE_STRIDE], -CLIP, CLIP)
        n_donors = len(donors)
        cell_ids = CellTree.fit(sample, _BLOCK_ROWS // _SAMPLE_STRIDE, n_donors).locate(
            donors
        )
        self._at = np.argsort(cell_ids, kind="stable")
        # Cap the block size even when the tree cannot split a cell's rows any further.
        offset_in_cell = np.arange(n_donors) - np.searchsorted(
            cell_ids[self._at], cell_ids[self._at]
        )
        starts = np.flatnonzero(offset_in_cell % (2 * _BLOCK_ROWS) == 0)
        self._runs = [slice(*ends) for ends in pairwise([*starts, n_donors])]
        points = donors[self._at]
        np.clip(points, -CLIP, CLIP, out=points)
        self._points = points.astype(np.float32)
        self._bounds = Bounds.around(points, starts)
        self._most_values = np.maximum.reduceat(_count_non_missing(points), starts)
        self._fit_levels(points, sample)
        self._masks = [
            self._masks_of(points[block_slice]) for block_slice in self._runs
        ]
        self._share_of_mask = (
            sum(np.bitwise_count(masks).sum(axis=1) for masks in self._masks) / n_donors
        )

    def suits(self, queries: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
        """Return a mask of the queries expected to be selective enough for this index."""
        return self._expected_share(queries, sq_radius) <= _MAX_EXPECTED_SELECTIVITY

    def reach_passing(self, queries: np.ndarray, n_candidates: float) -> np.ndarray:
        """Estimate the squared radius at which each query matches ``n_candidates`` donors."""
        # Bisect on a log scale, starting at 1/16 of a standard deviation in each column.
        sq_radius = np.full(len(queries), queries.shape[1] / 16**2)
        for factor in 2 ** (4 / 2 ** np.arange(5)):
            too_wide = (
                self._expected_share(queries, sq_radius) * len(self._at) > n_candidates
            )
            sq_radius *= np.where(too_wide, 1 / factor, factor)
        return sq_radius

    def sift(
        self,
        queries: np.ndarray,
        sq_radius: np.ndarray,
        max_sq_radius: np.ndarray,
        over_budget: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield (query, donor) index pairs: all within ``sq_radius``, some up to ``max_sq_radius``.

        A query that matches too many donors is aborted early and flagged in ``over_budget``.
        """
        queries, n_columns = np.clip(queries, -CLIP, CLIP), queries.shape[1]
        side_rates, column_rates = self._shares(queries, sq_radius)
        # Rank each bitmask by its pass rate among the donors that pass the opposite bound.
        pass_rates = np.tile(column_rates, 2) / np.maximum(
            np.roll(side_rates, n_columns, axis=1), 1e-9
        )
        side = np.argsort(pass_rates.astype(np.float32), axis=1)[
            :, :_MASKS_PER_QUERY
        ].copy()
        values = np.take_along_axis(_with_negated_columns(queries), side, axis=1)
        points = queries.astype(np.float32)
        thresholds = _float32_thresholds(queries, max_sq_radius)
        n_values = _count_non_missing(queries)
        cost = np.zeros(len(queries), np.intp)
        limit = add_tie_tolerance(sq_radius)
        for block, lower_bound in enumerate(self._bounds.floors(queries)):
            block_slice = self._runs[block]
            masks = self._masks[block]
            active = np.flatnonzero((lower_bound <= limit) & ~over_budget)
            for batch in iter_row_batches(
                active, min(_WORDS_PER_BATCH // masks.shape[1], _QUERY_BATCH_SIZE)
            ):
                max_shared = np.minimum(n_values[batch], self._most_values[block])
                slack = (limit[batch] - lower_bound[batch]) * max_shared / n_columns
                mask_ids = self._limits(
                    block, side.take(batch, 0), values.take(batch, 0), slack
                )
                row, donor = _find_set_bits(_intersect_masks(masks, mask_ids))
                matches = _pairs_within_threshold(
                    points[batch],
                    thresholds[batch],
                    max_shared,
                    self._points[block_slice],
                    row,
                    donor,
                )
                cost[batch] += np.diff(row.searchsorted(np.arange(len(batch) + 1)))
                cost[batch] += (
                    np.bincount(row[matches], minlength=len(batch)) * _RANKING_COST
                )
                over_budget[batch] = cost[batch] > _MAX_SELECTIVITY * len(self._at)
                yield np.column_stack(
                    [batch[row[matches]], self._at[block_slice][donor[matches]]]
                )

    def _fit_levels(self, donors: np.ndarray, sample: np.ndarray) -> None:
        """Fit roughly equal-frequency bins for each side, with finer bins in both tails."""
        sample = _with_negated_columns(
            np.where(np.isnan(sample).all(axis=0), 0.0, sample)
        )
        low, high = np.nanquantile(sample, [_OFF_GRID, 1 - _OFF_GRID], axis=0)
        self._scale = (_GRID_SIZE - 3) / np.maximum(high - low, 1e-9)
        self._shift = 1.5 - low * self._scale
        bins = np.zeros((len(low), _GRID_SIZE), np.intp)
        for side, (sign, column) in enumerate(product((1, -1), donors.T)):
            counts = np.bincount(self._on_grid(side, sign * column[~np.isnan(column)]))
            occupied = np.flatnonzero(counts)
            cdf = (np.cumsum(counts) - counts / 2)[occupied] / counts.sum()
            raw_bins = np.floor(np.arccos(1 - 2 * cdf) / np.pi * _LEVELS)
            bins[side, occupied] = np.unique(raw_bins, return_inverse=True)[1]
        # A limit between two values takes the lower bin; otherwise the whole upper bin would pass.
        bins = np.maximum.accumulate(bins, axis=1)
        n_bins = bins[:, -1] + 1
        self._first_mask = np.cumsum(n_bins) - n_bins
        self._mask_at = (bins + self._first_mask[:, None]).ravel()
        self._side_of_mask = np.arange(len(bins)).repeat(n_bins)

    def _on_grid(self, side: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        """Map values to grid indices monotonically, so rounding drops no donor. NaN maps last."""
        coords = values * self._scale.take(side) + self._shift.take(side)
        return np.maximum(
            np.fmin(coords, _GRID_SIZE - 1, out=coords), 0, out=coords
        ).astype(np.intp)

    def _mask_numbers(self, side: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._mask_at.take(side * _GRID_SIZE + self._on_grid(side, values))

    def _masks_of(self, donors: np.ndarray) -> np.ndarray:
        """Build a bitmask per side and bin, of donors whose value is missing or in no higher bin."""
        values = _with_negated_columns(donors)
        side = self._side_of_mask
        bins = self._mask_numbers(np.arange(values.shape[1]), values) - self._first_mask
        bins = np.where(np.isnan(values), 0, bins).T.astype(np.uint8, order="C")
        bins = np.pad(bins, [(0, 0), (0, -len(donors) % 64)], constant_values=255)
        max_bin = (np.arange(len(side)) - self._first_mask[side]).astype(np.uint8)
        return np.packbits(bins[side] <= max_bin[:, None], axis=1).view(np.uint64)

    def _shares(
        self, queries: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's donor pass rates, per side and per column."""
        n_columns = queries.shape[1]
        max_shared = np.minimum(_count_non_missing(queries), self._most_values.max())
        limits = _with_negated_columns(queries) + np.sqrt(
            mean_sq_thresholds(sq_radius, n_columns) * max_shared[:, None]
        )
        side_rates = self._share_of_mask.take(
            self._mask_numbers(np.arange(2 * n_columns), limits)
        )
        return side_rates, side_rates[:, :n_columns] + side_rates[:, n_columns:] - 1

    def _expected_share(self, queries: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
        return self._shares(queries, sq_radius)[1].prod(axis=1)

    def _limits(
        self, block: int, side: np.ndarray, values: np.ndarray, slack: np.ndarray
    ) -> np.ndarray:
        """Return mask IDs, given each query's sum-of-squares ``slack`` at the block's boundary."""
        low = self._bounds.low[block]
        high = self._bounds.high[block]
        lows = np.append(low, -high).take(side)
        highs = np.append(high, -low).take(side)
        gaps = values - np.minimum(np.maximum(values, lows), highs)
        return self._mask_numbers(side, values + np.sqrt(gaps * gaps + slack[:, None]))


def _with_negated_columns(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, -rows])


def _count_non_missing(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", ~np.isnan(rows), dtype=np.int32)


def _float32_thresholds(queries: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
    """Return ``mean_sq_thresholds``, widened for float32 rounding of both rows and of the sum."""
    rounding_error = rounding_margin(0) * np.fmax.reduce(np.abs(queries), axis=1)
    thresholds = mean_sq_thresholds(sq_radius, queries.shape[1])[:, 0]
    return (np.sqrt(thresholds) + rounding_error) ** 2 * (
        1 + rounding_margin(queries.shape[1])
    )


def _intersect_masks(masks: np.ndarray, mask_ids: np.ndarray) -> np.ndarray:
    """Return the bitwise AND of the masks listed in each row of ``mask_ids``."""
    first, *rest = mask_ids.T.copy()
    intersection = masks.take(first, 0)
    for ids in rest:
        intersection &= masks.take(ids, 0)
    return intersection


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and offset of each set bit. Most words are zero and are never unpacked."""
    word_idx = np.flatnonzero(words != 0)
    word_bytes = words.take(word_idx).view(np.uint8)
    byte_idx = np.flatnonzero(word_bytes != 0)
    bit_idx = np.flatnonzero(np.unpackbits(word_bytes.take(byte_idx)).view(bool))
    offset = ((word_idx.take(byte_idx >> 3) << 6) | ((byte_idx & 7) << 3)).take(
        bit_idx >> 3
    ) | (bit_idx & 7)
    row = offset // (64 * words.shape[1])
    return row, offset - row * (64 * words.shape[1])


def _pairs_within_threshold(
    queries: np.ndarray,
    thresholds: np.ndarray,
    max_shared: np.ndarray,
    donors: np.ndarray,
    query_idx: np.ndarray,
    donor_idx: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs whose mean squared difference is within the query's threshold."""
    matches = [np.empty(0, np.intp)]
    ones = np.ones(queries.shape[1], np.float32)
    zeros = np.zeros((min(len(query_idx), _PAIR_BATCH_SIZE), len(ones)), np.float32)
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = query_idx[start : start + _PAIR_BATCH_SIZE]
        sq_diffs = donors.take(donor_idx[start : start + _PAIR_BATCH_SIZE], 0)
        sq_diffs -= queries.take(batch, 0)
        total = np.fmax(np.square(sq_diffs, out=sq_diffs), zeros[: len(batch)]) @ ones
        idx = np.flatnonzero(total <= (thresholds * max_shared).take(batch))
        matches.append(
            start
            + idx[
                total[idx]
                <= thresholds[batch[idx]] * _count_non_missing(sq_diffs.take(idx, 0))
            ]
        )
    return np.concatenate(matches)
