"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyleaf.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    find_runs,
)
from tallyleaf.llm.common.utf8 import Texts

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Bags:
    """Distinct shingle hashes and their counts per text, sorted by text index (``owner``)."""

    owner: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> "Bags":
        """Build bags of lowercase ``width``-word shingles. A shorter text yields one shingle."""
        words = Texts.of(pc.utf8_lower(column)).words()
        offsets = lengths_to_offsets(words.counts + width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        sizes = np.maximum(words.counts - width + 1, 1)
        shingles = mix64(rolling_hashes[concat_ranges(offsets[:-1], sizes)])
        text_idx = parent_indices(sizes)
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        starts, weights = find_runs(text_idx, shingles)
        return cls(text_idx[starts], shingles[starts], weights, sizes)

    def occurrences(self) -> np.ndarray:
        """Hash each shingle occurrence separately, so set overlap equals multiset overlap."""
        occurrence_idx = concat_ranges(0, self.weights).view(np.uint64)
        return mix64(
            np.repeat(self.elements, self.weights) + occurrence_idx * GOLDEN_GAMMA
        )

    def digests(self) -> np.ndarray:
        """Return a digest of two 64-bit values per bag. Equal bags have equal digests."""
        hashes = self.occurrences()
        offsets = lengths_to_offsets(self.sizes)
        return np.stack(
            [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)],
            axis=1,
        )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each pair of corresponding bags."""
    sets = [
        np.split(bags.occurrences(), lengths_to_offsets(bags.sizes)[1:-1])
        for bags in (left, right)
    ]
    overlap = np.array(
        [np.intersect1d(a, b, True).size for a, b in zip(*sets, strict=True)]
    )
    return overlap / (left.sizes + right.sizes - overlap)


def minhash_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute ``n_slots`` hashes per bag. Two bags match in a slot with probability equal to their similarity.

    Each element has one Poisson process per unit of weight. Points are assigned to random slots,
    and each slot keeps its earliest point. Units are grouped into the ranges (0, 1], (1, 2], (2, 4],
    and so on. Each range runs a single process at the combined rate, and random bits bisect the
    range to assign each point to a unit. A point is accepted if that unit is within the element's
    weight, so the cost is logarithmic in the weight. A process stops once its time exceeds every
    slot's minimum.
    """
    n_levels = np.frexp(bags.weights - 1)[1] + 1
    level = concat_ranges(0, n_levels)
    lower_bound = (1 << level) >> 1
    bag_idx = np.repeat(bags.owner, n_levels)
    width = np.maximum(lower_bound, 1)
    residual_weight = np.repeat(bags.weights, n_levels) - lower_bound
    seed = mix64(np.repeat(bags.elements, n_levels) ^ level.view(np.uint64))
    elapsed = np.zeros(len(seed))
    signatures = np.full((len(bags.sizes), n_slots), np.inf).view(np.uint64)
    n_drawn = 0
    while len(seed):
        # All processes use the same doubling batch sizes, so floating-point rounding matches across bags.
        draw_idx = np.arange(n_drawn, max(2 * n_drawn, 1), dtype=np.uint64)
        bits = mix64(seed + draw_idx[:, None] * GOLDEN_GAMMA)
        wait_times = -np.log(((bits >> 32) + 0.5) * 2.0**-32) / width
        arrival_times = elapsed + np.cumsum(wait_times, axis=0)
        points = (arrival_times.view(np.uint64) & ~_LOW_32_MASK) | (bits & _LOW_32_MASK)
        partial_idx = np.flatnonzero(residual_weight < width)
        unit = mix64(bits[:, partial_idx]).view(np.int64) & (width[partial_idx] - 1)
        points[:, partial_idx] |= np.where(
            unit < residual_weight[partial_idx], np.uint64(0), ~np.uint64(0)
        )
        slot = ((bits & _LOW_32_MASK) * n_slots >> 32).view(np.int64)
        np.minimum.at(
            signatures.ravel(), (bag_idx * n_slots + slot).ravel(), points.ravel()
        )
        n_drawn += len(draw_idx)
        active = np.flatnonzero(
            arrival_times[-1].view(np.uint64)
            <= (signatures.max(1) | _LOW_32_MASK)[bag_idx]
        )
        bag_idx = bag_idx[active]
        width = width[active]
        residual_weight = residual_weight[active]
        seed = seed[active]
        elapsed = arrival_times[-1, active]
    return signatures


def lsh_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band with its position."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(signatures + position_salts)
        .reshape(len(signatures), bands, -1)
        .sum(axis=2, dtype=np.uint64)
    )
