"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, some shift smaller than the period maps both to sampled positions. Once the
sampled suffixes are ranked, two suffixes that match for one period can be ordered by comparing two
ranks, regardless of their common prefix length. Each bucket can therefore be sorted independently,
and the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from tallyleaf.llm.common.arrays import run_start_mask, parent_indices, find_runs
from tallyleaf.llm.common.utf8 import sliding_byte_view

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 15

_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.cumsum(_COVERED[0]) - 1


def sorted_buckets(
    data: np.ndarray, starts: np.ndarray, target_bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield ``starts`` in lexicographic order of their suffixes in ``data``, one bucket at a time."""
    prefixes = sliding_byte_view(data, f"S{PERIOD}")
    ranks = _sample_ranks(prefixes, len(data))
    partition_keys = sliding_byte_view(data, ">u8")[starts].astype(np.uint64)
    splitters = np.sort(partition_keys[::16])[:: max(target_bucket_size // 16, 1)]
    bucket_ids = np.searchsorted(splitters, partition_keys).astype(
        np.min_scalar_type(len(splitters))
    )
    by_bucket = np.argsort(bucket_ids, kind="stable")
    for offset, size in zip(*find_runs(bucket_ids[by_bucket]), strict=True):
        yield _sort_bucket(starts[by_bucket[offset : offset + size]], prefixes, ranks)


def repeated_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a per-byte mask of the ``starts`` whose next ``window`` bytes also occur at another start."""
    windows = sliding_byte_view(data, f"S{window}")
    is_repeated = np.zeros(len(data), bool)
    order = starts[:0]
    for bucket in sorted_buckets(data, starts):
        for offset in range(0, len(bucket), BUCKET_SUFFIXES):
            order = np.concatenate(
                [order[-1:], bucket[offset : offset + BUCKET_SUFFIXES]]
            )
            is_repeated[order[_tied_indices(run_start_mask(windows[order]))]] = True
    return is_repeated


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def _tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups with more than one element."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


def _sample_ranks(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Rank the sampled suffixes, using prefix doubling to break ties.

    Sample positions past the end of the data get decreasing ranks, so shorter suffixes sort first.
    """
    positions = np.add.outer(
        np.arange(0, length + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    ranks = length - 1 - positions
    keys = prefixes[positions[positions < length]]
    order = np.argsort(keys)
    active_idx = np.arange(len(order))
    is_group_start = run_start_mask(keys[order])
    stride = len(DIFFERENCE_COVER)
    while len(order):
        ranks[order] = np.maximum.accumulate(np.where(is_group_start, active_idx, 0))
        tied = _tied_indices(is_group_start)
        order, active_idx = order[tied], active_idx[tied]
        overrun = positions[order] + stride // len(DIFFERENCE_COVER) * PERIOD - length
        next_ranks = np.where(
            overrun < 0, ranks.take(order + stride, mode="clip"), -1 - overrun
        )
        rank_pairs = (ranks[order] << 32) + next_ranks
        by_pair = np.argsort(rank_pairs, kind="stable")
        order = order[by_pair]
        is_group_start = run_start_mask(rank_pairs[by_pair])
        stride = 2 * stride
    return ranks


def _sort_bucket(
    starts: np.ndarray, prefixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort suffixes by their first ``PERIOD`` bytes, then quicksort all ties at once by sample rank."""
    keys = prefixes[starts]
    by_key = np.argsort(keys)
    order = starts[by_key]
    is_group_start = run_start_mask(keys[by_key])
    active_idx = np.arange(len(order))
    while len(tied := _tied_indices(is_group_start)):
        active_idx = active_idx[tied]
        group_starts = np.flatnonzero(is_group_start[tied])
        suffixes = order[active_idx]
        sizes = np.diff(group_starts, append=len(active_idx))
        pivots = np.repeat(suffixes[group_starts + sizes // 2], sizes)
        shift = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
        rank_diff = (
            ranks[_sample_index(suffixes + shift)]
            - ranks[_sample_index(pivots + shift)]
        )
        partition_ids = 3 * parent_indices(sizes) + np.sign(rank_diff)
        by_partition = np.argsort(partition_ids, kind="stable")
        order[active_idx], is_group_start = suffixes[by_partition], run_start_mask(
            partition_ids[by_partition]
        )
    return order
