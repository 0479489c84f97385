"""Content-defined text segmentation in which identical windows always get the same anchor.

A window is a fixed-length substring. Its anchor (minimizer) is the substring that starts where the
hash of the next few bytes is smallest, so it depends only on the window's content (winnowing;
Schleimer et al., 2003). Consecutive windows usually share an anchor; each such run is a segment.
"""

from typing import NamedTuple

import numpy as np

from tallyleaf.llm.common.arrays import GOLDEN_GAMMA, run_start_mask
from tallyleaf.llm.common.utf8 import Texts, hash_slices, sliding_byte_view

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range in that text, and anchor hash."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def segments(texts: Texts, window: int, anchor_share: float) -> Segments:
    """Split each text into segments. Every window of ``window`` bytes belongs to exactly one."""
    anchor_bytes = max(int(window * anchor_share), 1)
    run_starts, anchors = _anchor_changes(texts.data, window, anchor_bytes)
    window_stops = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, texts.offsets, window_stops]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_stops[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchor_starts = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    anchor_hashes = hash_slices(
        texts.data, anchor_starts, np.full(len(anchor_starts), anchor_bytes)
    ).view(np.int64)
    text_offsets = texts.offsets[text_idx]
    return Segments(
        text_idx,
        starts - text_offsets,
        stops - text_offsets + window - 1,
        anchor_hashes,
    )


def _anchor_changes(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the window offsets at which the anchor changes, and the new anchor offsets."""
    n_candidates = window - anchor_bytes + 1
    uint64_view = sliding_byte_view(data, "<u8")
    unused_bits = 64 - 8 * min(anchor_bytes, 8)
    n_windows = len(data) - window + 1
    batch_changes = [np.zeros((2, 0), np.int64)]
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        stop = min(start + _WINDOW_BATCH_SIZE, n_windows) + n_candidates - 1
        hashes = (
            uint64_view[start:stop] << unused_bits
        ) * GOLDEN_GAMMA & ~_POSITION_MASK
        minima = _sliding_minimum(
            hashes | np.arange(start, stop, dtype=np.uint64), n_candidates
        )
        changed = np.flatnonzero(run_start_mask(minima))
        batch_changes.append(
            np.stack(
                [start + changed, (minima[changed] & _POSITION_MASK).view(np.int64)]
            )
        )
    changes = np.concatenate(batch_changes, axis=1)
    return changes[:, run_start_mask(changes[1])]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
