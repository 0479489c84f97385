"""Vectorized text operations on a flat UTF-8 buffer, avoiding loops over words or characters."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyleaf.llm.common.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size`` bytes of text. Longer rows are kept intact."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).to_numpy().astype(int) for name in columns
        )
        starts = lengths_to_offsets(lengths + _ROW_BYTES)[:-1]
        boundaries = [*np.flatnonzero(run_start_mask(starts // size)), len(batch)]
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with a fixed-width value (e.g. ``<u8``, ``S32``) at each byte offset.

    The values overlap in memory. Bytes past the end read as zero.
    """
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte slice, reading 8-byte blocks."""
    blocks = sliding_byte_view(data, "<u8")
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_indices] - 1) // 8
    block_offsets = concat_ranges(1, n_extra_blocks) * 8
    remaining_bytes = np.repeat(lengths[long_indices], n_extra_blocks) - block_offsets
    values = (
        blocks[np.repeat(starts[long_indices], n_extra_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_indices] += segment_sums(
        mix64(values + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_blocks),
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


@dataclass(frozen=True)
class TextSlices:
    """Byte slices of texts, such as words. Text ``i`` has slices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of slices in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each slice."""
        return hash_slices(self.data, self.starts, self.lengths)


@dataclass(frozen=True)
class Texts:
    """Texts stored in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def words(self) -> TextSlices:
        """Split each text into words on ASCII whitespace."""
        return self.runs_of((self.data != 32) & (self.data - np.uint8(9) > 4))

    def lines(self) -> TextSlices:
        """Split each text into non-empty lines."""
        return self.runs_of(self.data != 10)

    def runs_of(self, mask: np.ndarray) -> TextSlices:
        """Return the contiguous runs of bytes selected by ``mask``, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return TextSlices(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )
