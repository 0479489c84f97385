"""Distributed Bloom filter for detecting potentially duplicated hashes in a table.

The first-stage filter contains every hash. Tasks build it slice by slice, so it can be any size,
and all bits for a hash fall in one slice. Each bit of a duplicated hash is set at least twice. Only
hashes that meet this condition enter the second-stage filter, which is size-bounded and broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyleaf.llm.common.arrays import (
    GOLDEN_GAMMA,
    flatten_list_columns,
    group_into_lists,
    mix64,
)

MAX_FILTER_BYTES = 128 << 20

_NUM_HASHES = 4
_BITS_PER_ROW = 32
_BATCHES_AT_ONCE, _ROWS_PER_BATCH = 50, 10_000

# Base-2 exponents: maximum bits per slice, minimum slice count and minimum fold factor.
_SLICE_POWER = 25
_MIN_SLICES_POWER = 6
_MIN_FOLD_POWER = 2


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate matching every row whose 64-bit hash is duplicated in ``df``.

    Building the filter is the first pass over ``df``; evaluating the predicate is the second. With
    two filter bytes per distinct duplicated hash, the false positive rate is under 1%, and unique
    rows use almost no space. A smaller filter gives more false positives but no false negatives.
    """
    n_rows = df.count()
    log2_total_bits = math.ceil(math.log2(max(n_rows, 1024) * _BITS_PER_ROW))
    log2_slice_bits = min(_SLICE_POWER, log2_total_bits - _MIN_SLICES_POWER)
    log2_fold_factor = max(
        log2_total_bits - int(math.log2(max_bytes * 8)), _MIN_FOLD_POWER
    )
    if log2_fold_factor + 3 > log2_slice_bits:
        raise ValueError(
            f"a filter of {max_bytes} bytes cannot hold a byte for each slice"
        )
    n_slices = 1 << (log2_total_bits - log2_slice_bits)
    hash_counts = df.select(hash_col.alias("hash")).mapInArrow(
        partial(_partition_hash_counts, n_slices),
        "slice long, hashes array<long>, counts array<long>",
    )
    filter_slices = hash_counts.groupBy("slice").applyInArrow(
        lambda group: _build_filter_slice(group, log2_slice_bits, log2_fold_factor),
        "slice long, bits binary",
    )
    bits = np.zeros((n_slices, 1 << (log2_slice_bits - log2_fold_factor - 3)), np.uint8)
    for row in filter_slices.collect():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    broadcast_bits = df.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def all_bits_set(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy()
        positions = _bit_positions(hashes, log2_slice_bits) >> log2_fold_factor
        probed_bytes = broadcast_bits.value[hashes[:, None] % n_slices, positions >> 3]
        return pa.array((probed_bytes >> (positions & 7) & 1).all(axis=1))

    return all_bits_set(hash_col)


def _bit_positions(hashes: np.ndarray, log2_slice_bits: int) -> np.ndarray:
    probes = (
        hashes.view(np.uint64)[:, None]
        + np.arange(_NUM_HASHES, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (mix64(probes) >> (64 - log2_slice_bits)).view(np.int64)


def _partition_hash_counts(
    n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate hash counts within the partition and group them by filter slice."""
    while hash_arrays := [
        batch["hash"].to_numpy() for batch in islice(batches, _BATCHES_AT_ONCE)
    ]:
        hashes, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
        by_slice = group_into_lists(hashes % n_slices, [hashes, counts])
        yield pa.record_batch(by_slice, ["slice", "hashes", "counts"])


def _build_filter_slice(
    hash_counts: pa.Table, log2_slice_bits: int, log2_fold_factor: int
) -> pa.Table:
    """Build one slice of the second-stage filter, folding several first-stage bits into each bit."""
    hashes, counts = flatten_list_columns(hash_counts, ["hashes", "counts"])
    positions = _bit_positions(hashes, log2_slice_bits)
    unique_positions, position_counts = np.unique(positions, return_counts=True)
    set_twice = np.zeros(1 << log2_slice_bits, bool)
    set_twice[unique_positions[position_counts > 1]] = True
    folded_bits = np.zeros(1 << (log2_slice_bits - log2_fold_factor), bool)
    folded_bits[
        positions[set_twice[positions].all(axis=1) | (counts > 1)] >> log2_fold_factor
    ] = True
    bits = np.packbits(folded_bits, bitorder="little").tobytes()
    return pa.table({"slice": hash_counts["slice"][:1], "bits": [bits]})
