"""Language-agnostic document features that distinguish prose from lists, noise and repetition."""

import string

import numpy as np
import pyarrow as pa

from tallyleaf.llm.common.arrays import GOLDEN_GAMMA, mix64, parent_indices, find_runs
from tallyleaf.llm.common.utf8 import Texts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_feeds": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "outcries": b"!?",
    "quotes": b"\"'()-",
    "brackets": b"<>[]{}/\\=_`",
    "bars": b"|",
    "symbols": b"#$%&*+@^~",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in _BYTE_CLASSES.values()] + [True]
        for byte in range(256)
    ]
).argmax(axis=1)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "controls",
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "commonest_triple",
    "words_per_line",
    "closed_lines",
    "distinct_lines",
    "commonest_line",
)


def text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` values per text. All but three are ratios from 0 to 1."""
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(column)) * n_classes, texts.lengths)
    bin_indices += _CLASS_OF_BYTE.take(texts.data)
    class_counts = np.bincount(bin_indices, minlength=len(column) * n_classes).reshape(
        -1, n_classes
    )
    hashes = words.hashes()
    doc_indices = parent_indices(words.counts)
    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    trigrams = mix64(
        (hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:]
    )[in_same_doc]
    last_bytes = texts.data[lines.starts + lines.lengths - 1]
    return np.column_stack(
        [
            class_counts / np.maximum(texts.lengths, 1)[:, None],
            words.counts,
            _segment_means(words.lengths, words.counts),
            _segment_means(words.lengths <= 3, words.counts),
            _segment_means(words.lengths >= 20, words.counts),
            *_diversity_ratios(hashes, words.counts),
            *_diversity_ratios(trigrams, np.maximum(words.counts - 2, 0)),
            words.counts / np.maximum(lines.counts, 1),
            _segment_means(np.isin(last_bytes, list(b'.?"')), lines.counts),
            *_diversity_ratios(lines.hashes(), lines.counts),
        ]
    )


def _segment_means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(parent_indices(counts), values, len(counts)) / np.maximum(
        counts, 1
    )


def _diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-item ratio and the relative frequency of its most common item."""
    keys = np.sort(parent_indices(counts).view(np.uint64) << 48 | hashes >> 16)
    run_starts, run_lengths = find_runs(keys)
    doc_indices = (keys[run_starts] >> 48).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, doc_indices, run_lengths)
    total = np.maximum(counts, 1)
    return np.bincount(doc_indices, minlength=len(counts)) / total, max_counts / total
