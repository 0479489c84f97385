"""Good-Turing discounts and the model components small enough to broadcast to every task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# A prime stride spreads words with adjacent ids across shards.
SHARD_STRIDE = 1_000_003


def good_turing_discounts(
    count_freqs: Mapping[int, int], discount_cutoff: int
) -> np.ndarray:
    """Return discount ratios indexed by count; the last entry applies to all higher counts.

    ``count_freqs`` maps each count to the number of n-grams with that count. The total mass removed
    from counts up to ``discount_cutoff`` equals the singleton mass (Katz, 1987). If the counts of
    counts are too noisy for every ratio to lie in (0, 1], the cutoff is lowered until they all do.
    If no cutoff works, nothing is discounted.
    """
    for cutoff in range(discount_cutoff, 0, -1):
        mass = np.array(
            [count * count_freqs.get(count, 0) for count in range(1, cutoff + 2)], float
        )
        if mass[:-1].all() and mass[-1] < mass[0]:
            correction = mass[-1] / mass[0]
            discounts = (mass[1:] / mass[:-1] - correction) / (1 - correction)
            if np.all((discounts > 0) & (discounts <= 1)):
                return np.array([1.0, *discounts, 1.0])
    return np.ones(1)


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Scale counts by the ratios from ``good_turing_discounts``."""
    return counts * discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts, run-length encoded over word ids in descending frequency order.

    N tokens have fewer than sqrt(2N) distinct counts, so even 100 TB yields under 6 million runs.
    """

    last_ids: np.ndarray
    step_counts: np.ndarray
    step_probabilities: np.ndarray

    @classmethod
    def of(cls, count_freqs: Mapping[int, int], discount_cutoff: int) -> "Unigrams":
        """Build the unigram distribution from counts of counts.

        The unknown word gets the mass freed by discounting, or a pseudo-count of 1 if none is.
        """
        counts = np.array(sorted(count_freqs, reverse=True), np.int64)
        run_lengths = np.array([count_freqs[count] for count in counts], np.int64)
        discounted = apply_discounts(
            counts, good_turing_discounts(count_freqs, discount_cutoff)
        )
        unknown_mass = float((counts - discounted) @ run_lengths) or 1.0
        probs = np.array([unknown_mass, *discounted]) / (
            unknown_mass + discounted @ run_lengths
        )
        return cls(np.cumsum([0, *run_lengths]), np.array([0, *counts]), probs)

    @property
    def n_words(self) -> int:
        """The size of the vocabulary."""
        return int(self.last_ids[-1])

    @property
    def n_tokens(self) -> int:
        """The total token count."""
        return int(self.step_counts[1:] @ np.diff(self.last_ids))

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each word id."""
        return self.step_counts[self._steps(ids)]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word id."""
        return self.step_probabilities[self._steps(ids)]

    def _steps(self, ids: np.ndarray) -> np.ndarray:
        """Return the run index of each word id.

        Frequent words account for most tokens, so they use a lookup table instead of binary search.
        """
        lookup = np.searchsorted(
            self.last_ids, np.arange(min(len(ids), self.n_words) + 1)
        )
        run_indices = lookup.take(ids, mode="clip")
        rare_positions = np.flatnonzero(ids >= len(lookup))
        run_indices[rare_positions] = np.searchsorted(
            self.last_ids, ids[rare_positions]
        )
        return run_indices


@dataclass(frozen=True)
class ShardLayout:
    """A shard assignment that co-locates each n-gram with its lower-order backoff n-grams.

    The shard key is the second-to-last word. To limit skew, n-grams with a very frequent key are
    salted by their last word across several consecutive shards.
    """

    unigrams: Unigrams
    shards: int

    def splits(self, prev_ids: np.ndarray) -> np.ndarray:
        """Return how many shards each word's successors span, targeting an eighth of each shard."""
        tokens_per_split = max(self.unigrams.n_tokens // (8 * self.shards), 1)
        return np.minimum(
            self.unigrams.counts(prev_ids) // tokens_per_split + 1, self.shards
        )

    def shard_of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard of each n-gram, given one array of word ids per position."""
        prev_ids, word_ids = ngrams[-2:]
        return (
            prev_ids * SHARD_STRIDE + word_ids % self.splits(prev_ids)
        ) % self.shards
