"""Good-Turing discounting of low counts for Katz backoff."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Counts above this threshold are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Fixed-point units per occurrence. Integer mass keeps sums exact regardless of summation order.
DISCOUNT_SCALE = 2**12
# Discount applied even to reliable counts, so that no word has zero probability in any context.
RESERVED_MASS = DISCOUNT_SCALE // 64
HISTOGRAM_SIZE = MAX_DISCOUNTED_COUNT + 3


def count_histogram(counts: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
    """Return a histogram of counts from 0 to ``MAX_DISCOUNTED_COUNT + 1``, plus an overflow bin."""
    histogram = np.zeros(HISTOGRAM_SIZE, np.int64)
    np.add.at(histogram, np.minimum(counts, HISTOGRAM_SIZE - 1), weights)
    return histogram


@dataclass(frozen=True)
class Discounts:
    """Fixed-point discounts for the distinct ``ngrams`` of one order, by count and in total."""

    ngrams: int
    by_count: tuple[int, ...]
    total: int

    @classmethod
    def good_turing(cls, histogram: Sequence[int]) -> "Discounts":
        """Estimate Good-Turing discounts, falling back to 0.5 where the data is too sparse."""
        by_count = [0] + [RESERVED_MASS] * (len(histogram) - 1)
        cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * histogram[MAX_DISCOUNTED_COUNT + 1]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            discount = 0
            if histogram[count] and cutoff_mass < histogram[1]:
                adjusted_count = (count + 1) * histogram[count + 1] / histogram[count]
                discount = round(
                    DISCOUNT_SCALE
                    * (count - adjusted_count)
                    / (1 - cutoff_mass / histogram[1])
                )
            by_count[count] = (
                discount
                if 0 < discount < count * DISCOUNT_SCALE
                else DISCOUNT_SCALE // 2
            )
        return cls(sum(histogram), tuple(by_count), math.sumprod(by_count, histogram))

    def freed(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.by_count, counts, mode="clip")

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.int64(DISCOUNT_SCALE) - self.freed(counts)

    def log_share(
        self, counts: np.ndarray, context_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return the discounted log10 probability of observed n-grams given their context counts."""
        return np.log10(self.kept(counts) / (np.int64(DISCOUNT_SCALE) * context_counts))
