"""SetSketch (Ertl, 2021): one byte per register, mergeable like HyperLogLog and locality-sensitive like MinHash."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

_HALF_WORD_BITS = np.uint64(32)
_BISECTION_STEPS = 12
# Prune a pair when the threshold's log-likelihood is this far below the estimate's, i.e. five standard errors.
_PRUNING_THRESHOLD = 5**2 / 2


@dataclass(frozen=True)
class SetSketch:
    """Each register holds the smallest of its elements' exponential hash values, truncated to a power of ``base``."""

    registers: int = 240
    base: float = 1.1
    rate: float = 20.0

    def of_sets(self, sets: RaggedArray) -> np.ndarray:
        """Compute one row of registers for each set of 64-bit hashes. An empty set yields all zeros.

        Each element draws ascending, exponentially spaced points and assigns them to random registers. It stops once a
        point cannot lower any register, so in a large set most elements draw one point rather than one per register.
        """
        minima = np.full((len(sets), self.registers), np.inf)
        elements = sets.values
        set_ids = sets.owners
        last_points = np.zeros(len(sets.values))
        n_drawn = 0
        while len(elements):
            steps = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)
            draws = mix64(elements + (steps * GOLDEN_RATIO_64)[:, None])
            points = last_points - np.log(
                ((draws >> _HALF_WORD_BITS) + 0.5) / 2**32
            ).cumsum(axis=0)
            register_ids = (
                draws.astype(np.uint32).astype(np.int64) * self.registers
            ) >> 32
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.registers + register_ids).ravel(),
                points.ravel(),
            )
            active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1, active]
            n_drawn = int(steps[-1])
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.registers)) / math.log(self.base)
        )
        return levels.clip(0, 255).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of each pair of sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        """Return the maximum-likelihood Jaccard similarity of each pair of sketched sets, given their sizes."""
        return _Likelihood(
            self,
            *_count_register_differences(left, right),
            left_sizes / (left_sizes + right_sizes),
        ).best()

    def may_reach(
        self,
        threshold: float,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose similarity could plausibly be at least ``threshold``."""
        n_higher, n_lower = _count_register_differences(left, right)
        sizes_compatible = np.minimum(
            left_sizes, right_sizes
        ) + 1e-6 >= threshold * np.maximum(left_sizes, right_sizes)
        is_candidate = sizes_compatible & (
            self.registers - n_higher - n_lower >= self.registers * threshold / 2
        )
        left_fraction = (left_sizes / (left_sizes + right_sizes))[is_candidate]
        likelihood = _Likelihood(
            self, n_higher[is_candidate], n_lower[is_candidate], left_fraction
        )
        estimate = likelihood.best()
        is_candidate[is_candidate] = (estimate >= threshold) | (
            likelihood(estimate) - likelihood(threshold) < _PRUNING_THRESHOLD
        )
        return is_candidate


def _count_register_differences(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (left > right).sum(axis=1, dtype=np.int16), (left < right).sum(
        axis=1, dtype=np.int16
    )


@dataclass(frozen=True)
class _Likelihood:
    """Log-likelihood function of the Jaccard similarity.

    ``higher`` and ``lower`` count the registers where the left sketch is above and below the right one. ``share`` is
    the left set's size divided by the sum of both sizes.
    """

    sketch: SetSketch
    higher: np.ndarray
    lower: np.ndarray
    share: np.ndarray

    def __call__(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(
                -exclusive_fraction * (1 - 1 / self.sketch.base)
            ) / math.log(self.sketch.base)

        p_gt = prob_higher(self.share)
        p_lt = prob_higher(1 - self.share)
        n_equal = self.sketch.registers - self.higher - self.lower
        return (
            self.higher * np.log(p_gt)
            + self.lower * np.log(p_lt)
            + n_equal * np.log(np.maximum(1 - p_gt - p_lt, 1e-12))
        )

    def best(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        low = np.zeros(len(self.share))
        high = np.minimum(self.share / (1 - self.share), (1 - self.share) / self.share)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_increasing = self(middle + 1e-7) > self(middle)
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2
