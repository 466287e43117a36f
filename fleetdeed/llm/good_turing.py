"""Good-Turing discounts with Katz's cutoff, computed from n-gram counts of counts."""

from collections.abc import Mapping

import numpy as np

# Counts above this threshold are considered reliable, following Katz.
MAX_DISCOUNTED_COUNT = 5
# Reliable counts still get a small discount. Otherwise, a context with only frequent continuations
# would leave no probability mass for unseen ones.
_RESERVED_MASS = 0.01


def discounts(count_of_counts: Mapping[int, int]) -> np.ndarray:
    """Return the discounts to subtract, indexed by count. The last applies to all higher counts."""
    adjusted_counts = compute_good_turing_counts(count_of_counts)
    return np.array(
        [
            0,
            *(count - adjusted for count, adjusted in enumerate(adjusted_counts, 1)),
            _RESERVED_MASS,
        ]
    )


def compute_good_turing_counts(count_of_counts: Mapping[int, int]) -> list[float]:
    """Return the adjusted counts for raw counts from 1 up to the discount cutoff.

    The total discount equals the number of singletons. If the counts are too irregular for that,
    e.g. due to duplicate documents, the cutoff is lowered. As a last resort, only singletons are
    discounted, to 0.5.
    """
    n = [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if (
            all(n[1 : cutoff + 2])
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            counts = range(1, cutoff + 1)
            adjusted_counts = [
                ((r + 1) * n[r + 1] / n[r] - r * correction) / (1 - correction)
                for r in counts
            ]
            if all(0 < adjusted < r for r, adjusted in zip(counts, adjusted_counts)):
                return adjusted_counts
    return [0.5]


def estimate_unseen_words(count_of_counts: Mapping[int, int]) -> int:
    """Estimate the number of unseen words with Chao's bias-corrected estimator (minimum 1)."""
    singletons = count_of_counts.get(1, 0)
    doubletons = count_of_counts.get(2, 0)
    return max(1, singletons * (singletons - 1) // (2 * (doubletons + 1)))
