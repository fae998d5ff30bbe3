"""Thresholds for frequent itemset mining and association rule filtering."""

import math
from dataclasses import dataclass
from fractions import Fraction

from tillwise.errors import SettingError


def min_count_for_fraction(total: int, fraction: float | Fraction) -> int:
    """Return the smallest count that is at least ``fraction`` of ``total``.

    The fraction is parsed as an exact decimal: with floating-point error, 7% of 100 would round up to 8.
    """
    return math.ceil(Fraction(str(fraction)) * total)


@dataclass(frozen=True)
class Thresholds:
    """Inclusive lower bounds for mining, validated on construction so invalid values fail before a job starts.

    Attributes:
        min_support: fraction of all baskets that must contain an itemset, in (0, 1].
        min_confidence: fraction of baskets with a rule's antecedent that must also contain its consequent, in [0, 1].
        min_freq: number of baskets that must contain an itemset, regardless of support. Prevents every subset
            of a single large basket from becoming frequent in a small dataset.
    """

    min_support: float = 0.01
    min_confidence: float = 0.2
    min_freq: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise SettingError(
                f"min_support is {self.min_support}, but must be above 0 and at most 1"
            )
        if not 0 <= self.min_confidence <= 1:
            raise SettingError(
                f"min_confidence is {self.min_confidence}, but must be from 0 to 1"
            )
        if self.min_freq < 1:
            raise SettingError(f"min_freq is {self.min_freq}, but must be at least 1")

    def min_count(self, num_baskets: int) -> int:
        """Return the minimum support count for an itemset to be frequent among ``num_baskets`` baskets."""
        return max(self.min_freq, min_count_for_fraction(num_baskets, self.min_support))


DEFAULT_THRESHOLDS = Thresholds()

# For months, fractions of the data and other slices that may contain few baskets.
SLICE_THRESHOLDS = Thresholds(min_freq=5)

# One tenth of the default support, to capture slow-selling products and larger itemsets.
LONG_TAIL_THRESHOLDS = Thresholds(min_support=0.001, min_freq=5)

# Minimum confidence and lift to use a single-product rule for shelf placement or checkout cross-selling.
CROSS_SELL_MIN_CONFIDENCE = 0.3
CROSS_SELL_MIN_LIFT = 1.2
