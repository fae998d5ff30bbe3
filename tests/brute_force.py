"""Brute-force reference implementations of the operators, in plain Python."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from tests.shop import Line


def is_valid(line: Line) -> bool:
    """Return whether a line has a non-blank transaction id and product name, and a positive quantity and price."""
    has_required_fields = all(
        (text or "").strip(" ") for text in (line.transaction_id, line.product_name)
    )
    return has_required_fields and all(
        (number or 0) > 0 for number in (line.quantity, line.price)
    )


def baskets(lines: Iterable[Line]) -> dict[str, list[str]]:
    """Return the sorted, distinct product names for each transaction."""
    products = defaultdict(lambda: defaultdict(set))
    for line in filter(is_valid, lines):
        products[line.transaction_id][line.product_id].add(line.product_name)
    return {
        txn_id: sorted({min(names) for names in names_by_id.values()})
        for txn_id, names_by_id in products.items()
    }


def itemsets(
    all_baskets: Iterable[Iterable[str]], min_count: int = 1, max_size: int = 99
) -> dict[tuple, int]:
    """Return the support count of each sorted itemset that appears in at least ``min_count`` baskets."""
    counts = Counter(
        subset
        for basket in map(sorted, all_baskets)
        for size in range(1, min(len(basket), max_size) + 1)
        for subset in combinations(basket, size)
    )
    return {items: count for items, count in counts.items() if count >= min_count}


def count_pairs(
    all_baskets: Iterable[Iterable[str]], min_count: int = 1
) -> dict[tuple, int]:
    """Return the support count of each product pair that appears in at least ``min_count`` baskets."""
    return {
        items: count
        for items, count in itemsets(all_baskets, min_count, 2).items()
        if len(items) == 2
    }


class Rule(NamedTuple):
    """An association rule and its metrics. A metric is ``None`` when its denominator is zero."""

    lhs: tuple[str, ...]
    consequent: str
    support: float | None
    confidence: float | None
    lift: float | None

    @property
    def sides(self) -> tuple[str, str]:
        """The comma-separated antecedent and the consequent."""
        return ", ".join(self.lhs), self.consequent

    def is_triggered(self, basket: Iterable[str]) -> bool:
        """Return whether the basket contains the antecedent."""
        return set(self.lhs) <= set(basket)


def evaluate_rule(
    lhs: tuple[str, ...], consequent: str, all_baskets: Sequence[Iterable[str]]
) -> Rule:
    """Compute a rule's support, confidence and lift over the given baskets."""
    joint_count, lhs_count, rhs_count = (
        sum(set(items) <= set(basket) for basket in all_baskets)
        for items in ((*lhs, consequent), lhs, [consequent])
    )
    ratios = (
        (joint_count, len(all_baskets)),
        (joint_count, lhs_count),
        (joint_count * len(all_baskets), lhs_count * rhs_count),
    )
    return Rule(
        lhs, consequent, *(num / denom if denom else None for num, denom in ratios)
    )


def rules(all_baskets: Sequence[Iterable[str]]) -> list[Rule]:
    """Mine association rules with at least 1% support and 20% confidence."""
    frequent = itemsets(all_baskets, math.ceil(len(all_baskets) / 100))
    candidates = (
        (tuple(name for name in items if name != rhs), rhs)
        for items in frequent
        for rhs in items
    )
    return [
        rule
        for lhs, rhs in candidates
        if lhs and (rule := evaluate_rule(lhs, rhs, all_baskets)).confidence >= 0.2
    ]
