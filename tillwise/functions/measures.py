"""Expressions for computing, comparing and formatting association rule measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    desc,
    format_string,
    lit,
    try_divide,
    try_multiply,
)

from tillwise.functions.sets import format_itemset

COMPARISON_DECIMALS = 9
REPORT_DECIMALS = 4


def rule_measures(
    freq: Column | str = "freq",
    antecedent_freq: Column | str = "antecedent_freq",
    consequent_freq: Column | str = "consequent_freq",
    num_baskets: Column | str = "num_baskets",
) -> dict[str, Column]:
    """Compute support, confidence and lift from a rule's counts; a zero denominator yields null.

    Each measure uses a single division, so floating-point error cannot push a value exactly at a threshold below it.
    """

    def multiply_as_double(left: Column | str, right: Column | str) -> Column:
        return try_multiply(try_multiply(lit(1.0), left), right)

    return {
        "support": try_divide(freq, num_baskets),
        "confidence": try_divide(freq, antecedent_freq),
        "lift": try_divide(
            multiply_as_double(freq, num_baskets),
            multiply_as_double(antecedent_freq, consequent_freq),
        ),
    }


def round_for_comparison(measure: Column | str) -> Column:
    """Round off floating-point error so that mathematically equal values tie in a ranking."""
    return F.round(measure, COMPARISON_DECIMALS)


def round_for_report(measure: Column | str) -> Column:
    """Round a measure to four decimal places for reporting, using half-even rounding."""
    return bround(measure, REPORT_DECIMALS)


def by_lift() -> list[Column]:
    """Return rule sort keys: descending lift, with ties broken by formatted antecedent and consequent."""
    return [
        round_for_comparison("lift").desc(),
        format_itemset("antecedent"),
        col("consequent"),
    ]


def by_lift_and_confidence() -> list[Column]:
    """Return rule sort keys: descending lift, descending confidence, then formatted antecedent and consequent."""
    lift, *tie_breakers = by_lift()
    return [lift, desc("confidence"), *tie_breakers]


def by_freq() -> list[Column]:
    """Return itemset sort keys: descending frequency, with ties broken by the formatted itemset."""
    return [desc("freq"), format_itemset("items")]


def rule_label(arrow: str = "→") -> Column:
    """Format a rule as a string, such as ``Bread, Eggs → Butter``."""
    return concat(format_itemset("antecedent"), lit(f" {arrow} "), "consequent")


def rule_caption() -> Column:
    """Format a rule's label followed by its measures to three decimal places."""
    return format_string(
        "%s (support=%.3f, confidence=%.3f, lift=%.3f)", rule_label(), *rule_measures()
    )
