"""Itemset expressions. Itemsets remain sorted arrays until display, so names containing commas are never split."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    get,
    lit,
    sort_array,
    split,
    transform,
    when,
)

SEPARATOR = ", "

_NUM_UNROLLED_CHECKS = 3


def to_sorted_set(names: Column | str) -> Column:
    """Return the distinct non-null names in an array, in ascending order."""
    return sort_array(array_distinct(array_compact(names)))


def set_size(items: Column | str) -> Column:
    """Return the number of items as a bigint, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("long")


def contains_all(items: str, subset: str) -> Column:
    """Check whether ``items`` contains every element of ``subset``.

    The first few checks are unrolled because, unlike ``forall``, they support Spark code generation.
    """
    size = F.size(subset)
    is_subset = (size <= _NUM_UNROLLED_CHECKS) | (
        F.size(array_except(subset, items)) == 0
    )
    for index in reversed(range(_NUM_UNROLLED_CHECKS)):
        is_subset = (size <= index) | (
            array_contains(items, get(subset, index)) & is_subset
        )
    return is_subset


def min_per_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs, keeping the smallest struct per key.

    ``key`` must name the first struct field. Null keys compare equal, and the output order is unspecified.
    """

    def keep_first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (i == 0)
            | ~entry[key].eqNullSafe(get(sorted_entries, i - 1)[key]),
        )

    # Bind the sorted array to a lambda variable to avoid re-sorting it for each element.
    deduplicated = transform(array(sort_array(entries)), keep_first_per_key)[0]
    return when(
        F.size(array_distinct(entries[key])) == F.size(entries), entries
    ).otherwise(deduplicated)


def format_itemset(items: Column | str) -> Column:
    """A sorted set as text, such as ``Bread, Butter``."""
    return array_join(items, SEPARATOR)


def parse_itemset(text: Column | str) -> Column:
    """Parse a formatted itemset into a sorted array. A name containing ``", "`` is ambiguous and gets split."""
    return sort_array(split(text, SEPARATOR))
