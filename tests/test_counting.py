"""Tests for pair and itemset counts, with size limits lowered to exercise the large-data code paths."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import length, xxhash64

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.shop import PRODUCT_NAMES, make_baskets_df, random_lines
from tillwise import scratch
from tillwise.operators import codes, containment, pairs
from tillwise.operators.copurchase import build_pair_table
from tillwise.sources.tables import inline_table

BASKETS = [
    *brute_force.baskets(random_lines(4, 120)).values(),
    PRODUCT_NAMES,
    PRODUCT_NAMES[::2],
    PRODUCT_NAMES[1::2],
]


def expected_pair_rows(baskets, min_freq=1):
    return [
        (*pair, freq)
        for pair, freq in brute_force.count_pairs(baskets, min_freq).items()
    ]


@pytest.mark.parametrize("min_freq", [1, 2, 3, 500])
def test_counts_all_pairs_in_long_baskets(spark, monkeypatch, min_freq):
    monkeypatch.setattr(pairs, "TILE_SIZE", 4)
    actual = build_pair_table(make_baskets_df(spark, BASKETS), min_freq)
    assert_same_rows(
        actual.select("product_a", "product_b", "freq"),
        expected_pair_rows(BASKETS, min_freq),
    )


def test_cross_pair_counts_are_weighted(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIZE", 2)
    rows = [(list("abcde"), list("cdf"), 2), (["a"], ["c"], -1), ([], ["a"], 5)]
    expected = Counter()
    for left, right, weight in rows:
        expected.update(dict.fromkeys(product(left, right), weight))
    actual = pairs.count_cross_pairs(
        inline_table(spark, "left array<string>, right array<string>, w int", rows), "w"
    )
    assert_same_rows(actual, [(*pair, freq) for pair, freq in expected.items()])


def test_names_are_rehashed_on_collision(spark, monkeypatch):
    monkeypatch.setattr(
        codes, "_hashed", lambda seed, name: xxhash64(name if seed else length(name))
    )
    actual = build_pair_table(make_baskets_df(spark, BASKETS))
    assert_same_rows(
        actual.select("product_a", "product_b", "freq"), expected_pair_rows(BASKETS)
    )


@pytest.mark.parametrize(
    "max_bytes", [scratch.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)
def test_itemset_counts_match_for_broadcast_and_join(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(containment, "LONG_BASKET", 21)
    itemsets = {tuple(basket) for basket in BASKETS[-40:]} | {
        ("Bread", "Unheard of"),
        (*PRODUCT_NAMES[:6], "Unheard of"),
    }
    itemsets_df = inline_table(
        spark,
        "items array<string>",
        [(items,) for items in [*itemsets, *itemsets, (), None]],
    )
    expected = [
        (list(items), sum(set(items) <= set(basket) for basket in BASKETS))
        for items in itemsets
    ]
    assert_same_rows(
        containment.count_sets(make_baskets_df(spark, BASKETS), itemsets_df),
        [row for row in expected if row[1]],
    )
