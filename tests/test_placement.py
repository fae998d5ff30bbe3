"""Tests for anchor product selection and shelf zone assignment."""

from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.shop import make_baskets_df, random_lines
from tillwise.operators.placement import arrange_shelves, pick_anchors
from tillwise.plans.merchandising import shelf_layout


def test_pick_anchors_skips_redundant_products_and_stops_at_full_coverage(spark):
    baskets = [["Bread", "Butter"]] * 5 + [
        ["Bread"],
        ["Tea", "Milk"],
        ["Tea", "Milk"],
        ["Jam"],
        ["Jam", "Tea"],
    ]
    expected = [(1, "Bread", 6, 6, 0.6), (2, "Tea", 3, 9, 0.9), (3, "Jam", 1, 10, 1.0)]
    assert_same_rows(pick_anchors(make_baskets_df(spark, baskets)), expected)


@pytest.mark.parametrize("operator", [pick_anchors, arrange_shelves])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_baskets_df(spark, [])).isEmpty()


def test_shelf_layout_is_locally_optimal_under_pairwise_swaps(spark, shop_dir):
    baskets = brute_force.baskets(random_lines(1)).values()
    counts = brute_force.itemsets(baskets, max_size=2)
    rows = collect_rows(shelf_layout(spark, shop_dir))
    frequent = [
        (*items, freq)
        for items, freq in counts.items()
        if len(items) == 1 and freq >= len(baskets) / 100
    ]
    assert_same_rows([row[:2] for row in rows], frequent)

    def compute_affinities(zones):
        return {
            a: sum(
                counts.get((min(a, b), max(a, b)), 0)
                for b in zones
                if zones[a] == zones[b]
            )
            for a in zones
        }

    zones = {row[0]: row[2] for row in rows}
    zone_sizes = Counter(zones.values())
    total_affinity = sum(row[3] for row in rows)
    assert (
        sorted(zone_sizes) == list(range(1, 13))
        and max(zone_sizes.values()) - min(zone_sizes.values()) <= 1
    )
    assert compute_affinities(zones) == {row[0]: row[3] for row in rows}
    swapped_layouts = (
        zones | {a: zones[b], b: zones[a]} for a, b in combinations(zones, 2)
    )
    assert all(
        sum(compute_affinities(layout).values()) <= 1.001 * total_affinity
        for layout in swapped_layouts
    )
    assert_same_rows(shelf_layout(spark, shop_dir), rows)


def test_no_swap_improves_layout_when_min_gain_is_zero(spark):
    baskets = list(brute_force.baskets(random_lines(2, 100)).values())
    counts = brute_force.count_pairs(baskets)
    zones = {
        row[0]: row[2]
        for row in collect_rows(
            arrange_shelves(make_baskets_df(spark, baskets), 4, 0.05, min_gain=0)
        )
    }

    def score_layout(zones):
        return sum(
            counts.get(pair, 0)
            for pair in combinations(sorted(zones), 2)
            if zones[pair[0]] == zones[pair[1]]
        )

    assert all(
        score_layout(zones | {a: zones[b], b: zones[a]}) <= score_layout(zones)
        for a, b in combinations(zones, 2)
    )


def test_arrange_shelves_handles_thousands_of_frequent_products(spark):
    baskets = [
        [f"Product {item}.{basket}" for item in range(31)] for basket in range(100)
    ]
    rows = collect_rows(arrange_shelves(make_baskets_df(spark, baskets)))
    assert len({row[0] for row in rows}) == 3100 and set(
        Counter(row[2] for row in rows).values()
    ) == {258, 259}
    assert sum(row[3] for row in rows) > 0.9 * 3100 * 30
