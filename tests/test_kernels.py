"""Test executor-side kernels against reference implementations on generated input."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tillwise.kernels.itemsets import (
    ItemsetCounter,
    chunk_floor,
    chunk_report,
    iter_chunks,
)
from tillwise.kernels.sequences import PurchaseHistories

SETS = st.lists(
    st.sets(st.sampled_from("abcdefg"), min_size=1).map(sorted), max_size=80
)
HISTORIES = st.lists(
    st.sets(st.tuples(st.integers(0, 2), st.integers(-3, 3)), min_size=1),
    min_size=1,
    max_size=8,
)

property_settings = settings(deadline=None, database=None, derandomize=True)


def to_list_array(itemsets):
    return pa.array(itemsets, pa.list_(pa.string()))


@property_settings
@given(SETS, st.integers(1, 6), st.sampled_from([None, 1, 2, 3]))
def test_chunk_reports_exactly_the_locally_frequent_itemsets(
    baskets, min_count, max_size
):
    report = chunk_report(
        to_list_array([["skipped"], *baskets])[1:], min_count, max_size, max_sets=1000
    ).to_pylist()
    expected = {
        (): len(baskets),
        **brute_force.itemsets(baskets, min_count, max_size or 99),
    }
    assert sorted(
        (tuple(sorted(row["items"])), row["freq"]) for row in report
    ) == sorted(expected.items())
    assert {row["slack"] for row in report} == {min_count - 1}


def test_chunk_exceeding_max_sets_reports_no_counts():
    long_basket = [f"product {i}" for i in range(60)]
    report = chunk_report(to_list_array([long_basket] * 7), 5, None, max_sets=100)
    assert report.to_pylist() == [{"items": [], "freq": None, "slack": 7}]


@property_settings
@given(SETS, SETS)
def test_itemset_counter_counts_baskets_containing_all_items(baskets, itemsets):
    expected = [
        sum(set(itemset) <= set(basket) for basket in baskets) for itemset in itemsets
    ]
    assert (
        ItemsetCounter(to_list_array(itemsets))
        .count(to_list_array([["skipped"], *baskets])[1:])
        .tolist()
        == expected
    )


@property_settings
@given(st.lists(st.integers(1000, 500_000), min_size=1, max_size=50))
def test_total_slack_is_below_min_count_for_typical_chunk_sizes(chunk_sizes):
    min_count = sum(chunk_sizes) // 100
    assert (
        sum(
            chunk_floor(size, sum(chunk_sizes), min_count, 25) - 1
            for size in chunk_sizes
        )
        < min_count
    )


def test_remainder_is_merged_into_last_chunk():
    batch = to_list_array([["a"], ["b"]])
    assert [len(chunk) for chunk in iter_chunks([batch] * 7, 2 * batch.nbytes)] == [
        4,
        4,
        6,
    ]
    assert not list(iter_chunks([], 1))


@property_settings
@given(HISTORIES, st.lists(st.integers(0, 2), min_size=1, max_size=3))
def test_sequence_continuations_require_strictly_increasing_days(histories, prefix):
    def contains_sequence(history, sequence):
        days_per_step = (
            [day for item, day in history if item == step] for step in sequence
        )
        return any(list(days) == sorted(set(days)) for days in product(*days_per_step))

    entry_type = pa.struct({"product": pa.int64(), "day": pa.int32()})
    counts = PurchaseHistories(
        pa.array(map(list, histories), pa.list_(entry_type)), 3
    ).continuations(prefix, [0, 1, 2])
    assert counts.tolist() == [
        sum(contains_sequence(history, [*prefix, next_item]) for history in histories)
        for next_item in range(3)
    ]
