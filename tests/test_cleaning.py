"""Tests for line validation, deduplication and basket construction."""

import math

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.shop import make_line, make_lines_df, random_lines
from tillwise.errors import InputError
from tillwise.operators import frames
from tillwise.operators.baskets import build_baskets, build_cart_baskets, valued_baskets
from tillwise.operators.cleaning import (
    deduplicated_lines,
    compute_funnel,
    get_invalid_lines,
    prepare,
)
from tillwise.sources.tables import inline_table


def test_rejection_reason_is_first_failed_check(spark):
    lines = [
        make_line(None, None, quantity=0),
        make_line("  ", "Bread"),
        make_line("T1", "", price=-1.0),
        make_line("T2", "Bread", quantity=None, price=None),
        make_line("T3", "Bread", price=math.nan),
        make_line(
            "\t",
            "\u00a0",
            customer_id=None,
            timestamp=None,
            product_id=None,
            category=None,
        ),
    ]
    assert_same_rows(
        get_invalid_lines(make_lines_df(spark, lines)).select(
            "transaction_id", "reason"
        ),
        [
            (None, "transaction_id"),
            ("  ", "transaction_id"),
            ("T1", "product_name"),
            ("T2", "quantity"),
            ("T3", "price"),
        ],
    )


def test_basket_keeps_min_valid_name_per_product_id(spark):
    lines = [
        make_line("T1", "bread", product_id="P1"),
        make_line("T1", "Bread", product_id="P1"),
        make_line("T1", "Bagel", product_id="P1", quantity=0),
        make_line("T1", "Bread", product_id="P1-B"),
        make_line("T1", "Milk", product_id=None),
        make_line("T1", "Jam", product_id=None),
        make_line("T2", " Bread"),
        make_line("T2", "Bread"),
        make_line("T3", "Bread", price=0.0),
    ]
    assert_same_rows(
        build_baskets(make_lines_df(spark, lines)),
        [("T1", ["Bread", "Jam"]), ("T2", [" Bread", "Bread"])],
    )


def test_skewed_transaction_produces_one_complete_basket(spark):
    lines = [
        line._replace(transaction_id="T0") if i % 3 == 0 else line
        for i, line in enumerate(random_lines(7))
    ]
    lines_df = make_lines_df(spark, lines * 2).repartition(5)
    assert_same_rows(build_baskets(lines_df), brute_force.baskets(lines).items())
    assert_same_rows(prepare(lines_df).baskets, brute_force.baskets(lines).items())


def test_cleaning_is_idempotent(spark):
    clean_df = deduplicated_lines(make_lines_df(spark, random_lines(7)))
    assert deduplicated_lines(clean_df).exceptAll(clean_df).isEmpty()
    counts = compute_funnel(clean_df).first()
    assert (counts.duplicates_removed, counts.clean_row_count) == (
        0,
        counts.raw_row_count,
    )


def test_deduplication_scales_partitions_and_avoids_pre_shuffle_sort(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50, raising=False)
    clean_df = deduplicated_lines(
        make_lines_df(spark, [make_line(f"T{i}", "Jam") for i in range(500)])
    )
    assert "Sort" not in get_physical_plan(clean_df).split("Exchange", 1)[1]
    assert clean_df.rdd.getNumPartitions() == 10


def test_funnel_counts_are_zero_for_empty_input(spark):
    assert set(compute_funnel(make_lines_df(spark, [])).first()) == {0}


def test_prepare_raises_when_no_lines_are_valid(spark):
    with pytest.raises(InputError, match="none of the 2 lines is valid"):
        prepare(make_lines_df(spark, [make_line("T1", None), make_line("", "Bread")]))


def test_item_value_is_max_line_amount_before_deduplication(spark):
    lines = [
        make_line("T1", "Jam", quantity=2),
        make_line("T1", "Jam", product_id="Bread", price=7.0),
        make_line("T1", "Milk", product_id="Bread", price=50.0),
        make_line("T1", "Bread", quantity=3),
        make_line("T1", "Bread"),
    ]
    baskets_df = valued_baskets(make_lines_df(spark, lines))
    assert_same_rows(
        baskets_df.select("items", "values"), [(["Bread", "Jam"], [6.0, 7.0])]
    )


def test_valued_baskets_scales_partitions_and_avoids_map_side_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 50, raising=False)
    baskets_df = valued_baskets(
        make_lines_df(spark, [make_line(f"T{i}", "Jam") for i in range(500)])
    )
    assert "Aggregate" not in get_physical_plan(baskets_df).split("Exchange", 1)[1]
    assert baskets_df.rdd.getNumPartitions() == 10


def test_only_hot_keys_are_preaggregated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(frames, "HOT_ROWS", 50)
    keys_df = inline_table(
        spark, "key string", zip(["hot"] * 90 + [None] * 60 + ["cold"] * 2)
    )
    assert_same_rows(
        frames.repartition_for_grouping(keys_df, "key", lambda df: df.distinct()),
        zip(["hot", None, "cold", "cold"]),
    )


@pytest.mark.parametrize("operator", [valued_baskets, deduplicated_lines])
def test_hot_key_preaggregation_preserves_results(spark, monkeypatch, operator):
    lines = [
        line._replace(transaction_id="T0") if i % 3 == 0 else line
        for i, line in enumerate(random_lines(7))
    ]
    lines_df = make_lines_df(spark, lines * 2)
    expected = collect_rows(operator(lines_df))
    monkeypatch.setattr(frames, "HOT_ROWS", 50)
    assert "Union" in get_physical_plan(operator(lines_df))
    assert_same_rows(operator(lines_df), expected)


def test_cart_baskets_drop_blank_and_duplicate_names(spark):
    product_lists = [None, [], [None, "", " "], ["Milk", None, "Jam", "Milk", "\t"]]
    carts_df = inline_table(
        spark, "products array<string>", [(products,) for products in product_lists]
    )
    assert_same_rows(build_cart_baskets(carts_df), [(["\t", "Jam", "Milk"],)])
