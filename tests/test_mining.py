"""Tests for itemset mining, including code paths triggered only by large or pathological inputs."""

import logging
import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, sort_array

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.shop import make_baskets_df, make_line, make_lines_df, random_lines
from tillwise import scratch
from tillwise.errors import SettingError
from tillwise.kernels.itemsets import chunk_floor
from tillwise.operators import itemsets, pairs, sequences
from tillwise.operators.baskets import valued_baskets
from tillwise.operators.mining import ALGORITHMS, mine
from tillwise.operators.revenue import mine_high_revenue_itemsets
from tillwise.operators.rules import RULE_COLUMNS, cross_sell_rules
from tillwise.operators.top_itemsets import top_itemsets_per_size
from tillwise.plans.mining import top_k_itemsets
from tillwise.scratch import materialize
from tillwise.thresholds import Thresholds

BASKETS = list(brute_force.baskets(random_lines(1)).values())


def collect_itemset_counts(df):
    return {tuple(items): freq for items, freq in df.select("items", "freq").collect()}


def expected_top_itemsets(baskets, sizes, limit):
    counts = brute_force.itemsets(baskets, max_size=max(sizes))
    for size in sizes:
        top_k = sorted(
            (-freq, ", ".join(items))
            for items, freq in counts.items()
            if len(items) == size
        )[:limit]
        yield from (
            (size, rank, text, -neg_freq)
            for rank, (neg_freq, text) in enumerate(top_k, start=1)
        )


@pytest.mark.parametrize(
    "limits",
    [(0, 0.2), (1.1, 0.2), (math.nan, 0.2), (0.1, -0.1), (0.1, 1.1), (0.1, 0.2, 0)],
)
def test_thresholds_reject_out_of_range_values(limits):
    with pytest.raises(SettingError):
        Thresholds(*limits)


def test_min_count_avoids_float_rounding_error():
    assert [Thresholds(support, 0).min_count(100) for support in (0.07, 0.071, 1)] == [
        7,
        8,
        100,
    ]


@pytest.mark.parametrize("algorithm", ALGORITHMS)
@pytest.mark.parametrize(
    "baskets", [BASKETS, [["Bread"]], []], ids=["shop", "one", "none"]
)
def test_frequent_itemsets_match_brute_force(spark, algorithm, baskets):
    patterns = mine(make_baskets_df(spark, baskets), algorithm=algorithm)
    assert collect_itemset_counts(patterns.itemsets) == brute_force.itemsets(
        baskets, math.ceil(len(baskets) / 100)
    )
    assert patterns.itemsets.columns == [
        "items",
        "num_items",
        "freq",
        "support",
        "num_baskets",
    ]


def test_association_rules_match_mllib(spark):
    baskets_df = make_baskets_df(spark, BASKETS)
    mllib_df = (
        FPGrowth(minSupport=0.01, minConfidence=0.2).fit(baskets_df).associationRules
    )
    mllib_df = mllib_df.withColumns(
        {"antecedent": sort_array("antecedent"), "consequent": col("consequent")[0]}
    )
    assert_same_rows(
        mine(baskets_df).rules.select(*RULE_COLUMNS),
        collect_rows(mllib_df.select(*RULE_COLUMNS)),
    )


def test_sharded_fp_growth_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BASKETS_PER_SHARD", 500)
    result_df = itemsets.fp_growth_itemsets(
        make_baskets_df(spark, BASKETS * 10), 10 * len(BASKETS), 110
    )
    assert collect_itemset_counts(result_df) == brute_force.itemsets(BASKETS * 10, 110)


def test_fp_growth_prunes_infrequent_combinations_before_fitting(spark, monkeypatch):
    rng = random.Random(0)
    original_fit = FPGrowth.fit
    distinct_path_counts = []
    noise_items = [f"Extra {number:02d}" for number in range(40)]
    baskets = [
        sorted(rng.sample(noise_items, 4) + ["Bread", "Jam", "Tea"] * (n % 8 == 0))
        for n in range(2000)
    ]

    def fit_spy(estimator, paths_df):
        distinct_path_counts.append(
            paths_df.select(sort_array("items")).distinct().count()
        )
        return original_fit(estimator, paths_df)

    monkeypatch.setattr(FPGrowth, "fit", fit_spy)
    result_df = itemsets.fp_growth_itemsets(
        make_baskets_df(spark, baskets), len(baskets), 100
    )
    assert collect_itemset_counts(result_df) == brute_force.itemsets(baskets, 100)
    assert distinct_path_counts == [2]


def test_lift_threshold_is_inclusive_in_both_rule_directions(spark):
    baskets = [["A", "B"]] * 11 + [["A"]] * 4 + [["C"]] * 3
    rules_df = cross_sell_rules(mine(make_baskets_df(spark, baskets)).rules)
    assert_same_rows(rules_df.select("consequent", "lift"), [("A", 1.2), ("B", 1.2)])


@pytest.mark.parametrize(
    "max_bytes", [scratch.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)
def test_levelwise_fallback_is_logged_and_pairs_only_frequent_products(
    spark, monkeypatch, caplog, max_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(itemsets, "MAX_SETS_PER_CHUNK", 1)
    monkeypatch.setattr(
        itemsets, "count_within", count_spy := Mock(wraps=pairs.count_within)
    )
    with caplog.at_level(logging.INFO, "tillwise"):
        result_df = itemsets.partitioned_itemsets(
            make_baskets_df(spark, BASKETS), len(BASKETS), 30
        )
    assert (
        collect_itemset_counts(result_df) == brute_force.itemsets(BASKETS, 30)
        and "level by level" in caplog.text
    )
    paired_products = {
        name
        for row in count_spy.call_args_list[0].args[0].collect()
        for name in row["items"]
    }
    assert paired_products == {name for (name,) in brute_force.itemsets(BASKETS, 30, 1)}


def test_large_random_chunks_skip_second_pass(spark, monkeypatch):
    monkeypatch.delattr(itemsets, "count_sets")
    baskets = random.Random(0).choices(BASKETS, k=60_000)
    result_df = itemsets.chunked_itemsets(
        materialize(make_baskets_df(spark, baskets).repartition(4)), 60_000, 600, None
    )
    assert collect_itemset_counts(result_df) == brute_force.itemsets(baskets, 600)


def test_chunk_size_is_bounded_for_large_partitions(spark, monkeypatch):
    def checked_chunk_floor(size, *args):
        if size > 50_000:
            raise MemoryError(f"a chunk of {size} baskets")
        return chunk_floor(size, *args)

    monkeypatch.setattr(itemsets, "chunk_floor", checked_chunk_floor)
    names = [f"Product {number} of the chain's range" for number in range(6)]
    baskets_df = spark.range(200_000, numPartitions=1).select(lit(names).alias("items"))
    result_df = itemsets.chunked_itemsets(baskets_df, 200_000, 2000, None)
    assert collect_itemset_counts(result_df) == dict.fromkeys(
        brute_force.itemsets([names]), 200_000
    )


def test_second_pass_gives_exact_counts_for_skewed_chunks(spark):
    baskets_df = materialize(
        make_baskets_df(spark, BASKETS * 25).repartitionByRange(4, "items")
    )
    result_df = itemsets.chunked_itemsets(baskets_df, 25 * len(BASKETS), 100, None)
    assert collect_itemset_counts(result_df) == brute_force.itemsets(BASKETS * 25, 100)


def test_duplicate_large_baskets_in_one_chunk_avoid_combinatorial_explosion(
    spark, monkeypatch
):
    monkeypatch.setattr(itemsets, "MAX_SETS_PER_CHUNK", 2000)
    duplicates = [[f"Trade {number}" for number in range(1200)]] * 45
    baskets_df = materialize(
        make_baskets_df(spark, BASKETS * 5 + duplicates).repartitionByRange(
            2, F.size("items") > 100
        )
    )
    assert itemsets.chunked_itemsets(baskets_df, baskets_df.count(), 50, None) is None
    result_df = itemsets.partitioned_itemsets(baskets_df, baskets_df.count(), 50)
    assert collect_itemset_counts(result_df) == brute_force.itemsets(BASKETS * 5, 50)


@pytest.mark.parametrize(
    ("limit", "value"), [("MIN_COUNT_PER_CHUNK", 3), ("MAX_SETS_PER_CHUNK", 10)]
)
def test_groups_are_mined_independently_in_chunked_and_levelwise_modes(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(itemsets, limit, value)
    groups = {"large": BASKETS[:330], "small": BASKETS[330:], None: BASKETS[:50]}
    first, *rest = (
        make_baskets_df(spark, baskets).withColumn("shop", lit(name))
        for name, baskets in groups.items()
    )
    thresholds = Thresholds(0.03, min_freq=3)
    result_df = itemsets.mine_itemsets_per_group(
        first.union(rest[0]).union(rest[1]), "shop", thresholds
    )
    expected = [
        (name, list(items), freq)
        for name in ("large", "small")
        for items, freq in brute_force.itemsets(
            groups[name], thresholds.min_count(len(groups[name]))
        ).items()
    ]
    assert_same_rows(result_df.select("shop", "items", "freq"), expected)


def test_top_k_itemsets_break_ties_lexicographically(spark, shop_dir):
    expected = [
        (*row, row[-1] / len(BASKETS))
        for row in expected_top_itemsets(BASKETS, (2, 3, 4), 100)
    ]
    assert_same_rows(top_k_itemsets(spark, shop_dir), expected)


@pytest.mark.parametrize(
    "baskets",
    [BASKETS, [[f"a{n}", f"b{n}"] for n in range(12)] * 2 + [list("uvwxyz")]],
    ids=["frequent leaders", "leaders behind many better prefixes"],
)
def test_top_itemsets_per_size_match_brute_force(spark, baskets):
    result_df = top_itemsets_per_size(
        make_baskets_df(spark, baskets), sizes=(2, 3), limit=2
    )
    assert_same_rows(
        result_df.select("num_items", "rank", array_join("items", ", "), "freq"),
        expected_top_itemsets(baskets, (2, 3), 2),
    )


def test_finds_high_revenue_itemset_whose_subsets_are_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.operators.revenue.SETS_PER_BLOCK", 6)
    monkeypatch.setattr("tillwise.kernels.branches._PAIRS_PER_STEP", 7)
    monkeypatch.setattr(pairs, "TILE_SIZE", 3)
    monkeypatch.setattr("tillwise.operators.revenue.LONG_BRANCH", 4)
    rng = random.Random(3)
    baskets = (rng.sample("abcdefg", rng.randint(1, 5)) for _ in range(60))
    prices = [
        {name: rng.choice((1.0, 2.0, 30.0)) for name in basket} for basket in baskets
    ]
    prices += [dict.fromkeys("xyz", 35.0)] * 3
    freq, revenue = Counter(), Counter()
    for basket in prices:
        for items in (
            items
            for size in range(2, 6)
            for items in combinations(sorted(basket), size)
        ):
            freq[items] += 1
            revenue[items] += sum(basket[name] for name in items)
    total_revenue = sum(sum(basket.values()) for basket in prices)
    expected = {
        items
        for items in freq
        if freq[items] >= 2 and revenue[items] >= 0.11 * total_revenue
    }
    assert any(
        len(items) == 3 and expected.isdisjoint(combinations(items, 2))
        for items in expected
    )

    lines = [
        make_line(f"T{n}", name, price=price)
        for n, basket in enumerate(prices)
        for name, price in basket.items()
    ]
    result_df = mine_high_revenue_itemsets(
        valued_baskets(make_lines_df(spark, lines)), min_share=0.11, min_freq=2
    )
    assert_same_rows(
        result_df.select("items", "freq", "revenue"),
        [(list(s), freq[s], revenue[s]) for s in expected],
    )


def test_revenue_mining_scales_partitions_with_basket_count(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.frames.ROWS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(
        "tillwise.operators.revenue.spool", spool_spy := Mock(wraps=scratch.spool)
    )
    baskets_df = spark.range(250).select(
        lit(["Jam", "Tea"]).alias("items"), lit([1.0, 2.0]).alias("values")
    )
    assert_same_rows(
        mine_high_revenue_itemsets(baskets_df).select("items", "freq", "revenue"),
        [(["Jam", "Tea"], 250, 750.0)],
    )
    branches_df = next(
        call.args[0]
        for call in spool_spy.call_args_list
        if call.args[0].columns == ["options"]
    )
    assert branches_df.rdd.getNumPartitions() == 10


def test_blockwise_sequence_counts_match_default(spark, monkeypatch):
    lines_df = make_lines_df(spark, random_lines(1))
    expected = collect_rows(sequences.mine_frequent_sequences(lines_df, 0.03))
    monkeypatch.setattr(sequences, "MAX_CELLS", 3000)
    assert {row[1] for row in expected} == {2, 3}
    assert_same_rows(sequences.mine_frequent_sequences(lines_df, 0.03), expected)
