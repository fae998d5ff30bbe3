"""Test that approximate results stay within their documented error bounds."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.comparing import assert_same_rows, read_purchase_lines, collect_rows
from tests.shop import (
    NEW_YEAR,
    make_baskets_df,
    make_line,
    make_lines_df,
    baskets_to_lines,
    random_lines,
)
from tillwise.operators.copurchase import shared_baskets
from tillwise.operators.estimates import (
    estimate_distinct_counts,
    find_similar_pairs,
    monthly_sketches,
    sample_transactions,
)
from tillwise.plans import estimates
from tillwise.sources.tables import save_table


def test_small_distinct_counts_are_exact(spark, shop_dir):
    rows_by_period = defaultdict(list)
    for line in filter(brute_force.is_valid, read_purchase_lines(shop_dir)):
        for period in ("all", f"{line.timestamp:%Y-%m}" if line.timestamp else "none"):
            rows_by_period[period].append(
                (line.transaction_id, line.customer_id, line.product_name)
            )
    expected = [
        (
            period,
            len(rows),
            *(len(set(values) - {None}) for values in zip(*rows, strict=True)),
        )
        for period, rows in rows_by_period.items()
    ]
    assert_same_rows(estimates.approx_overview_counts(spark, shop_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    template = {
        name: lit(value) for name, value in make_line("T", "Jam")._asdict().items()
    }
    lines = (
        spark.range(200_000)
        .withColumns(template)
        .withColumn("transaction_id", col("id").cast("string"))
    )
    lines = lines.withColumn("customer_id", lit(None).cast("string"))
    lines = lines.withColumn("timestamp", when(col("id") < 120_000, lit(NEW_YEAR)))
    baseline_counts, counts_with_duplicates = (
        estimate_distinct_counts(monthly_sketches(df)).drop("num_lines")
        for df in (lines.coalesce(1), lines.union(lines).repartition(5))
    )
    assert_same_rows(counts_with_duplicates, collect_rows(baseline_counts))
    assert {row[0]: row[1:] for row in collect_rows(baseline_counts)} == {
        period: (pytest.approx(size, rel=0.05), 0, 1)
        for period, size in {"2025-01": 120_000, "none": 80_000, "all": 200_000}.items()
    }


@pytest.mark.parametrize("folder", ["shop_dir", "medium_dir"])
def test_basket_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines_by_txn = defaultdict(list)
    baskets_by_month = defaultdict(list)
    for line in filter(brute_force.is_valid, read_purchase_lines(data_dir)):
        lines_by_txn[line.transaction_id].append(line)
    for txn_id, lines in lines_by_txn.items():
        names, timestamps = brute_force.baskets(lines)[txn_id], [
            line.timestamp for line in lines if line.timestamp
        ]
        value = sum(
            max(
                line.quantity * line.price
                for line in lines
                if line.product_name == name
            )
            for name in names
        )
        if timestamps:
            baskets_by_month[min(timestamps).date().replace(day=1)].append(
                (len(names), round(value, 6))
            )

    rows = collect_rows(estimates.approx_basket_quantiles(spark, data_dir))
    expected = [
        (month, percentile, len(baskets_by_month[month]))
        for month in baskets_by_month
        for percentile in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for month, percentile, count, size, value in rows:
        for quantile, values in zip(
            (size, round(value, 6)),
            zip(*baskets_by_month[month], strict=True),
            strict=True,
        ):
            assert quantile in values
            assert 100 * sum(x < quantile for x in values) <= (percentile + 0.5) * count
            assert (
                100 * sum(x <= quantile for x in values) >= (percentile - 0.5) * count
            )


def test_sampling_preserves_complete_transactions(spark):
    lines = random_lines(1)
    sampled_rows = collect_rows(
        sample_transactions(make_lines_df(spark, lines), size=100)
    )
    sampled_ids = {row[0] for row in sampled_rows}
    assert 70 < len(sampled_ids) < 130
    assert_same_rows(
        sampled_rows,
        [
            line
            for line in lines
            if brute_force.is_valid(line) and line.transaction_id in sampled_ids
        ],
    )


def test_sampled_itemsets_are_within_error_bounds(spark, tmp_path):
    baskets = random.Random(0).choices(
        list(brute_force.baskets(random_lines(1)).values()), k=160_000
    )
    save_table(
        make_lines_df(spark, baskets_to_lines(baskets)), str(tmp_path), "purchase_lines"
    )
    exact = {
        ", ".join(items): freq / len(baskets)
        for items, freq in brute_force.itemsets(baskets).items()
    }
    estimated = {
        items: support
        for items, _, support in collect_rows(
            estimates.sampled_itemsets(spark, str(tmp_path))
        )
    }
    assert {items for items in exact if exact[items] >= 0.013} <= estimated.keys()
    assert all(exact[items] >= 0.007 for items in estimated)
    assert all(
        0 < abs(support - exact[items]) <= max(0.003, exact[items] / 10)
        for items, support in estimated.items()
    )


@pytest.mark.parametrize("folder", ["shop_dir", "medium_dir"])
def test_inseparable_pairs_have_high_recall_and_exact_jaccard_similarity(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    counts = brute_force.itemsets(
        brute_force.baskets(read_purchase_lines(data_dir)).values(), max_size=2
    )
    jaccard_by_pair = {
        pair: freq / (counts[pair[:1]] + counts[pair[1:]] - freq)
        for pair, freq in counts.items()
        if len(pair) == 2 and min(counts[pair[:1]], counts[pair[1:]]) >= 5
    }
    expected = {
        (*pair, value) for pair, value in jaccard_by_pair.items() if value >= 0.4
    }
    actual = collect_rows(estimates.approx_inseparable_pairs(spark, data_dir))
    assert set(actual) <= expected and len(actual) == len(set(actual)) >= 0.95 * len(
        expected
    )


@pytest.mark.parametrize("outsized", [0, 1, 3])
def test_oversized_baskets_are_fully_counted_without_candidate_explosion(
    spark, monkeypatch, outsized
):
    spy = Mock(wraps=shared_baskets)
    monkeypatch.setattr("tillwise.operators.estimates.shared_baskets", spy)
    unrelated_products = [f"Loner {i}" for i in range(1000)]
    baskets = (
        [[name] for name in unrelated_products] * 4
        + [["Nut", "Bolt"]] * 5
        + [["Nut"], ["Pen"], ["Pen"], ["Ink"], ["Ink"]]
    )
    baskets += [[*unrelated_products, "Nut", "Bolt", "Pen", "Ink"]] * outsized
    expected = [("Bolt", "Nut", (5 + outsized) / (6 + outsized))] + [
        ("Ink", "Pen", 3 / 7)
    ] * (outsized == 3)
    assert_same_rows(find_similar_pairs(make_baskets_df(spark, baskets)), expected)
    unrelated_candidates = spy.call_args.args[0].filter(
        "product_a LIKE 'Loner%' AND product_b LIKE 'Loner%'"
    )
    # Of the ~500,000 unrelated pairs, only the few in LSH buckets that are not oversized become candidates.
    assert unrelated_candidates.count() < len(unrelated_products)


def test_oversized_bucket_filters_preserve_all_similar_pairs(spark, monkeypatch):
    baskets = make_baskets_df(spark, brute_force.baskets(random_lines(1)).values())
    expected = collect_rows(find_similar_pairs(baskets, min_similarity=0.3, bands=100))
    monkeypatch.setattr("tillwise.operators.estimates.CROWDED_BUCKET", 1)
    assert expected
    assert_same_rows(find_similar_pairs(baskets, min_similarity=0.3), expected)
