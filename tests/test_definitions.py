"""Test queries on the small shop dataset against pure-Python reference implementations independent of the SQL."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from statistics import fmean

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.shop import NEW_YEAR, make_line, make_lines_df, make_shop_tables
from tillwise import Thresholds
from tillwise.operators.baskets import build_dated_baskets
from tillwise.operators.conflicts import (
    find_conflicting_receipts,
    master_names,
    find_name_variants,
    apply_master_names,
)
from tillwise.operators.contrasts import detect_change_points, mine_rules_by_shop
from tillwise.plans import (
    browsing,
    customers,
    insights,
    merchandising,
    mining,
    validation,
)

TABLES = make_shop_tables()
LINES = list(filter(brute_force.is_valid, TABLES["purchase_lines"]))
BASKETS_BY_TRANSACTION = brute_force.baskets(LINES)
BASKETS = list(BASKETS_BY_TRANSACTION.values())
ITEMSET_COUNTS = Counter(brute_force.itemsets(BASKETS) | {(): len(BASKETS)})
RULES = brute_force.rules(BASKETS)
CROSS_SELLS = [
    rule
    for rule in RULES
    if len(rule.lhs) == 1 and rule.confidence >= 0.3 and rule.lift >= 1.2
]
CATEGORY_BY_PRODUCT = {
    name: category for name, _, category, _ in TABLES["product_catalog"]
}
HOLDOUT_START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def smallest(column):
    values = [
        (getattr(line, column), line.transaction_id)
        for line in LINES
        if getattr(line, column) is not None
    ]
    return {txn_id: value for value, txn_id in sorted(values, reverse=True)}


def sold(predicate):
    return [
        BASKETS_BY_TRANSACTION[txn_id]
        for txn_id, ts in smallest("timestamp").items()
        if predicate(ts)
    ]


def categories_of(names):
    return sorted({CATEGORY_BY_PRODUCT.get(name, "Unknown") for name in names})


def rules_meeting_thresholds(*thresholds):
    return [
        rule
        for rule in RULES
        if all(
            value >= (threshold or 0)
            for value, threshold in zip(rule[2:], thresholds, strict=True)
        )
    ]


def applicable_rules(basket):
    return [
        rule
        for rule in RULES
        if rule.is_triggered(basket) and rule.consequent not in basket
    ]


def test_rule_significance_matches_contingency_table(spark, shop_dir):
    expected, n = [], len(BASKETS)
    for rule in RULES:
        observed = Counter(
            (rule.is_triggered(basket), rule.consequent in basket) for basket in BASKETS
        )
        p, q = ITEMSET_COUNTS[rule.lhs] / n, ITEMSET_COUNTS[rule.consequent,] / n
        expected_freqs = {
            (a, c): n * (p if a else 1 - p) * (q if c else 1 - q)
            for a, c in product((True, False), repeat=2)
        }
        chi_square = sum(
            (observed[cell] - count) ** 2 / count
            for cell, count in expected_freqs.items()
        )
        conviction = (
            expected_freqs[True, False] / observed[True, False]
            if observed[True, False]
            else None
        )
        expected.append(
            (
                *rule.sides,
                rule.lift,
                rule.support - p * q,
                conviction,
                chi_square,
                chi_square > 3.841,
            )
        )
    assert_same_rows(validation.rule_significance(spark, shop_dir), expected)


def test_rule_coverage_counts_each_basket_once_per_column(spark, shop_dir):
    flags_by_size = defaultdict(list)
    for basket in BASKETS:
        outcomes = [
            rule.consequent in basket for rule in RULES if rule.is_triggered(basket)
        ]
        flags_by_size[len(basket)].append(
            (1, bool(outcomes), True in outcomes, False in outcomes)
        )
    expected = [
        (size, *map(sum, zip(*flags, strict=True)))
        for size, flags in flags_by_size.items()
    ]
    assert_same_rows(validation.rule_coverage_by_basket_size(spark, shop_dir), expected)


def test_rule_metrics_are_split_by_weekday_and_weekend(spark, shop_dir):
    groups = sold(lambda ts: ts.weekday() < 5), sold(lambda ts: ts.weekday() >= 5)
    metrics = [
        [brute_force.evaluate_rule(*rule[:2], group)[2:] for group in groups]
        for rule in RULES
    ]
    expected = [
        (*rule.sides, *weekday, *weekend)
        for rule, (weekday, weekend) in zip(RULES, metrics, strict=True)
    ]
    assert_same_rows(validation.weekend_rule_shift(spark, shop_dir), expected)


def test_rules_are_validated_and_backtested_on_holdout_baskets(spark, shop_dir):
    train_rules = brute_force.rules(sold(lambda ts: ts < HOLDOUT_START))
    holdout = sold(lambda ts: ts >= HOLDOUT_START)
    expected_validation = []
    ranks = []
    for rule in train_rules:
        scored = brute_force.evaluate_rule(*rule[:2], holdout)
        expected_validation.append(
            (
                *rule.sides,
                *rule[3:],
                *scored[2:],
                scored.support >= 0.01 and scored.confidence >= 0.2,
            )
        )
    assert_same_rows(
        validation.rule_holdout_validation(spark, shop_dir), expected_validation
    )

    for target, context in (
        (name, set(basket) - {name})
        for basket in holdout
        if len(basket) > 1
        for name in basket
    ):
        matching_rules = (
            rule
            for rule in train_rules
            if rule.is_triggered(context) and rule.consequent not in context
        )
        predictions = list(
            dict.fromkeys(
                name
                for _, name in sorted(
                    (-round(rule.lift, 9), rule[1]) for rule in matching_rules
                )
            )
        )
        ranks.append(predictions.index(target) if target in predictions else math.inf)
    hits = {k: sum(rank < k for rank in ranks) for k in (1, 3, 10)}
    expected = [(k, len(ranks), count, count / len(ranks)) for k, count in hits.items()]
    assert_same_rows(validation.recommendation_hit_rate(spark, shop_dir), expected)


def test_non_redundant_rules_improve_confidence_over_all_antecedent_subsets(
    spark, shop_dir
):
    expected = []
    for rule in RULES:
        subsets = (
            subset
            for size in range(len(rule.lhs))
            for subset in combinations(rule.lhs, size)
        )
        baseline = max(
            ITEMSET_COUNTS[tuple(sorted((*subset, rule.consequent)))]
            / ITEMSET_COUNTS[subset]
            for subset in subsets
        )
        if rule.confidence > baseline:
            expected.append((*rule.sides, *rule[2:], rule.confidence - baseline))
    assert_same_rows(mining.non_redundant_rules(spark, shop_dir), expected)


def test_closed_and_maximal_itemsets_match_reference(spark, shop_dir):
    frequent = brute_force.itemsets(BASKETS, 5)
    expected = []
    for items, freq in frequent.items():
        superset_freqs = [
            count for other, count in frequent.items() if set(items) < set(other)
        ]
        if freq not in superset_freqs:
            expected.append(
                (
                    ", ".join(items),
                    len(items),
                    freq,
                    freq / len(BASKETS),
                    not superset_freqs,
                )
            )
    assert_same_rows(mining.closed_and_maximal_itemsets(spark, shop_dir), expected)


def test_threshold_sweep_counts_itemsets_and_rules_per_setting(spark, shop_dir):
    expected = []
    for support, confidence in product(
        (0.0, 0.005, 0.01, 0.02, 0.05, 1.0), (0.0, 0.2, 0.5, 1.1)
    ):
        frequent = [
            items
            for items in ITEMSET_COUNTS
            if items and ITEMSET_COUNTS[items] / len(BASKETS) >= support
        ]
        ratios = [
            ITEMSET_COUNTS[items] / ITEMSET_COUNTS[lhs]
            for items in frequent
            for lhs in combinations(items, len(items) - 1)
            if lhs
        ]
        counts = len(frequent), sum(ratio >= confidence for ratio in ratios)
        outcome = (
            (True, *counts) if support > 0 and confidence <= 1 else (False, None, None)
        )
        expected.append((len(expected) + 1, support, confidence, *outcome))
    assert_same_rows(mining.threshold_sweep(spark, shop_dir), expected)


def test_rule_lookups_apply_per_request_thresholds(spark, shop_dir):
    counts, pairings = [], []
    for request_id, _, name, *thresholds in TABLES["rule_lookups"]:
        ranked_rules = sorted(
            rules_meeting_thresholds(*thresholds),
            key=lambda rule: (-round(rule.lift, 9), -rule.confidence, rule.sides),
        )
        counts.append(
            (
                request_id,
                len(ranked_rules),
                max((rule.lift for rule in ranked_rules), default=None),
                len(RULES),
            )
        )
        matches = [rule for rule in ranked_rules if name in rule.lhs][:10]
        pairings += [
            (request_id, rank, *rule.sides, *rule[2:])
            for rank, rule in enumerate(matches, start=1)
        ]
    assert_same_rows(browsing.rule_lookup_counts(spark, shop_dir), counts)
    assert_same_rows(browsing.rule_lookup_pairings(spark, shop_dir), pairings)


def test_similar_products_are_ranked_by_cosine_similarity(spark, shop_dir):
    neighbours = defaultdict(list)
    for pair, freq in brute_force.count_pairs(BASKETS, 2).items():
        cosine = freq / math.sqrt(ITEMSET_COUNTS[pair[:1]] * ITEMSET_COUNTS[pair[1:]])
        for name, other in (pair, pair[::-1]):
            neighbours[name].append((-round(cosine, 9), other, freq, cosine))
    expected = [
        (name, rank, *entry[1:])
        for name, entries in neighbours.items()
        for rank, entry in enumerate(sorted(entries)[:10], 1)
    ]
    assert_same_rows(merchandising.similar_products(spark, shop_dir), expected)


def test_substitute_pairs_have_at_most_half_the_expected_cooccurrence(spark, shop_dir):
    expected = []
    for a, b in combinations(
        sorted(
            name
            for name in CATEGORY_BY_PRODUCT
            if ITEMSET_COUNTS[name,] >= 0.005 * len(BASKETS)
        ),
        2,
    ):
        expected_freq = ITEMSET_COUNTS[a,] * ITEMSET_COUNTS[b,] / len(BASKETS)
        if (
            CATEGORY_BY_PRODUCT[a] == CATEGORY_BY_PRODUCT[b]
            and ITEMSET_COUNTS[a, b] <= expected_freq / 2
        ):
            expected.append(
                (
                    a,
                    b,
                    CATEGORY_BY_PRODUCT[a],
                    ITEMSET_COUNTS[a, b],
                    expected_freq,
                    ITEMSET_COUNTS[a, b] / expected_freq,
                )
            )
    assert_same_rows(merchandising.substitute_pairs(spark, shop_dir), expected)


def test_bundle_support_uses_distinct_items(spark, shop_dir):
    expected = []
    for bundle, names in TABLES["planned_bundles"]:
        items = tuple(sorted(set(names or ()) - {None}))
        support = ITEMSET_COUNTS[items] / len(BASKETS)
        expected_support = math.prod(
            ITEMSET_COUNTS[name,] / len(BASKETS) for name in items
        )
        metrics = (
            (
                ITEMSET_COUNTS[items],
                support,
                support / expected_support if expected_support else None,
            )
            if items
            else (None,) * 3
        )
        expected.append((bundle, len(items), *metrics))
    assert_same_rows(merchandising.bundle_support(spark, shop_dir), expected)


def test_transitions_use_consecutive_baskets_per_customer(spark, shop_dir):
    customer_ids = smallest("customer_id")
    timestamps = smallest("timestamp")
    visits = sorted(
        (customer_ids[txn_id], timestamps[txn_id], txn_id)
        for txn_id in customer_ids.keys() & timestamps.keys()
    )
    transitions = [
        (BASKETS_BY_TRANSACTION[prev[2]], BASKETS_BY_TRANSACTION[curr[2]])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0]
    ]
    from_counts, to_counts = (
        Counter(name for transition in transitions for name in transition[side])
        for side in (0, 1)
    )
    pair_counts = Counter(
        pair for transition in transitions for pair in product(*transition)
    )
    all_rows = [
        (
            a,
            b,
            n,
            n / from_counts[a],
            n / from_counts[a] / to_counts[b] * len(transitions),
        )
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(
        customers.next_basket_transitions(spark, shop_dir),
        [row for row in all_rows if row[2] >= 5],
    )


def test_recommends_top_three_products_not_in_cart(spark, shop_dir):
    expected = []
    for cart, *_, names in TABLES["checkout_carts"]:
        best_metrics = {}
        for rule in sorted(
            applicable_rules(names or ()),
            key=lambda rule: (-round(rule.lift, 9), -rule.confidence, rule[1]),
        ):
            best_metrics.setdefault(rule.consequent, rule[3:])
        expected += [
            (cart, rank, name, *best_metrics[name])
            for rank, name in enumerate(list(best_metrics)[:3], start=1)
        ]
    assert_same_rows(customers.checkout_recommendations(spark, shop_dir), expected)


def test_cross_sell_targets_and_revenue_gaps_match_reference(spark, shop_dir):
    purchases = {(line.customer_id, line.product_name) for line in LINES}
    triggers = defaultdict(list)
    for (customer, name), rule in product(purchases, CROSS_SELLS):
        if (
            customer is not None
            and rule.lhs == (name,)
            and (customer, rule.consequent) not in purchases
        ):
            triggers[customer, rule.consequent].append(
                (-rule.confidence, name, *rule[3:])
            )
    expected = [
        (*target, len(matches), *min(matches)[1:])
        for target, matches in triggers.items()
    ]
    assert_same_rows(customers.customer_cross_sell_targets(spark, shop_dir), expected)

    prices = {name: price for name, *_, price in TABLES["product_catalog"]}
    gaps = []
    for rule in CROSS_SELLS:
        num_missed = sum(
            rule.is_triggered(basket) and rule.consequent not in basket
            for basket in BASKETS
        )
        price = prices.get(rule.consequent)
        gaps.append(
            (
                *rule.sides,
                rule.confidence,
                num_missed,
                price,
                price and num_missed * rule.confidence * price,
            )
        )
    assert_same_rows(customers.cross_sell_revenue_gap(spark, shop_dir), gaps)


def test_category_rules_and_rollups_match_reference(spark, shop_dir):
    category_rules = brute_force.rules(list(map(categories_of, BASKETS)))
    assert_same_rows(
        mining.category_basket_rules(spark, shop_dir),
        [(*rule.sides, *rule[2:]) for rule in category_rules],
    )

    metrics_by_pair = defaultdict(list)
    for rule in RULES:
        metrics_by_pair[
            ", ".join(categories_of(rule.lhs)), *categories_of([rule.consequent])
        ].append(rule[3:])
    means = [
        (a, c, *map(fmean, zip(*metrics, strict=True)), len(metrics))
        for (a, c), metrics in metrics_by_pair.items()
        if a != c
    ]
    top_pairs = sorted(means, key=lambda row: (-round(row[3], 9), row[:2]))[:15]
    assert_same_rows(
        insights.category_lift_heatmap(spark, shop_dir),
        [(*row[:2], *row[3:]) for row in means],
    )
    assert_same_rows(
        insights.category_relationships(spark, shop_dir),
        [(n, *row) for n, row in enumerate(top_pairs, 1)],
    )


def test_name_variants_are_listed_by_id_and_resolved_transitively(spark):
    records = [
        "T1 Jam P1",
        "T1 jam P1",
        "T2 jam P1",
        "T3 jam P2",
        "T3 Preserve P2",
        "T4 \t P2",
        "T4 \t P3",
        "T5 Tea P3",
    ]
    lines = [
        make_line(txn_id, name, product_id=product_id)
        for txn_id, name, product_id in (record.split(" ") for record in records * 2)
    ]
    lines += [
        make_line("T6", name, product_id=blank_id)
        for name in ("Tea", "Soap")
        for blank_id in (None, " ")
    ]
    lines = make_lines_df(
        spark, [*lines, make_line("T7", "Void", product_id="P1", quantity=0)]
    )
    variants = [("P1", "Jam", 1, 0.5, 2, "jam"), ("P1", "jam", 2, 1.0, 2, "jam")]
    assert_same_rows(find_name_variants(lines).filter("product_id = 'P1'"), variants)
    jam_rows = [
        (name, num_txns, "jam", 3, 2, 3)
        for name, num_txns in (("Jam", 1), ("jam", 3), ("Preserve", 1))
    ]
    names = master_names(lines)
    assert_same_rows(
        names,
        [
            *jam_rows,
            ("\t", 1, "\t", 1, 2, 1),
            ("Tea", 2, "Tea", 1, 1, 2),
            ("Soap", 1, "Soap", 1, 0, 1),
        ],
    )
    counts = apply_master_names(lines, names).groupBy("product_name").count()
    assert_same_rows(counts, [("jam", 10), ("\t", 4), ("Tea", 4), ("Soap", 2)])


def test_receipt_conflicts_flag_any_difference_and_ignore_nulls(spark):
    later_ts = NEW_YEAR + dt.timedelta(microseconds=1)
    overrides = {
        "T1": {"customer_id": ""},
        "T2": {"timestamp": later_ts},
        "\t": {"customer_id": "C2", "timestamp": later_ts},
    }
    overrides |= {
        "T3": {"customer_id": None, "timestamp": None},
        " ": {"customer_id": "C2"},
    }
    lines = [
        make_line(txn_id, None, **values)
        for txn_id, override in overrides.items()
        for values in ({}, {}, override)
    ]
    expected = [
        ("T1", 3, 2, 1, NEW_YEAR, NEW_YEAR, "customer"),
        ("T2", 3, 1, 2, NEW_YEAR, later_ts, "time"),
        ("\t", 3, 2, 2, NEW_YEAR, later_ts, "both"),
    ]
    assert_same_rows(find_conflicting_receipts(make_lines_df(spark, lines)), expected)


def test_change_point_breaks_ties_by_earliest_day_and_is_null_for_single_day(spark):
    baskets_by_day = {0: ["Soap"], 2: ["Jam", "Tea"], 4: ["Jam", "Tea"], 6: ["Soap"]}
    lines = [
        make_line(f"T{day}", name, timestamp=NEW_YEAR + dt.timedelta(day))
        for day in baskets_by_day
        for name in baskets_by_day[day]
    ]
    actual = detect_change_points(
        build_dated_baskets(
            make_lines_df(spark, [*lines, make_line("T9", "Jam", timestamp=None)])
        )
    )
    assert_same_rows(
        actual,
        [(["Jam", "Tea"], dt.date(2025, 1, 3), 0.0, 2 / 3, 2 / 3 * math.sqrt(3 / 16))],
    )
    assert_same_rows(
        detect_change_points(build_dated_baskets(make_lines_df(spark, lines[1:3]))),
        [(["Jam", "Tea"], *[None] * 4)],
    )


def test_rules_are_mined_per_shop_and_baseline_includes_shops_without_rules(spark):
    shops = {
        "north": [["Jam", "Tea"]] * 2,
        "south": [["Jam", "Tea"], ["Jam"], ["Soap"]],
        "west": [["Soap"]],
    }
    lines = [
        make_line(f"T{n}", name, category=shop)
        for shop in shops
        for n, basket in enumerate(shops[shop])
        for name in basket
    ]
    actual = mine_rules_by_shop(
        make_lines_df(spark, lines).withColumnRenamed("category", "shop"),
        Thresholds(min_freq=2),
    )
    rules = [(["Jam"], "Tea", 0.5), (["Tea"], "Jam", 1.0)]
    assert_same_rows(
        actual,
        [
            ("north", *sides, 1.0, 1.0, 1.0, 1, confidence, 2.0)
            for *sides, confidence in rules
        ],
    )
