"""Test ML model outputs against recomputed values and evaluate predictions on holdout purchases."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.comparing import assert_same_rows, read_purchase_lines, collect_rows, run_sql
from tests.shop import NEW_YEAR, make_baskets_df, make_line, make_lines_df, random_lines
from tillwise.models import tastes
from tillwise.models.clusters import ClusterModel, cluster_baskets, segment_customers
from tillwise.models.embeddings import embed_products
from tillwise.models.propensity import PropensityModel
from tillwise.plans import learning
from tillwise.sources.tables import inline_table, save_table, table_path

HOLDOUT_START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["shop_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_valid_lines(data_dir):
    return list(filter(brute_force.is_valid, read_purchase_lines(data_dir)))


def assert_clustered(points, labels, distances, num_groups, max_share):
    """Check squared centroid distances, equal labels for equal points, and unexplained variance ratio <= max_share."""
    points, labels = np.array(points, float), np.array(labels)
    assert set(labels) <= set(range(num_groups))
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    np.testing.assert_allclose(
        distances,
        ((points - [centroids[label] for label in labels]) ** 2).sum(axis=1),
        atol=1e-9,
    )
    assert len(np.unique(points, axis=0)) == len(
        np.unique(np.column_stack([points, labels]), axis=0)
    )
    assert sum(distances) <= max_share * ((points - points.mean(axis=0)) ** 2).sum()


@parametrize_data_dirs
def test_shopping_missions_explain_basket_variance(spark, data_dir, tmp_path):
    baskets = brute_force.baskets(read_purchase_lines(data_dir))
    frequent_items = [
        name
        for (name,) in brute_force.itemsets(
            baskets.values(), math.ceil(len(baskets) / 100), 1
        )
    ]
    rows = collect_rows(learning.shopping_missions(spark, data_dir, str(tmp_path)))
    transactions, sizes, missions, distances = zip(*rows, strict=True)
    points = [
        [name in baskets[transaction] for name in frequent_items]
        for transaction in transactions
    ]
    assert sorted(transactions) == sorted(baskets) and list(sizes) == [
        sum(point) for point in points
    ]
    assert_clustered(points, missions, distances, num_groups=20, max_share=0.85)

    feature_rows = [("T", dict.fromkeys(baskets[transactions[0]], 1.0))]
    features_df = inline_table(
        spark, "transaction_id string, amounts map<string, double>", feature_rows
    )
    assert (
        ClusterModel.load(spark, str(tmp_path)).assign(features_df).first().mission
        == missions[0]
    )


def test_clustering_handles_high_dimensional_features(spark):
    baskets = [[f"{basket}.{item}" for item in range(250)] for basket in range(100)]
    assignments_df = cluster_baskets(make_baskets_df(spark, baskets)).assignments
    assert [row.frequent_items for row in assignments_df.collect()] == [250] * 100
    lines = [
        make_line(f"T{n}", name, customer_id=f"C{n}")
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    catalog_df = inline_table(
        spark,
        "product_name string, category string",
        [(line.product_name,) * 2 for line in lines],
    )
    assert (
        segment_customers(make_lines_df(spark, lines), catalog_df).assignments.count()
        == 100
    )


def test_cluster_baskets_handles_no_frequent_items_and_empty_input(spark):
    assignments_df = cluster_baskets(
        make_baskets_df(spark, [["Jam"], ["Tea"]]), min_support=1
    ).assignments
    assert_same_rows(assignments_df, [("T0", 0, 0, 0.0), ("T1", 0, 0, 0.0)])
    assert cluster_baskets(make_baskets_df(spark, [])).assignments.isEmpty()


@parametrize_data_dirs
def test_customer_segments_explain_category_share_variance(spark, data_dir):
    categories = dict(
        collect_rows(
            run_sql(data_dir, "SELECT product_name, category FROM product_catalog")
        )
    )
    category_counts = defaultdict(Counter)
    for customer, _, name in {
        (s.customer_id, s.transaction_id, s.product_name)
        for s in read_valid_lines(data_dir)
    }:
        if customer is not None:
            category_counts[customer][categories.get(name, "Unknown")] += 1
    rows = collect_rows(learning.customer_segments(spark, data_dir))
    expected = [
        (customer, freq.total(), max(sorted(freq), key=freq.get))
        for customer, freq in category_counts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    points = [
        [
            category_counts[row[0]][name] / row[1]
            for name in {*categories.values(), "Unknown"}
        ]
        for row in rows
    ]
    assert_clustered(
        points,
        [row[3] for row in rows],
        [row[4] for row in rows],
        num_groups=6,
        max_share=0.88,
    )


@parametrize_data_dirs
def test_related_product_embeddings_have_higher_cosine_similarity(spark, data_dir):
    baskets = brute_force.baskets(read_purchase_lines(data_dir)).values()
    freq = {
        name: count for (name,), count in brute_force.itemsets(baskets, 5, 1).items()
    }
    rows = collect_rows(learning.product_embeddings(spark, data_dir))
    vectors = {name: np.array(embedding) for name, _, embedding in rows}
    assert_same_rows([row[:2] for row in rows], freq.items())
    assert all(len(v) == 32 and v @ v == pytest.approx(1) for v in vectors.values())
    related_similarities = [
        vectors[a] @ vectors[b]
        for (a, b), pair_count in brute_force.count_pairs(baskets, 5).items()
        if pair_count
        >= max(0.3 * min(freq[a], freq[b]), 2 * freq[a] * freq[b] / len(baskets))
    ]
    vector_sum = sum(vectors.values())
    n = len(vectors)
    assert (
        np.mean(related_similarities)
        >= (vector_sum @ vector_sum - n) / (n * (n - 1)) + 0.2
    )


def test_embeddings_are_invariant_to_product_renaming(spark):
    baskets = list(brute_force.baskets(random_lines(1, 80)).values())
    expected = {
        name: v
        for name, _, v in collect_rows(embed_products(make_baskets_df(spark, baskets)))
    }
    renamed_df = embed_products(
        make_baskets_df(spark, [[name[::-1] for name in basket] for basket in baskets])
    )
    assert {
        name[::-1]: pytest.approx(v) for name, _, v in collect_rows(renamed_df)
    } == expected


@parametrize_data_dirs
def test_recommendations_exclude_past_purchases_and_meet_holdout_hit_threshold(
    spark, data_dir, tmp_path
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in read_valid_lines(data_dir):
        if line.customer_id is not None and line.timestamp:
            (train if line.timestamp < HOLDOUT_START else holdout)[
                line.customer_id
            ].add(line.product_name)
    buyer_counts = Counter(name for names in train.values() for name in names)
    popular_products = sorted(
        buyer_counts, key=lambda name: (-buyer_counts[name], name)
    )
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        collect_rows(learning.personal_recommendations(spark, data_dir, str(tmp_path)))
    ):
        recommendations[customer].append(entry)

    hits = Counter()
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        candidates = [name for name in popular_products if name not in purchased]
        ranks, names, scores = (
            [entry[column] for entry in recommendations[customer]]
            for column in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(names) & set(candidates)) == len(names)
        hits.update(
            personal=len(holdout[customer] & set(names)),
            most_bought=len(holdout[customer] & set(candidates[:10])),
        )
    assert_same_rows(
        spark.read.parquet(table_path(tmp_path, "evaluation")).select("method", "hits"),
        hits.items(),
    )
    assert hits["personal"] >= 0.8 * hits["most_bought"]


def test_blockwise_scoring_returns_global_top_k(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tastes, "FIRST_BLOCK_PRODUCTS", 3)
    monkeypatch.setattr(tastes, "SCORES_PER_STEP", 100)
    tastes.TasteModel.fit(make_lines_df(spark, random_lines(1))).save(str(tmp_path))
    model = tastes.TasteModel.load(spark, str(tmp_path))
    products, expected = model.products.collect(), []
    for customer in model.customers.collect():
        candidates = (
            product for product in products if product.product not in customer.bought
        )
        scores = sorted(
            (float(np.dot(customer.factors, p.factors)), p.product_name)
            for p in candidates
        )
        expected += [(customer.customer_id, name, score) for score, name in scores[-2:]]
    assert_same_rows(model.recommend(limit=2).drop("rank"), expected)


def test_sharding_popular_products_preserves_customer_preferences(spark, monkeypatch):
    monkeypatch.setattr(tastes, "BUYERS_PER_PART", 40)
    categories = [
        [f"{category} {number}" for number in range(8)] for category in ("Tea", "Soap")
    ]
    holdout = {f"C{n}": categories[n % 2][n // 2 % 8] for n in range(240)}
    lines = [
        make_line("T", name, customer_id=f"C{n}")
        for n in range(240)
        for name in categories[n % 2]
    ]
    lines = make_lines_df(
        spark,
        [line for line in lines if line.product_name != holdout[line.customer_id]],
    )
    result_df = tastes.TasteModel.fit(lines, rank=2).recommend(limit=1)
    assert_same_rows(result_df.select("customer_id", "product_name"), holdout.items())


@pytest.mark.parametrize("num_products", [0, 6, 66])
def test_recommend_handles_product_count_at_block_boundary(
    spark, monkeypatch, num_products
):
    monkeypatch.setattr(tastes, "FIRST_BLOCK_PRODUCTS", 6)
    lines = [
        make_line("T1", f"Product {n}", customer_id="C1" if n < 5 else "C2")
        for n in range(num_products)
    ]
    result_df = (
        tastes.TasteModel.fit(make_lines_df(spark, lines))
        .recommend()
        .filter("customer_id = 'C2'")
    )
    assert_same_rows(
        result_df.select("product_name"), [(line.product_name,) for line in lines[:5]]
    )


@pytest.mark.parametrize(
    "query", [learning.personal_recommendations, learning.repurchase_forecast]
)
def test_holdout_data_does_not_leak_into_predictions(spark, shop_dir, tmp_path, query):
    train = [
        line
        for line in read_purchase_lines(shop_dir)
        if line.timestamp and line.timestamp < HOLDOUT_START
    ]
    holdout = [
        make_line("T0", name, timestamp=HOLDOUT_START) for name in ("Jam", "Brand new")
    ]
    save_table(
        make_lines_df(spark, train + holdout).coalesce(1),
        str(tmp_path),
        "purchase_lines",
    )
    expected = collect_rows(query(spark, shop_dir).drop("bought_again"))
    assert_same_rows(query(spark, str(tmp_path)).drop("bought_again"), expected)


@parametrize_data_dirs
def test_repurchase_forecast_covers_past_purchases_and_beats_constant_baseline(
    spark, data_dir, tmp_path
):
    train, holdout = defaultdict(set), set()
    for line in read_valid_lines(data_dir):
        if (
            line.customer_id is not None
            and line.timestamp
            and line.timestamp < HOLDOUT_START
        ):
            train[line.customer_id, line.product_name].add(line.timestamp.date())
        elif line.timestamp and line.timestamp < HOLDOUT_START + dt.timedelta(days=28):
            holdout.add((line.customer_id, line.product_name))
    rows = collect_rows(learning.repurchase_forecast(spark, data_dir, str(tmp_path)))
    expected = [
        (*key, len(dates), max(dates), key in holdout) for key, dates in train.items()
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 < row[5] < 1 for row in rows)

    base_rate = np.mean([row[4] for row in rows])
    log_loss = -np.mean(
        [math.log(p if repurchased else 1 - p) for *_, repurchased, p in rows]
    )
    baseline_loss = -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(
        1 - base_rate
    )
    metrics = spark.read.parquet(table_path(tmp_path, "evaluation")).first()
    assert tuple(metrics) == pytest.approx((len(rows), log_loss, baseline_loss))
    assert len(rows) < 5000 or log_loss <= 0.92 * baseline_loss


@parametrize_data_dirs
def test_propensity_covers_all_offers_and_beats_constant_baseline(spark, data_dir):
    baskets = brute_force.baskets(read_purchase_lines(data_dir))
    sold_at = {}
    for line in read_valid_lines(data_dir):
        if line.timestamp:
            sold_at[line.transaction_id] = min(
                line.timestamp, sold_at.get(line.transaction_id, line.timestamp)
            )
    train = [
        baskets[transaction]
        for transaction, time in sold_at.items()
        if time < HOLDOUT_START
    ]
    freq = brute_force.itemsets(train, math.ceil(len(train) / 100), 2)
    offers = [
        (a, c)
        for s in freq
        if len(s) == 2
        for a, c in (s, s[::-1])
        if 10 * freq[s] >= 3 * freq[a,]
    ]
    holdout = {
        transaction: baskets[transaction]
        for transaction, time in sold_at.items()
        if time >= HOLDOUT_START
    }

    rows = collect_rows(learning.cross_sell_propensity(spark, data_dir))
    expected = [
        (transaction, a, c, c in items)
        for transaction, items in holdout.items()
        for a, c in offers
        if a in items
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 < row[4] < 1 for row in rows)
    base_rate = np.mean([row[3] for row in rows])
    log_loss_gains = [
        math.log(p / base_rate if purchased else (1 - p) / (1 - base_rate))
        for *_, purchased, p in rows
    ]
    assert len(baskets) < 5000 or np.mean(log_loss_gains) > 0.05


def test_saved_propensity_model_has_no_target_leakage(spark, tmp_path):
    def make_dated_df(baskets):
        return make_baskets_df(spark, baskets).withColumn("sold_at", lit(NEW_YEAR))

    train = brute_force.baskets(random_lines(1)).values()
    PropensityModel.fit(make_dated_df(train), len(train)).save(str(tmp_path))
    result_df = PropensityModel.load(spark, str(tmp_path)).predict(
        make_dated_df([["Bread"], ["Bread", "Butter"]])
    )
    probability_by_label = dict(
        result_df.filter(col("offer") == "Butter")
        .select("bought", "probability")
        .collect()
    )
    assert probability_by_label[True] == probability_by_label[False]
