"""Tests for the k-means tree index, checked against brute-force nearest neighbour search."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import records, with_conflicting_columns
from tillwise import SettingError
from tillwise.llm import neighbours, queries
from tillwise.llm.neighbours import build_index, calibrate, nearest_neighbours
from tillwise.sources.tables import inline_table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbours(rows, query_stride, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        yield from (
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def recall(actual, expected):
    expected = {(row[0], row[2]) for row in expected}
    return len({(row.query_id, row.vec_id) for row in actual} & expected) / len(
        expected
    )


def test_calibrated_search_reaches_recall_on_held_out_queries_with_few_leaf_visits(
    spark,
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
    rows = list(enumerate((centroids + rng.normal(0, 0.4, centroids.shape)).tolist()))
    vectors_df = inline_table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df, branching=8, leaf_size=8, max_sample=1000)
    calibration = calibrate(
        index, vectors_df.filter("vec_id % 10 = 1"), k=5, max_probes=100
    )
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id % 10 = 0"), 5, calibration.num_visits
    ).collect()
    assert index.rows.count() == 3000 and calibration.recall >= 0.95
    assert recall(actual, exact_neighbours(rows, 10, 5)) >= 0.93
    assert calibration.num_visits < index.tree.children.count(range(0)) / 4


def test_exhaustive_search_is_exact_with_hot_vector_split_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            rng.permutation(
                rng.normal(size=(200, 5))[[0] * 100 + list(range(200))]
            ).tolist(),
            -20,
        )
    )
    vectors_df = inline_table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df, branching=3, leaf_size=5)
    assert (
        max(row["count"] for row in index.rows.groupBy("shard").count().collect()) < 40
    )
    assert_same_rows(
        nearest_neighbours(index, vectors_df.filter("vec_id % 7 = 0"), 4, 10**6),
        exact_neighbours(rows, 7, 4),
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0, -1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, -float("inf")],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        valid_rows[0],
        valid_rows[0],
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        valid_rows[3],
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, start=4)
    vectors_df = with_conflicting_columns(
        inline_table(spark, VECTORS_SCHEMA, rows), ["id", "vector", "leaf"]
    )
    result_df = nearest_neighbours(
        build_index(vectors_df, branching=2, leaf_size=1), vectors_df, k=5, num_visits=1
    )
    assert_same_rows(result_df, exact_neighbours(valid_rows, 1, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = inline_table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors_df)
    assert (
        nearest_neighbours(
            index, vectors_df, 5, calibrate(index, vectors_df, 5).num_visits
        ).count()
        == 0
    )


def test_rejects_branching_factor_of_one(spark):
    with pytest.raises(SettingError):
        build_index(inline_table(spark, VECTORS_SCHEMA), branching=1)


def test_nearest_vectors_reaches_90_percent_recall_with_exact_scores(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in records(medium_dir, "embeddings")
    ]
    actual = queries.nearest_vectors(spark, medium_dir).collect()
    expected = list(exact_neighbours(rows, 50, 5))
    exact_scores = {
        (row[0], row[2]): row[3] for row in exact_neighbours(rows, 50, len(rows))
    }
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(row.score == exact_scores[row.query_id, row.vec_id] for row in actual)
