"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise import SettingError, scratch
from tillwise.llm import jaccard, queries, queries_sql, shingles, tiles
from tillwise.sources.tables import inline_table, table_path


def brute_force_components(rows, width, percent):
    """Return each row's id, distinct shingle count, component id and degree in the similarity graph."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{row} for row in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                for row in (merged := components[i] | components[j]):
                    components[row] = merged
    component_ids = [
        min((rows[row][0] for row in members if rows[row][0] is not None), default=None)
        for members in components
    ]
    return [
        (rows[row][0], len(shingle_sets[row]), component_ids[row], degrees[row])
        for row in range(len(rows))
    ]


def make_near_duplicate_corpus(seed):
    """Generate clusters of exact duplicates, near duplicates, edit chains and shared boilerplate, plus edge cases."""
    rng, texts = random.Random(seed), []
    boilerplate = random_words(seed, 25)
    for cluster in range(8):
        words = random_words(
            100 * seed + cluster + 1, rng.randint(5, 90)
        ) + boilerplate * (cluster % 2)
        for _ in range(rng.randint(1, 25)):
            edited = list(words)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["this", "that", str(rng.random())]
                )
            texts.append(" ".join(edited[: len(edited) - rng.randint(0, 1)] or words))
            words = edited if cluster % 3 == 0 else words
    texts += [" ".join([*boilerplate, f"serial{i}"]) for i in range(6)]
    texts += [
        " ".join([*random_words(7, 22), f"x{i}", f"y{i}", f"z{i}"])
        for i in (0, 1, 2, 2)
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b",
        "a\u00a0b",
        "A\x0bB",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        *rows[:5],
        (None, texts[9]),
        (None, "all alone"),
        (0, "another text of the same id"),
    ]


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 4, 85), (2, 5, 80), (3, 1, 100)]
)
def test_components_and_degrees_match_brute_force(spark, seed, width, percent):
    rows = make_near_duplicate_corpus(seed)
    components_df = jaccard.find_similarity_components(
        with_conflicting_columns(inline_table(spark, DOCS_SCHEMA, rows)), width, percent
    )
    assert_same_rows(components_df, brute_force_components(rows, width, percent))


def test_results_unchanged_with_small_tiles_and_blocks_and_broadcast_disabled(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(jaccard, "TILE_MEMBERS", 4)
    monkeypatch.setattr(tiles, "_MATRIX_COLUMNS", 16)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_near_duplicate_corpus(4)
    assert_same_rows(
        jaccard.find_similarity_components(
            inline_table(spark, DOCS_SCHEMA, rows), 2, 60
        ),
        brute_force_components(rows, 2, 60),
    )


def test_jaccard_components_matches_brute_force_and_reference_sql(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(medium_dir, "documents")]
    actual = queries.jaccard_components(spark, medium_dir).collect()
    assert_same_rows(actual, brute_force_components(rows, 4, 85))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(medium_dir, 'documents')}'"
        )
        assert_same_rows(
            actual, connection.sql(queries_sql.JACCARD_COMPONENTS).fetchall()
        )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base_words = random_words(1, 100_000)
    other_words = random_words(2, 100_000)
    texts = [
        " ".join(words)
        for words in (
            base_words,
            base_words[:95_000],
            base_words[:50_000] + other_words[:50_000],
        )
    ]
    rows = [
        (5, texts[0]),
        (3, texts[1]),
        (3, texts[1]),
        (None, texts[1]),
        (9, texts[2]),
        (1, None),
        (2, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(inline_table(spark, DOCS_SCHEMA, rows))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "key") for row in (rows[1], *rows[4:])],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similarity_components(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(0, 80), (5, 0), (5, 0.8), (5, 101)])
def test_rejects_out_of_range_settings(spark, width, percent):
    with pytest.raises(SettingError):
        jaccard.find_similarity_components(documents(spark, []), width, percent)
