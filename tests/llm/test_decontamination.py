"""Test spaced-seed matching against a brute-force comparison of all document and benchmark item windows."""

import itertools
import random

import pytest
import regex

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise import SettingError, scratch
from tillwise.llm import decontamination, queries
from tillwise.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillwise.sources.tables import inline_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlaps(rows, items, window=13, max_substitutions=2):
    for (doc_id, text), (item_id, item_text) in itertools.product(rows, set(items)):
        doc, item = extract_words(text), extract_words(item_text)
        width = min(window, len(item))
        max_mismatches = max_substitutions if width == window else int(width >= 4)
        for offset in range(-len(item), len(doc)):
            mismatches = {
                i: word != doc[i + offset]
                for i, word in enumerate(item)
                if 0 <= i + offset < len(doc)
            }
            passages = []
            for window_start in mismatches:
                if (
                    sum(
                        mismatches.get(i, window)
                        for i in range(window_start, window_start + width)
                    )
                    <= max_mismatches
                ):
                    start = (
                        passages.pop()[0]
                        if passages and window_start < passages[-1][1]
                        else window_start
                    )
                    passages.append((start, window_start + width))
            for start, end in passages:
                yield doc_id, item_id, start + offset, start, end - start, sum(
                    map(mismatches.get, range(start, end))
                )


def make_contaminated_corpus(seed):
    """Generate synthetic benchmark items and documents containing excerpts of them with some words substituted."""
    rng = random.Random(seed)
    items = [random_words(seed + size, size) for size in (3, 7, 8, 12, 13, 14, 30, 60)]
    texts = []
    for i in range(120):
        excerpt = rng.choice(items)[rng.choice([0, 0, 0, 5]) :]
        excerpt = [word if rng.random() > i % 4 / 12 else "changed" for word in excerpt]
        texts.append(
            rng.choice([" ", ",\n"])
            .join(random_words(999, i % 3) + excerpt + random_words(998, i % 5))
            .title()
        )
    rows = [
        *enumerate([*texts, None, "", "..."]),
        (0, texts[0]),
        (None, " ".join(items[-1] * 2)),
    ]
    items = list(enumerate(map(" ".join, items)))
    return rows, [*items, items[-1], (None, items[-2][1]), (50, None), (51, "")]


def test_overlaps_match_brute_force(spark):
    rows, items = make_contaminated_corpus(1)
    overlaps_df = find_overlaps(
        with_conflicting_columns(inline_table(spark, DOCS_SCHEMA, rows)),
        inline_table(spark, BENCHMARK_SCHEMA, items),
    )
    expected = list(brute_force_overlaps(rows, items))
    assert_same_rows(overlaps_df, expected)
    assert sum(passage[-1] > 2 for passage in expected) > 3


def test_finds_all_overlaps_with_saturated_filter_and_broadcast_disabled(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows, items = make_contaminated_corpus(2)
    seeds = SpacedSeeds(("1101",), window=9, max_substitutions=2)
    overlaps_df = find_overlaps(
        inline_table(spark, DOCS_SCHEMA, rows),
        inline_table(spark, BENCHMARK_SCHEMA, items),
        seeds,
    )
    assert_same_rows(overlaps_df, brute_force_overlaps(rows, items, window=9))


def test_flags_and_drops_long_document_with_trailing_overlap(spark):
    item = random_words(1, 20)
    filler = random_words(2, 400_000)
    rows = [
        (1, " ".join(filler + item)),
        (1, " ".join(filler[:50])),
        (2, None),
        (None, " ".join(item[:10])),
    ]
    docs = with_conflicting_columns(inline_table(spark, DOCS_SCHEMA, rows))
    items = inline_table(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))])
    flagged_df = flag_contaminated(docs, items).select(
        "doc_id", "contaminated", "n_items", "longest_overlap", "key"
    )
    assert_same_rows(
        flagged_df,
        [
            (1, True, 1, 20, "key"),
            *((doc_id, False, 0, 0, "key") for doc_id in (1, 2, None)),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:])


def test_short_items_match_exactly_or_with_one_substitution(spark):
    # Synthetic items, plus copies with one word deliberately substituted.
    items = {size: random_words(size, size) for size in range(1, 13)}
    cases = [(size, position) for size in items for position in range(-1, size)]
    copies = [
        ["changed" if i == position else word for i, word in enumerate(items[size])]
        for size, position in cases
    ]
    docs = documents(spark, [" ".join(["before", *words, "after"]) for words in copies])
    overlaps_df = find_overlaps(
        docs,
        inline_table(
            spark,
            BENCHMARK_SCHEMA,
            [(size, " ".join(item)) for size, item in items.items()],
        ),
    )
    passages = [
        (doc_id, size, 1, 0, size, int(position >= 0))
        for doc_id, (size, position) in enumerate(cases)
    ]
    assert_same_rows(
        overlaps_df,
        [passage for passage in passages if passage[1] >= 4 or not passage[-1]],
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    # Synthetic test sentences.
    item = "敏捷的棕色狐狸跳过了懒狗，他们和孩子们一起看着"
    docs = documents(
        spark, [f"昨天{item}月亮", item.replace("狗", "猫"), "他们昨天一起去了商店"]
    )
    flagged_df = flag_contaminated(
        docs, inline_table(spark, BENCHMARK_SCHEMA, [(0, item)])
    )
    assert collect_by_id(flagged_df, "longest_overlap") == {0: 22, 1: 22, 2: 0}


def test_empty_inputs_have_no_overlaps(spark):
    text = " ".join(random_words(1, 20))
    assert (
        drop_contaminated(
            documents(spark, [text]), inline_table(spark, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), inline_table(spark, BENCHMARK_SCHEMA, [(0, text)])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "masks", [(), ("11111",), ("0111",), ("1x1",), ("1" + "0" * 12 + "1",)]
)
def test_rejects_malformed_or_lossy_masks(masks):
    with pytest.raises(SettingError):
        SpacedSeeds(masks)


def test_benchmark_contamination_flags_documents_containing_an_item(spark, medium_dir):
    items = [
        " ".join(extract_words(item["text"]))
        for item in records(medium_dir, "benchmark")
    ]
    ngrams = {
        " ".join(item.split()[i : i + 6])
        for item in items
        for i in range(len(item.split()) - 5)
    }
    texts = {
        doc["doc_id"]: " ".join(extract_words(doc["text"]))
        for doc in records(medium_dir, "documents")
    }
    flags = collect_by_id(
        queries.benchmark_contamination(spark, medium_dir), "contaminated"
    )
    contaminated_ids = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        flags.keys() == texts.keys()
        and contaminated_ids
        and all(map(flags.get, contaminated_ids))
    )
    assert all(
        any(ngram in texts[doc_id] for ngram in ngrams)
        for doc_id in filter(flags.get, flags)
    )


def test_long_run_of_repeated_word_avoids_join_explosion(spark):
    items = inline_table(spark, BENCHMARK_SCHEMA, [(1, "the matrix " + "0 " * 5000)])
    docs = documents(spark, ["0 " * 100_000, "1 " * 100_000])
    assert collect_by_id(flag_contaminated(docs, items), "longest_overlap") == {
        0: 100_000,
        1: 0,
    }
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [1]
