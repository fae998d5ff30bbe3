"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import collect_by_id, documents, records, with_conflicting_columns
from tillwise.llm import language, queries
from tillwise.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tillwise.llm.words import sizes_to_offsets
from tillwise.sources.tables import inline_table, save_table

# Synthetic sample sentences.
SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog while they watch with their children",
    "de": "der schnelle braune Fuchs springt über den faulen Hund während sie zuschauen müssen",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку пока они смотрят",
    "zh": "敏捷的棕色狐狸跳过了懒狗，他们和孩子们一起看着",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items()] * 20 + [(None, "no label"), ("xx", None), ("yy", "123")]
    return train_language_model(inline_table(spark, LABELLED_SCHEMA, rows))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_decode_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(rng.integers(0, 7, 8))
    scores = rng.normal(size=(offsets[-1], 3))
    scores[rng.random(len(scores)) < 0.2, seed % 3] = -np.inf

    def score_path(path, emissions):
        return sum(emissions[range(len(emissions)), list(path)]) - 0.7 * sum(
            a != b for a, b in itertools.pairwise(path)
        )

    paths = language._viterbi_decode(scores, offsets, 0.7)
    for path, emissions in zip(
        np.split(paths, offsets[1:-1]), np.split(scores, offsets[1:-1]), strict=True
    ):
        best_score = max(
            score_path(candidate, emissions)
            for candidate in itertools.product(range(3), repeat=len(emissions))
        )
        assert score_path(path, emissions) == pytest.approx(best_score)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    langs = ["de", "en", "ru", "zh", "en"]
    mixed_text = "😀 " + ". ".join(SAMPLES[lang] for lang in langs)
    loanword_text = "the quick brown fox jumps over den lazy dog"
    result_df = identify_languages(documents(spark, [mixed_text, loanword_text]), model)
    spans = collect_by_id(result_df, "lang_spans")
    assert [(span.lang, mixed_text[span.start : span.end]) for span in spans[0]] == [
        (lang, SAMPLES[lang]) for lang in langs
    ]
    assert [span.lang for span in spans[1]] == ["en"]
    assert collect_by_id(result_df, "lang_pred") == {0: "en", 1: "en"}
    assert collect_by_id(result_df, "score") == {
        0: pytest.approx(0.46, abs=0.01),
        1: pytest.approx(1),
    }
    no_penalty_df = identify_languages(
        documents(spark, [loanword_text]), model, switch_penalty=0
    )
    assert [span.lang for span in no_penalty_df.first().lang_spans] == [
        "en",
        "de",
        "en",
    ]


def test_labels_edge_case_texts_and_filters_out_unidentified_ones(spark, model):
    long_text = f"{SAMPLES['en']} " * 100 + f"{SAMPLES['de']} " * 5000
    texts = [
        None,
        "",
        "12 + 3!",
        "\u0301",
        "ελληνικά",
        "щщщ",
        "ЛИСА",
        "ЛИСА",
        long_text,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    result_df = identify_languages(
        docs_df.withColumn("score", lit("old")), model
    ).orderBy("doc_id")
    expected = [("und", 0.0)] * 4 + [("de", 0.0)] + [("ru", 1.0)] * 3 + [("de", 0.98)]
    assert collect_rows(result_df.select("lang_pred", F.round("score", 2))) == expected
    assert_same_rows(
        filter_by_language_score(docs_df, model),
        collect_rows(docs_df.filter("doc_id >= 5")),
    )
    assert collect_by_id(
        identify_languages(documents(spark, [None]), model), "lang_pred"
    ) == {0: "und"}


def test_rare_labels_do_not_displace_ngrams_or_scripts_of_other_languages(spark):
    rare_label_rows = [(f"stray{letter}", letter) for letter in "αβγδεζηθικλμνξοπ"]
    labelled_df = inline_table(
        spark, LABELLED_SCHEMA, [*SAMPLES.items()] * 20 + rare_label_rows
    )
    pruned_model = train_language_model(labelled_df, max_grams=20)
    full_model = train_language_model(labelled_df)
    result_df = identify_languages(documents(spark, SAMPLES.values()), pruned_model)
    assert collect_by_id(result_df, "lang_pred") == dict(enumerate(SAMPLES))
    assert len(pruned_model.grams) < len(full_model.grams) and np.array_equal(
        pruned_model.writes, full_model.writes
    )
    assert np.array_equal(
        pruned_model.scores(pruned_model.grams), full_model.scores(pruned_model.grams)
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = train_language_model(inline_table(spark, LABELLED_SCHEMA))
    assert collect_by_id(
        identify_languages(documents(spark, ["some words"]), empty_model), "lang_pred"
    ) == {0: "und"}
    assert collect_by_id(
        filter_by_language_score(
            documents(spark, ["some words", "123", None]), empty_model
        ),
        "text",
    ) == {0: "some words"}
    assert identify_languages(documents(spark, []), model).count() == 0


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in records(medium_dir, "documents")
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )

    corrupted_lang = when(
        col("doc_id").isin([row.doc_id for row in predictions if row.held_out]), "xx"
    ).otherwise(col("lang"))
    mislabelled_df = queries.read_corpus_table(
        spark, medium_dir, "documents"
    ).withColumn("lang", corrupted_lang)
    save_table(mislabelled_df, str(tmp_path), "documents")
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), predictions)
