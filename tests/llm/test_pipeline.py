"""Tests for the corpus pipeline stages, using a corpus with injected synthetic documents."""

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import collect_by_id, records, with_conflicting_columns
from tillwise.llm.queries import read_corpus_table
from tillwise.scratch import spool
from tillwise.sources.tables import inline_table, save_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_handles_its_injected_case_and_preserves_columns(spark, small_dir):
    docs = records(small_dir, "documents")
    benchmark_text = records(small_dir, "benchmark")[0]["text"]
    english_words = [
        word
        for doc in docs
        if doc["lang"] == "en"
        for word in doc["text"].split()
        if word.isalpha()
    ][::-1]
    clean_text, contaminated_prefix, pii_prefix = (
        " ".join(english_words[start::40][:300]) for start in range(3)
    )
    injected_texts = {
        -1: None,
        -2: "12345",
        -3: f"{clean_text} the end",
        -4: clean_text,
        -5: f"{contaminated_prefix} {benchmark_text}",
        -6: f"{pii_prefix} made.up@example.com",
    }
    rows = [tuple(doc.values()) for doc in docs] + [
        (*case, None, None, None) for case in injected_texts.items()
    ] * 2
    df = with_conflicting_columns(inline_table(spark, DOCUMENTS_SCHEMA, rows))
    input_columns, remaining_ids = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = spool(stage(spark, df, small_dir))
        remaining_ids.append(
            sorted(-row.doc_id for row in df.filter("doc_id < 0").collect())
        )
    assert remaining_ids == [
        [3, 3, 4, 4, 5, 5, 6, 6],
        [4, 5, 6],
        [4, 6],
        [4, 6],
        [4, 6],
    ]
    texts = collect_by_id(df, "text")
    assert (
        texts[-4] == clean_text
        and texts[-6].startswith(pii_prefix)
        and "example" not in texts[-6]
    )
    assert df.filter(
        "round_trips AND n_chars = length(text) AND n_tokens > 0"
    ).count() == len(texts)
    assert len(texts) > 0.8 * len(docs)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_returns_no_rows_for_corpus_without_text(spark, small_dir, tmp_path, rows):
    save_table(inline_table(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path), "documents")
    save_table(
        read_corpus_table(spark, small_dir, "benchmark"), str(tmp_path), "benchmark"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "token_ids" in result_df.columns


def test_result_is_unchanged_after_repeated_shuffle_output_loss(
    spark, small_dir, request
):
    expected = collect_rows(corpus_pipeline.run(spark, small_dir))
    request.getfixturevalue("losing_executors")
    assert_same_rows(corpus_pipeline.run(spark, small_dir), expected)
