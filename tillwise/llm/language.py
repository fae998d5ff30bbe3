"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are narrowed by the scripts of its letters, then scored with character n-grams.
The Viterbi algorithm picks the best language sequence, applying a penalty for each language switch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from tillwise.llm.columns import (
    make_batch_udf,
    map_batches,
    sanitize_utf8,
    unique_column_name,
)
from tillwise.llm.words import (
    Words,
    alphabet,
    sizes_to_offsets,
    to_byte_buffer,
    decode_code_points,
    in_alphabet,
    group_by_text,
    concat_ranges,
    split_words,
)
from tillwise.scratch import prepare_lookup_table, spool

UNDETERMINED = "und"

# Unicode ranges of the common scripts. All other letters fall into a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

# A language is considered to use a script if at least this fraction of its letters belong to it.
MIN_SCRIPT_SHARE = 0.05

_WORD_CHARS, _LETTERS = r"[\p{L}\p{M}]", r"\p{L}"
# Additive smoothing: the pseudocount added to every n-gram in each language.
_SMOOTHING = 0.5
_CHAR_BITS = 21
_SPACE = ord(" ")
_SPANS_SCHEMA = "array<struct<lang: string, start: bigint, end: bigint, letters: bigint, confidence: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse (CSR) matrix of log-probabilities, with a row per n-gram and a column per language.

    The ``log_probs`` of n-gram ``i`` start at ``bounds[i]``, and ``columns`` holds their language indices. Missing
    entries default to the language's ``unseen`` value. ``writes`` is a script-by-language matrix that marks the
    scripts each language uses.
    """

    languages: list[str]
    grams: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    log_probs: np.ndarray
    unseen: np.ndarray
    writes: np.ndarray

    def scores(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's log-probability per language. Out-of-vocabulary n-grams get a neutral 0 in all."""
        ngram_ids, unique_ngrams = pd.factorize(ngrams)
        known_idx = np.flatnonzero(
            np.isin(unique_ngrams, self.grams, assume_unique=True)
        )
        row_idx = np.searchsorted(self.grams, unique_ngrams[known_idx])
        sizes = self.bounds[row_idx + 1] - self.bounds[row_idx]
        entries = concat_ranges(self.bounds[row_idx], sizes)
        table = np.zeros((len(unique_ngrams), len(self.languages)), np.float32)
        table[known_idx] = self.unseen
        table[np.repeat(known_idx, sizes), self.columns[entries]] = self.log_probs[
            entries
        ]
        return table[ngram_ids]


class _WordNgrams(NamedTuple):
    """Character n-grams for the distinct words in a batch.

    ``chars`` concatenates the words, each preceded by a space. ``grams`` holds the n-grams starting at each character.
    """

    word: np.ndarray
    starts: np.ndarray
    chars: np.ndarray
    grams: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_grams: int = 50_000,
) -> LanguageModel:
    """Train on the rows that have a language label and text with letters. The model is empty if there are none.

    Spark counts the character unigrams, bigrams and trigrams of all words. Per-language totals and script usage are
    computed before pruning. The model keeps the ``max_grams`` most frequent n-grams of each language, so that no
    language displaces another from the vocabulary.
    """
    word_chars = alphabet(_WORD_CHARS)

    def count_ngrams(batch: pa.RecordBatch):
        for lang in batch["lang"].unique():
            features = _extract_ngrams(
                _tokenize_words(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), word_chars
                )
            )
            weights = np.repeat(
                np.bincount(features.word),
                np.diff(features.starts, append=len(features.chars)),
            )
            ngram_ids, ngrams = pd.factorize(features.grams.ravel())
            counts = np.bincount(
                ngram_ids, np.tile(weights, len(features.grams))
            ).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )

    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    )
    counts = map_batches(
        labelled.where("lang IS NOT NULL"),
        count_ngrams,
        "lang string, gram bigint, count bigint",
    )
    counts = spool(
        counts.where("gram > 0")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    agg_exprs = F.sum("count").alias("total"), F.count("*").alias("num_grams")
    totals = prepare_lookup_table(counts.groupBy("lang").agg(*agg_exprs))
    with_totals = counts.join(totals, "lang")
    within_limit = col("num_grams") <= max_grams
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = (
        with_totals.where(~within_limit)
        .withColumn("rank", rank)
        .where(col("rank") <= max_grams)
    )
    vocab = prepare_lookup_table(
        with_totals.where(within_limit)
        .select("gram")
        .union(top_ngrams.select("gram"))
        .distinct()
    )
    unigrams = counts.where(col("gram") < 1 << _CHAR_BITS)
    script_counts = (
        unigrams.groupBy("lang", _script_index(col("gram")))
        .agg(F.sum("count"))
        .collect()
    )
    num_ngrams = counts.select("gram").distinct().count()
    smoothed_totals = {
        row.lang: row.total + _SMOOTHING * num_ngrams for row in totals.collect()
    }
    return _build_model(
        counts.join(vocab, "gram").toArrow(), smoothed_totals, script_counts
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``score``, overwriting any existing columns with those names.

    ``lang_spans`` lists the single-language spans: ``lang``, ``start`` and ``end`` in code points, ``letters`` and
    ``confidence``. ``lang_pred`` is the language with the highest confidence-weighted letter count, and ``score`` is
    that count as a fraction of all letters, from 0 to 1. Ties are broken alphabetically. Text in a script that no
    trained language uses scores 0. The prediction is ``und`` if the text is null or has no letters, or if the model
    is empty. ``switch_penalty`` is the log-likelihood gain required to switch languages.
    """
    with_spans = docs.withColumn(
        "lang_spans", language_spans(text_col, model, switch_penalty)
    )
    dominant = _dominant_language(col("lang_spans"))
    return with_spans.withColumns(
        {"lang_pred": dominant["lang"], "score": dominant["score"]}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_languages`` predicts a language scoring at least ``min_score``.

    An empty model cannot score text, so every row containing a letter is kept.
    """
    if not model.languages:
        return docs.where(col(text_col).rlike(_LETTERS))
    spans_col = unique_column_name(docs, "spans")
    dominant = _dominant_language(col(spans_col))
    with_spans = docs.withColumn(
        spans_col, language_spans(text_col, model, switch_penalty)
    )
    return with_spans.where(
        (dominant["lang"] != UNDETERMINED) & (dominant["score"] >= min_score)
    ).drop(spans_col)


def language_spans(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Build the ``lang_spans`` column described in ``identify_languages``."""
    if not model.languages:
        return array().cast(_SPANS_SCHEMA)
    word_chars = alphabet(_WORD_CHARS)
    letters = alphabet(_LETTERS)

    def label_spans(texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts, word_chars)
        scores, num_letters, has_known_script = _score_words(
            _extract_ngrams(words), model, letters
        )
        path = _viterbi_decode(scores, words.firsts, switch_penalty)
        is_span_start = path != np.roll(path, 1)
        is_span_start[words.firsts[:-1][words.counts() > 0]] = True
        span_starts = np.flatnonzero(is_span_start)
        start, end = words.char_spans(
            span_starts, np.flatnonzero(np.roll(is_span_start, -1))
        )
        path_scores = np.take_along_axis(scores, path[:, None], axis=1)
        log_odds = np.add.reduceat(scores - path_scores, span_starts, dtype=np.float64)
        span_letters = np.add.reduceat(num_letters, span_starts)
        script_coverage = np.add.reduceat(
            num_letters * has_known_script, span_starts
        ) / np.maximum(span_letters, 1)
        spans = {
            "lang": pa.array(model.languages).take(path[span_starts]),
            "start": start,
            "end": end,
            "letters": span_letters,
        }
        confidence = script_coverage * np.exp(-np.logaddexp.reduce(log_odds, axis=1))
        return group_by_text(
            words.text_of(span_starts), len(texts), **spans, confidence=confidence
        )

    return make_batch_udf(label_spans, _SPANS_SCHEMA)(sanitize_utf8(text))


def _dominant_language(spans: Column) -> Column:
    def sum_spans(value_fn):
        return aggregate(spans, lit(0.0), lambda acc, span: acc + value_fn(span))

    def sort_key(lang: Column) -> Column:
        weight = sum_spans(
            lambda span: when(
                span["lang"] == lang, span["letters"] * span["confidence"]
            ).otherwise(0)
        )
        return struct((-weight).alias("negated"), lang.alias("lang"))

    num_letters = sum_spans(lambda span: span["letters"])
    best = array_min(transform(array_distinct(spans["lang"]), sort_key))
    prediction = struct(
        best["lang"].alias("lang"), F.abs(best["negated"] / num_letters).alias("score")
    )
    fallback = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    return when(num_letters > 0, prediction).otherwise(fallback)


def _tokenize_words(texts: pa.Array, word_chars: np.ndarray) -> Words:
    return split_words(pc.utf8_lower(texts), word_chars)


def _extract_ngrams(words: Words) -> _WordNgrams:
    """Extract character n-grams, each packed into one integer. N-grams that would cross into the next word are 0."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    representative_idx = np.empty(len(unique_hashes), np.int64)
    representative_idx[word_ids] = np.arange(len(word_ids))
    padded_words = pc.binary_join_element_wise(
        "", words.spelled(representative_idx).cast(pa.string()), " "
    )
    chars = np.append(
        decode_code_points(to_byte_buffer(padded_words)[0]), (_SPACE, _SPACE)
    )
    first = chars[:-2]
    second = chars[1:-1]
    third = chars[2:]
    bigrams = first << _CHAR_BITS | second
    ngrams = np.stack(
        (
            first * (first != _SPACE),
            bigrams,
            (bigrams << _CHAR_BITS | third) * (second != _SPACE),
        )
    )
    return _WordNgrams(word_ids, np.flatnonzero(first == _SPACE), first, ngrams)


def _lookup_scripts(chars: np.ndarray) -> np.ndarray:
    table = np.full(chars.max(initial=0) + 1, len(SCRIPT_RANGES), np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script
    return table[chars]


def _script_index(char: Column) -> Column:
    blocks = [
        (script, block)
        for script, blocks in enumerate(SCRIPT_RANGES.values())
        for block in blocks
    ]
    return coalesce(
        *(when(char.between(*block), script) for script, block in blocks),
        lit(len(SCRIPT_RANGES)),
    )


def _build_model(
    counts: pa.Table,
    totals: dict[str, float],
    script_counts: list[tuple[str, int, int]],
) -> LanguageModel:
    languages = sorted(totals)
    counts = counts.sort_by("gram")
    lang_idx = pc.index_in(
        counts["lang"], pa.array(languages, counts["lang"].type)
    ).to_numpy()
    ngrams, sizes = np.unique(counts["gram"].to_numpy(), return_counts=True)
    lang_totals = np.array([totals[lang] for lang in languages])
    log_probs = np.log(
        (counts["count"].to_numpy() + _SMOOTHING) / lang_totals[lang_idx]
    ).astype(np.float32)
    script_matrix = np.zeros((len(SCRIPT_RANGES) + 1, len(languages)))
    for lang, script, count in script_counts:
        script_matrix[script, languages.index(lang)] = count
    uses_script = script_matrix >= MIN_SCRIPT_SHARE * script_matrix.sum(axis=0)
    return LanguageModel(
        languages,
        ngrams,
        sizes_to_offsets(sizes),
        lang_idx,
        log_probs,
        np.log(_SMOOTHING / lang_totals),
        uses_script,
    )


def _score_words(
    features: _WordNgrams, model: LanguageModel, letters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's per-language log-likelihoods, letter count and whether any letter is in a known script.

    A word's candidate languages are those whose scripts cover the most of its letters. The rest score -inf.
    """
    is_letter = in_alphabet(features.chars, letters)
    num_letters = np.add.reduceat(is_letter, features.starts, dtype=np.int64)
    is_script_mismatch = (
        ~model.writes[_lookup_scripts(features.chars)] & is_letter[:, None]
    )
    mismatches = np.add.reduceat(is_script_mismatch, features.starts, dtype=np.int32)
    scores_by_order = (
        np.add.reduceat(model.scores(ngrams), features.starts)
        for ngrams in features.grams
    )
    scores = sum(scores_by_order) / len(features.grams)
    min_mismatches = mismatches.min(axis=1)
    scores[mismatches > min_mismatches[:, None]] = -np.inf
    return (
        scores[features.word],
        num_letters[features.word],
        (min_mismatches < num_letters)[features.word],
    )


def _viterbi_decode(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language index on its text's best path. Vectorized across texts, sorted longest first."""
    lengths = np.diff(text_offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_idx = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    packed_idx = (
        text_offsets[np.argsort(-lengths)][concat_ranges(0, batch_sizes)] + step_idx
    )
    steps = [
        memoryview(column)
        for column in (
            sizes_to_offsets(batch_sizes)[:-2],
            sizes_to_offsets(batch_sizes)[1:-1],
            batch_sizes[1:],
        )
    ]

    trellis = scores[packed_idx]
    for prev, curr, count in zip(*steps, strict=True):
        prev_scores = trellis[prev : prev + count]
        trellis[curr : curr + count] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )
    path = trellis.argmax(axis=1)
    within_penalty = (
        trellis >= np.take_along_axis(trellis, path[:, None], axis=1) - penalty
    )
    row_idx = np.arange(len(path))
    for prev, curr, count in zip(*map(reversed, steps), strict=True):
        next_langs = path[curr : curr + count]
        np.copyto(
            path[prev : prev + count],
            next_langs,
            where=within_penalty[row_idx[prev : prev + count], next_langs],
        )
    word_langs = np.empty_like(path)
    word_langs[packed_idx] = path
    return word_langs
