"""Detect license notices in text by template matching. A template's required wording must match word for word."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.columns import make_batch_udf, sanitize_utf8
from tillwise.llm.license_texts import MENTIONS, NOTICES
from tillwise.llm.templates import (
    WORD_CHARS,
    Template,
    compile_template,
    tokenize_texts,
)
from tillwise.llm.words import Words, alphabet, group_by_text

_LICENSES_SCHEMA = (
    "array<struct<label: string, is_notice: boolean, first_word: bigint, last_word: bigint, "
    "start: bigint, end: bigint, coverage: double>>"
)
_MATCH_DTYPE = np.dtype(
    [
        ("first", np.int64),
        ("last", np.int64),
        ("template", np.int64),
        ("coverage", np.float64),
    ]
)

LabelledTemplates = Iterable[tuple[str, str]]


def find_licenses(
    docs: DataFrame,
    notices: LabelledTemplates = NOTICES,
    mentions: LabelledTemplates = MENTIONS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` columns, replacing any existing columns with those names.

    ``notices`` and ``mentions`` are (label, template) pairs in the ``templates`` module's markup. ``licenses`` lists
    every match in text order, with ``label``, ``is_notice``, zero-based ``first_word`` and ``last_word``, ``start``
    and ``end`` offsets in code points, and ``coverage``, the fraction of the template's wording that matched.
    Matching ignores ASCII case, whitespace and ASCII punctuation. A null text has zero words.
    """
    entries = [(*entry, False) for entry in mentions] + [
        (*entry, True) for entry in notices
    ]
    labels = pa.array([label for label, _, _ in entries], pa.string())
    notice_flags = pa.array([is_notice for _, _, is_notice in entries], pa.bool_())
    templates = [compile_template(markup) for _, markup, _ in entries]
    word_chars = alphabet(WORD_CHARS)

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_texts(texts, word_chars)
        matches = _match_templates(words, templates)
        first, last, template_idx, coverage = (
            matches[field].copy() for field in _MATCH_DTYPE.names
        )
        text_idx, (start, end) = words.text_of(first), words.char_spans(first, last)
        label_fields = {
            "label": labels.take(template_idx),
            "is_notice": notice_flags.take(template_idx),
        }
        word_span = {
            "first_word": first - words.firsts[text_idx],
            "last_word": last - words.firsts[text_idx],
        }
        licenses = group_by_text(
            text_idx,
            len(texts),
            **label_fields,
            **word_span,
            start=start,
            end=end,
            coverage=coverage,
        )
        return pa.StructArray.from_arrays(
            [words.counts(), licenses], ["n_words", "licenses"]
        )

    result = make_batch_udf(
        scan_batch, f"struct<n_words: bigint, licenses: {_LICENSES_SCHEMA}>"
    )(sanitize_utf8(text_col))
    return docs.withColumns(
        {"n_words": result["n_words"], "licenses": result["licenses"]}
    )


def _match_templates(words: Words, templates: list[Template]) -> np.ndarray:
    """Find anchors with a vectorized search over all texts, then run each template's automaton only at those hits."""
    hashes, matches = words.hashes(), []
    for template_idx, template in enumerate(templates):
        positions = np.flatnonzero(hashes == template.anchor[0])
        positions = positions[
            positions + len(template.anchor)
            <= words.firsts[words.text_of(positions) + 1]
        ]
        for offset, word_hash in enumerate(template.anchor):
            positions = positions[hashes[positions + offset] == word_hash]
        for position, text_idx in zip(
            positions.tolist(), words.text_of(positions).tolist(), strict=True
        ):
            start, end = words.firsts[text_idx : text_idx + 2].tolist()
            if match := template.match(hashes[start:end], position - start):
                matches.append(
                    (start + match[0], start + match[1], template_idx, match[2])
                )
    return np.array(sorted(matches), _MATCH_DTYPE)
