"""Scan text for secrets using fixed regex patterns and formats learned from labelled credentials.

The patterns require a distinctive keyword or structure. Learned formats also detect credentials with no surrounding
context: every long token is scored by each format's automaton and by a background automaton trained on the corpus's
non-secret long words.
"""

import math
import re
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from tillwise.llm.automata import TREE_DEPTH, Automaton, infer_automata
from tillwise.llm.columns import make_batch_udf, sanitize_utf8
from tillwise.scratch import spool


class SecretPattern(NamedTuple):
    """A detection rule. A match is a secret if its capture ``group`` has at least ``min_length`` characters."""

    regex: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", 0, 16),
    "hex": SecretPattern("[0-9a-f]{32,}", 0, 32),
}

# Prepended to the kind of any span detected by a learned format.
LEARNED_KIND_PREFIX = "like_"

CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

# How far a matching token's log-likelihood may fall below the format's training average, in nats per character.
_SLACK = 0.4
# Without non-secret examples, assume a uniform distribution over the 66 characters allowed in a candidate.
_RANDOM_CHAR_LOG_PROB = -math.log(66)
_NON_SECRET_KIND = ""
_SECRETS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, log_odds: double>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
    }
)


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential kind, plus an optional background automaton for non-secret words.

    A kind with both short and long variants has a second automaton in ``long_forms``.
    """

    credentials: dict[str, Automaton]
    ordinary: Automaton | None
    long_forms: dict[str, Automaton] = field(default_factory=dict)

    def best_fit(self, token: str) -> tuple[float, str] | None:
        """Return ``(log_odds, kind)`` for the most likely matching format, or None if no format matches.

        The log-odds are relative to the token being a non-secret word.
        """
        matches = [
            (log_likelihood, kind)
            for kind, automaton in (*self.credentials.items(), *self.long_forms.items())
            if (
                log_likelihood := automaton.log_likelihood(token)
                + automaton.length_term(len(token))
            )
            >= (automaton.usual - _SLACK) * (len(token) + 1)
        ]
        if not matches:
            return None
        log_likelihood, kind = max(matches)
        return (
            log_likelihood
            - (
                self.ordinary.log_likelihood(token)
                if self.ordinary
                else _RANDOM_CHAR_LOG_PROB * len(token)
            ),
            kind,
        )


def label_tokens(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract training examples from a corpus, labelling each ``value`` with the ``kind`` of pattern that matched it.

    Long tokens without digits, taken from texts where no pattern finds a secret, are negative examples with a null kind.
    """
    text = col(text_col)

    def label_values(values: Column, kind: str | None) -> Column:
        label = lit(kind).cast("string").alias("kind")
        return transform(values, lambda value: struct(label, value.alias("value")))

    def extract_secrets(pattern: SecretPattern) -> Column:
        values = regexp_extract_all(text, lit(pattern.regex), pattern.group)
        return F.filter(values, lambda value: length(value) >= pattern.min_length)

    secrets = concat(
        *(
            label_values(extract_secrets(pattern), kind)
            for kind, pattern in SECRET_PATTERNS.items()
        )
    )
    words = F.filter(
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
        lambda token: ~token.rlike(r"\d"),
    )
    examples = when(size("secrets") > 0, col("secrets")).otherwise(
        label_values(words, None)
    )
    scanned_df = docs_df.select(text.alias("text"), secrets.alias("secrets"))
    return scanned_df.select(inline_outer(examples)).filter("value IS NOT NULL")


def learn_formats(
    labelled_df: DataFrame, max_examples: int = 1000, min_examples: int = 5
) -> CredentialFormats:
    """Infer credential formats from ``kind`` and ``value`` rows. A null kind marks a non-secret word.

    Each format is fitted on a hash-based sample of up to about ``max_examples`` distinct values of any length, and
    records the lengths of all values. Values that are null or not valid candidates are skipped, as are kinds with
    fewer than ``min_examples`` remaining values. A kind with at least that many values on each side of the
    ``TREE_DEPTH`` length threshold gets separate short and long formats, so that neither variant dominates.
    """
    trimmed_value = rtrim("value", lit("=."))
    values_df = labelled_df.select(
        coalesce("kind", lit(_NON_SECRET_KIND)).alias("kind"),
        trimmed_value.alias("value"),
    )
    values_df = spool(
        values_df.filter(col("value").rlike(rf"\A{CANDIDATE_PATTERN}\z")).distinct()
    )
    is_long = length("value") > TREE_DEPTH
    kind_counts = (
        values_df.groupBy("kind").agg(count_if(~is_long), count_if(is_long)).collect()
    )
    eligible_kinds = [
        kind for kind, *counts in kind_counts if sum(counts) >= min_examples
    ]
    split_kinds = [
        kind
        for kind, *counts in kind_counts
        if min(counts) >= min_examples and kind != _NON_SECRET_KIND
    ]
    is_long_form = col("kind").isin(split_kinds) & is_long
    automata = infer_automata(
        values_df.filter(col("kind").isin(eligible_kinds) & ~is_long_form), max_examples
    )
    background = automata.pop(_NON_SECRET_KIND, None)
    return CredentialFormats(
        automata,
        background,
        (
            infer_automata(values_df.filter(is_long_form), max_examples)
            if split_kinds
            else {}
        ),
    )


def find_secrets(
    docs_df: DataFrame,
    formats: CredentialFormats,
    text_col: str = "text",
    min_log_odds: float = 10.0,
) -> DataFrame:
    """Add or replace the ``secrets`` column. Null or empty text yields an empty array.

    Each secret has a ``kind``, ``start`` and ``end`` code point offsets, and ``log_odds``. Pattern spans cover the
    full match, are found left to right without overlaps within a kind, and have null log-odds. Learned formats add
    every candidate that reaches ``min_log_odds``, even if a pattern also matched it. Secrets are sorted by start
    offset, then in ``SECRET_PATTERNS`` order, with learned matches last.
    """
    compiled_patterns = {
        kind: re.compile(pattern.regex, re.ASCII)
        for kind, pattern in SECRET_PATTERNS.items()
    }
    candidate_regex = re.compile(CANDIDATE_PATTERN)

    def scan_text(text: str) -> list[tuple]:
        secrets = [
            (kind, *match.span(), None)
            for kind, (_, group, min_length) in SECRET_PATTERNS.items()
            for match in compiled_patterns[kind].finditer(text)
            if len(match[group]) >= min_length
        ]
        for candidate in candidate_regex.finditer(text):
            log_odds, kind = formats.best_fit(candidate[0]) or (-math.inf, None)
            if kind and log_odds >= min_log_odds:
                secrets.append(
                    (LEARNED_KIND_PREFIX + kind, *candidate.span(), log_odds)
                )
        return sorted(secrets, key=lambda secret: secret[1])

    scan_udf = make_batch_udf(
        lambda texts: pa.array(
            map(scan_text, texts.to_pylist()), pa.list_(_SECRET_ARROW_TYPE)
        ),
        _SECRETS_SCHEMA,
    )
    return docs_df.withColumn("secrets", scan_udf(sanitize_utf8(text_col)))
