"""Test secret detection with patterns and learned formats. All credentials here are synthetic random strings."""

import hashlib
import random
import re
import string

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise.llm import queries
from tillwise.llm.credentials import find_secrets, label_tokens, learn_formats
from tillwise.sources.tables import inline_table

LABELLED_SCHEMA = "kind string, value string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def made_up(kind, seed):
    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    rng = random.Random(f"{kind}{seed}")
    return {
        "forge": lambda: "frg_"
        + random_string(string.ascii_letters + string.digits, 30),
        "chat": lambda: f"bot-{random_string(string.digits, 10)}-{random_string(string.ascii_lowercase, 19)}",
        "cloud": lambda: "CLDK" + random_string(string.ascii_uppercase + "234567", 16),
        "session": lambda: "ses_"
        + random_string(string.ascii_letters + string.digits + "+/", 296),
        "bundle": lambda: "KEY"
        + random_string(
            string.ascii_letters + string.digits + "+/", rng.randint(1500, 3000)
        ),
        None: lambda: "_".join(
            rng.choices(
                ["reader", "table", "window", "internal", "settings", "name"], k=4
            )
        ),
    }[kind]()


def pattern_spans(text):
    matches = [
        (match.span(), "assign")
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    matches += [
        (match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    matches += [
        (match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        (kind, *span) for span, kind in sorted(matches, key=lambda secret: secret[0][0])
    ]


def collect_secret_spans(spark, texts, formats):
    secrets_by_id = collect_by_id(
        find_secrets(
            with_conflicting_columns(documents(spark, texts), ["secrets"]), formats
        ),
        "secrets",
    )
    return [
        [secret[:3] for secret in secrets_by_id[doc_id]] for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def formats(spark):
    rows = [
        (kind, made_up(kind, seed))
        for kind in ("forge", "chat", "cloud", None)
        for seed in range(300)
    ]
    edge_cases = [
        ("forge", None),
        ("forge", "short"),
        ("forge", "é" * 20),
        ("forge", "x" * 5000),
        ("rare", "y" * 20),
    ]
    return learn_formats(
        inline_table(spark, LABELLED_SCHEMA, rows + rows[:9] + edge_cases * 9),
        max_examples=200,
    )


def test_automaton_keeps_fixed_prefix_states_and_merges_random_suffix_states(formats):
    assert formats.credentials.keys() == {"forge", "chat", "cloud"}
    assert all(
        5 <= len(automaton.targets) <= 40 for automaton in formats.credentials.values()
    )
    cloud_automaton = formats.credentials["cloud"]
    key = made_up("cloud", -1)
    assert (
        cloud_automaton.log_likelihood(key)
        > cloud_automaton.log_likelihood(key[::-1]) + 15
    )


def test_detects_held_out_credentials_without_keyword_and_ignores_lookalikes(
    spark, formats
):
    keys = [
        (kind, made_up(kind, -seed))
        for kind in ("forge", "chat", "cloud")
        for seed in range(1, 50)
    ]
    spans = collect_secret_spans(
        spark, [f"😀 use {key} here" for _, key in keys], formats
    )
    assert spans == [[(f"like_{kind}", 6, 6 + len(key))] for kind, key in keys]
    negatives = [made_up(None, -seed) for seed in range(1, 50)] + [
        key[::-1] for _, key in keys
    ]
    negatives += ["INTERNATIONALIZATION", "1" * 20, "frg_" + "z" * 200]
    assert not any(collect_secret_spans(spark, negatives, formats))


def test_patterns_return_exact_spans_for_edge_case_texts(spark, formats):
    texts = [
        "",
        'é😀 API_KEY" :  "abc.def=" apikey=short Passwd=token=12345678',
        "paſſword=12345678 to\u212aen=12345678 secret\t=12345678 secret=1234567 secret: token: 12345678",
        f"AKIA{'1' * 11} xAKIA{'1' * 12}y token={'0f' * 16} {'0f' * 15}0G",
        " ".join(random_words(1, 300_000)) + " " + "a" * 100_000,
    ]
    assert collect_secret_spans(spark, [None, *texts, *texts], formats) == [
        [],
        *map(pattern_spans, texts * 2),
    ]


def test_formats_learned_from_corpus_detect_standalone_credentials(spark):
    texts = [f"token = '{made_up('forge', seed)}'" for seed in range(60)] + [
        made_up(None, seed) for seed in range(60)
    ]
    standalone = [f"oops {made_up('forge', -1)}", made_up(None, -1), None]
    learned = learn_formats(
        label_tokens(
            with_conflicting_columns(documents(spark, texts + standalone), ["secrets"])
        )
    )
    assert collect_secret_spans(spark, standalone, learned) == [
        [("like_assign", 5, 39)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "counts", [{"session": 40}, {"bundle": 20}, {"cloud": 3000, "session": 20}]
)
def test_learns_and_detects_long_standalone_credentials_even_among_many_short_ones(
    spark, counts
):
    texts = [
        f"token={made_up(kind, seed)}"
        for kind, count in counts.items()
        for seed in range(count)
    ]
    texts += [made_up(None, seed) for seed in range(60)]
    learned = learn_formats(label_tokens(documents(spark, texts)), max_examples=100)
    keys = [made_up(kind, -seed) for kind in counts for seed in range(1, 20)]
    assert collect_secret_spans(spark, keys, learned) == [
        [("like_assign", 0, len(key))] for key in keys
    ]
    assert collect_secret_spans(
        spark, ["_".join(made_up(None, seed) for seed in range(11))], learned
    ) == [[]]


def test_scores_credentials_with_rare_or_nearby_lengths(spark):
    rows = [("forge", made_up("forge", seed)) for seed in range(3000)] + [
        ("forge", made_up("forge", 0) + "aB3dE6gH")
    ]
    rows += [(None, made_up(None, seed)) for seed in range(60)]
    learned = learn_formats(
        inline_table(spark, LABELLED_SCHEMA, rows), max_examples=100
    )
    keys = [made_up("forge", -1) + "Zy8Xw5Vu", made_up("forge", -2) + "q"]
    assert collect_secret_spans(spark, keys, learned) == [
        [("like_forge", 0, 42)],
        [("like_forge", 0, 35)],
    ]
    assert learned.credentials["forge"].lengths == [34, 42]


def test_length_outlier_is_included_without_dominating_training(spark):
    rows = [
        (kind, made_up(kind, seed)) for kind in ("forge", None) for seed in range(60)
    ]
    learned = learn_formats(
        inline_table(spark, LABELLED_SCHEMA, [*rows, ("forge", "frg_" + "x" * 500_000)])
    )
    assert 500_004 in learned.credentials["forge"].lengths
    keys = [made_up("forge", -seed) for seed in range(1, 20)]
    assert collect_secret_spans(spark, keys, learned) == [
        [("like_forge", 0, 34)]
    ] * len(keys)


def test_uses_only_patterns_without_training_examples(spark):
    empty_formats = learn_formats(label_tokens(documents(spark, [])))
    assert collect_secret_spans(
        spark, ["token=" + made_up("forge", 0)], empty_formats
    ) == [[("assign", 0, 40)]]
    assert collect_secret_spans(spark, [], empty_formats) == []


def test_secret_scan_includes_all_pattern_spans(spark, medium_dir):
    result = queries.secret_scan(spark, medium_dir)
    expected = []
    spans = collect_by_id(result, "spans")
    for doc in records(medium_dir, "documents"):
        expected_spans = pattern_spans(doc["text"])
        formatted = [":".join(map(str, secret)) for secret in expected_spans]
        assert [
            span
            for span in spans[doc["doc_id"]].split(",")
            if span and not span.startswith("like_")
        ] == formatted
        assert expected_spans or not spans[doc["doc_id"]]
        counts = (
            sum(secret[0] == kind for secret in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(",".join(formatted).encode()).hexdigest(),
            )
        )
    assert_same_rows(result.drop("spans", "log_odds"), expected)
    num_docs_with_secrets = sum(map(bool, spans.values()))
    assert (
        result.filter("log_odds > 10 AND contains(spans, 'like_')").count()
        == num_docs_with_secrets
        > 0
    )
