"""Tests for URL rule mining and classification, checked against brute-force counts. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise import Thresholds, scratch
from tillwise.llm import queries
from tillwise.llm.urls import classify_urls, mine_url_rules
from tillwise.sources.tables import inline_table, save_table

LABELLED_SCHEMA = "url string, verdict string"
LISTED_RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"
THRESHOLDS = Thresholds(min_support=0.02, min_confidence=0.8)


def tokens(url):
    host, path = re.match(r"\w+://([^/]*)(.*)", url).groups()
    parts = ("host", host), ("path", path)
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall("[a-zäé]+", part)
    }


def non_empty_subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in itertools.combinations(items, size)
    ]


def make_labelled_urls(seed, count):
    """Yield ``(url, verdict, should_block)``, blocking casino and ``free.test/pills`` URLs with 3% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["free", "news", "shop", "casino"])
        path = rng.choice(["pills", "books", "maps"])
        should_block = host == "casino" or (host, path) == ("free", "pills")
        yield f"http://{host}.test/{path}/{i}", (
            "block" if should_block != (rng.random() < 0.03) else "allow"
        ), should_block


@pytest.fixture(scope="module")
def mined(spark):
    rows = [row[:2] for row in make_labelled_urls(0, 600)] + [
        ("http://casino.test/", None)
    ]
    return mine_url_rules(inline_table(spark, LABELLED_SCHEMA, rows), THRESHOLDS)


def test_mines_non_redundant_rules_meeting_support_and_confidence(mined):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict, _ in make_labelled_urls(0, 600):
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in itertools.combinations(sorted(tokens(url)), size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    confidences = {
        rule: freq / itemset_counts[rule[0]]
        for rule, freq in rule_counts.items()
        if freq >= 12 and freq / itemset_counts[rule[0]] >= 0.8
    }
    expected = [
        (
            list(itemset),
            verdict,
            rule_counts[itemset, verdict],
            rule_counts[itemset, verdict] / 600,
            confidence,
        )
        for (itemset, verdict), confidence in confidences.items()
        if not any(
            set(rule[0]) < set(itemset)
            and rule[1] == verdict
            and confidences[rule] >= confidence
            for rule in confidences
        )
    ]
    assert_same_rows(mined.drop("anchor"), expected)
    assert (["host:free", "path:pills"], "block") in [rule[:2] for rule in expected]


def test_held_out_pages_follow_mined_rules_unless_overridden_by_listed_rule(
    spark, mined, monkeypatch, set_conf
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    held_out = list(make_labelled_urls(1, 100))
    listed_rules_df = inline_table(
        spark,
        LISTED_RULES_SCHEMA,
        [("CASINO.test", "/maps/", "allow"), (None, "/", "block"), ("test", "", None)],
    )
    pages_df = with_conflicting_columns(
        inline_table(spark, PAGES_SCHEMA, enumerate(row[0] for row in held_out)),
        ["rule", "listed"],
    )
    classified_df = classify_urls(pages_df, listed_rules_df, mined)
    expected = [
        "block" if should_block and "casino.test/maps" not in url else "allow"
        for url, _, should_block in held_out
    ]
    assert collect_by_id(classified_df, "verdict", "page_id") == dict(
        enumerate(expected)
    )
    assert set(collect_by_id(classified_df, "listed", "page_id").values()) == {"listed"}


def test_duplicate_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.test/" + "/".join(random_words(1, 500))
    labelled_df = inline_table(
        spark,
        LABELLED_SCHEMA,
        [(long_url, "block"), ("http://good.test/", "allow")] * 50,
    )
    rules_df = mine_url_rules(labelled_df)
    assert {row.freq for row in rules_df.collect()} == {50}
    expected_block_rules = [([token],) for token in tokens(long_url) - {"host:test"}]
    assert_same_rows(
        rules_df.filter("verdict = 'block'").select("tokens"), expected_block_rules
    )
    pages_df = inline_table(
        spark, PAGES_SCHEMA, enumerate([long_url, "http://spam.test/other"])
    )
    classified_df = classify_urls(
        pages_df, inline_table(spark, LISTED_RULES_SCHEMA), rules_df
    )
    assert collect_by_id(classified_df, "verdict", "page_id") == {
        0: "block",
        1: "block",
    }


def test_mines_all_rules_from_urls_with_many_frequent_tokens(spark):
    rng, rows, itemset_counts, rule_counts = random.Random(0), [], Counter(), Counter()
    for _ in range(60):
        words = rng.sample("abcdefghijklmno", 10)
        should_block = {"a", "b", "c"} <= set(words)
        url = "http://shop.test/" + "/".join(words)
        rows += [
            (url, "block" if should_block != (rng.random() < 0.1) else "allow")
            for _ in range(2)
        ]
    for url, verdict in rows:
        itemset_counts.update(itemsets := non_empty_subsets(sorted(tokens(url))))
        rule_counts.update((itemset, verdict) for itemset in itemsets)
    expected = [
        (list(itemset), verdict, freq, freq / len(rows), freq / itemset_counts[itemset])
        for (itemset, verdict), freq in rule_counts.items()
        if freq >= 6 and freq / itemset_counts[itemset] >= 0.8
        if all(
            rule_counts[subset, verdict] / itemset_counts[subset]
            < freq / itemset_counts[itemset]
            for subset in non_empty_subsets(itemset)[:-1]
        )
    ]
    rules_df = mine_url_rules(
        inline_table(spark, LABELLED_SCHEMA, rows),
        Thresholds(min_support=0.05, min_confidence=0.8),
    )
    assert_same_rows(rules_df.drop("anchor"), expected)
    assert max(len(rule[0]) for rule in expected) > 4


def test_mines_jointly_predictive_tokens_despite_long_shared_path(spark):
    shared_path = "/".join(random_words(2, 60))
    verdicts = {
        ("a", "x"): "block",
        ("a", "y"): "allow",
        ("b", "x"): "allow",
        ("b", "y"): "block",
    }
    rows = [
        (f"http://{host}.test/{shared_path}/{suffix}", verdict)
        for (host, suffix), verdict in verdicts.items()
    ]
    rules_df = mine_url_rules(inline_table(spark, LABELLED_SCHEMA, rows * 10))
    expected = [
        ([f"host:{host}", f"path:{suffix}"], verdict)
        for (host, suffix), verdict in verdicts.items()
    ]
    assert_same_rows(rules_df.select("tokens", "verdict"), expected)


def test_returns_no_rules_or_rows_for_empty_input(spark):
    empty_rules_df = mine_url_rules(inline_table(spark, LABELLED_SCHEMA))
    assert (
        empty_rules_df.count()
        == classify_urls(
            inline_table(spark, PAGES_SCHEMA),
            inline_table(spark, LISTED_RULES_SCHEMA),
            empty_rules_df,
        ).count()
        == 0
    )


def test_url_verdicts_applies_longest_listed_rule_including_edge_cases(
    spark, medium_dir, tmp_path
):
    edge_cases = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com/",
        "http://a.com",
        "http://a.com?x=/",
        "http://a.com:80/",
    ]
    edge_cases += [
        "HTTP://WWW.Example.COM/en/a#b",
        "http://awww.example.com/en/",
        "http://example.com/EN/",
    ]
    edge_cases += ["http://É.net/es/\n", "http://user@example.com/en/"]
    edge_cases += [
        "http://anet/es/",
        "http://a.org/?to=http://b.net/fr/",
        "http://" + "a." * 5000 + "net/fr/",
    ] * 2
    rows = list(
        enumerate([page["url"] for page in records(medium_dir, "pages")] + edge_cases)
    )
    save_table(inline_table(spark, PAGES_SCHEMA, rows), str(tmp_path), "pages")
    save_table(
        queries.read_corpus_table(spark, medium_dir, "labels"), str(tmp_path), "labels"
    )
    result = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    for (page_id, url), row in zip(rows, result, strict=True):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in queries.LISTED_URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
        )
        assert row[:4] == (page_id, host, path, rule and rule[0] + rule[1])
        assert row.verdict in ([rule[2]] if rule else ["allow", "block"])
