"""Tests for license template matching, using reference regexes and notices with fictitious copyright holders."""

import itertools
import re

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise import SettingError
from tillwise.llm import queries
from tillwise.llm.license_texts import MENTIONS
from tillwise.llm.licenses import find_licenses
from tillwise.llm.templates import compile_template
from tillwise.llm.words import hash_texts
from tillwise.sources.tables import save_table

MIT_NOTICE = """# Copyright (c) 2001 Zoë Example
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
# documentation files (the "Software"), to deal in the Software without restriction, including without limitation
# the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
# permit persons to whom the Software is furnished to do so, subject to the following conditions"""


def collect_notices(spark, texts):
    matches_by_id = collect_by_id(
        find_licenses(with_conflicting_columns(documents(spark, texts), ["licenses"])),
        "licenses",
    )
    return [
        [
            (match.label, text[match.start : match.end])
            for match in matches_by_id[doc_id]
            if match.is_notice
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_template_automaton_matches_equivalent_regex():
    markup = """c <<beginOptional>>a<<endOptional>> X Y <<beginOptional>>a <<beginOptional>>b<<endOptional>> a
        <<endOptional>> c <<var;name="free";words="1,2">> b"""
    template = compile_template(markup)
    hashes = dict(zip("abcxy", hash_texts(pa.array("abcxy")).tolist(), strict=True))
    suffixes = (
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("abc", repeat=size)
    )
    for prefix, suffix in itertools.product(["", "c", "ca", "caa", "bc"], suffixes):
        match = template.match(
            [hashes[word] for word in f"{prefix}xy{suffix}"], len(prefix)
        )
        expected = re.search("ca?xy(?:ab?a)?c.{1,2}?b", f"{prefix}xy{suffix}")
        assert (match and match[:2]) == (
            expected and (expected.start(), expected.end() - 1)
        )


def test_replaceable_and_optional_wording_may_vary_but_mandatory_wording_may_not(spark):
    valid_variant = (
        MIT_NOTICE[MIT_NOTICE.index("Permission") :]
        .replace("Software", "Materials")
        .upper()
    )
    invalid_variants = [
        MIT_NOTICE.replace("without restriction", "with restriction"),
        MIT_NOTICE.replace("sell", "not sell"),
    ]
    short_texts = [
        "é. Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "The MIT License is popular.",
    ]
    assert collect_notices(
        spark, [MIT_NOTICE, valid_variant, *invalid_variants, *short_texts]
    ) == [
        [("mit", MIT_NOTICE[2:])],
        [("mit", valid_variant)],
        [],
        [],
        [("mit", "Released under the MIT License")],
        [("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0")],
        [],
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    texts = ["All rights", "reserved", "Released under the", "MIT License"]
    result_df = find_licenses(documents(spark, texts).coalesce(1), mentions=())
    assert not any(collect_by_id(result_df, "licenses").values())
    assert collect_notices(spark, []) == []


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>", "<<var>>", "..."],
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(SettingError):
        compile_template(markup)


def test_license_scan_counts_all_mentions_including_edge_cases(
    spark, small_dir, tmp_path
):
    edge_cases = [
        None,
        "",
        "cc by CC-BY cc cc by",
        "MİT license émit license mit\u00a0license",
        "mit_license",
        "mit_license",
    ]
    texts = [doc["text"] for doc in records(small_dir, "documents")] + edge_cases
    texts.append(" ".join(random_words(1, 400_000)) + " Apache License")
    save_table(documents(spark, texts), str(tmp_path), "documents")
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [(label, phrase.lower().split()) for label, phrase in MENTIONS]
        mentions = {
            pos: label
            for label, tokens in phrases
            for pos in range(len(words))
            if words[pos : pos + len(tokens)] == tokens
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                *position_bounds,
                ",".join(sorted(set(mentions.values()))),
            )
        )
    result = queries.license_scan(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert any(row.labels != row.base_labels and row.score > 0 for row in result)
