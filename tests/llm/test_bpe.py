"""Test byte-level BPE encoding against tiktoken, and round-trip decoding to bytes."""

import base64
import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, records, with_conflicting_columns
from tillwise import InputError
from tillwise.llm import queries
from tillwise.llm.bpe import SPLIT_PATTERN, BytePairCodec, PerfectHash, tokenize
from tillwise.sources.tables import inline_table

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=300))
@settings(deadline=None, max_examples=30)
def test_perfect_hash_is_minimal_and_collision_free(numbers):
    keys = np.array(
        [
            int.from_bytes(hashlib.sha256(str(number).encode()).digest()[:8])
            for number in numbers
        ],
        "u8",
    )
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    rng = random.Random(0)
    codec = queries.load_multilingual_codec()
    alphabet = "aab  \n\t'sé中😀\0\x1c\x85\u00a0\u2028\u03011²."
    texts = [
        None,
        "",
        " ",
        "it's <|endoftext|>",
        "a" * 20_001,
        "ab" * 5000,
        "so long " * 300_000,
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    texts.append("".join(f"a{chr(code)}1 {chr(code)} " for code in range(0x800)))
    encoded = tokenize(
        with_conflicting_columns(documents(spark, texts), ["token_ids", "key"]), codec
    ).orderBy("doc_id")
    expected = [
        (
            ids := library.encode_ordinary(text or ""),
            len(ids),
            (text or "").encode(),
            "key",
        )
        for text in texts
    ]
    assert (
        collect_rows(
            encoded.select("token_ids", "n_tokens", codec.decode("token_ids"), "key")
        )
        == expected
    )


def test_pre_tokenization_matches_tiktoken_for_every_code_point(spark):
    # With this vocabulary, the ids reveal whether the character after an "a" or a "1" is in the same pre-token.
    pairs = (bytes([first, second]) for first in b"a1" for second in range(256))
    ranks = BYTE_VOCAB | {
        pair: rank for rank, pair in enumerate(pairs, len(BYTE_VOCAB))
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    blocks = (
        range(start, start + 0x800)
        for start in range(0, sys.maxunicode, 0x800)
        if start != 0xD800
    )
    texts = ["".join(f"a{char}1{char}" for char in map(chr, block)) for block in blocks]
    encoded = (
        tokenize(documents(spark, texts), BytePairCodec(ranks))
        .select("doc_id", "token_ids")
        .toArrow()
    )
    for text, ids in zip(texts, encoded.sort_by("doc_id")["token_ids"], strict=True):
        assert np.array_equal(
            ids.values, reference.encode_ordinary(text)
        ), f"in the block from U+{ord(text[1]):04X}"


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges(spark):
    codec = BytePairCodec(BYTE_VOCAB | {b"abc": 300, b"aa": 301})
    encoded = tokenize(documents(spark, ["abc", "abcd", "aaa"]), codec).orderBy(
        "doc_id"
    )
    assert [row.token_ids for row in encoded.collect()] == [
        [300],
        [97, 98, 99, 100],
        [301, 97],
    ]


def test_unknown_ids_decode_to_null_and_invalid_utf8_encodes_as_replacement_character(
    spark,
):
    codec = BytePairCodec(BYTE_VOCAB)
    ids_df = inline_table(
        spark,
        "ids array<bigint>",
        zip([[104, 105], [], None, [104, None], [256], [-1], [2**40]]),
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"hi",
        b"",
        *[None] * 5,
    ]
    invalid_utf8_df = spark.range(1).select(
        codec.encode(unhex(lit("61FF")).cast("string"))
    )
    assert bytes(invalid_utf8_df.first()[0]).decode() == "a\ufffd"
    assert tokenize(documents(spark, []), codec).count() == 0


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(InputError):
        BytePairCodec({b"a": 0})


def test_bpe_round_trip_digests_match_tiktoken(spark, small_dir, library):
    expected = []
    for doc in records(small_dir, "documents"):
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(raw).hexdigest() for raw in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
