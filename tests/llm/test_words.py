"""Tests for byte-level word splitting and hashing, checked against plain Python string operations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.words import alphabet, split_words, hash_texts

COLLISION_CANDIDATES = [
    b"",
    b"\0",
    b"a",
    b"a\0",
    b"a" * 8 + b"b" * 8,
    b"b" * 8 + b"a" * 8,
]
TEXTS = st.lists(
    st.text(
        st.sampled_from("ab \n\0é中😀.") | st.characters(codec="utf-8"), max_size=30
    ),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_character_class_regex(texts):
    words = split_words(pa.array(["before", *texts])[1:], alphabet(r"\p{L}"))
    matches_by_text = [list(regex.finditer(r"\p{L}+", text)) for text in texts]
    indices = np.arange(len(words.starts))
    assert words.counts().tolist() == [len(matches) for matches in matches_by_text]
    assert words.spelled(indices).to_pylist() == [
        match[0] for matches in matches_by_text for match in matches
    ]
    assert list(zip(*words.char_spans(indices, indices), strict=True)) == [
        match.span() for matches in matches_by_text for match in matches
    ]
    assert words.hashes().tolist() == hash_texts(words.spelled(indices)).tolist()


@given(st.lists(st.binary(max_size=20) | st.sampled_from(COLLISION_CANDIDATES)))
@settings(deadline=None)
def test_hashes_are_consistent_and_do_not_collide(values):
    hashes = hash_texts(pa.array(values, pa.binary())).tolist()
    assert (
        len(set(zip(values, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )
