"""Tokenize and hash batches of texts directly on Arrow buffers, without creating a Python object per word."""

import sys
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)

# The increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

# The smallest code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class Words(NamedTuple):
    """The words of a batch of texts, as byte ranges in ``data``. Text ``i`` starts at word index ``firsts[i]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.firsts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.firsts, word_idx, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spaced_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``padding`` zeros before and after each text, and each text's start offset."""
        offsets = self.firsts + padding * np.arange(1, len(self.firsts) + 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts())] = self.hashes()
        return padded, offsets[:-1]

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert spans from word ``first`` to word ``last`` into start and end code point offsets in their text."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        byte_offsets = np.stack(
            (self.text_bounds[self.text_of(first)], self.starts[first], self.ends[last])
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def spelled(self, selection: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        sizes = self.ends[selection] - self.starts[selection]
        data = self.data[concat_ranges(self.starts[selection], sizes)]
        return pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)
        )


@cache
def alphabet(char_class: str) -> np.ndarray:
    """Return the code point ranges of a regex character class, as alternating start and end boundaries."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [
            bound
            for match in regex.finditer(f"{char_class}+", all_chars)
            for bound in match.span()
        ]
    )


def in_alphabet(code_points: np.ndarray, char_ranges: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that fall within ranges returned by ``alphabet``."""
    return np.searchsorted(char_ranges, code_points, "right") % 2 == 1


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets. The texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array, char_ranges: np.ndarray) -> Words:
    """Split each text into maximal runs of characters within ranges returned by ``alphabet``."""
    data, bounds = to_byte_buffer(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(
        data.tobytes().translate(in_alphabet(np.arange(256), char_ranges).tobytes()),
        bool,
    )
    multibyte_idx = np.flatnonzero(data >= _UTF8_WIDTH_BOUNDARIES[0])
    chars = decode_code_points(data[multibyte_idx])
    in_word[multibyte_idx + 1] = np.repeat(
        in_alphabet(chars, char_ranges),
        np.searchsorted(_UTF8_WIDTH_BOUNDARIES, chars, "right") + 1,
    )
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range by mixing its 8-byte lanes with their offsets and summing them."""
    sizes = ends - starts
    num_lanes = np.maximum((sizes + _LANE_BYTES - 1) // _LANE_BYTES, 1)
    lane_offsets = _LANE_BYTES * concat_ranges(0, num_lanes)
    padded = np.concatenate((data, np.zeros(_LANE_BYTES, np.uint8)))
    lane_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    values = lane_view[np.repeat(starts, num_lanes) + lane_offsets]
    values &= _LANE_MASKS[
        np.minimum(np.repeat(sizes, num_lanes) - lane_offsets, _LANE_BYTES)
    ]
    sums = np.add.reduceat(
        mix64(values + (lane_offsets.view(np.uint64) + 1) * _GOLDEN),
        sizes_to_offsets(num_lanes)[:-1],
    )
    return mix64(sums + sizes.view(np.uint64))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text as if it were a single word."""
    data, bounds = to_byte_buffer(texts)
    return hash_spans(data, bounds[:-1], bounds[1:])


def hash_sequences(
    hashes: np.ndarray, offsets: Iterable[int], seed: int = 0
) -> np.ndarray:
    """Combine the hashes at the given offsets from each position into one hash, zero-padding past the end."""
    combined = np.full(len(hashes), seed, np.uint64)
    for offset in offsets:
        shifted = hashes[offset:]
        combined *= _GOLDEN
        combined[: len(shifted)] += shifted
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_by_text(
    text_idx: np.ndarray, num_texts: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per text. The entries must be sorted by ``text_idx``."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(num_texts + 1)).astype(np.int32), entries
    )
