"""Byte-level BPE tokenization using a published rank table and a two-tier lookup.

Each batch's pre-tokens are deduplicated, and a minimal perfect hash resolves those that are already in the vocabulary.
The rest are merged pairwise, lowest rank first, using a heap over a linked list of their bytes.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillwise.errors import InputError
from tillwise.llm.columns import (
    Kernel,
    make_batch_udf,
    sanitize_utf8,
    make_stateful_udf,
)
from tillwise.llm.words import sizes_to_offsets, mix64, concat_ranges, hash_texts

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0. The tiktoken library treats them as symbols when splitting.
NEWER_THAN_UNICODE_16 = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)

# Limits for the per-task LRU cache of merge results: number of entries, and pre-token size in bytes.
REMEMBERED_PIECES, REMEMBERED_BYTES = 200_000, 64


class PerfectHash:
    """A minimal perfect hash from ``n`` distinct 64-bit keys to slots 0 to ``n - 1``. Unknown keys also map to a slot.

    Keys are hashed into ``n`` buckets. A bucket with several keys stores a salt that maps them all to free slots. A
    singleton bucket stores the bitwise complement of a remaining slot (hash and displace, Belazzougui et al., 2009).
    """

    def __init__(self, keys: np.ndarray):
        self.salts = np.zeros(len(keys), np.int64)
        buckets = self._buckets(keys)
        is_singleton = np.bincount(buckets)[buckets] == 1
        pending = np.flatnonzero(~is_singleton)
        is_free = np.ones(len(keys), bool)
        while len(pending):
            self.salts[buckets[pending]] += 1
            slots = self.slots(keys[pending])
            has_collision = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
            must_retry = np.isin(buckets[pending], buckets[pending[has_collision]])
            is_free[slots[~must_retry]] = False
            pending = pending[must_retry]
        self.salts[buckets[is_singleton]] = ~np.flatnonzero(is_free)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        salts = self.salts[self._buckets(keys)]
        return np.where(
            salts < 0, ~salts, self._buckets(mix64(keys + salts.view(np.uint64)))
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self.salts)).view(np.int64)


class BytePairCodec:
    """A BPE encoder and decoder for columns. A token's ID is its rank. Special tokens are treated as plain text.

    The pattern matches letters and digits as defined by Unicode 16.0, even though ``regex`` supports later versions.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes, and no rank twice"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = pa.array(ranks, pa.binary())
        self._hash = PerfectHash(hash_texts(tokens))
        slot_order = np.argsort(self._hash.slots(hash_texts(tokens)))
        self._tokens = tokens.take(slot_order)
        self._ids = np.fromiter(ranks.values(), np.int32)[slot_order]

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs access to ``path``."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Return the token IDs for each match of the split pattern, in order. Null text yields an empty array."""
        return make_stateful_udf(self._encoder, "array<int>")(sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
        return make_batch_udf(self._decoded, "binary")(
            coalesce(ids).try_cast("array<int>")
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return the text's ``ids`` and the bytes ``decoded`` from them, using one Python worker instead of two.

        Args:
            packed: Return the IDs as little-endian 32-bit integers, the format used in training files.
        """

        def make_kernel() -> Kernel:
            encode = self._encoder()

            def round_trip_batch(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                output_ids = (
                    pa.array(
                        [row.astype("<u4").tobytes() for row in ids.to_numpy(False)]
                    )
                    if packed
                    else ids
                )
                return pa.StructArray.from_arrays(
                    [output_ids, self._decoded(ids)], ["ids", "decoded"]
                )

            return round_trip_batch

        return_type = (
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
        )
        return make_stateful_udf(make_kernel, return_type)(sanitize_utf8(text))

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(id_lists.values, pa.array(self._ids)))
        return pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens, mask=id_lists.is_null()),
            b"",
        )

    def _pre_tokens(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text)
        masked_text = regex.sub(
            NEWER_THAN_UNICODE_16, "\N{REPLACEMENT CHARACTER}", text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encoder(self) -> Kernel:
        merge = partial(merged_ids, self._ranks)
        cached_merge = lru_cache(REMEMBERED_PIECES)(merge)

        def encode(texts: pa.Array) -> pa.Array:
            has_newer_chars = pc.match_substring_regex(
                texts, NEWER_THAN_UNICODE_16
            ).to_pylist()
            split_texts = [
                pa.array(row, pa.binary())
                for row in map(self._pre_tokens, texts.to_pylist(), has_newer_chars)
            ]
            pieces = pa.concat_arrays(split_texts).dictionary_encode()
            unique_pieces = pieces.dictionary
            indices = pieces.indices.to_numpy()
            slots = self._hash.slots(hash_texts(unique_pieces))
            oov_indices = np.flatnonzero(
                pc.not_equal(self._tokens.take(slots), unique_pieces)
            )
            merge_results = [
                cached_merge(piece) if len(piece) <= REMEMBERED_BYTES else merge(piece)
                for piece in unique_pieces.take(oov_indices).to_pylist()
            ]
            ids = np.concatenate(
                (self._ids[slots], np.frombuffer(b"".join(merge_results), np.int32))
            )
            starts = np.arange(len(unique_pieces))
            sizes = np.ones(len(unique_pieces), np.int64)
            sizes[oov_indices] = [
                len(packed) // ids.itemsize for packed in merge_results
            ]
            starts[oov_indices] = (
                len(unique_pieces) + sizes_to_offsets(sizes[oov_indices])[:-1]
            )
            offsets = sizes_to_offsets(sizes[indices])[
                sizes_to_offsets([len(row) for row in split_texts])
            ]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                ids[concat_ranges(starts[indices], sizes[indices])],
            )

        return encode


def tokenize(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns. Null text is treated as empty."""
    encoded_df = docs_df.withColumn("token_ids", codec.encode(text_col))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def merged_ids(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to one pre-token and return its IDs packed as 32-bit integers. Rank ties merge leftmost first.

    Segments form a doubly linked list indexed by start offset. ``ends`` points to the next segment, or is 0 inside a
    segment, and ``starts`` points to the previous one. A heap entry is stale once its two segments no longer span
    exactly its byte range.
    """
    size, get_rank = len(piece), ranks.get
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(piece[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return array(
        "i", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    ).tobytes()
