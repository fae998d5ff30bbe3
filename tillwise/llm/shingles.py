"""Build shingle sets ordered by corpus-wide document frequency, rarest first.

Texts are hash-partitioned into blocks and shingles into buckets, both of a fixed size. Each block pre-aggregates
its shingle counts and sends one packed row to each bucket, so a passage that appears in every text costs one entry
per block. Each bucket sums the counts and returns the frequencies in request order.

Within a bucket, shingles are identified by a 32-bit hash. A rare collision inflates a shingle's frequency equally
for all texts, which is safe because prefix filtering is correct under any consistent global ordering.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillwise.llm.words import (
    alphabet,
    sizes_to_offsets,
    to_byte_buffer,
    concat_ranges,
    hash_sequences,
    split_words,
)

WORD_CHARS = r"[^\x20\x09-\x0D]"
BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 4


def build_ordered_shingle_sets(
    texts: DataFrame, num_bytes: int, width: int, percent: int
) -> DataFrame:
    """Replace the ``text`` column with ``size`` and ``shared``. Each row must have a unique ``key`` and ``text``.

    ``size`` is the number of distinct ``width``-word shingles. ``shared`` holds the 64-bit hashes of those that also
    occur in other texts, rarest first. It is empty if they make up less than ``percent`` of the set, since such a
    text cannot reach that similarity with any other. ``num_bytes`` is the measured size of ``texts``.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_bytes / BLOCK_BYTES))
    num_buckets = max(parallelism, num_blocks // BLOCKS_PER_BUCKET)
    word_chars = alphabet(WORD_CHARS)
    passthrough_schema = texts.drop("text").schema

    def build_requests(block: pa.Table) -> pa.Table:
        shingles, _ = _compute_shingle_sets(block, word_chars, width)
        return _build_frequency_requests(block["block"][0], shingles, num_buckets)

    def sort_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, sizes = _compute_shingle_sets(block, word_chars, width)
        _, request_idx = np.unique(
            _shingle_bucket_keys(shingles, num_buckets), return_inverse=True
        )
        log_freqs = to_byte_buffer(
            responses.sort_by("bucket")["commonness"].combine_chunks()
        )[0][request_idx]
        shared = _sort_shared_by_frequency(shingles, sizes, log_freqs, percent)
        return (
            block.select(passthrough_schema.names)
            .append_column("size", [sizes])
            .append_column("shared", shared)
        )

    blocks = texts.withColumn("block", pmod(xxhash64("key"), lit(num_blocks))).groupBy(
        "block"
    )
    requests = blocks.applyInArrow(
        build_requests, "block bigint, bucket bigint, shingles binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_frequency_responses, "block bigint, bucket bigint, commonness binary"
    )
    schema = f"{passthrough_schema.toDDL()}, size bigint, shared array<bigint>"
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        sort_shingles, schema
    )


def _compute_shingle_sets(
    block: pa.Table, word_chars: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    words = split_words(pc.ascii_lower(block["text"].combine_chunks()), word_chars)
    padded_hashes, starts = words.spaced_hashes(width - 1)
    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    shingles = hash_sequences(padded_hashes, range(width))[
        concat_ranges(starts, counts)
    ]
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        sizes_to_offsets(is_first_occurrence)[offsets]
    )


def _shingle_bucket_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per shingle, with the bucket id in the upper 32 bits and the in-bucket hash in the lower 32."""
    return shingles % (num_buckets << 32)


def _build_frequency_requests(
    block: pa.Scalar, shingles: np.ndarray, num_buckets: int
) -> pa.Table:
    keys, counts = np.unique(
        _shingle_bucket_keys(shingles, num_buckets), return_counts=True
    )
    buckets, sizes = np.unique(keys >> 32, return_counts=True)
    packed = {
        "shingles": _pack_binary(keys.astype("<u4"), sizes),
        "counts": _pack_binary(counts.astype("<u4"), sizes),
    }
    return pa.table(
        {
            "block": pa.repeat(block, len(buckets)),
            "bucket": buckets.astype(np.int64),
            **packed,
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    """Return a one-byte log document frequency per requested shingle: 0 for a single text, plus 4 per doubling."""
    hashes, offsets = to_byte_buffer(questions["shingles"].combine_chunks())
    counts, _ = to_byte_buffer(questions["counts"].combine_chunks())
    _, shingle_idx = np.unique(hashes.view("<u4"), return_inverse=True)
    log_freqs = np.ceil(
        4 * np.log2(np.bincount(shingle_idx, counts.view("<u4")))
    ).astype(np.uint8)
    responses = _pack_binary(log_freqs[shingle_idx], np.diff(offsets) // 4)
    return questions.select(["block", "bucket"]).append_column("commonness", responses)


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [chunk.tobytes() for chunk in np.split(values, np.cumsum(sizes))[:-1]],
        pa.binary(),
    )


def _sort_shared_by_frequency(
    shingles: np.ndarray, sizes: np.ndarray, log_freqs: np.ndarray, percent: int
) -> pa.Array:
    text_idx = np.repeat(np.arange(len(sizes)), sizes)
    num_shared = np.bincount(text_idx[log_freqs > 0], minlength=len(sizes))
    is_candidate = 100 * num_shared >= percent * sizes
    shared_idx = np.flatnonzero((log_freqs > 0) & is_candidate[text_idx])
    # The sort is stable, so shingles with the same log frequency stay in hash order.
    shared_idx = shared_idx[np.lexsort((log_freqs[shared_idx], text_idx[shared_idx]))]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(num_shared * is_candidate).astype(np.int32),
        shingles[shared_idx].view(np.int64),
    )
