"""Detect benchmark contamination in training texts using spaced seeds, which tolerate word substitutions.

A mask such as ``11001111`` hashes the words at its 1 positions and ignores the rest. Training texts and benchmark
items are joined on the seed hash, and each candidate is verified by comparing the surrounding words. Training seeds
are pre-filtered inside each task by a Bloom filter of the benchmark seeds. The filter size is capped; saturation
increases false positives but never causes false negatives.

A seed repeated in the same context within a text, as in a table of zeros, is joined and verified only once.
"""

import itertools
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    reverse,
    sequence,
    struct,
    zip_with,
)

from tillwise.errors import SettingError
from tillwise.llm.columns import (
    map_batches,
    sanitize_utf8,
    text_key,
    unique_column_name,
)
from tillwise.llm.words import (
    Words,
    alphabet,
    sizes_to_offsets,
    concat_ranges,
    hash_sequences,
    hash_spans,
    split_words,
)
from tillwise.scratch import (
    apply_join_hint,
    prepare_lookup_table,
    materialize_with_metrics,
    estimate_size_bytes,
    spool,
)

# Maximum Bloom filter size, in 8-byte cells.
MAX_FILTER_CELLS = 1 << 21

_WORD_CHARS = r"[\p{L}\p{M}\p{N}]"
# In scripts written without spaces, each character and its combining marks count as one word.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)
# A seed's low bits select its filter cell. The six bits at each of these offsets select a bit within that cell.
_FILTER_SHIFTS = (40, 46, 52, 58)
_MAX_WINDOW = 31


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings. An overlap is ``window`` consecutive words with at most ``max_substitutions`` mismatches.

    The masks are validated to be lossless: for any set of mismatch positions, some mask placement avoids them all.

    An item shorter than the window must match over its full length, with at most one substitution. Items shorter
    than ``min_inexact_words`` must match exactly, since the one or two remaining words would not identify the item.
    """

    masks: tuple[str, ...] = ("11001111", "11101011")
    window: int = 13
    max_substitutions: int = 2
    min_inexact_words: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_substitutions < self.window <= _MAX_WINDOW:
            raise SettingError(
                f"a window needs more words than substitutions, and at most {_MAX_WINDOW}"
            )
        if self.min_inexact_words < 2:
            raise SettingError(
                "an item needs at least two words for one of them to differ"
            )
        for mask in self.masks:
            if (
                set(mask) - {"0", "1"}
                or mask[:1] + mask[-1:] != "11"
                or len(mask) > self.window
            ):
                raise SettingError(
                    f"a mask is zeros and ones, has ones at both ends and fits the window: {mask!r}"
                )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in itertools.combinations(
            range(self.window), self.max_substitutions
        ):
            if all(
                any(mask >> position & 1 for position in positions)
                for mask in shifted_masks
            ):
                raise SettingError(
                    f"the masks {self.masks} would miss some windows with that many substitutions"
                )

    def substitutions(self, width: int) -> int:
        """Return the number of substitutions allowed in a full window, or in a shorter item of ``width`` words."""
        if width == self.window:
            return self.max_substitutions
        return min(self.max_substitutions, int(width >= self.min_inexact_words))

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return lossless masks for ``width`` words.

        Short items use a contiguous mask, since one substitution leaves an exact run of at least half the item.
        """
        return (
            self.masks
            if width == self.window
            else ("1" * (width // (self.substitutions(width) + 1)),)
        )

    def lead(self, masks: list[str]) -> int:
        """Return the maximum number of words by which a window can start before a seed from these masks."""
        return self.window - min(map(len, masks))


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every passage shared by a document and a benchmark item. ``benchmark`` needs ``item_id`` and ``text``.

    The output has the document id, ``item_id``, ``doc_word`` and ``item_word`` (zero-based start offsets),
    ``n_words`` and ``n_substituted``. A passage is a maximal chain of overlapping windows. Words are lowercased
    alphanumeric runs, or single characters in scripts without spaces. An item shorter than a window must match over
    its full length (see ``SpacedSeeds``). Null texts never match, duplicate items count once, and ids may be null
    or duplicated.
    """
    doc_keys = docs.select(col(id_col).alias("id"), text_key(text_col).alias("key"))
    windows = _explode_positions(
        _windows(docs, benchmark, seeds, text_col), "places", "doc_start"
    )
    windows = _explode_positions(windows, "item_places", "start")
    passages = _merge_overlapping_windows(
        windows.withColumn("diagonal", col("doc_start") - col("start"))
    )
    overlaps = doc_keys.join(
        prepare_lookup_table(_with_item_ids(passages, benchmark)), "key"
    )
    return overlaps.select(
        col("id").alias(id_col),
        "item_id",
        "doc_word",
        "item_word",
        "n_words",
        "n_substituted",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``longest_overlap`` columns, using the rules of ``find_overlaps``.

    ``longest_overlap`` is the longest run of words covered by overlapping passages from a single item. Existing
    columns with these names are overwritten. Uncontaminated rows get false, 0 and 0.
    """
    key_col = unique_column_name(docs, "key")
    stats_col = unique_column_name(docs, "found")
    stats = struct(
        count_distinct(struct("item_id")).alias("items"),
        F.max("n_words").alias("words"),
    )
    windows = _explode_positions(
        _windows(docs, benchmark, seeds, text_col), "places", "start"
    )
    passages = _merge_overlapping_windows(
        windows.withColumns(dict.fromkeys(("diagonal", "differing"), lit(0)))
    )
    text_stats = (
        _with_item_ids(passages, benchmark)
        .groupBy(col("key").alias(key_col))
        .agg(stats.alias(stats_col))
    )
    flags = {
        "contaminated": col(stats_col).isNotNull(),
        "n_items": coalesce(col(stats_col)["items"], lit(0)),
        "longest_overlap": coalesce(col(stats_col)["words"], lit(0)),
    }
    joined = docs.join(
        prepare_lookup_table(text_stats), text_key(text_col) == col(key_col), "left"
    )
    return joined.withColumns(flags).drop(key_col, stats_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by ``find_overlaps``. Other rows are returned unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = (
        _windows(docs, benchmark, seeds, text_col)
        .select(col("key").alias(key_col))
        .distinct()
    )
    return docs.join(
        prepare_lookup_table(contaminated_keys),
        text_key(text_col) == col(key_col),
        "anti",
    )


def _windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, text_col: str
) -> DataFrame:
    """Find matching windows per text ``key`` and item. Each starts ``shift`` words from its seed positions."""
    masks = _get_required_masks(benchmark, seeds)
    item_seeds = _extract_seeds(
        benchmark.select("text").distinct(), "text", seeds, masks, None
    )
    item_seeds, metrics = materialize_with_metrics(
        item_seeds, spool, rows=count("*"), size=estimate_size_bytes(item_seeds)
    )
    lookup = apply_join_hint(
        item_seeds.toDF("item_key", "item_size", "item_places", "seed", "item_words"),
        metrics["size"],
    )
    candidates = _extract_seeds(
        docs, text_col, seeds, masks, _build_bloom_filter(item_seeds, metrics["rows"])
    ).join(lookup, "seed")
    return _verify_windows(candidates, seeds, seeds.lead(masks))


def _tokenize_words(texts: pa.Array, word_chars: np.ndarray) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED, r" \0 "), word_chars
    )


def _get_required_masks(benchmark: DataFrame, seeds: SpacedSeeds) -> list[str]:
    """Return the full-window masks plus those needed for the benchmark's short items.

    Each mask costs one pass over the tokenized texts.
    """
    word_chars = alphabet(_WORD_CHARS)

    def compute_widths(batch: pa.RecordBatch):
        yield pa.record_batch(
            {
                "width": np.minimum(
                    _tokenize_words(batch["text"], word_chars).counts(), seeds.window
                )
            }
        )

    widths = map_batches(
        benchmark.select(sanitize_utf8("text").alias("text")),
        compute_widths,
        "width bigint",
    ).filter("width > 0")
    return sorted(
        set(seeds.masks).union(
            *(seeds.masks_for(row.width) for row in widths.distinct().collect())
        )
    )


def _explode_positions(windows: DataFrame, places: str, start: str) -> DataFrame:
    return windows.withColumn(start, explode(places)).withColumn(
        start, col(start) + col("shift")
    )


def _with_item_ids(passages: DataFrame, benchmark: DataFrame) -> DataFrame:
    return passages.join(
        benchmark.select("item_id", text_key("text").alias("item_key")).distinct(),
        "item_key",
    )


def _extract_seeds(
    df: DataFrame,
    text_col: str,
    seeds: SpacedSeeds,
    masks: list[str],
    bloom_filter: Callable[[np.ndarray], np.ndarray] | None,
) -> DataFrame:
    """Return each seed with its text's key and word count, its positions and its zero-padded context word hashes.

    If ``bloom_filter`` is None, the texts are benchmark items and each yields every seed of the masks for its width.
    """
    word_chars = alphabet(_WORD_CHARS)
    context_offsets = np.arange(-seeds.lead(masks), seeds.window)
    widths = [
        [
            width
            for width in range(1, seeds.window + 1)
            if mask in seeds.masks_for(width)
        ]
        for mask in masks
    ]

    def hash_texts(batch: pa.RecordBatch):
        words = _tokenize_words(batch["text"], word_chars)
        word_hashes, text_starts = words.spaced_hashes(len(context_offsets))
        for mask_idx, mask in enumerate(masks):
            seed_hashes = hash_sequences(
                word_hashes,
                (offset for offset, bit in enumerate(mask) if bit == "1"),
                mask_idx,
            )
            if bloom_filter is None:
                uses_mask = np.isin(
                    np.minimum(words.counts(), seeds.window), widths[mask_idx]
                )
                seed_idx = concat_ranges(
                    text_starts[uses_mask], words.counts()[uses_mask]
                )
            else:
                seed_idx = bloom_filter(seed_hashes)
            seed_idx = seed_idx[word_hashes[seed_idx] != 0]
            seed_idx = seed_idx[word_hashes[seed_idx + len(mask) - 1] != 0]
            text_idx = np.searchsorted(text_starts, seed_idx, "right") - 1
            first_idx, positions = _group_by_context(
                word_hashes,
                seed_idx,
                context_offsets,
                text_idx,
                seed_idx - text_starts[text_idx],
            )
            seed_idx = seed_idx[first_idx]
            text_idx = text_idx[first_idx]
            context = pa.FixedSizeListArray.from_arrays(
                word_hashes.view(np.int64)[seed_idx[:, None] + context_offsets].ravel(),
                len(context_offsets),
            )
            location_cols = {
                "key": batch["key"].take(text_idx),
                "size": words.counts()[text_idx],
                "places": positions,
            }
            seed_cols = {
                "seed": seed_hashes[seed_idx].view(np.int64),
                "words": context.cast(pa.list_(pa.int64())),
            }
            yield pa.record_batch(location_cols | seed_cols)

    texts = df.select(
        text_key(text_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    schema = "key binary, size bigint, places array<bigint>, seed bigint, words array<bigint>"
    return map_batches(texts, hash_texts, schema)


def _group_by_context(
    word_hashes: np.ndarray,
    seed_idx: np.ndarray,
    context_offsets: np.ndarray,
    text_idx: np.ndarray,
    places: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Group seeds by text and context words. Return each group's first index and its list of positions."""
    starts, ends = (
        word_hashes.itemsize * (seed_idx + offset)
        for offset in (context_offsets[0], context_offsets[-1] + 1)
    )
    context_keys = hash_spans(word_hashes.view(np.uint8), starts, ends) + text_idx.view(
        np.uint64
    )
    _, first_idx, sizes = np.unique(context_keys, return_index=True, return_counts=True)
    return first_idx, pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), places[np.argsort(context_keys)]
    )


def _build_bloom_filter(
    item_seeds: DataFrame, num_seeds: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the item seeds. The returned function gives the indices of hashes that may match."""
    cell_mask = min(MAX_FILTER_CELLS, 2 << num_seeds.bit_length()) - 1
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        item_seeds.groupBy(col("seed").bitwiseAND(cell_mask))
        .agg(bit_or(expr(bits_expr)))
        .toArrow()
    )
    cells = np.zeros(cell_mask + 1, np.uint64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy().view(np.uint64)

    def probe(hashes: np.ndarray) -> np.ndarray:
        cell_bits = cells[hashes.view(np.int64) & cell_mask]
        return np.flatnonzero(
            reduce(
                operator.and_,
                (cell_bits >> (hashes >> shift & 63) for shift in _FILTER_SHIFTS),
                1,
            )
        )

    return probe


def _verify_windows(
    candidates: DataFrame, seeds: SpacedSeeds, lookback: int
) -> DataFrame:
    """Return candidate windows within the substitution limit. ``differing`` is a bitmask of the mismatched words."""

    def build_bitmask(predicate: Callable[[Column, Column], Column]) -> Column:
        flags = zip_with(
            "words",
            "item_words",
            lambda doc_word, item_word: predicate(doc_word, item_word).cast("long"),
        )
        return aggregate(
            reverse(flags), lit(0).cast("long"), lambda acc, flag: 2 * acc + flag
        )

    compared = candidates.withColumns(
        {
            "differing": build_bitmask(operator.ne),
            "beyond": build_bitmask(
                lambda doc_word, item_word: (doc_word == 0) | (item_word == 0)
            ),
            "width": least("item_size", lit(seeds.window)).cast("int"),
        }
    )
    windows = compared.withColumn(
        "offset", explode(sequence(lit(0), lit(lookback)))
    ).select(
        "key",
        "item_key",
        "width",
        "places",
        "item_places",
        (col("offset") - lookback).alias("shift"),
        *(
            expr(f"({mask_col} >> offset) & ((1L << width) - 1)").alias(mask_col)
            for mask_col in ("differing", "beyond")
        ),
    )
    max_substitutions = lit(
        [seeds.substitutions(width) for width in range(seeds.window + 1)]
    )[col("width")]
    return windows.filter(
        (col("beyond") == 0) & (bit_count("differing") <= max_substitutions)
    ).drop("beyond")


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping windows into passages per alignment. Each partition is bounded by the text's word count."""
    alignment_cols = ["key", "item_key", "diagonal"]
    windows = windows.select(*alignment_cols, "start", "width", "differing").distinct()
    window_spec = Window.partitionBy(*alignment_cols).orderBy("start")
    new_words = least(col("start") - lag("start").over(window_spec), "width").cast(
        "int"
    )
    passage_id = count_if(col("new_words") == col("width")).over(window_spec)
    numbered = windows.withColumn("new_words", new_words).withColumn(
        "passage", passage_id
    )
    return numbered.groupBy(*alignment_cols, "passage").agg(
        (F.min("start") + col("diagonal")).alias("doc_word"),
        F.min("start").alias("item_word"),
        F.sum("new_words").alias("n_words"),
        F.sum(bit_count(expr("differing >> (width - new_words)"))).alias(
            "n_substituted"
        ),
    )
