"""Mine and count itemsets within one chunk of baskets.

Each product has a bitmap with one bit per basket, so the baskets containing an itemset are the bitwise AND of its
items' bitmaps, regardless of basket length.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The local count threshold is this many standard deviations below the expected minimum count across chunks.
_MARGIN_STDDEVS = 3

# With a lower threshold, a small chunk would emit every subset of a few baskets.
_MIN_LOCAL_COUNT = 5

_SETS_PER_BATCH = 1024

_ItemsetCounts = Iterator[tuple[tuple[int, ...], int]]


def iter_chunks(
    batches: Iterable[pa.ListArray], target_bytes: int
) -> Iterator[pa.ListArray]:
    """Concatenate basket batches into chunks of about ``target_bytes``, merging any remainder into the last chunk."""
    pending_chunk, buffer = [], []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= target_bytes:
            if pending_chunk:
                yield pa.concat_arrays(pending_chunk)
            pending_chunk, buffer = buffer, []
    if pending_chunk or buffer:
        yield pa.concat_arrays(pending_chunk + buffer)


def chunk_floor(
    chunk_size: int, num_baskets: int, min_count: int, min_threshold: int
) -> int:
    """Return the minimum local count for a chunk of ``chunk_size`` baskets to report an itemset.

    This is ``min_count`` scaled to the chunk size, minus a margin for sampling error.
    The margin never takes the threshold below ``min_threshold``.
    """
    expected = min_count * chunk_size / num_baskets
    num_stddevs = math.sqrt(2 * math.log(num_baskets / chunk_size)) + _MARGIN_STDDEVS
    lower_bound = expected - num_stddevs * math.sqrt(
        expected * (1 - chunk_size / num_baskets)
    )
    return math.ceil(
        max(lower_bound, min(expected, min_threshold), min(min_count, _MIN_LOCAL_COUNT))
    )


def chunk_report(
    baskets: pa.ListArray, min_count: int, max_size: int | None, max_sets: int
) -> pa.Table:
    """Return ``items`` (unsorted) and ``freq`` for the empty itemset and all itemsets in at least ``min_count`` baskets.

    Every row has the same ``slack``, an upper bound on the count of any unreported itemset. If there are
    more than ``max_sets`` itemsets, only the empty itemset is returned, with a null ``freq``.
    """
    item_counts = pc.value_counts(baskets.flatten())
    # Process the least frequent products first to keep the candidate extension lists short.
    names = (
        item_counts.filter(pc.greater_equal(item_counts.field("counts"), min_count))
        .sort(by="counts")
        .field("values")
    )
    itemset_counts = dict(
        islice(
            _find_frequent_itemsets(baskets, names, min_count, max_size), max_sets + 1
        )
    )
    slack = min_count - 1
    if len(itemset_counts) > max_sets:
        itemset_counts, slack = {(): None}, len(baskets)
    itemsets = pa.array(list(itemset_counts), pa.list_(pa.int32()))
    return pa.table(
        {
            "items": pa.ListArray.from_arrays(
                itemsets.offsets, names.take(itemsets.values)
            ),
            "freq": pa.array(list(itemset_counts.values()), pa.int64()),
            "slack": pa.repeat(slack, len(itemset_counts)),
        }
    )


def filter_basket_items(baskets: pa.ListArray, products: pa.Array) -> pa.ListArray:
    """Filter each basket to the given products."""
    keep_mask = pc.is_in(baskets.values, products)
    offset_map = np.concatenate(
        ([0], np.cumsum(keep_mask.to_numpy(zero_copy_only=False)))
    )
    return pa.ListArray.from_arrays(
        offset_map[baskets.offsets].astype(np.int32), baskets.values.filter(keep_mask)
    )


class ItemsetCounter:
    """Computes support counts for a fixed list of non-empty itemsets."""

    def __init__(self, itemsets: pa.ListArray) -> None:
        self._members = itemsets.flatten().dictionary_encode()
        self._sizes = itemsets.value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes

    def count(self, baskets: pa.ListArray) -> np.ndarray:
        """Return the number of ``baskets`` containing each itemset, in itemset order."""
        encoded_items = baskets.flatten().dictionary_encode()
        word, bit = np.divmod(pc.list_parent_indices(baskets).to_numpy(), 64)
        # The last bitmap is an all-zero sentinel for items that do not occur in these baskets.
        bitmaps = np.zeros(
            (len(encoded_items.dictionary) + 1, len(baskets) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps,
            (encoded_items.indices.to_numpy(), word),
            1 << bit.astype(np.uint64),
        )
        bitmap_lookup = pc.index_in(
            self._members.dictionary, encoded_items.dictionary
        ).fill_null(-1)
        bitmap_idx = bitmap_lookup.take(self._members.indices).to_numpy()

        counts = np.zeros(len(self._sizes), np.int64)
        for size in np.unique(self._sizes):
            itemset_idx = np.flatnonzero(self._sizes == size)
            for batch_idx in np.array_split(
                itemset_idx, len(itemset_idx) // _SETS_PER_BATCH + 1
            ):
                intersection = bitmaps[bitmap_idx[self._starts[batch_idx]]]
                for offset in range(1, size):
                    intersection &= bitmaps[
                        bitmap_idx[self._starts[batch_idx] + offset]
                    ]
                counts[batch_idx] = np.bitwise_count(intersection).sum(axis=1)
        return counts


def _find_frequent_itemsets(
    baskets: pa.ListArray, names: pa.Array, min_count: int, max_size: int | None
) -> _ItemsetCounts:
    """Yield itemsets (as indices into ``names``) and counts, searching only baskets that contain the first item."""
    encoded_items = pc.index_in(baskets.flatten(), names)
    basket_idx = (
        pc.list_parent_indices(baskets).filter(encoded_items.is_valid()).to_numpy()
    )
    basket_idx, product_idx = np.divmod(
        np.sort(basket_idx * len(names) + encoded_items.drop_null().to_numpy()),
        len(names),
    )
    suffix_lengths = (
        np.cumsum(np.bincount(basket_idx))[basket_idx] - np.arange(len(basket_idx)) - 1
    )
    entries_by_product = np.split(
        np.argsort(product_idx, kind="stable"), np.cumsum(np.bincount(product_idx))
    )[:-1]

    yield (), len(baskets)
    for first_item, entries in enumerate(entries_by_product):
        yield (first_item,), len(entries)
        lengths = suffix_lengths[entries]
        projected_idx = np.repeat(np.arange(len(entries)), lengths)
        suffix_items = product_idx[
            np.arange(len(projected_idx))
            + (entries + 1 + lengths - np.cumsum(lengths))[projected_idx]
        ]
        yield from _extend_prefix(
            (first_item,),
            _build_bitmaps(suffix_items, projected_idx, min_count),
            min_count,
            max_size,
        )


def _build_bitmaps(
    product_idx: np.ndarray, basket_idx: np.ndarray, min_count: int
) -> list[tuple[int, int]]:
    """Return each product in at least ``min_count`` baskets, paired with an integer bitmap of those baskets."""
    is_frequent = np.bincount(product_idx) >= min_count
    row_by_product = np.cumsum(is_frequent) * is_frequent
    incidence = np.zeros((is_frequent.sum() + 1, basket_idx.max(initial=0) + 1), bool)
    incidence[row_by_product[product_idx], basket_idx] = True
    bitmaps = (
        int.from_bytes(bits, "little") for bits in np.packbits(incidence[1:], axis=1)
    )
    return list(zip(np.flatnonzero(is_frequent).tolist(), bitmaps, strict=True))


def _extend_prefix(
    prefix: tuple[int, ...],
    candidates: list[tuple[int, int]],
    min_count: int,
    max_size: int | None,
) -> _ItemsetCounts:
    if len(prefix) == max_size:
        return
    # Extending only with earlier candidates yields subsets before their supersets, which keeps the recursion shallow.
    for index, (product, bitmap) in enumerate(candidates):
        itemset = (*prefix, product)
        yield itemset, bitmap.bit_count()
        intersections = (
            (other, bitmap & other_bitmap) for other, other_bitmap in candidates[:index]
        )
        frequent = [
            (other, intersection)
            for other, intersection in intersections
            if intersection.bit_count() >= min_count
        ]
        yield from _extend_prefix(itemset, frequent, min_count, max_size)
