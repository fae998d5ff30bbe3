"""Extend the branches of a revenue search by one product, processing each row independently."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Approximate number of candidate pairs looked up per batch.
_PAIRS_PER_STEP = 1_000_000


class Pruner:
    """Prunes branches to the ``needed`` itemsets: ``taken`` (the parent itemset), ``product``, ``set`` and ``grows``."""

    def __init__(self, needed: pa.Table, num_products: int) -> None:
        self._needed = needed.combine_chunks()
        self._width = num_products
        self._parents = pd.Index(needed["taken"].unique().to_numpy())
        parent_idx = self._parents.get_indexer(needed["taken"].to_numpy())
        self._sets = pd.Index(parent_idx * num_products + needed["product"].to_numpy())

    def grown(self, branches: pa.ListArray) -> Iterator[pa.ListArray]:
        """Yield each candidate's child branch: the later candidates that can extend it, if there are at least two."""
        candidates = branches.flatten()
        sizes = branches.value_lengths().to_numpy()
        product, value, revenue = (
            candidates.field(name).to_numpy() for name in ("product", "value", "earned")
        )
        parent_idx = self._parents.get_indexer(candidates.field("set").to_numpy())
        num_successors = (
            np.repeat(np.cumsum(sizes), sizes) - np.arange(len(candidates)) - 1
        ) * (parent_idx >= 0)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(num_successors) // _PAIRS_PER_STEP)) + 1
        )
        for batch_idx in np.split(np.arange(len(candidates)), split_points):
            counts = num_successors[batch_idx]
            prefix_idx = np.repeat(batch_idx, counts)
            extension_idx = np.arange(len(prefix_idx)) + np.repeat(
                batch_idx + 1 + counts - np.cumsum(counts), counts
            )
            row_idx = self._sets.get_indexer(
                parent_idx[prefix_idx] * self._width + product[extension_idx]
            )
            match_idx = np.flatnonzero(row_idx >= 0)
            match_idx = match_idx[
                np.bincount(prefix_idx[match_idx])[prefix_idx[match_idx]] > 1
            ]
            prefix_idx, extension_idx, itemsets = (
                prefix_idx[match_idx],
                extension_idx[match_idx],
                self._needed.take(row_idx[match_idx]),
            )

            suffix_sums = (
                pd.Series(value[extension_idx][::-1])
                .groupby(prefix_idx[::-1])
                .cumsum()
                .to_numpy()[::-1]
            )
            fields = {
                "product": product[extension_idx],
                "value": value[extension_idx],
                "earned": revenue[prefix_idx] + value[extension_idx],
                "outlook": revenue[prefix_idx] + suffix_sums,
                **{name: itemsets[name].combine_chunks() for name in ("set", "grows")},
            }
            offsets = np.flatnonzero(np.diff(prefix_idx, prepend=-1, append=-2)).astype(
                np.int32
            )
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
