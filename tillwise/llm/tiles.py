"""Compute one tile of the Jaccard similarity join: filter group pairs, expand to member pairs, and verify them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.words import sizes_to_offsets, concat_ranges

_MATRIX_COLUMNS = 4096


def make_tile_join(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Build a join that returns each matched member's matching row count and ``root``, its component's minimum."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(pc.array_sort_indices(tile["member"].combine_chunks()))
        sides = [
            np.flatnonzero(pc.equal(tile["part"], tile[side]).to_numpy())
            for side in ("low", "high")
        ]
        adjacency = np.zeros((tile.num_rows, tile.num_rows), bool)
        adjacency[np.ix_(*sides)] = _match_matrix(
            *(tile.take(side) for side in sides), percent
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = adjacency @ tile["weight"].to_numpy()
        columns = {
            "member": tile["member"],
            "root": tile["member"].take(_find_component_roots(adjacency)),
            "links": link_counts,
        }
        return pa.table(columns).filter(link_counts > 0)

    return join_tile


def _match_matrix(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Return a boolean matrix of matching members. Pairs sharing an ``earlier_homes`` bucket are handled there."""
    (left_groups, left_group_idx), (right_groups, right_group_idx) = _group_members(
        left
    ), _group_members(right)
    prefixes = (
        _flatten_lists(side["shared"], side["prefix_size"])
        for side in (left_groups, right_groups)
    )
    earlier_buckets = (
        _flatten_lists(side["earlier_homes"]) for side in (left_groups, right_groups)
    )
    max_overlap = np.minimum.outer(
        left_groups["num_shared"].to_numpy(), right_groups["num_shared"].to_numpy()
    )
    group_pairs = _meets_jaccard_threshold(
        max_overlap, left_groups, right_groups, percent
    )
    group_pairs &= (_intersection_sizes(*prefixes) > 0) & (
        _intersection_sizes(*earlier_buckets) == 0
    )

    pairs = group_pairs[np.ix_(left_group_idx, right_group_idx)]
    rows = np.flatnonzero(pairs.any(axis=1))
    columns = np.flatnonzero(pairs.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    overlap = _intersection_sizes(
        _flatten_lists(left["shared"]), _flatten_lists(right["shared"])
    )
    pairs[np.ix_(rows, columns)] &= _meets_jaccard_threshold(
        overlap, left, right, percent
    )
    return pairs


def _group_members(members: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one representative row per group, and each member's group index."""
    _, first_idx, group_idx = np.unique(
        members["group"].to_numpy(), return_index=True, return_inverse=True
    )
    return members.take(first_idx), group_idx


def _meets_jaccard_threshold(
    overlap: np.ndarray, left: pa.Table, right: pa.Table, percent: int
) -> np.ndarray:
    sizes = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    return (100 + percent) * overlap.astype(np.int64) >= percent * sizes


def _flatten_lists(
    lists: pa.ChunkedArray, limits: pa.ChunkedArray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-list sizes, optionally truncating each list to its entry in ``limits``."""
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    if limits is None:
        return values, sizes
    return (
        values[concat_ranges(sizes_to_offsets(sizes)[:-1], limits.to_numpy())],
        limits.to_numpy(),
    )


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    common = np.intersect1d(left[0], right[0])
    overlap = np.zeros((len(left[1]), len(right[1])), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        columns = common[start : start + _MATRIX_COLUMNS]
        overlap += (
            _incidence_matrix(*left, columns) @ _incidence_matrix(*right, columns).T
        ).astype(np.int64)
    return overlap


def _incidence_matrix(
    values: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range_idx = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
    column_idx = np.searchsorted(columns, values[in_range_idx])
    is_match = columns[column_idx] == values[in_range_idx]
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[
        np.searchsorted(np.cumsum(sizes), in_range_idx[is_match], "right"),
        column_idx[is_match],
    ] = 1
    return matrix


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        root = frontier[0]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
