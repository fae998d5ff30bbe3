"""Detect communities in a small subgraph using the Louvain method with random restarts."""

import numpy as np

_NUM_RESTARTS = 16
_TOLERANCE = 1e-12


def find_best_partition(weights: np.ndarray, volume: int) -> np.ndarray:
    """Label each node with the lowest node index in its community.

    Communities are connected, and merging any two does not increase modularity.

    Args:
        weights: symmetric weighted adjacency matrix, with each node's internal weight on the diagonal.
        volume: the total degree of the full graph.
    """
    degree_fractions = weights.sum(axis=1) / volume
    modularity_matrix = weights / volume - np.outer(degree_fractions, degree_fractions)
    rng = np.random.default_rng(0)
    num_nodes = len(weights)
    initial_labels = [
        np.arange(num_nodes),
        *(
            rng.integers(2 + i % 4, size=num_nodes) % num_nodes
            for i in range(_NUM_RESTARTS - 1)
        ),
    ]
    partitions = [
        _refine_partition(modularity_matrix, weights > 0, labels, rng)
        for labels in initial_labels[: 4 ** min(num_nodes - 1, 2)]
    ]
    return max(
        partitions,
        key=lambda labels: round(
            modularity_matrix[labels[:, None] == labels].sum(), 12
        ),
    )


def _refine_partition(
    modularity_matrix: np.ndarray,
    adjacency: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move nodes, split disconnected communities and merge communities until convergence."""
    while True:
        labels = _split_disconnected(
            adjacency, _move_nodes(modularity_matrix, labels, rng)
        )
        unique_labels, community_idx = np.unique(labels, return_inverse=True)
        membership = (labels[:, None] == unique_labels).astype(float)
        merged_labels = _move_nodes(
            membership.T @ modularity_matrix @ membership,
            np.arange(len(unique_labels)),
            rng,
        )
        if len(set(merged_labels)) == len(unique_labels):
            return labels
        labels = merged_labels[community_idx]


def _move_nodes(
    modularity_matrix: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each node to the existing or new community with the highest modularity gain, until no node moves."""
    labels, has_moved = labels.copy(), True
    while has_moved:
        has_moved = False
        for node in rng.permutation(len(labels)):
            gains = np.bincount(labels, modularity_matrix[node], len(labels))
            gains[labels[node]] -= modularity_matrix[node, node]
            if gains.max() > gains[labels[node]] + _TOLERANCE:
                labels[node], has_moved = gains.argmax(), True
    return labels


def _split_disconnected(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    internal_edges = adjacency & (labels[:, None] == labels)
    component_ids = np.arange(len(labels))
    while (
        component_ids
        > (
            propagated_ids := np.where(
                internal_edges, component_ids, component_ids[:, None]
            ).min(axis=1)
        )
    ).any():
        component_ids = np.minimum(component_ids, propagated_ids)
    return component_ids
