"""Reduce each task's edges to a spanning forest before the shuffle."""

import numpy as np


def build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]
