"""Sets of linked nodes within one block of rows, as an array of roots."""

from __future__ import annotations

import numpy as np


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in ``root``, where every entry points at a smaller or equal index."""
    while a.size:
        a, b = find_roots(root, a), find_roots(root, b)
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(root, a, b)


def find_roots(root: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node."""
    found = root[nodes]
    while (found != (up := root[found])).any():
        found = up
    return found
