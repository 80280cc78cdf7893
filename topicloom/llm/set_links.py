"""Exact Jaccard similarity matching for a bounded number of sets, returning connected components instead of pairs."""

import numpy as np

# Maximum number of cells of the set-by-element incidence matrix held in memory at once.
_MATRIX_CELLS = 1 << 22


def cluster_similar_sets(
    elements: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are adjacent if ``100 * intersection >= percent * union``. ``elements`` holds the concatenated sets.
    """
    intersections = _intersection_sizes(elements, sizes)
    adjacency = (100 + percent) * intersections >= percent * (sizes[:, None] + sizes)
    labels = np.arange(len(sizes), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Elements that occur in only one set are excluded from the matrix.
    """
    order = elements.argsort()
    equals_next = np.diff(elements[order]) == 0
    is_repeat = np.append(False, equals_next)
    is_shared = is_repeat | np.append(equals_next, False)
    col_indices = np.cumsum(~is_repeat[is_shared]) - 1
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]

    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = col_indices.max(initial=-1) + 1
    block_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, block_width):
        block = slice(*col_indices.searchsorted([start, start + block_width]))
        matrix = np.zeros((len(sizes), min(block_width, n_columns - start)), np.float32)
        matrix[row_indices[block], col_indices[block] - start] = 1
        intersections += matrix @ matrix.T
    np.fill_diagonal(intersections, sizes)
    return intersections
