"""Minimum-cost bipartite matching between the topics of two models."""

import math
from collections.abc import Sequence

# Costs are rounded to this many decimal places before comparison.
_DECIMALS = 12


def solve_linear_assignment(costs: Sequence[Sequence[float]]) -> list[tuple[int, int]]:
    """Return the (row, column) pairs of a minimum-cost matching that covers the smaller dimension.

    Ties are broken by the lexicographic order of the column indices, listed by row. The tie-breaker is encoded in the
    low-order digits of exact integer costs, which the Hungarian algorithm then minimizes.
    """
    num_rows = len(costs)
    num_cols = len(costs[0]) if len(costs) else 0
    size = max(num_rows, num_cols)

    def encode_cost(row: int, col: int) -> int:
        cost = (
            round(float(costs[row][col]) * 10**_DECIMALS)
            if row < num_rows and col < num_cols
            else 0
        )
        return cost * size**size + col * size ** (size - 1 - row)

    col_to_row = _hungarian(
        [[encode_cost(row, col) for col in range(size)] for row in range(size)]
    )
    return sorted(
        (row, col)
        for col, row in enumerate(col_to_row)
        if row < num_rows and col < num_cols
    )


def _hungarian(costs: list[list[int]]) -> list[int]:
    """Return the row assigned to each column of a square matrix, adding each row via a shortest augmenting path."""
    size = len(costs)
    row_potential = [0] * size
    col_potential = [0] * (size + 1)
    col_to_row = [-1] * (size + 1)
    for new_row in range(size):
        col, col_to_row[size] = size, new_row
        slack, predecessor = dict.fromkeys(range(size), math.inf), {}
        visited = [col]
        while col_to_row[col] != -1:
            row = col_to_row[col]
            for other_col in slack:
                reduced_cost = (
                    costs[row][other_col]
                    - row_potential[row]
                    - col_potential[other_col]
                )
                if reduced_cost < slack[other_col]:
                    slack[other_col], predecessor[other_col] = reduced_cost, col
            col = min(slack, key=slack.get)
            delta = slack.pop(col)
            for other_col in visited:
                row_potential[col_to_row[other_col]] += delta
                col_potential[other_col] -= delta
            slack = {other_col: value - delta for other_col, value in slack.items()}
            visited.append(col)
        while col != size:
            col_to_row[col] = col_to_row[predecessor[col]]
            col = predecessor[col]
    return col_to_row[:size]
