"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with the lexicon's trie.

Each word has an automaton, stored as one bit vector per edit distance: bit ``i`` is set if the current trie prefix is
within that distance of the word's first ``i`` letters. All automata traverse the trie together, and each is pruned from
a branch as soon as it has no active states. Transposing two adjacent letters counts as one edit.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_EDITS = 2
# Maximum term length that still fits in a 64-bit vector after allowing for edits.
MAX_TERM_LETTERS = 63 - MAX_EDITS


class Matches(NamedTuple):
    """The index of each word's closest term (-1 if none) and its edit distance. Ties go to the first term."""

    terms: np.ndarray
    edits: np.ndarray


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int = -1
    budget: int = 0  # Maximum edit distance allowed by any term at or below this node.


def match_words(words: pa.Array, terms: list[str], edit_budgets: list[int]) -> Matches:
    """Match each word to its closest term, allowing each term the edit distance given in ``edit_budgets``."""
    matches = Matches(np.full(len(words), -1), np.full(len(words), MAX_EDITS + 1))
    if not terms:
        return matches
    if max(map(len, terms)) > MAX_TERM_LETTERS or max(edit_budgets) > MAX_EDITS:
        raise ValueError(
            f"a term may have up to {MAX_TERM_LETTERS} letters and {MAX_EDITS} edits"
        )
    max_length = max(
        len(term) + budget for term, budget in zip(terms, edit_budgets, strict=True)
    )
    lengths = pc.utf8_length(words).to_numpy()
    candidates = np.flatnonzero(lengths <= max_length)
    mask_dtype = np.min_scalar_type(1 << max_length)
    accept_masks = (1 << lengths[candidates].astype(np.uint64)).astype(mask_dtype)
    letter_masks = _build_letter_masks(
        words.take(candidates), lengths[candidates], set("".join(terms)), mask_dtype
    )

    root = _build_trie(terms, edit_budgets)
    length_masks = accept_masks | (accept_masks - 1)
    initial_states = np.stack(
        [length_masks & ((2 << edits) - 1) for edits in range(root.budget + 1)]
    )
    stack = [
        (
            root,
            np.arange(len(candidates)),
            initial_states,
            np.zeros_like(initial_states),
        )
    ]
    while stack:
        node, active, states, transpositions = stack.pop()
        if node.term >= 0:
            accepted = (
                states[: edit_budgets[node.term] + 1] & accept_masks[active]
            ) != 0
            is_match = accepted.any(axis=0)
            _update_best_matches(
                matches,
                candidates[active[is_match]],
                node.term,
                accepted[:, is_match].argmax(axis=0),
            )
        for letter, child in node.children.items():
            n_rows = child.budget + 1
            next_states, next_transpositions = _advance(
                states[:n_rows], transpositions[:n_rows], letter_masks[letter][active]
            )
            next_states &= length_masks[active]
            remaining = np.flatnonzero(next_states[-1])
            if len(remaining):
                stack.append(
                    (
                        child,
                        active[remaining],
                        next_states.take(remaining, axis=1),
                        next_transpositions.take(remaining, axis=1),
                    )
                )
    return matches


def _advance(
    states: np.ndarray, transpositions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one letter, whose positions in each word are given by ``mask``.

    Return the next states and the transpositions that this letter may start.
    """
    next_states = (states << 1) & mask
    for edits in range(1, len(states)):
        prev_row = states[edits - 1]
        next_states[edits] |= (
            prev_row
            | ((prev_row | next_states[edits - 1]) << 1)
            | (transpositions[edits - 1] & (mask << 1))
        )
    return next_states, (states << 2) & mask


def _update_best_matches(
    matches: Matches, word_indices: np.ndarray, term_idx: int, edits: np.ndarray
) -> None:
    is_better = (edits < matches.edits[word_indices]) | (
        (edits == matches.edits[word_indices])
        & (term_idx < matches.terms[word_indices])
    )
    matches.terms[word_indices[is_better]], matches.edits[word_indices[is_better]] = (
        term_idx,
        edits[is_better],
    )


def _build_letter_masks(
    words: pa.Array, lengths: np.ndarray, letters: set[str], dtype: np.dtype
) -> dict[str, np.ndarray]:
    """Build a bitmask per letter and word, with bit ``i`` set if the letter occurs at 1-based position ``i``."""
    code_points = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    position_bits = (
        1
        << (
            np.arange(1, len(code_points) + 1)
            - (np.cumsum(lengths) - lengths)[word_indices]
        )
    ).astype(dtype)
    masks = {letter: np.zeros(len(lengths), dtype) for letter in letters}
    for letter, mask in masks.items():
        positions = np.flatnonzero(code_points == ord(letter))
        np.add.at(mask, word_indices[positions], position_bits[positions])
    return masks


def _build_trie(terms: list[str], edit_budgets: list[int]) -> _Node:
    root = _Node(budget=max(edit_budgets))
    for term_idx, (term, budget) in reversed(
        list(enumerate(zip(terms, edit_budgets, strict=True)))
    ):
        node = root
        for letter in term:
            node = node.children.setdefault(letter, _Node())
            node.budget = max(node.budget, budget)
        node.term = term_idx
    return root
