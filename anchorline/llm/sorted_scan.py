"""Find word pairs at edit distance 1 in sorted lists, using dynamic programming over common prefixes.

Each word is a query that scans the candidates after it in its list. It stores one row of the edit distance matrix per
candidate character, restricted to the three-cell diagonal band because all other cells exceed one edit. The next
candidate reuses the rows for its longest common prefix (LCP) with the current one. Once a whole row exceeds one edit,
all candidates with that prefix are pruned.

The scan is vectorized: all queries advance together, one character per step, so each step is a few array operations.
"""

from collections.abc import Sequence

import numpy as np

from anchorline.llm.arrays import lengths_to_offsets, ranges

_DISTANCE_CAP = 2
_LIST_START_MARKER = -1


def one_edit_pairs(words: Sequence[str], list_starts: np.ndarray) -> np.ndarray:
    """Return the indices of words that differ by one inserted, deleted or substituted code point, one column per pair.

    ``words`` is a concatenation of sorted lists of distinct words. Only words in the same list are compared.
    """
    lengths = np.array([len(word) for word in words], np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.frombuffer(
        ("".join(words) + "\0" * 4).encode("utf-32-le"), np.uint32
    )
    lcp = _common_prefix_lengths(code_points, starts, lengths)
    lcp[list_starts] = _LIST_START_MARKER
    next_smaller_lcp = _next_smaller(lcp)

    # Cell b of row d is the edit distance between the candidate's first d characters and the query's first d + b - 1.
    row_offsets = lengths_to_offsets(lengths + 3)
    dp_rows = np.empty((3, row_offsets[-1]), np.int8)
    dp_rows[:, row_offsets[:-1]] = [[_DISTANCE_CAP], [0], [1]]

    queries = np.flatnonzero(lcp[1:] != _LIST_START_MARKER)
    candidates, depth, pairs = (
        queries + 1,
        np.zeros_like(queries),
        [np.zeros((2, 0), np.int64)],
    )
    while len(queries):
        row = dp_rows.take(row_offsets[queries] + depth, axis=1)
        last_cell = lengths[queries] - depth + 1
        is_exhausted = depth == lengths[candidates]
        comparable = np.flatnonzero(is_exhausted & (last_cell < 3))
        matches = comparable[row[last_cell[comparable], comparable] < _DISTANCE_CAP]
        pairs.append(np.stack([queries[matches], candidates[matches]]))

        query_chars = code_points[starts[queries] + depth + np.arange(-1, 2)[:, None]]
        row = _next_row(
            row, query_chars != code_points[starts[candidates] + depth], last_cell
        )
        dp_rows[:, row_offsets[queries] + depth + 1] = row

        should_advance = is_exhausted | (row.min(axis=0) >= _DISTANCE_CAP)
        candidates, skipping = candidates + should_advance, np.flatnonzero(
            should_advance
        )
        while len(skipping := skipping[lcp[candidates[skipping]] > depth[skipping]]):
            candidates[skipping] = next_smaller_lcp[candidates[skipping]]
        depth = np.where(should_advance, lcp[candidates], depth + 1)
        queries, candidates, depth = (
            values[depth != _LIST_START_MARKER]
            for values in (queries, candidates, depth)
        )
    return np.concatenate(pairs, axis=1)


def _next_row(
    row: np.ndarray, is_mismatch: np.ndarray, last_cell: np.ndarray
) -> np.ndarray:
    """Compute the next row of the banded matrix. Cells past the end of the query are set to the distance cap."""
    new_row = row + is_mismatch
    np.minimum(new_row[:2], row[1:] + 1, out=new_row[:2])
    for cell in (1, 2):
        np.minimum(new_row[cell], new_row[cell - 1] + 1, out=new_row[cell])
    return np.where(
        np.arange(3)[:, None] < last_cell,
        np.minimum(new_row, _DISTANCE_CAP),
        _DISTANCE_CAP,
    )


def _common_prefix_lengths(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each word with the previous one, plus a trailing sentinel that ends the last list."""
    lcp = np.minimum(lengths[1:], lengths[:-1])
    word_idx = np.repeat(np.arange(len(lcp)), lcp)
    char_idx = ranges(np.zeros_like(lcp), lcp)
    is_mismatch = (
        code_points[starts[word_idx] + char_idx]
        != code_points[starts[word_idx + 1] + char_idx]
    )
    np.minimum.at(lcp, word_idx[is_mismatch], char_idx[is_mismatch])
    return np.concatenate([[_LIST_START_MARKER], lcp, [_LIST_START_MARKER]])


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each position, or the last index if there is none."""
    result = [len(values) - 1] * len(values)
    stack = []
    for position, value in enumerate(values.tolist()):
        while stack and stack[-1][1] > value:
            result[stack.pop()[0]] = position
        stack.append((position, value))
    return np.array(result)
