"""Task-level decontamination logic: select seeds, look them up in texts, and run local alignment around the hits."""

import itertools
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from anchorline.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from anchorline.llm.units import Terms

MATCH, MISMATCH, GAP = 2, -1, -1
# Word offsets of each spaced seed. A seed's hash depends only on its words, so seeds can match across shapes.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, score int, similarity double, end_word bigint"
)

_PART_WORDS, _PART_STEP = 128, 64
_ALIGNMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for treating a passage as a copy of an item.

    The alignment score must reach ``similarity`` times the score of an exact copy. This threshold is clamped between
    the scores of ``least_words`` and ``sure_words`` matching words, and never exceeds the score of an exact copy.

    A word triple is selected as a seed if the product of its word frequencies is at most ``seed_chance``. The rarer
    half of an item's triples are always selected, and an item of one or two words is used whole as its seed.
    """

    similarity: float = 0.4
    sure_words: int = 13
    least_words: int = 6
    seed_chance: float = 1e-7

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.similarity * item_lengths, self.least_words, self.sure_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


class HashSet:
    """Sorted distinct hashes, with a prefilter on their leading bits that rejects most non-members without a search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._shift = 60 - len(hashes).bit_length()
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and their indices within the set."""
        candidates = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_member = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_member], set_indices[is_member]


class SeedIndex:
    """An inverted index of the seeds in a block of items.

    Long items are split into overlapping parts. Each hit is first aligned against its part only, which keeps false
    positives cheap. The whole item is aligned only where a part reaches the score threshold.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        words: np.ndarray,
        first: np.ndarray,
        frequencies: np.ndarray,
        criteria: MatchCriteria,
    ):
        self.words = words
        self.item_starts = first[:-1]
        self.item_lengths = np.diff(first)
        encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
        self.ids = encoded_ids.dictionary
        self.item_ids = encoded_ids.indices.to_numpy()
        part_counts = (
            np.maximum(-(-(self.item_lengths - _PART_WORDS) // _PART_STEP), 0) + 1
        )
        self.items = np.repeat(np.arange(len(part_counts)), part_counts)
        self.needed = criteria.needed_scores(self.item_lengths[self.items])
        self.starts = first[self.items] + _PART_STEP * ranges(
            np.zeros_like(part_counts), part_counts
        )
        self.lengths = np.minimum(first[self.items + 1] - self.starts, _PART_WORDS)

        self.shapes = select_seed_shapes(self.lengths)
        seeds_by_shape = [
            self._seeds_of(shape, frequencies, criteria.seed_chance)
            for shape in self.shapes
        ]
        hashes, part_idx, offset = map(np.concatenate, zip(*seeds_by_shape))
        order = np.argsort(hashes)
        self.seed_parts = part_idx[order]
        self.seed_offsets = offset[order]
        self.first_seed = run_offsets(hashes[order])
        self.seeds = HashSet(hashes[order][self.first_seed[:-1]])

    def seeds_by_item(self) -> pa.Array:
        """Return the list of seed hashes for each item."""
        hashes = np.repeat(self.seeds.hashes, np.diff(self.first_seed))
        return _group_hashes_by_row(
            hashes, self.items[self.seed_parts], len(self.item_lengths)
        )

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best alignment for each (document, item) pair in ``batch`` that reaches the score threshold."""
        terms = Terms(batch["text"])
        words = terms.hashes()
        text_idx, part_idx, origin = np.concatenate(
            [self._hits(words, terms.first, shape) for shape in self.shapes], axis=1
        )
        part_hits = text_idx, part_idx, origin, self.starts, self.lengths
        text_idx, part_idx, score, end = self._align(words, terms.first, *part_hits)

        text_idx, part_idx, end = (
            values[score >= self.needed[part_idx]]
            for values in (text_idx, part_idx, end)
        )
        origin = (
            end
            - self.lengths[part_idx]
            - (self.starts[part_idx] - self.item_starts[self.items[part_idx]])
        )
        item_hits = (
            text_idx,
            self.items[part_idx],
            origin,
            self.item_starts,
            self.item_lengths,
        )
        text_idx, item_idx, score, end = self._align(words, terms.first, *item_hits)

        order = np.lexsort([end, -score, self.item_ids[item_idx], text_idx])
        best = order[run_offsets(text_idx[order], self.item_ids[item_idx[order]])[:-1]]
        columns = {
            "doc_id": batch["doc_id"].take(text_idx[best]),
            "item_id": self.ids.take(self.item_ids[item_idx[best]]),
            "score": score[best].astype(np.int32),
            "similarity": score[best] / (MATCH * self.item_lengths[item_idx[best]]),
            "end_word": end[best],
        }
        return pa.record_batch(columns)

    def _seeds_of(
        self, shape: tuple[int, ...], frequencies: np.ndarray, max_prob: float
    ) -> tuple[np.ndarray, ...]:
        """Return the hash, part index and offset within the part of each seed with this shape."""
        counts = (
            np.maximum(self.lengths - shape[-1], 0)
            if shape in SEED_SHAPES
            else 1 * (self.lengths == len(shape))
        )
        positions = ranges(self.starts, counts)
        part_idx = np.repeat(np.arange(len(counts)), counts)
        prob = frequencies[positions[:, None] + shape].prod(axis=1)
        offset = positions - self.starts[part_idx]
        is_seed = prob <= max_prob
        is_seed[np.lexsort([prob, part_idx])[2 * offset < counts[part_idx]]] = True
        return (
            _seed_hashes(self.words, shape)[positions[is_seed]],
            part_idx[is_seed],
            offset[is_seed],
        )

    def _hits(
        self, words: np.ndarray, first: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Find seed hits in ``words``. Each column holds a text index, a part index and the part's implied start."""
        position, seed_idx = self.seeds.find(_seed_hashes(words, shape))
        counts = self.first_seed[seed_idx + 1] - self.first_seed[seed_idx]
        position = np.repeat(position, counts)
        seed_idx = ranges(self.first_seed[seed_idx], counts)
        text_idx = np.searchsorted(first, position, "right") - 1
        hits = np.stack(
            [
                text_idx,
                self.seed_parts[seed_idx],
                position - first[text_idx] - self.seed_offsets[seed_idx],
            ]
        )
        return hits[:, position + shape[-1] < first[text_idx + 1]]

    def _align(
        self,
        words: np.ndarray,
        first: np.ndarray,
        text_idx: np.ndarray,
        query_idx: np.ndarray,
        origin: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Align each part or item in ``query_idx`` against a passage of its text around ``origin``.

        Hits with nearby origins share a passage. Returns the text index, query index, score and end for each passage.
        """
        length, text_idx, query_idx, tile = np.unique(
            [lengths[query_idx], text_idx, query_idx, origin // lengths[query_idx]],
            axis=1,
        )
        start, stop = np.clip(
            first[text_idx] + np.stack([tile - 1, tile + 3]) * length,
            first[text_idx],
            first[text_idx + 1],
        )
        score, end = np.zeros((2, len(query_idx)), np.int64)
        # Passages are padded to the longest in their batch, so keep batches small and group them by similar length.
        batch_offsets = run_offsets(
            lengths_to_offsets(length)[:-1] // _ALIGNMENT_BATCH_SIZE,
            np.frexp(length)[1],
        )
        for batch in itertools.starmap(slice, itertools.pairwise(batch_offsets)):
            queries = _pad_rows(
                self.words, starts[query_idx[batch]], length[batch], filler=0
            )
            score[batch], end[batch] = smith_waterman(
                queries,
                _pad_rows(words, start[batch], stop[batch] - start[batch], filler=1),
            )
        return text_idx, query_idx, score, end + start - first[text_idx]


def select_seed_shapes(item_lengths: Container[int]) -> list[tuple[int, ...]]:
    """Return the seed shapes to search for. Items shorter than three words need a shape of their own length."""
    return [
        *SEED_SHAPES,
        *(tuple(range(length)) for length in (1, 2) if length in item_lengths),
    ]


def find_candidate_seeds(
    texts: pa.Array,
    shapes: Sequence[tuple[int, ...]],
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> pa.Array:
    """Hash the words of each text in the given ``shapes``, and return the hashes that pass ``seed_filter`` per text."""
    terms, candidates = Terms(texts), []
    words = terms.hashes()
    for shape in shapes:
        hashes = _seed_hashes(words, shape)
        position = np.flatnonzero(seed_filter(hashes))
        text_idx = np.searchsorted(terms.first, position, "right") - 1
        in_bounds = position + shape[-1] < terms.first[text_idx + 1]
        candidates.append((hashes[position[in_bounds]], text_idx[in_bounds]))
    return _group_hashes_by_row(*map(np.concatenate, zip(*candidates)), len(texts))


def _group_hashes_by_row(
    hashes: np.ndarray, row_idx: np.ndarray, n_rows: int
) -> pa.Array:
    return to_list_array(
        hashes[np.argsort(row_idx)].view(np.int64),
        lengths_to_offsets(np.bincount(row_idx, minlength=n_rows)),
    )


def _seed_hashes(words: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Hash the words at the offsets in ``shape``, for every start position where the whole shape fits."""
    hashes = np.zeros(max(len(words) - shape[-1], 0), np.uint64)
    for offset, factor in zip(shape, splitmix64(np.arange(len(shape))) | 1):
        hashes += words[offset : offset + len(hashes)] * factor
    return hashes


def smith_waterman(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align ``items`` with ``passages`` row by row, returning each best local score and its end in the passage."""
    dp_row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best_scores = dp_row.copy()
    gap_penalties = GAP * np.arange(dp_row.shape[1], dtype=np.int32)
    for word in items.T:
        match_scores = np.where(
            passages == word[:, None], np.int32(MATCH), np.int32(MISMATCH)
        )
        dp_row[:, 1:] = np.maximum(
            np.maximum(dp_row[:, :-1] + match_scores, dp_row[:, 1:] + GAP), 0
        )
        dp_row = np.maximum.accumulate(dp_row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_scores, dp_row, out=best_scores)
    return best_scores.max(axis=1), best_scores.argmax(axis=1)


def _pad_rows(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int
) -> np.ndarray:
    rows = np.full((len(starts), lengths.max()), filler, values.dtype)
    rows[np.arange(lengths.max()) < lengths[:, None]] = values[ranges(starts, lengths)]
    return rows
