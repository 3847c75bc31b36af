"""A HAT-trie (Askitis and Sinha, 2007) that counts n-grams of word ids in batches.

N-grams are counted in small hash tables, the *containers*, which form the leaves of a word trie. Each edge of a node
covers a range of ids for the next word. A full container *bursts*: its range is split, and any word that begins many of
its n-grams gets its own node. The trie is therefore deep only under frequent words, and growing it rehashes only the
full containers.
"""

import numpy as np

from anchorline.llm.arrays import splitmix64, run_offsets

DEPTH = 3
WORD_BITS = 21
WORD_IDS = 1 << WORD_BITS
CONTAINER_SLOTS = 1 << 13

_MAX_PROBES = 16


def pack_keys(ids: np.ndarray) -> np.ndarray:
    """Pack each column of ``DEPTH`` word ids into one key, preserving order. Id 0 means no word."""
    keys = np.zeros(ids.shape[1], np.int64)
    for row in ids:
        keys <<= WORD_BITS
        keys |= row
    return keys


def unpack_word_id(keys: np.ndarray, depth: int) -> np.ndarray:
    """Extract the word id at zero-based position ``depth`` from each key."""
    return keys >> WORD_BITS * (DEPTH - 1 - depth) & WORD_IDS - 1


class HatTrie:
    """Counts keys in containers of ``slots`` entries each. ``slots`` must be a power of two."""

    def __init__(self, slots: int = CONTAINER_SLOTS):
        self._slots = slots
        self._depths = [0]
        # Sorted edges of all nodes, each packed as (node, first word id). A child is a container index or ~node.
        self._edges, self._children = np.zeros((2, 1), np.int64)
        # Containers are stored contiguously. Key 0 marks an empty slot.
        self._keys = np.zeros(slots, np.int64)
        self._counts = np.zeros(slots, np.int64)

    @property
    def nbytes(self) -> int:
        """Memory used by the containers, in bytes."""
        return self._keys.nbytes + self._counts.nbytes

    def add(self, keys: np.ndarray) -> None:
        """Increment the count once for each element of ``keys``."""
        # Sorted keys access one container at a time, which improves cache locality.
        keys, counts = np.unique(keys, return_counts=True)
        while True:
            edges = self._descend(keys)
            overflow = self._insert(keys, counts, self._children[edges])
            if not len(overflow):
                return
            overflow = overflow[np.argsort(edges[overflow])]
            keys, counts = self._burst(
                keys[overflow], counts[overflow], edges[overflow]
            )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of all n-grams, one column per n-gram, and their counts."""
        occupied = np.flatnonzero(self._keys != 0)
        keys = self._keys[occupied]
        ids = np.empty((DEPTH, len(occupied)), np.int32)
        for depth in range(DEPTH):
            ids[depth] = unpack_word_id(keys, depth)
        return ids, self._counts[occupied]

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the edge that leads to each key's container."""
        edges = np.searchsorted(self._edges, unpack_word_id(keys, 0), "right") - 1
        for depth in range(1, DEPTH):
            at_inner_node = np.flatnonzero(self._children[edges] < 0)
            search_keys = ~self._children[
                edges[at_inner_node]
            ] << WORD_BITS | unpack_word_id(keys[at_inner_node], depth)
            edges[at_inner_node] = (
                np.searchsorted(self._edges, search_keys, "right") - 1
            )
        return edges

    def _insert(
        self, keys: np.ndarray, counts: np.ndarray, containers: np.ndarray
    ) -> np.ndarray:
        """Add the counts of distinct keys using quadratic probing, and return the indices of keys that did not fit."""
        mask = self._slots - 1
        pending = np.arange(len(keys))
        slots = containers * self._slots | splitmix64(keys).view(np.int64) & mask
        for step in range(1, _MAX_PROBES + 1):
            free = np.flatnonzero(self._keys[slots] == 0)
            self._keys[slots[free]] = keys[free]
            is_inserted = self._keys[slots] == keys
            inserted = np.flatnonzero(is_inserted)
            collided = np.flatnonzero(~is_inserted)
            self._counts[slots[inserted]] += counts[pending[inserted]]
            keys = keys[collided]
            pending = pending[collided]
            slots = slots[collided]
            slots = slots & ~mask | (slots + step) & mask
        return pending

    def _burst(
        self, keys: np.ndarray, counts: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the sorted ``edges`` whose containers overflowed. Return the overflow and evicted entries to reinsert."""
        offsets = run_offsets(edges)
        full_edges = edges[offsets[:-1]]
        evicted_keys, evicted_counts = self._empty(self._children[full_edges])
        splits = [
            self._divide(*args)
            for args in zip(full_edges, evicted_keys, np.split(keys, offsets[1:-1]))
        ]
        new_edges, is_node = map(np.concatenate, zip(*splits))

        children = np.empty_like(new_edges)
        children[is_node] = ~(len(self._depths) + np.arange(is_node.sum()))
        self._depths += [
            self._depths[parent] + 1 for parent in new_edges[is_node] >> WORD_BITS
        ]
        containers = self._containers(
            len(new_edges), reusing=self._children[full_edges]
        )
        children[~is_node] = containers[~is_node]
        all_edges = np.concatenate(
            [
                np.delete(self._edges, full_edges),
                new_edges,
                ~children[is_node] << WORD_BITS,
            ]
        )
        order = np.argsort(all_edges)
        self._edges = all_edges[order]
        self._children = np.concatenate(
            [np.delete(self._children, full_edges), children, containers[is_node]]
        )[order]
        occupied = np.flatnonzero(evicted_keys != 0)
        return np.append(keys, evicted_keys.take(occupied)), np.append(
            counts, evicted_counts.take(occupied)
        )

    def _divide(
        self, edge: int, evicted_keys: np.ndarray, overflow_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges that replace a full edge, and a mask of the single-word edges that get their own node."""
        node, range_start = divmod(int(self._edges[edge]), WORD_IDS)
        range_stop = (
            self._edges[edge + 1] - node * WORD_IDS
            if edge + 1 < len(self._edges)
            else WORD_IDS
        )
        keys = np.append(evicted_keys.compress(evicted_keys != 0), overflow_keys)
        word_ids, key_counts = np.unique(
            unpack_word_id(keys, self._depths[node]), return_counts=True
        )
        target_size = min(self._slots // 2, (len(keys) + 1) // 2)
        hot_words = word_ids[key_counts > target_size]
        split_points = word_ids[
            run_offsets((np.cumsum(key_counts) - 1) // target_size)[1:-1]
        ]
        starts = np.unique(
            np.concatenate(
                [
                    [range_start],
                    split_points,
                    hot_words,
                    hot_words[hot_words + 1 < range_stop] + 1,
                ]
            )
        )
        return node * WORD_IDS + starts, np.isin(starts, hot_words)

    def _empty(self, containers: np.ndarray) -> list[np.ndarray]:
        """Clear the containers and return their previous keys and counts, one row per container."""
        tables = [
            column.reshape(-1, self._slots) for column in (self._keys, self._counts)
        ]
        contents = [table[containers] for table in tables]
        for table in tables:
            table[containers] = 0
        return contents

    def _containers(self, count: int, reusing: np.ndarray) -> np.ndarray:
        """Return the indices of ``count`` empty containers, allocating any needed beyond those in ``reusing``."""
        new_containers = len(self._keys) // self._slots + np.arange(
            count - len(reusing)
        )
        for column in (self._keys, self._counts):
            column.resize(
                len(column) + len(new_containers) * self._slots, refcheck=False
            )
        return np.append(reusing, new_containers)
