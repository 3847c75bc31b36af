"""Sorted runs of phrase counts, used as the spill format and as the input and output of merges.

Word ids are local to a task, so each run carries its own vocabulary, sorted in byte order, with ids assigned by rank.
All runs therefore share the same phrase ordering, and merging compares text rather than hashes.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from anchorline.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from anchorline.llm.hat_trie import DEPTH, WORD_IDS, pack_keys


class Run(NamedTuple):
    """Sorted distinct phrases and their ``counts``. Each ``ids`` column is a phrase of ``words``, padded with ``""``."""

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, ids: np.ndarray, counts: np.ndarray, in_runs: bool = False
    ) -> "Run":
        """Sort words and phrases into a run. Set ``in_runs`` if the phrases form sorted runs that only need merging."""
        encoded = words.dictionary_encode()
        word_order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.empty(len(word_order), np.int32)
        ranks[word_order] = np.arange(len(word_order))
        ids = ranks[encoded.indices.to_numpy()][ids]
        if len(ranks) <= WORD_IDS:
            phrase_order = np.argsort(
                pack_keys(ids), kind="mergesort" if in_runs else "quicksort"
            )
        else:
            phrase_order = np.lexsort(ids[::-1])
        return cls(
            encoded.dictionary.take(word_order),
            ids.take(phrase_order, axis=1),
            counts[phrase_order],
        )

    @classmethod
    def merge(cls, runs: Iterable["Run"]) -> "Run":
        """Merge runs into one, summing the counts of equal phrases."""
        words, ids, counts = zip(*runs)
        id_offsets = lengths_to_offsets([len(run_words) for run_words in words]).astype(
            np.int32
        )
        ids = np.concatenate(
            [
                run_ids.astype(np.int32) + offset
                for run_ids, offset in zip(ids, id_offsets)
            ],
            axis=1,
        )
        words, ids, counts = cls.of(
            pa.concat_arrays(words), ids, np.concatenate(counts), in_runs=True
        )
        group_offsets = run_offsets(*ids)
        return cls(
            words,
            ids.take(group_offsets[:-1], axis=1),
            np.diff(lengths_to_offsets(counts)[group_offsets]),
        )

    def split(self, partition_ids: np.ndarray) -> Iterator[tuple[int, "Run"]]:
        """Split by each phrase's partition id, yielding each id and a run that holds only the words it uses."""
        order = np.argsort(partition_ids, kind="stable")
        remapped_ids = np.empty(len(self.words), np.int32)
        for start, stop in itertools.pairwise(run_offsets(partition_ids[order])):
            rows = order[start:stop]
            ids = self.ids.take(rows, axis=1)
            is_used = np.zeros(len(self.words), bool)
            is_used[ids] = True
            used_ids = np.flatnonzero(is_used)
            remapped_ids[used_ids] = np.arange(len(used_ids))
            yield int(partition_ids[rows[0]]), Run(
                self.words.take(used_ids), remapped_ids[ids], self.counts[rows]
            )

    def to_bytes(self) -> bytes:
        """Serialize the run as a compressed Arrow IPC stream. Words must not contain a line feed."""
        downcast_arrays = (
            values.astype(np.min_scalar_type(values.max())).ravel()
            for values in (self.ids, self.counts)
        )
        words, ids, counts = (
            to_list_array(values, np.array([0, len(values)]))
            for values in (self.words, *downcast_arrays)
        )
        batch = pa.record_batch(
            [pc.binary_join(words, pa.scalar(b"\n")), ids, counts], self._fields
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: pa.Buffer) -> "Run":
        """Deserialize a run written by :meth:`to_bytes`."""
        batch = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        ids, counts = (batch[name].flatten().to_numpy() for name in ("ids", "counts"))
        return cls(
            pc.split_pattern(batch["words"], b"\n").flatten(),
            ids.reshape(DEPTH, -1),
            counts.astype(np.int64),
        )
