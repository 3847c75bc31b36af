"""Bin-pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces longer than a third of the capacity are paired greedily, at most two per sequence. The rest are packed with
best-fit decreasing. Pieces of equal length are interchangeable, so the plan for the whole corpus is computed from its
length histogram, whose size depends only on the capacity. Each piece is then assigned a position based on its rank
among pieces of the same length.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    struct,
)

from anchorline.llm.arrays import lengths_to_offsets, pack_binary_array, ranges
from anchorline.llm.frames import hash_bucket, settle, prepare_texts
from anchorline.llm.tokenizing import make_batch_encoder
from anchorline.sources.tables import create_small_df

CAPACITY = 2048
RANK_GROUP_SIZE = 256


class Run(NamedTuple):
    """Assigns ``count`` equal-length pieces, starting at ``first_rank``, to consecutive bins, ``per_bin`` in each."""

    length: int
    first_rank: int
    count: int
    first_bin: int
    per_bin: int
    first_offset: int


class _Bins:
    """Bin-packing state, stored as ranges of consecutive bins with the same layout."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.capacity = capacity
        self.waiting = dict(counts)
        self.runs: list[Run] = []
        self._opened = 0
        self._gaps: list[int] = []
        self._with_gap: dict[int, list[range]] = defaultdict(list)

    def open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def fill(
        self, bin_range: range, free_space: int, length: int, per_bin: int = 1
    ) -> int:
        """Assign ``per_bin`` pending pieces of ``length`` to each bin, and return the free space left per bin."""
        rank = self.counts[length] - self.waiting[length]
        count = per_bin * len(bin_range)
        self.runs.append(
            Run(
                length,
                rank,
                count,
                bin_range.start,
                per_bin,
                self.capacity - free_space,
            )
        )
        self.waiting[length] -= count
        return free_space - per_bin * length

    def offer(self, bin_range: range, free_space: int) -> None:
        if bin_range and free_space:
            if not self._with_gap[free_space]:
                bisect.insort(self._gaps, free_space)
            self._with_gap[free_space].append(bin_range)

    def tightest(self, length: int) -> tuple[range, int]:
        """Pop the best-fit bin range for ``length``, or open enough new bins for all pending pieces of that length."""
        index = bisect.bisect_left(self._gaps, length)
        if index == len(self._gaps):
            return (
                self.open(-(-self.waiting[length] // (self.capacity // length))),
                self.capacity,
            )
        free_space = self._gaps[index]
        if len(self._with_gap[free_space]) == 1:
            del self._gaps[index]
        return self._with_gap[free_space].pop(), free_space


def plan_bins(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Compute a bin-packing plan for ``counts[length]`` pieces of each length."""
    bins = _Bins(counts, capacity)
    _pair_large_pieces(
        bins, sorted(length for length in counts if 3 * length > capacity)
    )
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        while bins.waiting[length]:
            bin_range, free_space = bins.tightest(length)
            per_bin = min(free_space // length, bins.waiting[length])
            n_bins = bins.waiting[length] // per_bin
            bins.offer(
                bin_range[:n_bins],
                bins.fill(bin_range[:n_bins], free_space, length, per_bin),
            )
            bins.offer(bin_range[n_bins:], free_space)
    return bins.runs


def _pair_large_pieces(bins: _Bins, lengths: list[int]) -> None:
    """Repeatedly pair the longest pending piece with the longest one that fits. ``lengths`` must be ascending."""
    while lengths:
        longest = lengths[-1]
        n_fitting = bisect.bisect_right(lengths, bins.capacity - longest)
        if n_fitting == len(lengths) and bins.waiting[longest] == 1:
            n_fitting -= 1
        pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
        bin_range = bins.open(
            min(bins.waiting[length] // pair.count(length) for length in pair)
        )
        free_space = bins.capacity
        for length in pair:
            free_space = bins.fill(bin_range, free_space, length)
            if not bins.waiting[length]:
                lengths.remove(length)
        bins.offer(bin_range, free_space)


def split_into_pieces(
    documents: DataFrame, vocabulary: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split the result into pieces of ``capacity`` tokens.

    The shorter remainder comes first. Each piece has ``doc_id``, ``piece`` (0-based), ``start`` (its token offset in
    the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers in one binary value).

    A null or empty text yields one piece containing only ``eos_id``. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input returns no pieces.
    """
    encode = make_batch_encoder(documents.sparkSession, vocabulary, eos_id)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode(batches):
            counts = -(-np.diff(offsets) // capacity)
            piece_idx = ranges(np.zeros_like(counts), counts)
            stop = (
                np.repeat(np.diff(offsets) - (counts - 1) * capacity, counts)
                + piece_idx * capacity
            )
            length = np.minimum(stop, capacity)
            columns = [
                np.repeat(doc_ids, counts),
                piece_idx.astype(np.int32),
                stop - length,
                length,
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*columns, pack_binary_array(token_ids, lengths_to_offsets(length))],
                names,
            )

    return prepare_texts(documents).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences are filled contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as returned by :func:`split_into_pieces`. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are assigned
    in a deterministic order. Both new columns are null if the length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = settle(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(
        pieces.where(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    runs = [run._asdict() for run in plan_bins(counts, capacity)]
    plan = broadcast(create_small_df(spark, runs, dict.fromkeys(Run._fields, "bigint")))

    ranked = _rank_within_length(
        pieces.select("doc_id", "piece", "length", struct("*").alias("row")), counts
    )
    rank_in_run = ranked["rank"] - plan["first_rank"]
    assigned = ranked.join(
        plan,
        [
            ranked["length"] == plan["length"],
            rank_in_run >= 0,
            rank_in_run < plan["count"],
        ],
        "left",
    )
    return assigned.select(
        "row.*",
        expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        (col("first_offset") + rank_in_run % col("per_bin") * plan["length"]).alias(
            "offset"
        ),
    )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` within each length. Lengths are hashed into groups by frequency to avoid skew."""
    group_counts = [
        {"length": length, "groups": -(-count // RANK_GROUP_SIZE)}
        for length, count in counts.items()
    ]
    group_counts = broadcast(
        create_small_df(
            pieces.sparkSession, group_counts, {"length": "bigint", "groups": "bigint"}
        )
    )
    grouped = pieces.join(group_counts, "length", "left").withColumn(
        "group", hash_bucket(col("groups"), "doc_id", "piece")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        grouped.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("before"))
    )
    rank_in_group = (
        row_number().over(
            Window.partitionBy("length", "group").orderBy("doc_id", "piece")
        )
        - 1
    )
    return grouped.join(group_offsets, ["length", "group"], "left").withColumn(
        "rank", col("before") + rank_in_group
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
