"""Co-location of identical text windows in small shards, shared by both substring deduplication operators.

Matching every document against every shard of the corpus would be quadratic. Instead, each window is keyed by its
minimizer, the minimum hash of any half-window within it. Identical windows have the same minimizer, so a window whose
minimizer occurs once cannot be a duplicate, and passages that share a minimizer can be given the same partition key
(``home``). A shard holds a few partition keys.

A minimizer with more than ``HOT_KEY_THRESHOLD`` occurrences is a hot key, whose partition could grow without bound. Its
passages are flagged ``crowded`` and may be split across any number of shards. Each shard removes its local duplicates
and emits a fingerprint for every hot-key window it keeps, so first occurrences are still compared across shards. The
fingerprint is a cryptographic digest of the window's text, which prevents crafted collisions.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    shiftright,
    struct,
    when,
    xxhash64,
)

from anchorline.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary_array,
    ranges,
    run_offsets,
    split_batches,
)
from anchorline.llm.frames import settle
from anchorline.llm.units import TextUnits, ngram_starts

HOT_KEY_THRESHOLD = 32
HOME_BLOCK_UNITS = 4096

_FINDING_COLUMNS = ["doc_id", "start", "stop", "high", "low"]
FINDINGS_SCHEMA = ", ".join(f"{name} bigint" for name in _FINDING_COLUMNS)
_MARKS_SCHEMA = "key bigint, doc_id bigint, start int, count int"
_PASSAGES_SCHEMA = (
    "doc_id bigint, start bigint, count bigint, text binary, crowded boolean, source boolean, reader boolean, "
    "home bigint"
)


class Passage(NamedTuple):
    """The text of ``count`` consecutive windows of a document, beginning at unit ``start``.

    A ``source`` passage may contain the first occurrence of a window, and a ``reader`` passage a later occurrence.
    """

    doc_id: int
    start: int
    count: int
    text: bytes
    crowded: bool
    source: bool
    reader: bool


# Takes a shard's passages in corpus order and returns a boolean mask of the windows that duplicate an earlier one.
Matcher = Callable[[Sequence[Passage]], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` units. Duplicates within the same document count only if ``within_document``."""

    units: type[TextUnits]
    length: int
    within_document: bool

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window needs a length of at least 1")

    def match_shards(
        self, passages: DataFrame, matcher: Matcher, shard_bytes: int
    ) -> DataFrame:
        """Repartition by ``home``, run ``matcher`` on shards of about ``shard_bytes``, and return :meth:`findings`."""

        def match_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches, shard_bytes):
                yield from self.findings(shard, matcher(shard))

        return (
            passages.repartition("home")
            .sortWithinPartitions("home", "doc_id", "start")
            .mapInArrow(match_partition, FINDINGS_SCHEMA)
        )

    def findings(
        self, passages: Sequence[Passage], is_duplicate: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans of the duplicate windows, then the remaining hot-key windows with their fingerprints."""
        doc_ids, starts, counts, texts, is_hot, _, _ = zip(*passages)
        window_doc_ids = np.repeat(doc_ids, counts)
        window_starts = ranges(np.array(starts), counts)
        spans = self._spans(window_doc_ids[is_duplicate], window_starts[is_duplicate])
        yield pa.record_batch(
            [*spans, *[pa.nulls(len(spans[0]), pa.int64())] * 2], _FINDING_COLUMNS
        )

        hot_indices = np.flatnonzero(np.repeat(is_hot, counts))
        units = self.units(
            pa.array(
                map(self.units.canonical, itertools.compress(texts, is_hot)),
                pa.binary(),
            )
        )
        kept_indices = hot_indices[~is_duplicate[hot_indices]]
        positions = ngram_starts(units.first, self.length)[0][
            ~is_duplicate[hot_indices]
        ]
        high, low = _compute_digests(
            units.data, *units.byte_ranges(positions, positions + self.length)
        )
        order = np.argsort(high, kind="stable")
        spans = self._spans(
            window_doc_ids[kept_indices[order]],
            window_starts[kept_indices[order]],
            high[order],
            low[order],
        )
        yield pa.record_batch(spans, _FINDING_COLUMNS)

    def remove(self, texts: DataFrame, findings: DataFrame) -> DataFrame:
        """Remove duplicates, returning each document's ``n_units``, ``n_removed``, merged ``spans`` and ``kept`` bytes."""
        by_fingerprint = Window.partitionBy(
            coalesce("high", "doc_id"), coalesce("low", "start")
        )
        rank = F.rank().over(
            by_fingerprint.orderBy(
                ["doc_id", "start"] if self.within_document else ["doc_id"]
            )
        )
        duplicate_spans = (
            findings.withColumn("rank", rank)
            .where("high IS NULL OR rank > 1")
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "stop")).alias("spans"))
        )
        schema = "doc_id long, n_units long, n_removed long, spans array<struct<start long, stop long>>, kept binary"
        return texts.join(duplicate_spans, "doc_id", "left").mapInArrow(
            self._without_spans, schema
        )

    def _spans(
        self, doc_ids: np.ndarray, starts: np.ndarray, *keys: np.ndarray
    ) -> list[np.ndarray]:
        """Merge consecutive windows into spans if they overlap and have equal ``keys``, as in periodic text."""
        deltas = np.diff(starts, prepend=0)
        group_offsets = run_offsets(
            doc_ids, np.cumsum((deltas < 0) | (deltas > self.length)), *keys
        )
        group_starts = group_offsets[:-1]
        return [
            doc_ids[group_starts],
            starts[group_starts],
            starts[group_offsets[1:] - 1] + self.length,
            *(key[group_starts] for key in keys),
        ]

    def marks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per run of ``count`` consecutive windows that share a minimizer, with the minimizer as ``key``.

        A minimizer that is hot within a batch is salted with a batch-specific value, and a sentinel row with a count of
        0 is emitted under its original key. However frequent it is, a task therefore receives at most
        ``HOT_KEY_THRESHOLD`` of its rows from each batch.
        """
        for batch in split_batches(batches, max_bytes=8 << 20):
            chunk_runs = [
                self._minimizer_runs(chunk)
                for chunk in split_batches([batch], max_bytes=1 << 17)
            ]
            keys, doc_ids, starts, counts = map(np.concatenate, zip(*chunk_runs))
            unique_keys, occurrences = np.unique(keys, return_counts=True)
            hot_keys = unique_keys[occurrences > HOT_KEY_THRESHOLD]
            keys[np.isin(keys, hot_keys)] ^= splitmix64(doc_ids[:1])
            pad_width = (0, len(hot_keys))
            columns = [
                np.pad(column, pad_width)
                for column in (
                    doc_ids,
                    starts.astype(np.int32),
                    counts.astype(np.int32),
                )
            ]
            keys = np.append(keys, hot_keys).view(np.int64)
            yield pa.record_batch([keys, *columns], ["key", "doc_id", "start", "count"])

    def _minimizer_runs(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        units = self.units(batch["text"])
        ngram_length = (self.length + 1) // 2
        ngram_hashes = units.grams(ngram_length)
        minimizers, width = ngram_hashes, 1
        while step := min(width, self.length - ngram_length + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        is_boundary = np.zeros(units.first[-1] + 1, bool)
        is_boundary[run_offsets(minimizers)] = is_boundary[units.first] = True
        # A run that extends past the first occurrence of its minimizer may repeat itself, so it must count as two.
        exit_positions = np.append(
            np.flatnonzero(ngram_hashes[: len(minimizers)] == minimizers) + 1,
            units.first[-1],
        )
        is_boundary[
            exit_positions[
                np.searchsorted(
                    exit_positions, np.flatnonzero(is_boundary[:-1]), "right"
                )
            ]
        ] = True
        # Periodic text produces arbitrarily long runs. Split them so that no passage exceeds the shard size.
        is_boundary[HOME_BLOCK_UNITS : len(minimizers) : HOME_BLOCK_UNITS] |= (
            np.diff(minimizers[::HOME_BLOCK_UNITS]) == 0
        )
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(units.first, boundaries[:-1], "right") - 1
        counts = (
            np.minimum(boundaries[1:], units.first[row_indices + 1] - self.length + 1)
            - boundaries[:-1]
        )
        starts = boundaries[:-1][counts > 0]
        row_indices = row_indices[counts > 0]
        return (
            minimizers[starts],
            batch["doc_id"].to_numpy()[row_indices],
            starts - units.first[row_indices],
            counts[counts > 0],
        )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge overlapping runs with the same ``home``, and adjacent hot-key runs, into passages with their text."""
        for batch in split_batches(batches):
            row_indices, runs = _flatten_struct_lists(batch["marks"])
            group_keys = np.where(
                runs["crowded"], runs["start"] // HOME_BLOCK_UNITS, runs["home"]
            )
            order = np.lexsort(
                [runs["start"], group_keys, runs["crowded"], row_indices]
            )
            row_indices, group_keys, runs = (
                row_indices[order],
                group_keys[order],
                {name: values[order] for name, values in runs.items()},
            )
            run_stops = runs["start"].astype(np.int64) + runs["count"]
            has_gap = runs["start"][1:] - run_stops[:-1] > np.where(
                runs["crowded"][1:], 0, self.length - 1
            )
            group_offsets = run_offsets(
                row_indices, group_keys, runs["crowded"], lengths_to_offsets(has_gap)
            )
            group_starts = group_offsets[:-1]
            row_indices = row_indices[group_starts]
            starts = runs["start"][group_starts].astype(np.int64)
            stops = run_stops[group_offsets[1:] - 1]

            units = self.units(batch["text"])
            byte_starts, byte_stops = units.byte_ranges(
                units.first[row_indices] + starts,
                units.first[row_indices] + stops + self.length - 1,
            )
            columns = [batch["doc_id"].take(row_indices), starts, stops - starts]
            columns.append(
                pack_binary_array(
                    units.data[ranges(byte_starts, byte_stops - byte_starts)],
                    lengths_to_offsets(byte_stops - byte_starts),
                )
            )
            columns += [
                np.logical_or.reduceat(runs[flag], group_starts)
                for flag in ("crowded", "source", "reader")
            ]
            yield pa.record_batch(
                [*columns, np.minimum.reduceat(runs["home"], group_starts)],
                [*Passage._fields, "home"],
            )

    def _without_spans(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            units = self.units(batch["text"])
            row_indices, span_fields = _flatten_struct_lists(batch["spans"])
            starts, stops = (
                np.sort(units.first[row_indices] + span_fields[name])
                for name in ("start", "stop")
            )
            group_offsets = run_offsets(
                row_indices, np.cumsum(starts > np.append(0, stops)[:-1])
            )
            row_indices, starts, stops = (
                row_indices[group_offsets[:-1]],
                starts[group_offsets[:-1]],
                stops[group_offsets[1:] - 1],
            )
            span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays(
                [starts - units.first[row_indices], stops - units.first[row_indices]],
                span_fields.keys(),
            )

            byte_starts, byte_stops = units.byte_ranges(starts, stops)
            kept_bytes = np.delete(
                units.data, ranges(byte_starts, byte_stops - byte_starts)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_units": np.diff(units.first),
                "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
                "spans": to_list_array(spans, span_offsets),
                "kept": pack_binary_array(
                    kept_bytes,
                    units.offsets
                    - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
                ),
            }
            yield pa.record_batch(columns)


def find_candidate_passages(texts: DataFrame, window_config: WindowConfig) -> DataFrame:
    """Return the passages that may contain any occurrence of a duplicate window, with their partition key ``home``."""
    # Sorting makes the batches deterministic, so a retried task produces the same keys as the original attempt.
    minimizer_runs = texts.sortWithinPartitions("doc_id").mapInArrow(
        window_config.marks, _MARKS_SCHEMA
    )
    by_key = Window.partitionBy("key")
    block_id = shiftright(xxhash64("doc_id"), 1) + expr(f"start DIV {HOME_BLOCK_UNITS}")
    occurrences = F.sum(when(col("count") == 0, HOT_KEY_THRESHOLD).otherwise(1)).over(
        by_key
    )
    is_hot = occurrences > HOT_KEY_THRESHOLD
    may_be_original = may_be_duplicate = occurrences > 1
    if not window_config.within_document:
        may_be_original = is_hot | (col("doc_id") < F.max("doc_id").over(by_key))
        may_be_duplicate = is_hot | (col("doc_id") > F.min("doc_id").over(by_key))
    routing_columns = {
        "crowded": is_hot,
        "source": may_be_original,
        "reader": may_be_duplicate,
        "home": F.min(block_id).over(by_key),
    }
    candidate_runs = (
        minimizer_runs.withColumns(routing_columns)
        .where("count > 0 AND (source OR reader)")
        .withColumn("home", when(col("crowded"), col("key")).otherwise(col("home")))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "count", *routing_columns)).alias("marks"))
    )
    return texts.join(settle(candidate_runs, "shared-windows"), "doc_id").mapInArrow(
        window_config.cut, _PASSAGES_SCHEMA
    )


def iter_keyed_passages(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Passage]]:
    """Yield a ``(key, passage)`` pair for each row, reading the key from ``key_column``."""
    for batch in split_batches(batches):
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in Passage._fields
        )
        yield from zip(batch[key_column].to_numpy().tolist(), map(Passage, *columns))


def _shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[Passage]]:
    """Group passages sorted by ``home`` into shards. Only hot keys can span shards, and identical texts are interned."""
    shard = []
    interned_texts = {}
    current_bytes = 0
    previous_key = None
    for partition_key, passage in iter_keyed_passages(batches, "home"):
        if current_bytes >= shard_bytes and (
            partition_key != previous_key or passage.crowded
        ):
            yield sorted(shard)
            shard, interned_texts, current_bytes = [], {}, 0
        current_bytes += (
            len(passage.text) // 4 + 1
            if passage.text in interned_texts
            else len(passage.text)
        )
        shard.append(
            passage._replace(text=interned_texts.setdefault(passage.text, passage.text))
        )
        previous_key = partition_key
    if shard:
        yield sorted(shard)


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the 128-bit BLAKE2 digest of each byte range of ``data`` as two 64-bit halves."""
    view = memoryview(data)
    byte_ranges = zip(starts.tolist(), stops.tolist())
    digests = b"".join(
        hashlib.blake2b(view[start:stop], digest_size=16).digest()
        for start, stop in byte_ranges
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _flatten_struct_lists(
    column: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-struct column into each struct's parent row index and one array per field."""
    structs = column.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }
    return (
        offsets_to_row_indices(lengths_to_offsets(column.value_lengths().fill_null(0))),
        fields,
    )
