"""Exact counts of all phrases of up to three words, in bounded memory.

Each task counts its texts in a HAT-trie. When the trie is full, its subtrees are spilled as sorted runs, one per prefix
partition. The runs of each partition are then merged, and the merge task emits only the frequent phrases.

Subtrees are partitioned by their first two words, so a common word is spread over all partitions. To limit skew, the
most frequent word pairs are also partitioned by their third word. With more than ``FAN_OUT`` partitions, runs are
merged and repartitioned in additional passes, so that they stay long regardless of corpus size.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    substring_index,
    url_decode,
    url_encode,
)

from anchorline.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary_array,
    split_batches,
    get_text_buffers,
)
from anchorline.llm.frames import hash_bucket, clean_text, deduplicate_by_id, settle
from anchorline.llm.hat_trie import DEPTH, WORD_IDS, HatTrie, pack_keys
from anchorline.llm.phrase_runs import Run
from anchorline.llm.units import Words, range_hashes

# Phrases never cross a segment delimiter. Word separators only split words within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
UNKNOWN_LANGUAGE = "und"

TRIE_BYTES = 64 << 20
PARTITION_BYTES = 4 << 20
FAN_OUT = 1024

_CHUNK_WORDS = 1 << 17
_SAMPLE_BYTES = 8 << 20
_MAX_COMMON_PAIRS = 1 << 16
_RUNS_SCHEMA = "partition int, run binary"
_WORD_POSITIONS = ("first", "second", "third")


def count_phrases(
    documents: DataFrame,
    min_count: int,
    trie_bytes: int = TRIE_BYTES,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for each one- to three-word phrase seen at least ``min_count`` times.

    Each language also gets a row with empty ``words`` that holds its total word count. ASCII letters are lowercased,
    and overlapping occurrences are counted. A trie is spilled when it reaches ``trie_bytes``, and each merge handles
    the phrases of about ``partition_bytes`` of text.

    Null text is treated as empty, long text is not truncated, and a null language becomes ``und``. Rows with a null
    ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty input returns
    no rows.
    """
    lang = url_encode(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = deduplicate_by_id(
        documents.select("doc_id", clean_text().alias("text"), lang.alias("lang"))
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = 1 << (total_bytes // partition_bytes).bit_length()

    partitioner = _PrefixPartitioner(
        min(num_partitions, FAN_OUT),
        _find_skewed_pairs(texts, total_bytes, num_partitions),
    )
    runs = texts.select("text", "lang").mapInArrow(
        functools.partial(_count_and_spill, partitioner, trie_bytes), _RUNS_SCHEMA
    )
    while partitioner.partitions < num_partitions:
        num_salts = num_partitions // partitioner.partitions
        partitioner = replace(
            partitioner,
            partitions=min(num_partitions, partitioner.partitions * FAN_OUT),
        )
        runs = _repartition_runs(runs, num_partitions, num_salts, partitioner)
    by_partition = runs.repartition(num_partitions, "partition").groupBy("partition")
    schema = ", ".join(
        [*(f"{position} string" for position in _WORD_POSITIONS), "count bigint"]
    )
    merged = settle(
        by_partition.applyInArrow(
            lambda group: _filter_frequent_phrases(_merge_runs(group), min_count),
            schema,
        ),
        "phrase-counts",
    )

    words = array_remove(
        array([substring_index(position, " ", -1) for position in _WORD_POSITIONS]), ""
    )
    lang = url_decode(substring_index("first", " ", 1))
    counts = merged.select(lang.alias("lang"), words.alias("words"), "count")
    totals = (
        counts.where("size(words) = 0").groupBy("lang", "words").agg(F.sum("count"))
    )
    return counts.where("size(words) > 0").union(totals)


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Hash-partitions phrases by their first two words, or by all three if they start with a ``common`` (skewed) pair."""

    partitions: int
    common: np.ndarray

    def runs(self, whole: Run) -> pa.RecordBatch:
        """Split a run into one serialized run per partition. A finer partitioning only subdivides these partitions."""
        word_hashes = _hash_words(whole.words)
        prefix_hashes = _hash_pairs(word_hashes, whole.ids)
        skewed_indices = np.flatnonzero(pc.is_in(prefix_hashes, pa.array(self.common)))
        prefix_hashes[skewed_indices] = splitmix64(
            prefix_hashes[skewed_indices] + word_hashes[whole.ids[2, skewed_indices]]
        )
        phrase_partitions = (prefix_hashes % self.partitions).astype(
            np.min_scalar_type(self.partitions)
        )
        partition_ids, runs = zip(
            *(
                (partition_id, run.to_bytes())
                for partition_id, run in whole.split(phrase_partitions)
            )
        )
        return pa.record_batch(
            {"partition": pa.array(partition_ids, pa.int32()), "run": runs}
        )


class _SegmentWords(Words):
    """Texts tokenized into words on word separators and segment delimiters."""

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        return ~_is_any_of(data, SEGMENT_DELIMITERS + WORD_SEPARATORS)

    def lowered(self) -> pa.Array:
        """Return the words with ASCII letters lowercased."""
        word_bytes = self.data[self._in_word(self.data)].tobytes().lower()
        return pack_binary_array(
            np.frombuffer(word_bytes, np.uint8),
            lengths_to_offsets(self.stops - self.starts),
        )

    def pieces(self) -> np.ndarray:
        """Return the segment id of each word. Ids are unique across texts."""
        return np.searchsorted(
            np.flatnonzero(_is_any_of(self.data, SEGMENT_DELIMITERS)), self.starts
        ) + offsets_to_row_indices(self.first)


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters)).take(data)


def _iter_phrase_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the vocabulary of each bounded-size chunk and the longest phrase starting at each of its positions.

    Each word is prefixed with its language and a space. Phrases are columns of 1-based word ids, padded with 0.
    """
    for batch in split_batches(batches, max_bytes=3 << 18):
        tokenized = _SegmentWords(batch["text"])
        languages = (
            batch["lang"]
            .cast(pa.binary())
            .take(offsets_to_row_indices(tokenized.first))
        )
        words = pc.binary_join_element_wise(languages, tokenized.lowered(), b" ")
        segment_ids = tokenized.pieces()
        for start in range(0, len(words), _CHUNK_WORDS):
            with_overlap = slice(start, start + _CHUNK_WORDS + DEPTH - 1)
            encoded = words[with_overlap].dictionary_encode()
            chunk_segments = segment_ids[with_overlap]
            ids = np.zeros((DEPTH, len(chunk_segments)), np.int32)
            ids[0] = encoded.indices.to_numpy() + 1
            for shift in range(1, DEPTH):
                ids[shift, :-shift] = ids[0, shift:] * (
                    chunk_segments[shift:] == chunk_segments[:-shift]
                )
            yield pa.concat_arrays([pa.array([b""]), encoded.dictionary]), ids[
                :, :_CHUNK_WORDS
            ]


def _count_and_spill(
    prefixes: _PrefixPartitioner, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = _iter_phrase_chunks(batches)
    while phrase_counts := _fill_trie(chunks, trie_bytes):
        phrase_counts = Run.of(*phrase_counts)
        yield prefixes.runs(phrase_counts)


def _fill_trie(
    chunks: Iterator[tuple[pa.Array, np.ndarray]], trie_bytes: int
) -> tuple | None:
    """Count chunks until the trie is full or word ids run out. Return its vocabulary and entries, or None if empty."""
    trie, vocabulary = HatTrie(), pa.array([b""])
    for words, ids in chunks:
        vocabulary_ids = np.full(len(words), -1)
        chunk_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
        vocabulary_ids[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        new_indices = np.flatnonzero(vocabulary_ids < 0)
        vocabulary_ids[new_indices] = len(vocabulary) + np.arange(len(new_indices))
        vocabulary = pa.concat_arrays([vocabulary, words.take(new_indices)])

        phrase_keys = pack_keys(vocabulary_ids[ids])
        prefix_masks = pack_keys(np.triu(np.full((DEPTH, DEPTH), WORD_IDS - 1)))
        trie.add(
            np.concatenate(
                [
                    phrase_keys[last_word_ids > 0] & mask
                    for last_word_ids, mask in zip(ids, prefix_masks)
                ]
            )
        )
        if (
            trie.nbytes >= trie_bytes
            or len(vocabulary) + _CHUNK_WORDS + DEPTH > WORD_IDS
        ):
            break
    return (vocabulary, *trie.entries()) if len(vocabulary) > 1 else None


def _merge_runs(runs: pa.Table) -> Run:
    return Run.merge(Run.from_bytes(run.as_buffer()) for run in runs["run"])


def _repartition_runs(
    runs: DataFrame, num_tasks: int, num_salts: int, partitioner: _PrefixPartitioner
) -> DataFrame:
    """Merge each partition's runs in ``num_salts`` salted groups, then split them with the finer ``partitioner``."""
    salted = runs.withColumn("lane", hash_bucket(num_salts, "run")).repartition(
        num_tasks, "partition", "lane"
    )
    return salted.groupBy("partition", "lane").applyInArrow(
        lambda group: pa.table(partitioner.runs(_merge_runs(group))), _RUNS_SCHEMA
    )


def _filter_frequent_phrases(partition: Run, min_count: int) -> pa.Table:
    """Return a partition's frequent phrases, plus its partial word total per language as the count of an empty word."""
    words, ids, counts = partition
    words = words.cast(pa.string())
    frequent_indices = np.flatnonzero(counts >= min_count)
    unigram_indices = np.flatnonzero(pc.equal(words, "").take(ids[1]))
    phrases = pa.table(
        [*(words.take(row[frequent_indices]) for row in ids), counts[frequent_indices]],
        [*_WORD_POSITIONS, "count"],
    )
    languages = pc.replace_substring_regex(
        words.take(ids[0, unigram_indices]), " .*", " "
    )
    unigrams = pa.table(
        [
            languages,
            *(words.take(row[unigram_indices]) for row in ids[1:]),
            counts[unigram_indices],
        ],
        phrases.column_names,
    )
    totals = unigrams.group_by(_WORD_POSITIONS, use_threads=False).aggregate(
        [("count", "sum")]
    )
    return pa.concat_tables([phrases, totals.rename_columns(phrases.column_names)])


def _find_skewed_pairs(texts: DataFrame, size: int, partitions: int) -> np.ndarray:
    """Sample the texts and return hashes of the word pairs that could skew a partition. They never affect the counts."""

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, ids in _iter_phrase_chunks(batches):
            hashes, counts = np.unique(
                _hash_pairs(_hash_words(words), ids[:, ids[2] > 0]), return_counts=True
            )
            yield pa.record_batch(
                {"pair": hashes[counts > 1].view(np.int64), "count": counts[counts > 1]}
            )

    sample_counts = texts.where(
        hash_bucket(size // _SAMPLE_BYTES + 1, "doc_id") == 0
    ).mapInArrow(count_pairs, "pair long, count long")
    ranked = (
        sample_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "pair")
    )
    top_pairs = ranked.limit(min(4 * (partitions - 1), _MAX_COMMON_PAIRS)).collect()
    return np.array([row.pair for row in top_pairs], np.int64).view(np.uint64)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = get_text_buffers(words)
    return splitmix64(range_hashes(data, offsets[:-1], offsets[1:]))


def _hash_pairs(word_hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return splitmix64(word_hashes[ids[0]] + splitmix64(word_hashes)[ids[1]])
