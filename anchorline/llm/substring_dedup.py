"""Deduplicate passages that occur in an earlier document, using a suffix automaton per reference shard.

The reference consists of the ``source`` passages, which may contain the first occurrence of a duplicate. Automata for
the most heavily queried shards are built on the executors and broadcast, up to a fixed budget, so their ``reader``
passages are matched without a shuffle. The reference grows with the corpus and cannot be broadcast in full, so the
readers of all other shards are shuffled to their automaton.
"""

import functools
import itertools
import operator
import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from anchorline.llm.arrays import lengths_to_offsets, ranges, split_batches
from anchorline.llm.frames import hash_bucket, settle, broadcast_object, prepare_texts
from anchorline.llm.repeats import (
    FINDINGS_SCHEMA,
    Passage,
    WindowConfig,
    iter_keyed_passages,
    find_candidate_passages,
)
from anchorline.llm.suffix_automaton import SuffixAutomaton
from anchorline.llm.units import Words

MIN_WORDS = 50
SHARD_BYTES = 1 << 18
BROADCAST_SHARDS = 16


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    broadcast_shards: int = BROADCAST_SHARDS,
) -> DataFrame:
    """Remove each maximal span of at least ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization against the original input. Each output row
    has ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as (start, stop) word offsets, and the remaining
    ``text`` with its whitespace preserved. At most ``broadcast_shards`` automata are broadcast, each built from at most
    twice ``shard_bytes`` of text.

    Null texts have no words, and long texts are not truncated. Rows with a null ``doc_id`` are dropped, and duplicate
    ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    texts = prepare_texts(documents)
    window_config = WindowConfig(Words, min_words, within_document=False)
    passages = settle(
        find_candidate_passages(texts, window_config).withColumn(
            "bytes", length("text")
        ),
        "passages",
    )
    reference_bytes = passages.where("source").agg(F.sum("bytes")).first()[0] or 0
    passages = passages.withColumn(
        "shard", hash_bucket(reference_bytes // shard_bytes + 1, "home")
    )

    is_broadcast = col("shard").isin(
        _select_broadcast_shards(passages, broadcast_shards, 2 * shard_bytes)
    )
    broadcast_matches = _match_by_broadcast(passages.where(is_broadcast), window_config)
    shuffle_matches = window_config.match_shards(
        passages.where(~is_broadcast),
        functools.partial(_match_repeated_windows, min_words),
        shard_bytes,
    )
    deduplicated = window_config.remove(texts, broadcast_matches.union(shuffle_matches))
    return deduplicated.selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "CAST(kept AS string) AS text",
    )


def _select_broadcast_shards(
    passages: DataFrame, max_shards: int, max_bytes: int
) -> list[int]:
    """Return the shards with the most text to match, among those whose reference fits in ``max_bytes``."""
    size_aggs = [
        F.sum(col("bytes") * col(role).cast("int")).alias(role)
        for role in ("source", "reader")
    ]
    eligible_shards = (
        passages.groupBy("shard")
        .agg(*size_aggs)
        .where(col("source").between(1, max_bytes))
    )
    return [
        row.shard
        for row in eligible_shards.orderBy(desc("reader"), "shard")
        .limit(max_shards)
        .collect()
    ]


def _match_by_broadcast(passages: DataFrame, window_config: WindowConfig) -> DataFrame:
    def build_shard_automaton(reference: pa.Table) -> pa.Table:
        automaton = _build_automaton(
            sorted(
                passage
                for _, passage in iter_keyed_passages(reference.to_batches(), "shard")
            )
        )
        return pa.table(
            {
                "shard": reference["shard"][:1],
                "automaton": [cloudpickle.dumps(automaton)],
            }
        )

    automata_df = (
        passages.where("source")
        .groupBy("shard")
        .applyInArrow(build_shard_automaton, "shard int, automaton binary")
    )
    broadcast_automata = broadcast_object(
        passages.sparkSession, dict(automata_df.collect())
    )

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = functools.lru_cache(1)(
            lambda shard: pickle.loads(broadcast_automata.value[shard])
        )
        for batch in split_batches(batches):
            for shard, rows in itertools.groupby(
                iter_keyed_passages([batch], "shard"), operator.itemgetter(0)
            ):
                readers = [passage for _, passage in rows]
                yield from window_config.findings(
                    readers,
                    _match_repeated_windows(
                        window_config.length, readers, load_automaton(shard)
                    ),
                )

    return (
        passages.where("reader")
        .sortWithinPartitions("shard")
        .mapInArrow(match_partition, FINDINGS_SCHEMA)
    )


def _build_automaton(passages: Sequence[Passage]) -> SuffixAutomaton:
    first_doc_id_by_text = {}
    for passage in passages:
        if passage.source:
            first_doc_id_by_text.setdefault(passage.text, passage.doc_id)
    return SuffixAutomaton(
        (doc_id, text.split()) for text, doc_id in first_doc_id_by_text.items()
    )


def _match_repeated_windows(
    min_words: int,
    passages: Sequence[Passage],
    automaton: SuffixAutomaton | None = None,
) -> np.ndarray:
    """Flag each window as a duplicate if the match ending at its last word covers the whole window."""
    automaton = automaton or _build_automaton(passages)
    window_counts = np.array([passage.count for passage in passages])
    offsets = lengths_to_offsets(window_counts + min_words - 1)
    match_lengths = np.zeros(offsets[-1], np.int32)
    for passage, (start, stop) in zip(passages, itertools.pairwise(offsets)):
        if passage.reader:
            match_lengths[start:stop] = list(
                automaton.matching_statistics(passage.text.split(), passage.doc_id)
            )
    return (
        match_lengths[ranges(offsets[1:] - window_counts, window_counts)] >= min_words
    )
