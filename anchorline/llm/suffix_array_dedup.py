"""Deduplicate repeated byte strings in a corpus, using a suffix array per shard."""

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from anchorline.llm.arrays import ranges, get_text_buffers
from anchorline.llm.frames import prepare_texts
from anchorline.llm.induced_sort import permuted_lcp, suffix_array
from anchorline.llm.repeats import Passage, WindowConfig, find_candidate_passages
from anchorline.llm.units import Bytes

MIN_BYTES = 100
SHARD_BYTES = 1 << 19


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a lower ``doc_id`` or at a lower offset in the same document, and
    may overlap the later one. Substrings are matched against the original input and never cross document boundaries.
    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as (start, stop), and the
    remaining bytes ``kept``, which may be cut in the middle of a character.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no
    rows.
    """
    texts = prepare_texts(documents)
    window_config = WindowConfig(Bytes, min_bytes, within_document=True)
    matcher = functools.partial(_match_repeated_windows, min_bytes)
    matches = window_config.match_shards(
        find_candidate_passages(texts, window_config), matcher, shard_bytes
    )
    return window_config.remove(texts, matches).withColumnRenamed("n_units", "n_bytes")


def _match_repeated_windows(min_bytes: int, passages: Sequence[Passage]) -> np.ndarray:
    """Flag every occurrence of a window except the earliest as a duplicate.

    Identical windows are adjacent in the suffix array. Identical passages are deduplicated before it is built.
    """
    doc_ids, starts, window_counts, texts, *_ = zip(*passages)
    first_idx_by_text = {}
    is_first = np.array(
        [
            first_idx_by_text.setdefault(text, idx) == idx
            for idx, text in enumerate(texts)
        ]
    )
    data, offsets = get_text_buffers(pa.array(list(first_idx_by_text)))
    order = suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp(data, order)[order] < min_bytes)

    distinct_window_counts = np.array(window_counts)[is_first]
    window_starts = ranges(offsets[:-1], distinct_window_counts)
    passage_positions = (np.unique(doc_ids, return_inverse=True)[1] << 32) + starts
    corpus_positions = np.full(len(data), np.iinfo(np.int64).max)
    corpus_positions[window_starts] = ranges(
        passage_positions[is_first], distinct_window_counts
    )
    earliest = np.empty_like(corpus_positions)
    earliest[order] = np.repeat(
        np.minimum.reduceat(corpus_positions[order], group_starts),
        np.diff(group_starts, append=len(data)),
    )

    is_duplicate = np.repeat(~is_first, window_counts)
    is_duplicate[~is_duplicate] = (earliest < corpus_positions)[window_starts]
    return is_duplicate
