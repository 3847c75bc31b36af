"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Documents are hash-partitioned into groups and shingles into buckets. Each group pre-aggregates its counts into one
packed row per bucket, so a shingle is shuffled once per group regardless of how many documents contain it. Buckets
return frequencies only for shingles that occur in more than one document. Most shingles are unique to one document,
and only their total weight can affect a similarity.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from anchorline.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack_binary_array,
    ranges,
    run_offsets,
    unpack_binary_array,
)
from anchorline.llm.frames import hash_bucket
from anchorline.llm.units import Terms, ngram_hashes, ngram_starts

GROUP_BYTES = 2 << 20
ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("count", "<u4"), ("idf", "<f4")])

_COUNTS_SCHEMA = "bucket int, group int, first long, shingles binary, counts binary"
_DOC_FREQUENCIES_SCHEMA = "group int, columns binary, frequencies binary"
_VECTORS_SCHEMA = "doc_id long, weight double, shared double, size long, vector binary"
# Shuffle only the low bytes of each hash; the bucket id stands in for the leading bits.
_SHUFFLED_HASH_BYTES = 6


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle length and IDF weighting. A text with fewer than ``words`` words becomes a single shingle.

    A shingle's weight is its count times ``(1 + ln((1 + n_documents) / (1 + doc_frequency))) ** idf_power``.
    With ``idf_power=1``, text shared by thousands of near-duplicates gets so little weight that their edits dominate.
    """

    words: int = 5
    idf_power: float = 0.5

    def idf(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        return (
            (1 + np.log((1 + n_documents) / (1 + doc_frequencies))) ** self.idf_power
        ).astype(np.float32)


class _Postings(NamedTuple):
    """A group's sparse document-by-shingle count matrix in COO format, with distinct shingles in ascending order."""

    doc_ids: np.ndarray
    shingles: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def tfidf_vectors(
    texts: DataFrame,
    left_out: DataFrame,
    n_documents: int,
    n_bytes: int,
    shingling: ShingleConfig,
    least_shared: float,
) -> DataFrame:
    """Return vectors for the ``texts`` that share at least the fraction ``least_shared`` of their weight with others.

    The ids in ``left_out`` are excluded, and ``n_documents`` is the number of remaining documents.

    Each row has ``doc_id``, the total ``weight``, the ``shared`` weight, the number of shared shingles ``size``, and a
    ``vector`` of :data:`ENTRY_DTYPE` entries. The last entry aggregates all shingles unique to the document.
    """
    n_groups = max(
        n_bytes // GROUP_BYTES + 1, texts.sparkSession.sparkContext.defaultParallelism
    )
    texts, left_out = (
        df.withColumn("group", hash_bucket(n_groups, "doc_id"))
        for df in (texts, left_out)
    )
    count_shingles = functools.partial(_count, shingling.words, n_groups // 2 + 1)
    compute_weights = functools.partial(
        _compute_tfidf_weights, shingling, n_documents, least_shared
    )

    def cogroup_with_texts(df: DataFrame):
        return texts.groupBy("group").cogroup(df.groupBy("group"))

    counts = cogroup_with_texts(left_out).applyInArrow(count_shingles, _COUNTS_SCHEMA)
    doc_frequencies = counts.groupBy("bucket").applyInArrow(
        _compute_doc_frequencies, _DOC_FREQUENCIES_SCHEMA
    )
    frequencies_and_exclusions = doc_frequencies.unionByName(
        left_out, allowMissingColumns=True
    )
    return cogroup_with_texts(frequencies_and_exclusions).applyInArrow(
        compute_weights, _VECTORS_SCHEMA
    )


def _build_postings(
    texts: pa.Table, left_out: pa.Table, shingle_words: int
) -> _Postings:
    texts = texts.filter(
        pc.invert(pc.is_in(texts["doc_id"], left_out["doc_id"].combine_chunks()))
    )
    terms = Terms(texts["text"])
    lengths = np.diff(terms.first)
    offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, shingle_words), 0)
    )
    words = np.zeros(offsets[-1], np.uint64)
    words[ranges(offsets[:-1], lengths)] = terms.hashes()
    positions, rows = ngram_starts(offsets, shingle_words)
    shingles, columns = np.unique(
        splitmix64(ngram_hashes(words, shingle_words)[positions]), return_inverse=True
    )
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    return _Postings(
        texts["doc_id"].to_numpy(), shingles, cells >> 32, cells & 0xFFFFFFFF, counts
    )


def _count(
    shingle_words: int, buckets: int, texts: pa.Table, left_out: pa.Table
) -> pa.Table:
    postings = _build_postings(texts, left_out, shingle_words)
    bucket_ids = ((postings.shingles >> 32) * buckets >> 32).astype(np.int32)
    offsets = run_offsets(bucket_ids)
    truncated_hashes = (
        postings.shingles.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_SHUFFLED_HASH_BYTES]
    )
    columns = {
        "bucket": bucket_ids[offsets[:-1]],
        "group": np.full(len(offsets) - 1, texts["group"][0].as_py(), np.int32),
        "first": offsets[:-1],
        "shingles": pack_binary_array(
            truncated_hashes.ravel(), offsets * _SHUFFLED_HASH_BYTES
        ),
        "counts": pack_binary_array(
            np.bincount(postings.columns).astype("<u4"), offsets
        ),
    }
    return pa.table(columns)


def _compute_doc_frequencies(counts: pa.Table) -> pa.Table:
    local_counts, offsets = unpack_binary_array(counts["counts"], "<u4")
    shingles = np.zeros((len(local_counts), 8), np.uint8)
    shingles[:, :_SHUFFLED_HASH_BYTES] = unpack_binary_array(
        counts["shingles"], np.uint8
    )[0].reshape(-1, _SHUFFLED_HASH_BYTES)
    shingle_idx = np.unique(shingles.view("<u8").ravel(), return_inverse=True)[1]
    doc_frequencies = np.bincount(shingle_idx, local_counts)[shingle_idx]
    is_shared = doc_frequencies > 1
    columns = ranges(counts["first"].to_numpy(), np.diff(offsets))
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    result = {
        "group": counts["group"],
        "columns": pack_binary_array(columns[is_shared].astype("<u4"), shared_offsets),
        "frequencies": pack_binary_array(
            doc_frequencies[is_shared].astype("<f4"), shared_offsets
        ),
    }
    return pa.table(result).filter(np.diff(shared_offsets) > 0)


def _compute_tfidf_weights(
    shingling: ShingleConfig,
    n_documents: int,
    least_shared: float,
    texts: pa.Table,
    notices: pa.Table,
) -> pa.Table:
    doc_ids, shingles, rows, columns, counts = _build_postings(
        texts, notices, shingling.words
    )
    doc_frequencies = np.ones(len(shingles))
    shared_columns = unpack_binary_array(notices["columns"].drop_null(), "<u4")[0]
    doc_frequencies[shared_columns] = unpack_binary_array(
        notices["frequencies"].drop_null(), "<f4"
    )[0]
    idf = shingling.idf(doc_frequencies, n_documents)[columns]
    is_shared = doc_frequencies[columns] > 1
    unique_weight, shared_weight = (
        np.bincount(2 * rows + is_shared, counts * idf, 2 * len(doc_ids))
        .astype(float)
        .reshape(-1, 2)
        .T
    )

    doc_mask = (shared_weight > 0) & (
        shared_weight >= least_shared * (shared_weight + unique_weight)
    )
    entry_mask = is_shared & doc_mask[rows]
    entries = np.rec.fromarrays(
        [shingles[columns[entry_mask]], counts[entry_mask], idf[entry_mask]],
        ENTRY_DTYPE,
    )
    offsets = lengths_to_offsets(
        np.bincount(rows[entry_mask], minlength=len(doc_ids))[doc_mask]
    )
    residuals = np.rec.fromarrays(
        [
            splitmix64(doc_ids[doc_mask]),
            np.ones(doc_mask.sum()),
            unique_weight[doc_mask],
        ],
        ENTRY_DTYPE,
    )
    vectors = {
        "doc_id": doc_ids[doc_mask],
        "weight": (shared_weight + unique_weight)[doc_mask],
        "shared": shared_weight[doc_mask],
        "size": np.diff(lengths_to_offsets(counts[entry_mask])[offsets]),
        "vector": pack_binary_array(
            np.insert(entries, offsets[1:], residuals),
            offsets + np.arange(len(offsets)),
        ),
    }
    return pa.table(vectors)
