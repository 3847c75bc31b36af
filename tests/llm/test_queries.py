"""Test the output columns of the prebuilt jobs against brute-force references on a small source dataset."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from anchorline.llm import queries
from tests.llm import test_line_dedup, test_near_dedup
from tests.llm.corpus import replace_random_words, generate_text
from tests.llm.test_decontamination import reference_alignment_score
from tests.llm.test_repeats import reference_repeat_masks
from tests.llm.test_tokens import encode_documents

rng = random.Random(21)
BENCHMARK_ITEMS = {1: generate_text(rng, 300)}
BENCHMARK_ITEMS[0] = " ".join(BENCHMARK_ITEMS[1].split()[:128])
ORIGINAL_TEXT = "\n".join(generate_text(rng, 40) for _ in range(8))
TEXTS = {
    0: None,
    1: "",
    2: ORIGINAL_TEXT,
    3: replace_random_words(rng, ORIGINAL_TEXT, 1),
    4: ORIGINAL_TEXT,
    5: f"{generate_text(rng, 900)} {BENCHMARK_ITEMS[1]}",
}
# Every fifth of the remaining texts contains synthetic placeholders for offensive words.
TEXTS |= {
    doc_id: generate_text(rng, 20) + " xrude xvile" * (doc_id % 5 == 0)
    for doc_id in range(10, 130)
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    labeled_ids = range(10, 100)
    tables = {
        "documents": {"doc_id": list(TEXTS), "text": list(TEXTS.values())},
        "benchmark": {
            "item_id": list(BENCHMARK_ITEMS),
            "text": list(BENCHMARK_ITEMS.values()),
        },
        "labels": {
            "doc_id": labeled_ids,
            "quality": [1] * len(labeled_ids),
            "toxic": [int(n % 5 == 0) for n in labeled_ids],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), source_dir / f"{name}.parquet")
    return str(source_dir)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_suffix_array_dedup(spark, source):
    doc_bytes = {doc_id: tuple((text or "").encode()) for doc_id, text in TEXTS.items()}
    expected = []
    for doc_id, mask in reference_repeat_masks(
        doc_bytes, 100, within_document=True
    ).items():
        retained_bytes = bytes(
            byte for byte, is_removed in zip(doc_bytes[doc_id], mask) if not is_removed
        )
        num_spans = sum(is_removed for is_removed, _ in itertools.groupby(mask))
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                num_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted(queries.suffix_array_dedup(spark, source).collect()) == expected


def test_best_fit_packing(spark, source):
    expected = []
    for doc_id, ids in encode_documents(
        queries.PACKING_VOCABULARY, TEXTS, queries.PACKING_END_ID
    ).items():
        bounds = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        expected += [
            (doc_id, n, a, b - a, checksum(ids[a:b]))
            for n, (a, b) in enumerate(itertools.pairwise(bounds))
        ]
    pieces_df = queries.best_fit_packing(spark, source).select(
        "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert sorted(pieces_df.collect()) == sorted(expected) and len(expected) > len(
        TEXTS
    )


def test_token_store_round_trip(spark, source):
    encoded_docs = sorted(
        encode_documents(queries.STORE_VOCABULARY, TEXTS, queries.STORE_END_ID).items()
    )
    offsets = itertools.accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(encoded_docs, offsets)
    ]
    assert sorted(queries.token_store_round_trip(spark, source).collect()) == expected


def test_line_dedup_returns_retained_lines(spark, source):
    duplicates = test_line_dedup.brute_force_duplicate_lines(
        {n: text or "" for n, text in TEXTS.items()}, 1
    )
    expected = []
    for doc_id, text in TEXTS.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if (doc_id, line_number) not in duplicates
        ]
        expected.append(
            (doc_id, len(lines) - len(retained_lines), "\n".join(retained_lines))
        )
    assert sorted(queries.line_dedup(spark, source).fillna("").collect()) == expected


def test_near_dedup_keeps_lowest_id_per_cluster(spark, source):
    expected = [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in test_near_dedup.brute_force_clusters(TEXTS).items()
    ]
    assert (
        sorted(queries.near_dedup(spark, source).collect()) == expected
        and (3, 2, False) in expected
    )


def test_decontamination_reports_best_aligned_item(spark, source):
    expected_match = (
        True,
        1,
        reference_alignment_score(BENCHMARK_ITEMS[1].split(), TEXTS[5].split()),
        1,
    )
    expected = [
        (doc_id, *(expected_match if doc_id == 5 else (False, None, None, None)))
        for doc_id in TEXTS
    ]
    assert sorted(queries.decontamination(spark, source).collect()) == expected


def test_toxicity_classifies_labeled_and_unlabeled_documents(spark, source):
    flags = dict(queries.toxicity(spark, source).select("doc_id", "toxic").collect())
    assert flags == {doc_id: "xrude" in (text or "") for doc_id, text in TEXTS.items()}
