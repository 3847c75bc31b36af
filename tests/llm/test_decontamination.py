"""Test that injected benchmark items are detected, with scores matching a naive Smith-Waterman reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from anchorline.llm.decontamination import benchmark_matches
from anchorline.llm.seeded_alignment import (
    GAP,
    MATCH,
    MISMATCH,
    MatchCriteria,
    smith_waterman,
)
from anchorline.operators import bloom
from tests.llm.corpus import documents, replace_random_words, generate_text


def reference_alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(2, 4), min_size=1, max_size=12),
    st.lists(st.integers(2, 4), min_size=1, max_size=30),
)
def test_smith_waterman_matches_reference(item, passage):
    assert smith_waterman(np.array([item]), np.array([passage]))[0] == [
        reference_alignment_score(item, passage)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_detects_injected_benchmark_items(spark, block_bytes):
    rng = random.Random(7)
    items = {
        item_id: generate_text(rng, num_words)
        for item_id, num_words in enumerate([40, 40, 40, 40, 16, 400, 5, 40, 2])
    }
    words = items[2].split()
    injected = [
        (0, items[0]),
        (1, replace_random_words(rng, items[1], 10)),
        (
            2,
            " ".join([*words[:10], "some", "new", "words", *words[10:25], *words[29:]]),
        ),
        (3, " ".join(items[3].split()[20:34])),
        (4, replace_random_words(rng, items[4], 3)),
        (5, " ".join(items[5].split()[120:150])),
        (6, items[6]),
        *[(7, items[7])] * 100,
    ]
    texts = {
        doc_id: f"{generate_text(rng, 150)} {snippet} {generate_text(rng, doc_id % 3)}"
        for doc_id, (_, snippet) in enumerate(injected)
    }
    expected = {
        (doc_id, item_id): reference_alignment_score(
            items[item_id].split(), texts[doc_id].split()
        )
        for doc_id, (item_id, _) in enumerate(injected)
    }
    texts[0] = (
        f"{generate_text(rng, 50_000)} “{items[0].replace('a', 'A').replace('ö', 'Ö').replace(' ', ',\n')}”"
    )
    texts |= {-i: generate_text(rng, 300) for i in range(1, 200)} | {
        500: None,
        501: "",
        502: items[8],
    }
    expected |= {
        (doc_id, 8): 2 * MATCH
        for doc_id, text in texts.items()
        if f" {items[8]} " in f" {text} "
    }

    items |= {20: None, 21: ""}
    matches = benchmark_matches(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    rows = matches.collect()
    assert [row.doc_id for row in rows if row.item_id is None] == [0]
    rows = sorted(row for row in rows if row.item_id is not None)
    assert [((row.doc_id, row.item_id), row.score) for row in rows] == sorted(
        expected.items()
    )
    assert (rows[0].similarity, rows[0].end_word) == (1, 50_040)


def test_long_and_short_items_are_aligned_in_full(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 1000)
    items = {
        0: "lonely",
        1: " ".join([*long_text.split()[:128], *["else"] * 200]),
        2: long_text,
    }
    texts = {
        1: f"{generate_text(rng, 700)} {long_text} {generate_text(rng, 50)}",
        2: replace_random_words(rng, long_text, 100),
        3: "so Lonely!",
    }
    matches = (
        benchmark_matches(documents(spark, texts), benchmark(spark, items))
        .dropna()
        .collect()
    )
    scores = {(row.doc_id, row.item_id): row[2:] for row in matches}
    assert (
        scores[1, 2] == (2000, 1, 1700)
        and scores[1, 1] == (256, 128 / 328, 828)
        and scores[3, 0] == (2, 1, 2)
    )
    assert (
        scores[2, 2][0]
        == reference_alignment_score(long_text.split(), texts[2].split())
        and len(scores) == 5
    )


def test_recall_against_all_pairs_alignment(spark):
    rng = random.Random(6)
    items = {
        item_id: generate_text(rng, rng.randrange(20, 70)).split()
        for item_id in range(12)
    }
    edits = [
        lambda words: ["new" if i % 3 == 2 else word for i, word in enumerate(words)],
        lambda words: ["new" if i % 2 else word for i, word in enumerate(words)],
        lambda words: [word for i, word in enumerate(words) if i % 3 < 2],
        lambda words: [
            token
            for i, word in enumerate(words)
            for token in [word, "new"][: 1 + i % 2]
        ],
        lambda words: replace_random_words(
            rng, " ".join(words), len(words) * 2 // 5
        ).split(),
    ]
    variants = [edit(item) for item in items.values() for edit in edits]
    texts = {
        doc_id: " ".join([generate_text(rng, 20), *variant, generate_text(rng, 20)])
        for doc_id, variant in enumerate(variants)
    }
    scores = [
        (doc_id, item_id, reference_alignment_score(item, text.split()))
        for doc_id, text in texts.items()
        for item_id, item in items.items()
    ]
    expected = {
        row
        for row in scores
        if row[2] >= MatchCriteria().needed_scores(len(items[row[1]]))
    }
    benchmark_df = benchmark(
        spark, {item_id: " ".join(item) for item_id, item in items.items()}
    )
    actual = {
        row[:3]
        for row in benchmark_matches(documents(spark, texts), benchmark_df)
        .dropna()
        .collect()
    }
    assert actual == expected and {row[0] % len(edits) for row in actual} == set(
        range(len(edits))
    )


def test_multi_block_benchmark_scans_corpus_twice_and_returns_same_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 500)
    rng = random.Random(8)
    template = generate_text(rng, 14)
    items = {
        item_id: f"{template * (item_id % 2)} {generate_text(rng, 30)}"
        for item_id in range(60)
    }
    items |= {60: generate_text(rng, 600), 61: "lonely", 62: None}
    texts = {
        i: f"{generate_text(rng, 60)} {replace_random_words(rng, items[i], i % 9)}"
        for i in range(0, 61, 3)
    }
    texts |= {100 + i: generate_text(rng, 80) for i in range(20)} | {
        200: "so Lonely!",
        201: None,
    }
    corpus_df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark_df = benchmark(spark, items)
    texts_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        texts_read.add(1)
        return text

    matches = benchmark_matches(
        corpus_df.withColumn("text", count_reads("text")),
        benchmark_df,
        block_bytes=1500,
    ).collect()
    assert texts_read.value == 2 * len(texts)
    assert sorted(matches, key=str) == sorted(
        benchmark_matches(corpus_df, benchmark_df).collect(), key=str
    )
    injected = {(i, i) for i in range(0, 61, 3)} | {
        (9, item_id) for item_id in range(1, 60, 2)
    }
    expected = {
        (
            doc_id,
            item_id,
            reference_alignment_score(items[item_id].split(), texts[doc_id].split()),
        )
        for doc_id, item_id in injected
    } | {(200, 61, MATCH)}
    assert expected <= {row[:3] for row in matches} and not [
        row for row in matches if 100 <= row.doc_id < 200
    ]


def test_multi_block_benchmark_with_empty_corpus(spark):
    benchmark_df = benchmark(spark, {1: "a b c d", 2: None})
    assert (
        benchmark_matches(documents(spark, {}), benchmark_df, block_bytes=8).collect()
        == []
    )


@pytest.mark.parametrize(
    "texts, items", [({}, {1: "a b c d"}), ({1: "a b c d"}, {}), ({1: None}, {1: None})]
)
def test_empty_or_null_input_returns_no_matches(spark, texts, items):
    assert (
        benchmark_matches(documents(spark, texts), benchmark(spark, items)).collect()
        == []
    )
