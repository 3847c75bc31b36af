"""Test phrase counts and collocations against a naive reference, including when the HAT-trie bursts and spills."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from anchorline.llm import phrase_counts, queries
from anchorline.llm.collocations import (
    COLLOCATIONS_SQL,
    mine_collocations,
    rank_collocations,
)
from anchorline.llm.hat_trie import WORD_IDS, HatTrie, pack_keys
from anchorline.llm.phrase_counts import count_phrases
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, generate_text

LANGUAGES = ["en", None, "", "a b\n%é+", "und"]


def make_multilingual_documents(spark, texts):
    return documents(spark, texts).withColumn(
        "lang", lit(LANGUAGES)[(col("doc_id") % len(LANGUAGES)).cast("int")]
    )


def reference_counts(texts):
    counts = Counter()
    for doc_id, text in texts.items():
        lang = LANGUAGES[doc_id % len(LANGUAGES)]
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            spans = (
                (i, j)
                for i in range(len(words))
                for j in range(i, min(i + 3, len(words)) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[i:j]) for i, j in spans
            )
    return counts


def reference_ranking(counts, top_k):
    frequent = {
        key: count for key, count in counts.items() if count >= 10 and len(key[1]) > 1
    }
    nested_bigrams = (
        (lang, words[i : i + 2], count)
        for (lang, words), count in frequent.items()
        if len(words) == 3
        for i in (0, 1)
    )
    subsumed = {
        (lang, bigram)
        for lang, bigram, count in nested_bigrams
        if 2 * count >= counts[lang, bigram]
    }
    rows, ranks = [], Counter()
    for (lang, words), count in frequent.items():
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        if (lang, words) not in subsumed:
            rows.append((-score, -count, " ".join(words), lang, left, right))
    for score, count, phrase, lang, left, right in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], phrase, -count, left, right, counts[
                lang, ()
            ], -score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    phrases = [
        "New York",
        "new\tYORK  city",
        "la la la la",
        "É é\xa0b 😀",
        "of the",
        "of the",
        "ad hoc",
    ]
    separators = [" ", " ", " ", ". ", ",", "\r\n", "?!", "\v"]
    generated = {
        doc_id: "".join(
            rng.choice([generate_text(rng, 3, 40), *phrases]) + rng.choice(separators)
            for _ in range(100)
        )
        for doc_id in range(60)
    }
    return generated | {
        60: None,
        61: "",
        62: " .\t",
        63: generate_text(rng, 300_000),
        64: "x" * 500_000,
    }


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 16, 256]),
    st.sampled_from([3, 50, WORD_IDS - 1]),
)
def test_trie_counts_are_exact(seed, num_slots, vocab_size):
    rng = np.random.default_rng(seed)
    trie = HatTrie(num_slots)
    expected = Counter()
    for size in (0, 5, 700, 300):
        ids = np.minimum(rng.zipf(1.3, (3, size)), vocab_size) - [[0], [1], [1]]
        trie.add(pack_keys(ids))
        expected.update(zip(*ids.tolist()))
    ids, counts = trie.entries()
    assert sorted(zip(zip(*ids.tolist()), counts.tolist())) == sorted(expected.items())


@pytest.mark.parametrize(
    "min_count, limits", [(1, {}), (3, {"trie_bytes": 1, "partition_bytes": 150_000})]
)
def test_phrase_counts_match_reference(spark, texts, monkeypatch, min_count, limits):
    monkeypatch.setattr(phrase_counts, "FAN_OUT", 4)
    rows = (
        count_phrases(make_multilingual_documents(spark, texts), min_count, **limits)
        .toArrow()
        .to_pylist()
    )
    expected = [
        (*key, count)
        for key, count in reference_counts(texts).items()
        if count >= min_count
    ]
    assert sorted(
        (row["lang"], tuple(row["words"]), row["count"]) for row in rows
    ) == sorted(expected)


def test_collocations_match_reference_ranking(spark, texts, monkeypatch):
    monkeypatch.setattr("anchorline.llm.collocations.COMMON_PARTS", 300)
    actual = mine_collocations(
        make_multilingual_documents(spark, texts), top=25
    ).collect()
    assert (
        sorted(actual) == sorted(reference_ranking(reference_counts(texts), 25))
        and len(actual) == 100
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**14
    counts = {
        ("en", ()): 9 * large_count,
        ("en", ("a",)): large_count,
        ("en", ("b",)): large_count + 1,
        ("en", ("a", "b")): large_count,
    }
    rows = [(*key, count) for key, count in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    assert rank_collocations(counts_df).collect() == [
        (
            "en",
            1,
            "a b",
            large_count,
            large_count,
            large_count + 1,
            9 * large_count,
            999_999,
        )
    ]


@pytest.mark.parametrize("few", [{}, {1: None, 2: ""}, {1: "too few words"}])
def test_returns_no_rows_without_frequent_phrases(spark, few):
    assert mine_collocations(make_multilingual_documents(spark, few)).collect() == []


def test_job_matches_sql_specification(spark, sample):
    assert_matches_sql(queries.collocations(spark, sample), sample, COLLOCATIONS_SQL)
