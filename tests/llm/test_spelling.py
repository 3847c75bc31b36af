"""Test spelling groups against a brute-force pairwise comparison of all words."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from anchorline.llm.sorted_scan import one_edit_pairs
from anchorline.llm.spelling import group_spellings, extract_word_occurrences
from tests.llm.corpus import documents


def is_near(a: str, b: str) -> bool:
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


@given(
    st.lists(
        st.sets(st.text("ab\0😀", max_size=5), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_one_edit_pairs_match_brute_force_within_each_list(word_lists):
    entries = [
        (list_id, word)
        for list_id, words in enumerate(word_lists)
        for word in sorted(words)
    ]
    actual = one_edit_pairs(
        [word for _, word in entries], np.cumsum([0, *map(len, word_lists)])
    )
    pairs = itertools.combinations(enumerate(entries), 2)
    assert sorted(actual.T.tolist()) == [
        [i, j] for (i, a), (j, b) in pairs if a[0] == b[0] and is_near(a[1], b[1])
    ]


@pytest.mark.parametrize("list_letters", [1 << 16, 30])
def test_groups_match_brute_force(spark, list_letters):
    rng = random.Random(13)
    # A third of the words share a ten-letter prefix.
    stems = ["", "abé", "commonstem"]
    words = {
        rng.choice(stems) + "".join(rng.choices("abÉ×", k=rng.randrange(3, 7)))
        for _ in range(900)
    }
    counts = {
        word: rng.choice([1, 4, 5, 5, 6, 25, 25, 125, 625]) for word in sorted(words)
    }
    tokens = [
        rng.choice([word, word.replace("a", "A")])
        for word in Counter(counts).elements()
    ]
    texts = {
        doc_id: rng.choice([" ", "9", "\n", "ā"]).join(tokens[doc_id::20])
        for doc_id in range(20)
    }
    occurrences_df = extract_word_occurrences(
        documents(spark, texts | {20: None, 21: ""})
    )
    expected = brute_force_corrections(
        {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    )
    assert (
        sorted(group_spellings(occurrences_df, list_letters=list_letters).collect())
        == expected
    )
    assert any(
        root not in (word, correction) for word, correction, root, *_ in expected
    )


def test_handles_very_long_words(spark):
    word = "ab" * 100_000
    counts = {word: 25, word[:-7] + word[-6:]: 5, word[:9] + "cc" + word[11:]: 5}
    texts = dict(enumerate(Counter(counts).elements()))
    assert sorted(
        group_spellings(extract_word_occurrences(documents(spark, texts))).collect()
    ) == brute_force_corrections(counts)


def test_handles_short_empty_and_null_words(spark):
    counts = {"": 1, "a": 5, "b": 25, "ab": 1, "cd": 1}
    rows = [(word, 7) for word in [*Counter(counts).elements(), None]]
    occurrences_df = spark.createDataFrame(rows, "word string, n int")
    assert sorted(
        group_spellings(occurrences_df, min_length=0, min_count=1).collect()
    ) == brute_force_corrections(counts)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_empty_input_returns_no_rows(spark, texts):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, texts))).collect()
        == []
    )
