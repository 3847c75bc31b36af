"""Test word-level and byte-level substring deduplication against a brute-force sliding-window reference."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from anchorline.llm.induced_sort import permuted_lcp, suffix_array
from anchorline.llm.repeats import HOT_KEY_THRESHOLD
from anchorline.llm.substring_dedup import remove_repeated_words
from anchorline.llm.suffix_array_dedup import remove_repeated_bytes
from anchorline.llm.suffix_automaton import SuffixAutomaton
from anchorline.llm.units import Words
from tests.llm.corpus import documents, replace_random_words, generate_text


def reference_repeat_masks(
    sequences: dict[int, tuple], length: int, within_document: bool
) -> dict[int, list[bool]]:
    first_seen, masks = {}, {}
    for doc_id, units in sorted(sequences.items()):
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - length + 1):
            position = (doc_id, start if within_document else 0)
            if (
                first_seen.setdefault(units[start : start + length], position)
                < position
            ):
                masks[doc_id][start : start + length] = [True] * length
    return masks


def summarise_removals(units: tuple, mask: list[bool]) -> tuple:
    boundaries = [
        i
        for i, (a, b) in enumerate(itertools.pairwise([False, *mask, False]))
        if a != b
    ]
    retained_units = [unit for unit, is_removed in zip(units, mask) if not is_removed]
    return (
        len(units),
        sum(mask),
        list(zip(boundaries[::2], boundaries[1::2])),
        retained_units,
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    boilerplate = generate_text(rng, 70)
    base = generate_text(rng, 200)
    long_text = generate_text(rng, 20_000)
    corpus = [
        None,
        "",
        " \n\t ",
        "short",
        "ab " * 14_000,
        "ab " * 60,
        "é" * 300,
        long_text,
        replace_random_words(rng, long_text, 150),
    ]
    corpus += [base, base]
    corpus += [
        base.replace(" ", " \n\x0b"),
        base.replace(" ", " "),
        (passage := generate_text(rng, 80)) + " and " + passage,
    ]
    corpus += [" ".join(base.split()[:num_words]) for num_words in (49, 50, 51)]
    corpus += [
        f" {boilerplate} ".join(generate_text(rng, rng.randrange(40), 3) for _ in "ab")
        for _ in range(4 * HOT_KEY_THRESHOLD)
    ]
    corpus += [
        replace_random_words(rng, base, 2) for _ in range(2 * HOT_KEY_THRESHOLD)
    ] + [generate_text(rng, 100) for _ in range(20)]
    rng.shuffle(corpus)
    return {(i - 50) * 10**12: text for i, text in enumerate(corpus)}


@pytest.mark.parametrize(
    "min_words, shard_bytes, broadcast_shards",
    [(50, 1 << 18, 16), (50, 2000, 3), (3, 20_000, 0)],
    ids=str,
)
def test_removes_repeated_words(spark, texts, min_words, shard_bytes, broadcast_shards):
    doc_words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: summarise_removals(doc_words[doc_id], mask)
        for doc_id, mask in reference_repeat_masks(doc_words, min_words, False).items()
    }
    rows = remove_repeated_words(
        documents(spark, texts), min_words, shard_bytes, broadcast_shards
    ).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.spans, row.text.encode().split())
        for row in rows
    } == expected


@pytest.mark.parametrize(
    "min_bytes, shard_bytes", [(100, 1 << 19), (100, 2000), (7, 20_000)], ids=str
)
def test_removes_repeated_bytes(spark, texts, min_bytes, shard_bytes):
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: summarise_removals(doc_bytes[doc_id], mask)
        for doc_id, mask in reference_repeat_masks(doc_bytes, min_bytes, True).items()
    }
    rows = remove_repeated_bytes(
        documents(spark, texts), min_bytes, shard_bytes
    ).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: (row.n_bytes, row.n_removed, row.spans, list(row.kept))
        for row in rows
    } == expected


@pytest.mark.parametrize(
    "copies", [HOT_KEY_THRESHOLD - 1, HOT_KEY_THRESHOLD, 4 * HOT_KEY_THRESHOLD]
)
def test_hash_collisions_are_not_treated_as_duplicates(spark, copies):
    # The second word is crafted to have the same hash as the first.
    words = ["characterization", "jvsnxzch8eB>V^6S"]
    prefix = generate_text(random.Random(2), 49)
    assert len(set(Words(pa.array(words)).hashes())) == 1
    corpus = {
        doc_id: f"{prefix}{' ' * (1 + doc_id % 3)}{words[doc_id == copies]}"
        for doc_id in range(copies + 1)
    }
    removed_counts_df = remove_repeated_words(
        documents(spark, corpus), shard_bytes=2000
    ).select("doc_id", "n_removed")
    assert dict(removed_counts_df.collect()) == dict.fromkeys(corpus, 50) | {
        0: 0,
        copies: 0,
    }


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("few", [{}, {1: None, 2: ""}], ids=["no rows", "no text"])
def test_empty_input_removes_nothing(spark, operator, few):
    assert {
        row.doc_id: row.n_removed for row in operator(documents(spark, few)).collect()
    } == dict.fromkeys(few, 0)


def assert_sorted_suffixes(text: bytes):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data)
    plcp = permuted_lcp(data, suffixes)
    assert sorted(suffixes) == list(range(len(text)))
    for prev_start, start in itertools.pairwise([len(text), *suffixes.tolist()]):
        left, right = (
            text[offset : offset + plcp[start] + 1] for offset in (prev_start, start)
        )
        assert left < right and left[: plcp[start]] == right[:-1]


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes) | st.binary())
def test_suffix_array_and_lcp(text):
    assert_sorted_suffixes(text)


def test_suffix_array_with_bucketed_scan_on_large_shard():
    text = generate_text(random.Random(2), 10_000).encode()
    assert_sorted_suffixes(text + b"\0" * 20 + text[:30_000] + b"\xff" * 20 + text)


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=12),
    st.integers(0, 4),
)
def test_matching_statistics(passages, text, cutoff_id):
    automaton = SuffixAutomaton(
        (doc_id, map(str.encode, passage)) for doc_id, passage in enumerate(passages)
    )
    substrings = {
        passage[start:stop]
        for passage in passages[:cutoff_id]
        for start in range(12)
        for stop in range(13)
    } | {""}
    end_offsets = range(1, len(text) + 1)
    expected = [
        max(stop - start for start in range(stop + 1) if text[start:stop] in substrings)
        for stop in end_offsets
    ]
    assert (
        list(automaton.matching_statistics(map(str.encode, text), cutoff_id))
        == expected
    )
