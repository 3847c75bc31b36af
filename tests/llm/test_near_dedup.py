"""Test near-duplicate clusters against brute-force pairwise weighted Jaccard similarity."""

import collections
import itertools
import math
import random

import numpy as np
import pytest

from anchorline.llm import near_dedup
from anchorline.llm.components import connected_components
from anchorline.llm.near_dedup import near_duplicate_classes
from anchorline.llm.shingle_weights import ENTRY_DTYPE
from anchorline.llm.weighted_minhash import WeightedSampler, weighted_jaccard
from tests.llm.corpus import documents, replace_random_words, generate_text


def roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    first_id_by_text = {}
    edges = [
        (doc_id, first_id_by_text.setdefault(text or "", doc_id))
        for doc_id, text in sorted(texts.items())
    ]
    counts = {
        doc_id: collections.Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for text, doc_id in first_id_by_text.items()
        if (words := text.lower().replace("!", " ").split())
    }
    doc_frequencies = collections.Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(first_id_by_text)) / (1 + count)))
        for shingle, count in doc_frequencies.items()
    }
    totals = {
        doc_id: sum(count * idf[shingle] for shingle, count in doc_counts.items())
        for doc_id, doc_counts in counts.items()
    }
    for a, b in itertools.combinations(counts, 2):
        overlap = sum(
            min(counts[a][key], counts[b][key]) * idf[key]
            for key in counts[a].keys() & counts[b].keys()
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            edges.append((a, b))
    return roots(texts, edges)


def test_clusters_match_brute_force(spark):
    rng = random.Random(9)
    common_text = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000)
    repeated_phrase = generate_text(rng, 7) + " "
    corpus = [
        None,
        "",
        "!!",
        "!!",
        "!!!",
        "two words",
        "Two words!",
        long_text,
        replace_random_words(rng, long_text, 300),
    ]
    corpus += (
        [repeated_phrase * repeats for repeats in (10, 50, 55, 200)]
        + [common_text] * 40
        + [generate_text(rng, 100) for _ in range(30)]
    )
    corpus += [
        replace_random_words(rng, common_text, rng.randrange(1, 4)) for _ in range(60)
    ]
    for _ in range(12):
        variants = [rng.choice([common_text, generate_text(rng, 150)])]
        for _ in range(10):
            variants.append(
                replace_random_words(
                    rng, rng.choice(variants[-2:]), rng.randrange(1, 5)
                )
            )
        corpus += variants
    texts = dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus))

    expected = brute_force_clusters(texts)
    clusters = near_duplicate_classes(documents(spark, texts), block_documents=16)
    assert sorted(clusters.collect()) == sorted(expected.items())
    assert 60 < len(set(expected.values())) < len(set(corpus)) - 60


def test_avoids_all_pairs_comparison_when_hub_matches_no_candidates(spark, monkeypatch):
    rng = random.Random(14)
    words = generate_text(rng, 200).split()
    # The excerpt has the lowest total weight, so it becomes the hub, but it is too short to match any of the copies.
    texts = {0: " ".join(words[:150])} | {
        doc_id: " ".join([*words, f"copy{doc_id}"]) for doc_id in range(1, 241)
    }
    texts |= {
        doc_id: replace_random_words(rng, " ".join(words), 4)
        for doc_id in range(241, 247)
    }
    call_stats = []
    original_links_in_tiles = near_dedup._links_in_tiles

    def spy_links_in_tiles(vectors, block_assignments, tiles, threshold):
        call_stats.append(
            (
                block_assignments.select("cell", "block").distinct().count(),
                tiles.count(),
            )
        )
        return original_links_in_tiles(vectors, block_assignments, tiles, threshold)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    assert dict(
        near_duplicate_classes(documents(spark, texts), block_documents=8).collect()
    ) == brute_force_clusters(texts)
    (num_blocks, first_pass_tiles), (_, second_pass_tiles) = call_stats
    assert (
        num_blocks > 35
        and first_pass_tiles + second_pass_tiles < num_blocks * (num_blocks + 1) / 2 / 3
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "one", 3: ""}], ids=["no rows", "no candidates"]
)
def test_handles_input_without_candidate_pairs(spark, texts):
    assert dict(
        near_duplicate_classes(documents(spark, texts)).collect()
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("size", [5, 2000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(2**63, size=size)
    idf = rng.uniform(1, 10, size)
    a, b = (
        np.rec.fromarrays([shingles, rng.integers(1, 5, size), idf], ENTRY_DTYPE)
        for _ in range(2)
    )
    similarity = (
        np.minimum(a["count"], b["count"])
        @ idf
        / (np.maximum(a["count"], b["count"]) @ idf)
    )
    sampler = WeightedSampler(4000)
    assert weighted_jaccard([a], [b]).item() == pytest.approx(similarity)
    assert np.mean(sampler.sample(a) == sampler.sample(b)) == pytest.approx(
        similarity, abs=0.03
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(10).sample(range(10_000), 300)
    edges = [
        *itertools.pairwise(nodes[:40]),
        *((max(nodes[40:]), node) for node in nodes[40:]),
        (nodes[1], nodes[0]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in roots(nodes, edges).items() if pair[0] != pair[1]
    )
