"""Test nearest-neighbour search over learned partitions against brute-force inner product search."""

import functools
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from anchorline.llm.learned_partitions import (
    partition_graph,
    fit_router,
    build_neighbour_graph,
)
from anchorline.llm.neighbours import build_index
from anchorline.llm.partition_tree import TreeConfig
from anchorline.llm.queries import nearest_neighbours, table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_against_brute_force(spark, large_sample):
    ids, vectors = map(
        np.array,
        zip(
            *table(spark, large_sample, "embeddings")
            .select("vec_id", "embedding")
            .collect()
        ),
    )
    products = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    expected = {
        (ids[row], ids[neighbour])
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour in np.argsort(-products[row])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in nearest_neighbours(spark, large_sample).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_search_is_exact_when_probing_all_partitions(spark):
    rng = np.random.default_rng(11)
    random_vectors = (
        (rng.normal(size=(150, 6)) * rng.uniform(0.1, 9, (150, 1)))
        .astype(np.float32)
        .tolist()
    )
    vectors = dict(
        enumerate(
            random_vectors + [[30.1, -20.0, 0.0, 0.0, 0.0, 1.0]] * 80 + [[2.0, 1.0]],
            -20,
        )
    )
    vectors = {
        vec_id: np.float32(vector).tolist() for vec_id, vector in vectors.items()
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *vectors.items(),
        *zip(range(1000, 2000, 10), invalid_vectors),
        (None, random_vectors[0]),
        (0, vectors[0]),
        (1, None),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "partition", "score"], lit(1))
    )

    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        products = {
            vec_id: map(operator.mul, vectors[query_id], vector)
            for vec_id, vector in vectors.items()
        }
        del products[query_id]
        ranked = sorted(
            (-functools.reduce(operator.add, terms), vec_id)
            for vec_id, terms in products.items()
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:40], 1)
        ]
    index = build_index(df, TreeConfig(leaf_rows=30))
    queries = df.where("vec_id % 10 = 0")
    leaf_sizes = [leaf.size for leaf in index.tree.nodes.where("leaf").collect()]
    assert (
        sum(leaf_sizes) == index.vectors.count() == len(vectors)
        and len(leaf_sizes) >= 8
        and max(leaf_sizes) >= 80
    )
    assert (
        sorted(
            index.search(queries, k=40, probes=len(leaf_sizes), block_rows=50).collect()
        )
        == expected
    )
    assert index.search(queries, k=40, probes=1, block_rows=7).count() == len(expected)


def test_scored_pairs_scale_linearly_on_clustered_vectors(spark):
    pair_counts = []
    for num_rows in (4000, 16000):
        rng = np.random.default_rng(13)
        points = rng.normal(size=(num_rows // 40, 32))[
            rng.integers(num_rows // 40, size=num_rows)
        ] + rng.normal(0, 0.1, (num_rows, 32))
        points = np.float32(points / np.linalg.norm(points, axis=1, keepdims=True))
        df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(num_rows), "embedding": list(points)})
        )
        index, queries = build_index(
            df, TreeConfig(leaf_rows=256, fanout=16)
        ), df.where("vec_id % 20 = 0")
        probes = index.probes_for(queries, k=20)
        pair_counts.append(index.scored_pairs(queries, 20, probes))

        products = np.where(
            np.arange(0, num_rows, 20)[:, None] == np.arange(num_rows),
            -np.inf,
            points[::20] @ points.T,
        )
        expected = {
            (20 * row, neighbour)
            for row, neighbours in enumerate(np.argsort(-products)[:, :20])
            for neighbour in neighbours
        }
        actual = {
            (row.query_id, row.vec_id)
            for row in index.search(queries, 20, probes).collect()
        }
        assert len(actual & expected) >= 0.9 * len(expected)
        assert index.tree.nodes.where("leaf AND size > 256").isEmpty()
    assert pair_counts[1] <= 6 * pair_counts[0]


def test_oversized_vector_is_scored_in_full_without_increasing_classifier_dimension(
    spark,
):
    rows = [(vec_id, [1.0, vec_id / 512]) for vec_id in range(300)]
    rows += [(vec_id, [0.0] * 5000 + [2.0]) for vec_id in (300, 301)]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = build_index(vectors)
    assert index.tree.root.width == 2
    assert index.search(vectors.where("vec_id = 300"), k=1).collect() == [
        (300, 1, 301, 4.0)
    ]


def test_search_with_fewer_than_k_candidates(spark):
    for rows, expected in [
        ([], []),
        ([(0, [1.0]), (1, [-2.0])], [(0, 1, 1, -2.0), (1, 1, 0, -2.0)]),
    ]:
        vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
        assert sorted(build_index(vectors).search(vectors, k=20).collect()) == expected


def test_partitions_are_balanced_and_keep_clusters_together():
    rng = np.random.default_rng(12)
    points = rng.normal(size=(64, 24))[rng.integers(64, size=4096)] + rng.normal(
        0, 0.3, (4096, 24)
    )
    train, holdout = np.split(points / np.linalg.norm(points, axis=1, keepdims=True), 2)
    assert set(np.bincount(partition_graph(build_neighbour_graph(train), 16))) == {128}
    ranking = np.argsort(-fit_router(train, 16).log_chances(holdout))
    neighbour_partitions = ranking[:, 0][build_neighbour_graph(holdout)]
    assert (
        (neighbour_partitions == ranking[:, :1])
        | (neighbour_partitions == ranking[:, 1:2])
    ).mean() > 0.95
