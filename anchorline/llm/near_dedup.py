"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Documents that share an LSH band are candidates, which are verified by exact similarity. To avoid all-pairs comparison
in very large buckets, each document is first verified against one *hub*: the nearby document with the lowest total
weight, and so the least unique content. Documents that pass are connected through the hub. The remaining candidate
pairs are compared block by block, and each comparison emits a spanning forest instead of every matching pair. A large
cluster that its hub fails to connect is first compared with one of its blocks, which usually prunes most other pairs.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    struct,
)

from anchorline.llm.arrays import splitmix64
from anchorline.llm.components import connected_components
from anchorline.llm.frames import (
    SALT_BUCKETS,
    hash_bucket,
    digest,
    salted_join,
    settle,
    filter_shared_keys,
    prepare_texts,
)
from anchorline.llm.shingle_weights import ENTRY_DTYPE, ShingleConfig, tfidf_vectors
from anchorline.llm.weighted_minhash import WeightedSampler, weighted_jaccard

SIMILARITY_THRESHOLD = 0.8
BANDS, BAND_SAMPLES = 25, 5
BLOCK_DOCUMENTS = 512

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 512
_ROUNDING_TOLERANCE = 1e-7


def near_duplicate_classes(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_config: ShingleConfig = ShingleConfig(),
    num_bands: int = BANDS,
    samples_per_band: int = BAND_SAMPLES,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Edges connect exact duplicates, and candidates whose weighted Jaccard similarity is at least ``similarity``. With
    the default bands, LSH misses a pair at exactly 0.8 with probability 1 in 20,000. Shingles ignore case and
    punctuation, and their document frequencies count exact duplicates once.

    Null text is treated as empty, and a text without words matches only exact duplicates. Long texts are not truncated.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = prepare_texts(documents)
    digests = texts.select(
        "doc_id", digest("text").alias("digest"), octet_length("text").alias("bytes")
    )
    digests = settle(digests, "digests")
    duplicates = settle(
        filter_shared_keys(digests.drop("bytes"), "digest", "doc_id").where(
            "least < doc_id"
        ),
        "copies",
    )
    n_documents, n_bytes = digests.agg(
        count("*"), coalesce(F.sum("bytes"), lit(0))
    ).first()
    n_distinct = n_documents - duplicates.count()
    threshold = similarity - _ROUNDING_TOLERANCE

    # Similarity is bounded above by the fraction of a document's weight that is shared with other documents.
    vectors = tfidf_vectors(
        texts,
        duplicates.select("doc_id"),
        n_distinct,
        n_bytes,
        shingle_config,
        threshold,
    )
    vectors = settle(vectors, "vectors")
    buckets = settle(
        filter_shared_keys(
            settle(_compute_lsh_bands(vectors, num_bands, samples_per_band), "bands"),
            "band",
            "member",
        ),
        "buckets",
    )
    cells = settle(_verify_against_hubs(vectors, buckets, threshold), "cells")
    edges = _links(vectors, buckets, cells, threshold, block_documents)

    canonical_ids = digests.join(duplicates, "doc_id", "left").select(
        "doc_id", coalesce("least", "doc_id").alias("node")
    )
    with_roots = salted_join(
        canonical_ids, connected_components(edges), "node", ["doc_id"], "left"
    )
    return with_roots.select("doc_id", coalesce("root", "node").alias("class_id"))


def _decode_vectors(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(vector.as_buffer(), ENTRY_DTYPE) for vector in column]


def _compute_lsh_bands(
    vectors: DataFrame, num_bands: int, samples_per_band: int
) -> DataFrame:
    """Return one row per document and LSH band. The ``member`` struct sorts by weight."""

    def hash_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(num_bands * samples_per_band)
        for batch in batches:
            signatures = splitmix64(
                np.array(
                    [
                        sampler.sample(vector)
                        for vector in _decode_vectors(batch["vector"])
                    ]
                )
            )
            band_keys = (
                signatures.reshape(-1, samples_per_band).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "member": batch["member"].take(
                        np.arange(len(band_keys)) // num_bands
                    ),
                    "band": band_keys,
                }
            )

    members = vectors.select(struct("weight", "doc_id").alias("member"), "vector")
    return members.mapInArrow(
        hash_bands, "member struct<weight double, doc_id long>, band long"
    )


def _verify_against_hubs(
    vectors: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Compare each candidate with its hub and return its ``size`` and ``cell`` (``hub``, ``close``, ``remote``).

    ``close`` means the similarity to the hub meets the threshold. ``remote`` means the document has too much unique
    content to match any other remote document.
    """
    min_weight_neighbours = (
        buckets.groupBy("member.doc_id")
        .agg(F.min("least").alias("least"))
        .selectExpr("doc_id", "least.doc_id")
    )
    min_weight_neighbours = settle(
        min_weight_neighbours.toDF("doc_id", "via"), "lightest"
    )
    hubs = salted_join(
        min_weight_neighbours,
        min_weight_neighbours.toDF("via", "hub"),
        "via",
        ["doc_id"],
    )
    pairs = salted_join(
        hubs,
        vectors.selectExpr("doc_id AS hub", "vector AS hub_vector"),
        "hub",
        ["doc_id"],
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_pairs = zip(
                _decode_vectors(batch["vector"]), _decode_vectors(batch["hub_vector"])
            )
            is_close = [
                weighted_jaccard([vector], [hub]).item() >= threshold
                for vector, hub in vector_pairs
            ]
            yield batch.select(["doc_id", "size", "hub", "remote"]).append_column(
                "close", pa.array(is_close, pa.bool_())
            )

    is_remote = col("shared") < 2 * threshold / (1 + threshold) * col("weight")
    pairs = pairs.join(vectors, "doc_id").withColumn("remote", is_remote)
    verified = pairs.mapInArrow(
        verify, "doc_id long, size long, hub long, remote boolean, close boolean"
    )
    return verified.select(
        "doc_id", "size", struct("hub", "close", "remote").alias("cell")
    )


def _build_hub_links(cells: DataFrame) -> DataFrame:
    """Return edges from each hub and its ``close`` documents to the minimum id in that group."""
    close_docs = cells.where("cell.close").select("doc_id", "cell.hub")
    min_ids = close_docs.groupBy("hub").agg(
        least(F.min("doc_id"), "hub").alias("least")
    )
    return (
        salted_join(close_docs, min_ids, "hub", ["doc_id"])
        .select("doc_id", "least")
        .union(min_ids)
        .toDF("a", "b")
    )


def _links(
    vectors: DataFrame,
    buckets: DataFrame,
    cells: DataFrame,
    threshold: float,
    block_documents: int,
) -> DataFrame:
    """Return edges that connect all similar candidates.

    A cell's tile count is quadratic in its block count. When that cost dominates, tiles involving a cell's first block
    are compared first. The large components they reveal become cells whose members need no further mutual comparison.
    """
    edges = _build_hub_links(cells)
    placed, tiles = _plan_tiles(buckets, cells, block_documents)
    has_first_block = expr("block = 0 OR other_block = 0")
    n_first_pass, n_remaining = tiles.agg(
        count_if(has_first_block), count_if(~has_first_block)
    ).first()
    if n_remaining > n_first_pass:
        edges = settle(
            edges.union(
                _links_in_tiles(
                    vectors, placed, tiles.where(has_first_block), threshold
                )
            ),
            "first-links",
        )
        regrouped, replanned_tiles = _plan_tiles(
            buckets, _regroup_cells(cells, edges, block_documents), block_documents
        )
        placed, tiles = (
            (regrouped, replanned_tiles)
            if replanned_tiles.count() < n_remaining
            else (placed, tiles.where(~has_first_block))
        )
    return edges.union(_links_in_tiles(vectors, placed, tiles, threshold))


def _regroup_cells(
    cells: DataFrame, edges: DataFrame, min_component_size: int
) -> DataFrame:
    """Reassign the members of each large component to its root as their hub, and mark them ``close``."""
    components = connected_components(edges)
    large_components = (
        components.groupBy("root").count().where(col("count") >= min_component_size)
    )
    doc_roots = salted_join(components, large_components, "root", ["node"]).selectExpr(
        "node AS doc_id", "root"
    )
    cell_expr = "IF(root IS NULL, cell, struct(root AS hub, TRUE AS close, cell.remote AS remote)) AS cell"
    return settle(
        cells.join(doc_roots, "doc_id", "left").selectExpr("doc_id", "size", cell_expr),
        "cells",
    )


def _plan_tiles(
    buckets: DataFrame, cells: DataFrame, block_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' block assignments and the *tiles*, which are the pairs of blocks to compare.

    Cells that share a bucket are paired, including self-pairs, unless a hub already connects them or both are remote.
    """
    load = F.sum(1 + col("size") / _SHINGLES_PER_DOCUMENT)
    block_counts = cells.groupBy("cell").agg(
        ceil(load / block_documents).cast("int").alias("blocks")
    )
    placed = salted_join(cells, block_counts, "cell", ["doc_id"]).withColumn(
        "block", hash_bucket(col("blocks"), "doc_id")
    )
    placed = settle(placed, "blocks")

    band_cells = (
        buckets.select("band", "member.doc_id")
        .join(placed, "doc_id")
        .select("band", "cell", "blocks")
        .distinct()
    )
    tiles = (
        band_cells.join(band_cells.toDF("band", "other_cell", "other_blocks"), "band")
        .where("cell <= other_cell AND NOT (cell.remote AND other_cell.remote)")
        .where("NOT (cell.hub = other_cell.hub AND cell.close AND other_cell.close)")
        .drop("band")
        .distinct()
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
        .selectExpr("cell", "block", "other_cell", "other_blocks")
    )
    tiles = settle(tiles, "tiles").selectExpr(
        "*", "explode(sequence(0, other_blocks - 1)) AS other_block"
    )
    return placed, tiles.where("cell < other_cell OR block <= other_block")


def _links_in_tiles(
    vectors: DataFrame, placed: DataFrame, tiles: DataFrame, threshold: float
) -> DataFrame:
    """Return the edges found in each tile. Tiles are salted on both block keys, and blocks are built once per salt."""
    left_keys = ["cell", "block"]
    right_keys = ["other_cell", "other_block"]
    tiles = tiles.withColumn("salt", hash_bucket(SALT_BUCKETS, *left_keys, *right_keys))
    block_salts = tiles.selectExpr(
        "stack(2, cell, block, other_cell, other_block) AS (cell, block)", "salt"
    )
    blocks = (
        placed.join(
            block_salts.groupBy(*left_keys).agg(collect_set("salt").alias("salts")),
            left_keys,
        )
        .join(vectors, "doc_id")
        .withColumn("salt", explode("salts"))
        .groupBy(*left_keys, "salt")
        .agg(collect_list(struct("doc_id", "vector")).alias("members"))
    )
    block_pairs = tiles.join(blocks, [*left_keys, "salt"]).join(
        blocks.toDF(*right_keys, "salt", "others"), [*right_keys, "salt"]
    )
    return block_pairs.select("members", "others").mapInArrow(
        functools.partial(_compare_tiles, threshold), "a long, b long"
    )


def _compare_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for tile in zip(*batch.columns):
            (left_ids, left), (right_ids, right) = (
                block.values.flatten() for block in tile
            )
            rows, columns = np.nonzero(
                weighted_jaccard(_decode_vectors(left), _decode_vectors(right))
                >= threshold
            )
            forests.append(
                _spanning_forest(
                    left_ids.to_numpy()[rows], right_ids.to_numpy()[columns]
                )
            )
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["a", "b"])


def _spanning_forest(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge per document, preserving its connected components."""
    doc_ids, endpoints = np.unique(np.stack([left_ids, right_ids]), return_inverse=True)
    roots = np.arange(len(doc_ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    return np.stack([doc_ids, doc_ids[roots]])
