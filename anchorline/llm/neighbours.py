"""Approximate maximum inner product search over a tree of learned partitions.

Each vector is stored in its most probable leaf. A query probes its most probable leaves and is scored exactly against
their vectors. The number of probes is calibrated against a brute-force search, because it depends on how clustered the
vectors are. Leaf size stays constant as the table grows, so on clustered vectors the cost per query does too. Large or
frequently probed leaves and their queries are split into blocks to avoid task skew.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, lit, row_number, sequence

from anchorline.llm.arrays import ranges, run_offsets
from anchorline.llm.frames import (
    broadcast_or_salted_join,
    bounded_sample,
    hash_bucket,
    deduplicate_by_id,
    settle,
)
from anchorline.llm.partition_tree import (
    TreeConfig,
    PartitionTree,
    as_matrix,
    build_tree,
)

TARGET_RECALL = 0.95
TEST_QUERIES = 256
BLOCK_ROWS = 1024
MIN_BEAM_WIDTH = 64

_HITS_SCHEMA = "query_id long, vec_id long, score double, partition string"


@dataclass(frozen=True)
class PartitionIndex:
    """A search index holding the classifier ``tree`` and all ``vectors``, each labelled with its leaf ``partition``."""

    tree: PartitionTree
    vectors: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the top ``k`` vectors found per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` have ``vec_id`` and ``embedding``, and are filtered like the indexed vectors. A query never matches
        its own id. Scores are double-precision inner products, and ties go to the smaller ``vec_id``. Each query
        searches ``probes`` leaves (default: :meth:`probes_for`), or more if those contain too few vectors.
        """
        queries = settle(_filter_valid_vectors(queries), "queries")
        probed_leaves = settle(
            self._visits(queries, k, probes or self.probes_for(queries, k)), "visits"
        )
        query_counts = probed_leaves.groupBy("partition", "size").count()
        grid = {"columns": col("size") / block_rows, "rows": col("count") / block_rows}
        grid = query_counts.select(
            "partition",
            *(ceil(blocks).cast("int").alias(axis) for axis, blocks in grid.items()),
        )
        grid = settle(grid, "grid")
        routed_queries = probed_leaves.drop("size").join(queries, "vec_id")
        tiles = _assign_tiles(routed_queries, grid, "rows", "columns").cogroup(
            _assign_tiles(self.vectors, grid, "columns", "rows")
        )
        hits = tiles.applyInArrow(functools.partial(_top_k_in_tile, k), _HITS_SCHEMA)
        return _top_k_per_query(hits, k).select("query_id", "rank", "vec_id", "score")

    def scored_pairs(self, queries: DataFrame, k: int, probes: int) -> int:
        """Count the inner products that :meth:`search` would compute, without computing them."""
        return (
            self._visits(_filter_valid_vectors(queries), k, probes)
            .agg(F.sum("size"))
            .first()[0]
            or 0
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = TEST_QUERIES,
    ) -> int:
        """Return the minimum number of probes that reaches ``target_recall``, according to :meth:`recall_curve`."""
        return len(self.recall_curve(queries, k, target_recall, sample_size))

    def recall_curve(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 1.0,
        sample_size: int = TEST_QUERIES,
    ) -> np.ndarray:
        """Return the recall at 1, 2, ... probes until it reaches ``target_recall``.

        The ground truth comes from a brute-force search for at most ``sample_size`` queries.
        """
        sample = settle(
            bounded_sample(
                _filter_valid_vectors(queries), "vec_id", sample_size, seed=1
            ),
            "test-queries",
        )
        sample_table = sample.toArrow()

        def brute_force_search(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_in_tile(k, sample_table, pa.table(batch)).to_batches()

        ground_truth = _top_k_per_query(
            self.vectors.mapInArrow(brute_force_search, _HITS_SCHEMA), k
        ).selectExpr("query_id AS vec_id", "partition")
        ground_truth = settle(ground_truth, "true-neighbours")
        curve = np.zeros(0)
        while not (meets_target := curve >= min(target_recall, 1.0)).any():
            beam_width = _beam_width(k, len(curve) + 1)
            required_probes = (
                ground_truth.join(
                    self.tree.route(sample, beam_width), ground_truth.columns, "left"
                )
                .select("probe")
                .toArrow()[0]
            )
            miss_counts = len(required_probes) - np.cumsum(
                np.bincount(
                    required_probes.drop_null().to_numpy() - 1, minlength=beam_width
                )
            )
            curve = np.append(
                curve, 1 - miss_counts[len(curve) :] / max(len(required_probes), 1)
            )
        return curve[: meets_target.argmax() + 1]

    def _visits(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("vec_id").orderBy("probe")
        ) - col("size")
        routes = self.tree.route(queries, _beam_width(k, probes)).withColumn(
            "seen", preceding_size
        )
        return routes.where((col("probe") <= probes) | (col("seen") <= k)).select(
            "vec_id", "partition", "size"
        )


def build_index(
    vectors: DataFrame, config: TreeConfig = TreeConfig()
) -> PartitionIndex:
    """Learn partitions from bounded samples of ``vectors`` (``vec_id``, ``embedding``), then index the full table.

    Vectors that are null, all zero, or contain null or non-finite components are dropped. Short vectors are
    zero-padded, and overlong ones are routed on their leading components but scored in full. Rows with a null
    ``vec_id`` are dropped, and duplicate ids keep the greatest vector. Other columns are ignored, and empty input
    produces an index that returns no results.
    """
    return PartitionIndex(*build_tree(_filter_valid_vectors(vectors), config))


def _beam_width(k: int, probes: int) -> int:
    """Return the number of nodes kept per level. It grows in large steps so one routing covers many probe counts."""
    width = MIN_BEAM_WIDTH
    while width < max(probes, k + 1):
        width *= 4
    return width


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    return vectors.where(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )


def _assign_tiles(df: DataFrame, grid: DataFrame, hash_axis: str, replicate_axis: str):
    """Group rows by tile of their partition's grid: hash along ``hash_axis`` and replicate along ``replicate_axis``."""
    bucketed = broadcast_or_salted_join(df, grid, "partition", ["vec_id"]).withColumn(
        hash_axis, hash_bucket(col(hash_axis), "vec_id")
    )
    replicated = bucketed.withColumn(
        replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
    )
    return replicated.groupBy("partition", "rows", "columns")


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _top_k_in_tile(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return the top ``k`` vectors for each query within one tile.

    Rounding in a matrix product varies by position, which would break ties nondeterministically. The product is
    therefore only used to select candidates, and final scores are summed in component order.
    """
    width = min(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (queries, vectors)
    )
    query_matrix = as_matrix(queries, width)
    vector_matrix = as_matrix(vectors, width)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    is_candidate = query_ids[:, None] != vec_ids
    if len(vectors) > k + 1:
        products = query_matrix @ vector_matrix.T
        tolerance = (
            2**-50
            * width
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max()
        )
        is_candidate &= (
            products
            >= (np.partition(products, -k - 1, axis=1)[:, -k - 1] - tolerance)[:, None]
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_component[query_idx] * vector_component[vector_idx]
    offsets = run_offsets(query_idx)
    top_k = np.lexsort([vec_ids[vector_idx], -scores, query_idx])[
        ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]
    columns = [
        query_ids[query_idx[top_k]],
        vec_ids[vector_idx[top_k]],
        scores[top_k],
        vectors["partition"].take(vector_idx[top_k]),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "partition"])
