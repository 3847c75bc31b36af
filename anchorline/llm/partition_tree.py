"""A tree of learned partitions that grows with the table to keep its leaves small.

The root classifier is fitted on a sample of all vectors. Each oversized partition is split recursively by its own
classifier, which an executor fits on a sample of that partition. Partitions are identified by their path, such as
``/12/7``. Only the root classifier is held on the driver. The others are stored as DataFrame rows and cogrouped with
their vectors in a shuffle.
"""

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    regexp_replace,
    row_number,
    xxhash64,
)

from anchorline.llm.frames import (
    broadcast_or_salted_join,
    bounded_sample,
    hash_bucket,
    cogroup_by_key,
    settle,
)
from anchorline.llm.learned_partitions import Router, fit_router

SAMPLE_ROWS_PER_PARTITION = 128

_MIN_SAMPLE_ROWS = 1024
_ROUTING_BLOCK_ROWS = 4096
_ROUTED_SCHEMA = "vec_id long, partition string, log_chance float"

_RoutingStep = Callable[[Router, pa.Table], pa.Table]


@dataclass(frozen=True)
class TreeConfig:
    """Settings for splitting partitions.

    A partition with more than ``leaf_rows`` rows is split into at most ``fanout`` children by a classifier fitted on at
    most ``sample_rows`` of its rows.
    """

    leaf_rows: int = 2048
    fanout: int = 64
    sample_rows: int = 8192


@dataclass(frozen=True)
class PartitionTree:
    """The ``root`` classifier, a DataFrame of classifiers for each of the ``levels`` below it, and all ``nodes``.

    Each node has a ``partition`` path, a ``size`` (its vector count, never 0) and a ``leaf`` flag.
    """

    root: Router
    levels: Sequence[DataFrame]
    nodes: DataFrame

    def route(self, queries: DataFrame, beam_width: int) -> DataFrame:
        """Return each query's most probable leaves as ``vec_id``, ``partition``, ``size`` and ``probe`` (1-based).

        A node's probability is the product of the probabilities along its path. Beam search keeps the top
        ``beam_width`` nodes at each level.
        """
        frontier = self._most_probable(
            _apply_root_router(
                queries, self.root, _route_to_all_children, _ROUTED_SCHEMA
            ),
            beam_width,
        )
        for routers in self.levels:
            frontier = settle(frontier, "routes")
            active_queries = frontier.where("NOT leaf").join(queries, "vec_id")
            children = _apply_partition_routers(
                active_queries, routers, _route_to_all_children, _ROUTED_SCHEMA
            )
            frontier = self._most_probable(
                children.union(frontier.where("leaf").select(*children.columns)),
                beam_width,
            )
        return frontier.select("vec_id", "partition", "size", "probe")

    def _most_probable(self, candidates: DataFrame, beam_width: int) -> DataFrame:
        rank_window = Window.partitionBy("vec_id").orderBy(
            desc("log_chance"), "partition"
        )
        non_empty = broadcast_or_salted_join(
            candidates, self.nodes, "partition", ["vec_id"]
        )
        return non_empty.withColumn("probe", row_number().over(rank_window)).where(
            col("probe") <= beam_width
        )


def build_tree(
    vectors: DataFrame, config: TreeConfig
) -> tuple[PartitionTree, DataFrame]:
    """Return the tree for ``vectors`` (``vec_id``, ``embedding``) and the vectors with their leaf ``partition``.

    Classifiers use the 99th-percentile embedding length, so a single overlong vector doesn't widen their samples.
    Duplicate vectors cannot be separated, so a partition that retains over 90% of its parent's rows stays a leaf.
    """
    width = (
        vectors.selectExpr(
            "INT(percentile_disc(0.99) WITHIN GROUP (ORDER BY size(embedding)))"
        ).first()[0]
        or 1
    )
    sample = as_matrix(
        bounded_sample(vectors, "vec_id", config.sample_rows)
        .toArrow()
        .sort_by("vec_id"),
        width,
    )
    root = fit_router(
        sample, int(np.clip(len(sample) // SAMPLE_ROWS_PER_PARTITION, 1, config.fanout))
    )

    schema = vectors.schema.toDDL() + ", partition string"
    assigned = _apply_root_router(vectors, root, _route_to_best_child, schema)
    levels, nodes, leaf_vectors = [], [], []
    while True:
        assigned = settle(assigned, "vector-index")
        nodes.append(
            settle(
                _summarize_nodes(assigned, config.leaf_rows, below_root=not levels),
                "tree-nodes",
            )
        )
        if nodes[-1].where("NOT leaf").isEmpty():
            tree = PartitionTree(root, levels, functools.reduce(DataFrame.union, nodes))
            return tree, functools.reduce(DataFrame.union, leaf_vectors, assigned)
        with_node_stats = broadcast_or_salted_join(
            assigned, nodes[-1], "partition", ["vec_id"]
        )
        leaf_vectors.append(with_node_stats.where("leaf").select(*assigned.columns))
        levels.append(
            settle(
                _fit_routers(with_node_stats.where("NOT leaf"), width, config),
                "routers",
            )
        )
        assigned = _apply_partition_routers(
            with_node_stats.where("NOT leaf"), levels[-1], _route_to_best_child, schema
        )


def as_matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Convert the ``embedding`` column to a matrix, truncating or zero-padding each row to ``width``."""
    lengths = np.asarray(pc.list_value_length(rows["embedding"]))
    components = (
        rows["embedding"]
        if lengths.max(initial=0) <= width
        else pc.list_slice(rows["embedding"], 0, width)
    )
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(
        pc.list_flatten(components)
    )
    return matrix


def _summarize_nodes(
    assigned: DataFrame, leaf_rows: int, below_root: bool
) -> DataFrame:
    is_leaf = col("size") <= leaf_rows
    if not below_root:
        sibling_window = Window.partitionBy(regexp_replace("partition", r"/\d+$", ""))
        is_leaf |= col("size") > 0.9 * F.sum("size").over(sibling_window)
    return (
        assigned.groupBy("partition")
        .agg(count("*").alias("size"))
        .withColumn("leaf", is_leaf)
    )


def _fit_routers(
    non_leaf_vectors: DataFrame, width: int, config: TreeConfig
) -> DataFrame:
    """Fit a ``router`` for each ``partition``, with enough children that each is about half full."""
    n_children = least(ceil(2 * col("size") / config.leaf_rows), lit(config.fanout))
    sample_size = greatest(
        n_children * SAMPLE_ROWS_PER_PARTITION, lit(_MIN_SAMPLE_ROWS)
    )
    with_sample_key = non_leaf_vectors.withColumns(
        {
            "children": n_children,
            "draw": xxhash64("vec_id", "partition") / 2.0**64 + 0.5,
        }
    )

    def fit_partition(rows: pa.Table) -> pa.Table:
        sample = as_matrix(rows.sort_by("draw")[: config.sample_rows], width)
        router = fit_router(sample, min(rows["children"][0].as_py(), len(sample)))
        return pa.table(
            {
                "partition": rows["partition"][:1],
                "router": [pickle.dumps(tuple(router))],
            }
        )

    # Fitting is slow relative to its input size, so set the partition count explicitly to prevent AQE coalescing.
    n_tasks = int(
        non_leaf_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    samples = with_sample_key.where(
        col("draw") * col("size") <= sample_size
    ).repartition(n_tasks, "partition")
    return samples.groupBy("partition").applyInArrow(
        fit_partition, "partition string, router binary"
    )


def _apply_root_router(
    rows: DataFrame, root: Router, route_fn: _RoutingStep, schema: str
) -> DataFrame:
    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route_fn(root, pa.table(batch)).to_batches()

    return rows.selectExpr("*", "'' AS partition", "FLOAT(0) AS log_chance").mapInArrow(
        route_batches, schema
    )


def _apply_partition_routers(
    rows: DataFrame, routers: DataFrame, route_fn: _RoutingStep, schema: str
) -> DataFrame:
    """Apply each partition's router to its rows, hashing the rows into blocks and replicating the router per block."""
    block_counts = rows.groupBy("partition").agg(
        ceil(count("*") / _ROUTING_BLOCK_ROWS).cast("int").alias("blocks")
    )
    block_counts = settle(block_counts, "router-blocks")
    bucketed = broadcast_or_salted_join(
        rows, block_counts, "partition", ["vec_id"]
    ).withColumn("block", hash_bucket(col("blocks"), "vec_id"))
    replicated_routers = routers.join(
        block_counts.selectExpr(
            "partition", "explode(sequence(0, blocks - 1)) AS block"
        ),
        "partition",
    )

    def route_block(block: pa.Table, router_table: pa.Table) -> pa.Table:
        return route_fn(Router(*pickle.loads(router_table["router"][0].as_py())), block)

    return cogroup_by_key(
        bucketed, replicated_routers, "partition", "block"
    ).applyInArrow(route_block, schema)


def _route_to_best_child(router: Router, rows: pa.Table) -> pa.Table:
    child_idx = router.log_chances(as_matrix(rows, router.width)).argmax(axis=1)
    return rows.select(["vec_id", "embedding"]).append_column(
        "partition", _build_child_paths(rows["partition"], child_idx)
    )


def _route_to_all_children(router: Router, rows: pa.Table) -> pa.Table:
    log_probs = (
        router.log_chances(as_matrix(rows, router.width))
        + rows["log_chance"].to_numpy()[:, None]
    )
    row_idx, child_idx = np.indices(log_probs.shape).reshape(2, -1)
    columns = [
        rows["vec_id"].take(row_idx),
        _build_child_paths(rows["partition"].take(row_idx), child_idx),
        log_probs.ravel(),
    ]
    return pa.table(columns, ["vec_id", "partition", "log_chance"])


def _build_child_paths(
    parents: pa.ChunkedArray, children: np.ndarray
) -> pa.ChunkedArray:
    return pc.binary_join_element_wise(
        parents, pa.array(children).cast(pa.string()), "/"
    )
