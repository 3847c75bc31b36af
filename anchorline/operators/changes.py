"""Change detection and helpers for incremental table updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from anchorline.functions.aggregates import (
    Aggregates,
    as_columns,
    build_merge_aggregates,
)
from anchorline.functions.values import any_of
from anchorline.operators.anchors import BROADCAST_KEYS
from anchorline.operators.days import compute_covering_ranges

# For batches up to this size, IDs are collected to the driver and covered by several ranges instead of one.
LISTED_ROWS = 100_000
MAX_ID_RANGES = 32


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after`` plus the deleted keys, with the change type in a ``change`` column.

    The type is ``inserted``, ``deleted``, ``updated`` if any of ``tracked_cols`` differs, or else ``unchanged``.
    """
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    old = before.selectExpr(*key, f"{tracked_struct} AS _old")
    joined = after.selectExpr("*", f"{tracked_struct} AS _new").join(
        old, list(key), "full"
    )
    change_type = """
        CASE WHEN _old IS NULL THEN 'inserted'
             WHEN _new IS NULL THEN 'deleted'
             WHEN _old <=> _new THEN 'unchanged'
             ELSE 'updated' END
    """
    return joined.selectExpr(*after.columns, f"{change_type} AS change")


def merge_partial_aggregates(
    stored: DataFrame, added: DataFrame, key: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Merge the partial aggregates in ``added`` with those in ``stored``, returning only the keys in ``added``."""
    combined = stored.join(added, list(key), "left_semi").unionByName(added)
    return combined.groupBy(*key).agg(*as_columns(build_merge_aggregates(aggregates)))


class AffectedKeys:
    """The IDs in the key columns of a materialized batch, used to filter large tables.

    Range predicates on the IDs are pushed down to the scan, enabling data skipping on tables sorted by them. A small
    batch uses several ranges, so that one old ID among new ones doesn't force a scan of everything in between.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], max_ranges: int = MAX_ID_RANGES
    ):
        self.batch = batch
        self.size, *bounds = batch.selectExpr(
            "count(*)", *(f"array(min({key}), max({key}))" for key in keys)
        ).first()
        self.ranges = {
            key: [] if first is None else [(first, last)]
            for key, (first, last) in zip(keys, bounds)
        }
        if max_ranges > 1 and 1 < self.size <= LISTED_ROWS:
            sorted_ids = batch.selectExpr(
                *(f"sort_array(collect_set({key}))" for key in keys)
            ).first()
            self.ranges = {
                key: compute_covering_ranges(ids, max_ranges)
                for key, ids in zip(keys, sorted_ids)
            }

    def narrow(self, rows: DataFrame, key: str) -> DataFrame:
        """Keep the rows whose ``key`` appears in the batch. Small batches are broadcast to avoid a shuffle."""
        batch_keys = self.batch.select(key)
        batch_keys = (
            broadcast(batch_keys) if self.size <= BROADCAST_KEYS else batch_keys
        )
        in_range = any_of(
            f"{key} >= {first} AND {key} <= {last}" for first, last in self.ranges[key]
        )
        return rows.where(in_range).join(batch_keys, key, "left_semi")
