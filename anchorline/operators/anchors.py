"""Anchors: the reference timestamps for feature lookback windows and outcome lookahead windows.

Most keys have only a few anchors, so joining anchors to events has a low fan-out. For a hot key the same join would be
quadratic. To handle this skew, hot-key anchors are split out and processed with a sweep over the key's events in time
order instead. Both strategies produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr

from anchorline.concurrency import ThreadSafeCache
from anchorline.functions.times import DAY, MINUTE, time_bucket
from anchorline.operators.days import Days
from anchorline.operators.events import union_by_name
from anchorline.sources.scratch import materialize, materialize_in_buckets

# Maximum fan-out per event, by key and by time span, at which a join is still cheaper than a sweep.
KEY_FANOUT = 32
SPAN_FANOUT = 256
# Maximum number of hot key values to broadcast (a few tens of megabytes).
BROADCAST_KEYS = 1_000_000


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Check whether ``row_count`` rows of ``df`` fit the session's broadcast threshold, assuming 8 bytes per value."""
    return (
        8 * len(df.columns) * row_count
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@dataclass(frozen=True)
class HotKeySplit:
    """Anchors split on one key column into hot-key ``rows`` and the remaining ``others``.

    For spans up to ``joinable``, even hot keys have a low enough fan-out to join. Sweeps run in parallel over time
    buckets of width ``slab``. ``values`` holds the hot key values, if they were counted and are few enough to broadcast.
    """

    rows: DataFrame
    others: DataFrame | None = None
    joinable: timedelta = timedelta(0)
    slab: timedelta = DAY
    values: DataFrame | None = None

    def own(self, events: DataFrame) -> DataFrame:
        """Filter events to the hot keys with a broadcast semi join, or return all events if ``values`` is not set."""
        if self.values is None:
            return events
        return events.join(broadcast(self.values), self.values.columns, "left_semi")


@dataclass(frozen=True)
class Anchors:
    """Distinct anchor ``rows`` with a non-null ``time``, plus a hot-key split in ``crowds`` for each skewed key column.

    If ``days`` is set, lookups over bounded spans read only events near those days. ``counted`` is the row count, if
    known. With ``matched_only``, an aggregation may omit anchors that have no matching event.
    ``prepared`` caches the filters and layouts built for these rows, so all feature blocks can reuse them.
    ``joins`` is the number of joins that share these anchors.
    """

    rows: DataFrame
    time: str
    crowds: Mapping[str, HotKeySplit] = field(default_factory=dict)
    days: Days | None = None
    counted: int | None = None
    matched_only: bool = False
    joins: int = 1
    prepared: ThreadSafeCache = field(
        default_factory=ThreadSafeCache, compare=False, repr=False
    )

    @property
    def columns(self) -> list[str]:
        """The columns, which together identify an anchor."""
        return self.rows.columns

    @property
    def size(self) -> int:
        """The number of anchors."""
        return (
            self.prepared.get("size", self.rows.count)
            if self.counted is None
            else self.counted
        )

    @property
    def need_shuffle(self) -> bool:
        """Whether one copy of the anchors per join would exceed the broadcast threshold, so the joins must shuffle."""
        return not fits_broadcast(self.rows, self.joins * self.size)

    def shared_by(self, num_joins: int) -> "Anchors":
        """Mark the anchors as shared by at least ``num_joins`` joins, each broadcasting its own copy via the driver."""
        return replace(self, joins=max(self.joins, num_joins))

    def for_join(self, df: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to ``df``, derived from the anchors, if the anchors are too large to broadcast.

        Spark estimates size from compressed files and plans each join separately, so it would otherwise broadcast them.
        """
        return df.hint("merge") if self.need_shuffle else df

    def bucketed(self) -> DataFrame:
        """Return the rows, bucketed if too large to broadcast, so per-anchor aggregates join without a shuffle."""
        if not self.need_shuffle:
            return self.rows
        return self.prepared.get(
            "bucketed",
            lambda: materialize_in_buckets(self.rows, self.columns, "anchors"),
        )

    def with_unmatched(self, matches_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
        """Union null-padded anchors with the matches, unless ``matched_only``, so each gets a group when aggregated.

        This replaces an outer join, in which Spark could not broadcast the anchor side.
        """
        return (
            matches_df if self.matched_only else union_by_name([matches_df, anchors_df])
        )

    def crowd(
        self, key: Sequence[str], length: timedelta | None = None
    ) -> HotKeySplit | None:
        """Return the hot-key split if a join on ``key`` over ``length`` (unbounded if None) would be too skewed."""
        splits = [self.crowds.get(column) for column in key]
        if any(
            split is None or (length and length <= split.joinable) for split in splits
        ):
            return None
        return splits[0]

    def answer(
        self,
        key: Sequence[str],
        length: timedelta | None,
        join_fn: Callable[[DataFrame], DataFrame],
        sweep_fn: Callable[[HotKeySplit], DataFrame],
    ) -> DataFrame:
        """Apply ``sweep_fn`` to anchors that are hot for ``key`` and ``length``, ``join_fn`` to the rest, and union."""
        split = self.crowd(key, length)
        if split is None:
            return join_fn(self.rows)
        return (
            sweep_fn(split)
            if split.others is None
            else join_fn(split.others).unionByName(sweep_fn(split))
        )

    def moved(self, time_column: str, time_expr: str) -> "Anchors":
        """Return the same anchors with ``time_expr`` as their anchor time, stored in ``time_column``."""

        def add_time_column(df: DataFrame | None) -> DataFrame | None:
            return None if df is None else df.withColumn(time_column, expr(time_expr))

        splits = {
            key: replace(
                split,
                rows=add_time_column(split.rows),
                others=add_time_column(split.others),
            )
            for key, split in self.crowds.items()
        }
        return Anchors(
            add_time_column(self.rows),
            time_column,
            splits,
            counted=self.counted,
            joins=self.joins,
        )


def build_hot_key_anchors(
    df: DataFrame, time_column: str, slab: timedelta = DAY
) -> Anchors:
    """Build anchors that treat every key as hot, for data with many anchors per key, such as all samples of a patient."""
    return Anchors(
        df, time_column, dict.fromkeys(df.columns, HotKeySplit(df, slab=slab))
    )


def _choose_bucket_width(
    max_daily_count: int, anchors_per_bucket: int = 8
) -> timedelta:
    """Choose narrower time buckets for hotter keys, to spread them across more tasks."""
    return min(
        DAY, max(5, anchors_per_bucket * DAY // max_daily_count // MINUTE) * MINUTE
    )


def split_anchors(
    df: DataFrame,
    time_column: str,
    keys: Sequence[str],
    key_fanout: int = KEY_FANOUT,
    span_fanout: int = SPAN_FANOUT,
) -> Anchors:
    """Count anchors per value of each of ``keys``, and split out the hot values with more than ``key_fanout`` anchors.

    ``df`` is scanned several times, so it should be materialized.
    """
    hash_exprs = ", ".join(f"xxhash64({key})" for key in keys)
    exploded_df = df.selectExpr(
        "*", f"posexplode(array({hash_exprs})) AS (_key, _value)"
    )
    counts_df = exploded_df.groupBy("_key", "_value").count()
    row_count, max_count = counts_df.selectExpr(
        f"coalesce(sum(count), 0) DIV {len(keys)}", "coalesce(max(count), 0)"
    ).first()
    if max_count <= key_fanout:
        return Anchors(df, time_column, counted=row_count)

    hot_keys_df = counts_df.where(f"count > {key_fanout}")
    flagged_df = materialize(
        exploded_df.join(hot_keys_df, ["_key", "_value"], "left"), "split-anchors"
    )
    daily_counts_df = (
        flagged_df.where("count IS NOT NULL")
        .groupBy("_key", "_value", expr(time_bucket(time_column, DAY)))
        .count()
    )
    splits = {}
    for key_index, max_daily_count, hot_key_count in (
        daily_counts_df.groupBy("_key")
        .agg(F.max("count"), count_distinct("_value"))
        .collect()
    ):
        key, key_df = keys[key_index], flagged_df.where(f"_key = {key_index}")
        hot_anchors_df = key_df.where("count IS NOT NULL").select(*df.columns)
        splits[key] = HotKeySplit(
            rows=hot_anchors_df,
            others=key_df.where("count IS NULL").select(*df.columns),
            joinable=span_fanout // max_daily_count * DAY,
            slab=_choose_bucket_width(max_daily_count),
            values=(
                hot_anchors_df.select(key).distinct()
                if hot_key_count <= BROADCAST_KEYS
                else None
            ),
        )
    return Anchors(df, time_column, splits, counted=row_count)
