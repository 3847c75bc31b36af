"""Prefilters that drop events far from every anchor before a join shuffles them.

Small anchor sets are broadcast, so events are not shuffled. Otherwise both sides of the join are shuffled, even though
a window of a few hours holds only a small fraction of a patient's events. To reduce the shuffle, time is bucketed into
*cells*, the (key, cell) pairs that overlap an anchor's span are added to a Bloom filter, and the scan keeps only the
events that pass it. The join then removes any false positives.
"""

import math
from collections.abc import Callable, Hashable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from anchorline.concurrency import run_in_parallel
from anchorline.functions.times import (
    DAY,
    MINUTE,
    short_interval_date,
    short_interval_date_column,
    date_partition_column,
    time_bucket,
)
from anchorline.operators import bloom
from anchorline.operators.anchors import Anchors
from anchorline.operators.events import union_by_name
from anchorline.operators.periods import (
    PeriodSplit,
    split_into_periods,
    split_by_file,
    split_by_date_partition,
)
from anchorline.operators.spans import SAME_TIME, Span
from anchorline.sources.scratch import materialize

# Takes the anchors, the DataFrame to filter, and a SQL predicate for rows that bypass the filter.
PrefilterFn = Callable[[Anchors, DataFrame, str], DataFrame]

_MAX_CONCURRENT_PERIODS = 3


def prefilter_events(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    span: Span | None,
) -> DataFrame:
    """Keep all events in ``span`` around an anchor with the same key, dropping others where it is worth the cost."""
    if span is None or span.length is None:
        return events
    if anchors.days:
        events = anchors.days.narrow(events, time, span)
    if not anchors.need_shuffle:
        return events
    return prefilter_by_time_cell(
        anchors,
        events,
        key,
        time,
        span,
        width=math.ceil(span.length / 2 / MINUTE) * MINUTE or MINUTE,
    )


def prefilter_intervals(
    anchors: Anchors, intervals: DataFrame, start: str, span: Span = SAME_TIME
) -> DataFrame:
    """Return a superset of the intervals that overlap ``span`` around an anchor or have an endpoint in it.

    On a date-partitioned table, a batch reads only the partitions for its days, the day before each, and long intervals.
    """
    partition_col = short_interval_date_column(start)
    if (
        anchors.days is None
        or span.length is None
        or partition_col not in intervals.columns
    ):
        return intervals
    return intervals.where(
        f"{partition_col} IS NULL OR {anchors.days.on_dates(partition_col, _short_interval_start_span(span))}"
    )


def apply_interval_prefilter(
    anchors: Anchors,
    intervals: DataFrame,
    start: str,
    end: str,
    items_per_anchor: int,
    prefilter: PrefilterFn,
) -> DataFrame:
    """Apply ``prefilter``, which keeps the intervals valid at its anchors using ``items_per_anchor`` filter items each.

    As in :func:`prefilter_by_time_cell`, a table whose partitions or files are clustered by time gets as many Bloom
    filters as the anchors require.
    """
    partition_col = short_interval_date_column(start)
    date_expr = short_interval_date(start, end)
    return _prefilter_by_period(
        anchors,
        intervals,
        partition_col,
        date_expr,
        _short_interval_start_span(SAME_TIME),
        items_per_anchor,
        prefilter,
    )


def prefilter_by_time_cell(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    span: Span,
    width: timedelta,
) -> DataFrame:
    """Keep the events in ``width``-sized cells overlapping ``span`` around an anchor of their key, plus false positives.

    If the anchors exceed the capacity of one Bloom filter, each period gets its own filter. This requires a table that
    is partitioned by date or written in arrival order. Other events are returned unfiltered.
    """
    cells_per_anchor = math.ceil(span.length / width) + 1
    cells_expr = (
        f"explode(sequence({', '.join(span.tiles(anchors.time, width))})) AS _cell"
    )

    def prefilter(
        anchor_subset: Anchors, df: DataFrame, bypass_condition: str
    ) -> DataFrame:
        anchor_cells = anchor_subset.rows.selectExpr(*key, cells_expr)
        bucketed = df.selectExpr("*", f"{time_bucket(time, width)} AS _cell")
        return bloom_semi_join(
            anchor_subset,
            anchor_cells,
            bucketed,
            cells_per_anchor,
            (span, width),
            bypass_condition,
        ).drop("_cell")

    return _prefilter_by_period(
        anchors,
        events,
        date_partition_column(time),
        f"CAST({time} AS DATE)",
        span,
        cells_per_anchor,
        prefilter,
    )


def bloom_semi_join(
    anchors: Anchors,
    build_df: DataFrame,
    probe_df: DataFrame,
    items_per_anchor: int,
    cache_key: Hashable,
    bypass_condition: str,
) -> DataFrame:
    """Keep the rows of ``probe_df`` that meet ``bypass_condition`` or may match a ``build_df`` row on all its columns.

    ``build_df`` has at most ``items_per_anchor`` rows per anchor. Its Bloom filter is built once and reused by calls
    with the same ``cache_key`` and columns.
    """
    # Cast to common types: a join compares numbers of different types by value, but their hashes differ.
    common_types = build_df.union(probe_df.select(*build_df.columns)).dtypes
    hash_expr = f"xxhash64({', '.join(f'CAST({column} AS {dtype})' for column, dtype in common_types)})"
    bloom_filter = anchors.prepared.get(
        (cache_key, hash_expr),
        lambda: bloom.BloomFilter.of(
            build_df, hash_expr, anchors.size * items_per_anchor
        ),
    )
    return bloom_filter.keep(probe_df, hash_expr, bypass_condition)


def _short_interval_start_span(span: Span) -> Span:
    """Return the span of possible start times for intervals of at most one day that overlap ``span``."""
    return Span(span.first - DAY, span.last)


def _prefilter_by_period(
    anchors: Anchors,
    df: DataFrame,
    partition_col: str,
    date_expr: str,
    span: Span,
    items_per_anchor: int,
    prefilter: PrefilterFn,
) -> DataFrame:
    """Prefilter each period's rows against the anchors whose ``span`` overlaps it. Rows with a null ``date_expr`` pass.

    If the table is partitioned by that date, ``partition_col`` names the partition column.
    """
    if anchors.size * items_per_anchor <= bloom.CAPACITY:
        return prefilter(anchors, df, "FALSE")
    periods = list(
        split_into_periods(anchors, span, bloom.CAPACITY // items_per_anchor)
    )
    is_partitioned = partition_col in df.columns
    splits, unassigned = (
        split_by_date_partition(df, partition_col, periods)
        if is_partitioned
        else split_by_file(df, date_expr, periods)
    )

    def prefilter_split(split: PeriodSplit) -> DataFrame:
        if split.period.size * items_per_anchor > bloom.CAPACITY:
            return split.rows
        # Materialize so that no task has to hold the Bloom filters of all periods.
        return materialize(
            prefilter(split.period.anchors(anchors, span), split.rows, split.is_stray),
            "sifted",
        )

    return union_by_name(
        [
            unassigned,
            *run_in_parallel(
                df.sparkSession,
                prefilter_split,
                splits,
                at_once=_MAX_CONCURRENT_PERIODS,
            ),
        ]
    )
