"""Point-in-time lookups of values that are valid over ``(start, end]``.

A small set of anchors is broadcast and joined to the intervals by key. When the anchors are too large to broadcast,
each interval is assigned to the one or two *tiles* (time buckets) that it overlaps, at a width chosen from its length,
and each anchor probes one tile per width. A Bloom filter of the probed tiles drops the other intervals before the
shuffle, and joining on the tile spreads a hot key across partitions. One filter is built per period if necessary.
For intervals partitioned by date, a batch of anchors reads only the partitions it needs.

For hot keys, each interval is instead assigned to its *cell*: the smallest aligned range of ``2 ** level``
microseconds that contains it. An anchor falls in one cell per level, which turns the range join into an equi-join
regardless of interval length.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from anchorline.functions.aggregates import (
    Aggregates,
    as_columns,
    decompose,
    lowest,
    build_merge_aggregates,
)
from anchorline.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    short_interval_date_column,
    to_micros,
    shift_time,
    time_bucket,
)
from anchorline.functions.values import alias_expressions
from anchorline.operators.anchors import Anchors, HotKeySplit, split_anchors
from anchorline.operators.events import union_by_name
from anchorline.operators.joins import window_join
from anchorline.operators.ordered import (
    add_running_aggregates,
    lookup_running_aggregates,
)
from anchorline.operators.sieve import (
    prefilter_events,
    prefilter_intervals,
    bloom_semi_join,
    apply_interval_prefilter,
)
from anchorline.operators.spans import lookback
from anchorline.sources.scratch import materialize

_CELL_COLUMNS = ["_level", "_cell"]
_CELL_LOOKUPS_PER_TASK = 250_000
# Tile widths in seconds: 1 hour, 32 hours, 43 days and effectively unbounded.
_CELL_WIDTHS = (3600, 3600 << 5, 3600 << 10, 1 << 62)


def valid_at_join(
    anchors: Anchors, intervals: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Join each anchor to the intervals of its key with ``start < T <= end``. Null bounds never match."""
    columns = [
        *anchors.columns,
        *intervals.drop(*key, short_interval_date_column(start)).columns,
    ]
    candidates = prefilter_intervals(anchors, intervals, start).where(
        f"{start} < {end}"
    )
    is_valid = f"{start} < {anchors.time} AND {anchors.time} <= {end}"

    def join_regular_keys(anchor_rows: DataFrame) -> DataFrame:
        return _join_valid_intervals(
            anchors, anchor_rows, candidates, key, start, end
        ).selectExpr(*columns)

    def join_hot_keys(hot_keys: HotKeySplit) -> DataFrame:
        interval_cells = _assign_interval_cells(hot_keys.own(candidates), start, end)
        probes = _visits(hot_keys.rows, anchors.time, interval_cells)
        return (
            interval_cells.join(probes, [*key, *_CELL_COLUMNS])
            .where(is_valid)
            .selectExpr(*columns)
        )

    return anchors.answer(key, None, join_regular_keys, join_hot_keys)


def summarize_valid_intervals(
    anchors: Anchors,
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    aggregates: Aggregates,
    longest: timedelta | None = None,
) -> DataFrame:
    """Return one row per anchor, with aggregates over the intervals of its key that are valid at its time.

    ``longest`` is an optional upper bound on interval length, used to narrow the search.
    """
    partial_aggs, final_exprs = decompose(aggregates)
    input_exprs = alias_expressions(
        {name: agg.input for name, agg in partial_aggs.items()}
    )
    candidates = prefilter_intervals(anchors, intervals, start).where(
        f"{start} < {end}"
    )
    partition_cols = [
        column
        for column in intervals.columns
        if column == short_interval_date_column(start)
    ]
    inputs = candidates.selectExpr(*key, start, end, *partition_cols, *input_exprs)

    def compute_regular_key_partials(anchor_rows: DataFrame) -> DataFrame:
        if longest is None:
            return _join_valid_intervals(
                anchors, anchor_rows, inputs, key, start, end
            ).selectExpr(*anchors.columns, *partial_aggs)
        recent_intervals = prefilter_events(
            anchors, inputs, key, start, lookback(longest)
        )
        started_intervals = window_join(
            anchors.for_join(anchor_rows),
            anchors.time,
            recent_intervals,
            key,
            start,
            lookback(longest),
        )
        return started_intervals.where(f"{anchors.time} <= {end}").selectExpr(
            *anchors.columns, *partial_aggs
        )

    def compute_hot_key_partials(hot_keys: HotKeySplit) -> DataFrame:
        # Every interval reaches the midpoint of its cell, so only its start matters in the first half and only its end
        # in the second. Each half is therefore a running aggregate from the cell's edge towards the midpoint.
        interval_cells = _assign_interval_cells(hot_keys.own(inputs), start, end)
        edge_distance = "IF(_half = 0, _instant, ~_instant) & (shiftleft(1L, _level) - 1) AS _inwards"
        bounds = interval_cells.selectExpr(
            "*", "stack(2, 0L, _first, 1L, _last) AS (_half, _instant)"
        )
        probes = _visits(hot_keys.rows, anchors.time, interval_cells)
        return lookup_running_aggregates(
            probes.selectExpr(
                "*", "shiftright(_instant, _level - 1) & 1 AS _half"
            ).selectExpr("*", edge_distance),
            bounds.selectExpr("*", edge_distance),
            [*key, *_CELL_COLUMNS, "_half"],
            "_inwards",
            f"(_inwards DIV {hot_keys.slab // 60 // MICROSECOND})",
            forward=build_merge_aggregates(partial_aggs),
            backward={},
        ).selectExpr(*anchors.columns, *partial_aggs)

    return (
        anchors.with_unmatched(
            anchors.answer(
                key, longest, compute_regular_key_partials, compute_hot_key_partials
            ),
            anchors.rows,
        )
        .groupBy(*anchors.columns)
        .agg(*as_columns(build_merge_aggregates(partial_aggs)))
        .selectExpr(*anchors.columns, *alias_expressions(final_exprs))
    )


def summarize_point_in_time(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    recorded_time: str,
    length: timedelta,
    aggregates: Aggregates,
) -> DataFrame:
    """Return one row per anchor, aggregating the events in ``[T - length, T)`` with ``recorded_time`` before ``T``.

    An event is valid from the later of its event time and its recorded time until ``length`` after its event time.
    """
    recorded_events = events.where(f"{recorded_time} IS NOT NULL")
    intervals = recorded_events.selectExpr(
        "*",
        f"greatest({time}, {recorded_time}) AS _known",
        f"{shift_time(time, length)} AS _too_old",
    )
    return summarize_valid_intervals(
        anchors, intervals, key, "_known", "_too_old", aggregates, longest=length
    )


def attach_interval_aggregates(
    events: DataFrame,
    time: str,
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    aggregates: Aggregates,
) -> DataFrame:
    """Add to each event the aggregates of the intervals valid at its time, which must be non-null.

    Intended for many events and few intervals. The aggregates can change only at an interval bound, so they are
    computed once per bound, and each event takes the values of the first bound at or after it.
    """
    bounds = intervals.where(f"{start} < {end}").selectExpr(
        key, f"explode(array({start}, {end})) AS _bound"
    )
    anchors = split_anchors(materialize(bounds.distinct(), "bounds"), "_bound", [key])
    partial_aggs, final_exprs = decompose(aggregates)
    timeline = summarize_valid_intervals(
        anchors, intervals, [key], start, end, partial_aggs
    )
    states = timeline.selectExpr(
        key, f"_bound AS {time}", f"struct(_bound, {', '.join(partial_aggs)}) AS _state"
    )
    return (
        add_running_aggregates(
            union_by_name([events, states]),
            [key],
            [time],
            time_bucket(time, DAY),
            backward={"_next": lowest("_state")},
        )
        .where("_state IS NULL")
        .selectExpr(*events.columns, "_next.*")
        .selectExpr(*events.columns, *alias_expressions(final_exprs))
    )


def _join_valid_intervals(
    anchors: Anchors,
    anchor_rows: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Join ``anchor_rows``, a subset of the anchors, to the non-empty intervals that are valid at their time."""
    is_valid = f"{start} < {anchors.time} AND {anchors.time} <= {end}"
    if not anchors.need_shuffle:
        return intervals.join(anchor_rows, list(key)).where(is_valid)

    # Shifting the anchor back a microsecond makes intervals start-inclusive like tiles, so a clock hour fills one tile.
    last_second, anchor_second = (
        time_bucket(shift_time(time, -MICROSECOND), SECOND)
        for time in (end, anchors.time)
    )
    width_cases = " ".join(
        f"WHEN _last - _first <= {width}L THEN {width}L" for width in _CELL_WIDTHS
    )
    interval_tiles = (
        intervals.selectExpr(
            "*", f"{time_bucket(start, SECOND)} AS _first", f"{last_second} AS _last"
        )
        .selectExpr("*", f"CASE {width_cases} END AS _width")
        .selectExpr(
            "*", "explode(sequence(_first DIV _width, _last DIV _width)) AS _tile"
        )
    )

    def build_tile_probes(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "*",
            f"explode(array({', '.join(f'{width}L' for width in _CELL_WIDTHS)})) AS _width",
        )
        return exploded.selectExpr("*", f"{anchor_second} DIV _width AS _tile")

    def apply_bloom_filter(
        anchor_subset: Anchors, tiles: DataFrame, bypass_condition: str
    ) -> DataFrame:
        return bloom_semi_join(
            anchor_subset,
            build_tile_probes(anchor_subset.rows).select(*join_keys),
            tiles,
            len(_CELL_WIDTHS),
            "valid",
            bypass_condition,
        )

    join_keys = [*key, "_width", "_tile"]
    filtered_tiles = apply_interval_prefilter(
        anchors, interval_tiles, start, end, len(_CELL_WIDTHS), apply_bloom_filter
    )
    return filtered_tiles.join(
        anchors.for_join(build_tile_probes(anchor_rows)), join_keys
    ).where(is_valid)


def _assign_interval_cells(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Add each interval's first and last valid microsecond, and its level and cell."""
    return (
        intervals.selectExpr(
            "*", f"{to_micros(start)} + 1 AS _first", f"{to_micros(end)} AS _last"
        )
        .selectExpr("*", "length(bin(_first ^ _last)) AS _level")
        .selectExpr("*", "shiftright(_first, _level) AS _cell")
    )


def _visits(anchors: DataFrame, time: str, interval_cells: DataFrame) -> DataFrame:
    """Explode each anchor into one probe row per level in use (at most 64), with the cell it falls in."""
    levels = [
        str(level) for (level,) in interval_cells.select("_level").distinct().collect()
    ]
    # Repartition explicitly, because Spark would size partitions by the row count before the explode.
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        anchors.count() * len(levels) // _CELL_LOOKUPS_PER_TASK, parallelism
    )
    return (
        anchors.repartition(num_partitions, *anchors.columns)
        .selectExpr("*", f"{to_micros(time)} AS _instant")
        .selectExpr(
            "*", f"explode(CAST(array({', '.join(levels)}) AS ARRAY<INT>)) AS _level"
        )
        .selectExpr("*", "shiftright(_instant, _level) AS _cell")
    )
