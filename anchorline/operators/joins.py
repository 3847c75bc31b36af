"""Range joins on key and time that return the matching rows.

Anchors and events must have no column names in common apart from the join key. To aggregate the matches, use
:func:`anchorline.operators.summaries.summarize`, which avoids enumerating them when anchors are dense.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from anchorline.functions.aggregates import (
    Aggregates,
    as_columns,
    build_merge_aggregates,
)
from anchorline.functions.times import DAY, time_bucket
from anchorline.functions.values import alias_expressions
from anchorline.operators.anchors import Anchors
from anchorline.operators.events import union_by_name
from anchorline.operators.sieve import prefilter_events, prefilter_by_time_cell
from anchorline.operators.spans import Span, followup_span, lookback

_UNBOUNDED_TILE = "-1L"


def _compute_tile_width(span: Span) -> timedelta:
    return math.ceil(span.length / DAY) * DAY


def window_join(
    anchors: DataFrame,
    anchor_time: str,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    span: Span,
) -> DataFrame:
    """Join each anchor to the events with the same key that fall in ``span``.

    A bounded span overlaps at most two tiles (time buckets of whole days), and the tile ID is added to the join key.
    Each event is therefore compared only with nearby anchors, and the events of a hot key are spread across tasks by
    tile.
    """
    columns = [
        *anchors.columns,
        *(column for column in events.columns if column not in key),
    ]
    join_keys = list(key)
    if span.length is not None:
        width = _compute_tile_width(span)
        first, last = span.tiles(anchor_time, width)
        anchors = anchors.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _tile"
        )
        events = events.selectExpr("*", f"{time_bucket(time, width)} AS _tile")
        join_keys.append("_tile")
    return (
        events.join(anchors, join_keys)
        .where(span.holds(time, anchor_time))
        .selectExpr(*columns)
    )


def span_join(
    anchors: Anchors, events: DataFrame, key: Sequence[str], time: str, span: Span
) -> DataFrame:
    """Run :func:`window_join` for all anchors, after prefiltering to drop events far from every anchor."""
    candidates = prefilter_events(anchors, events, key, time, span)
    return window_join(
        anchors.for_join(anchors.rows), anchors.time, candidates, key, time, span
    )


def compute_daily_partials(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    edges: Span,
    aggregates: Aggregates,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the input of :func:`join_partials`: partial aggregates by key and day, plus raw events near ``edges``.

    A day that contains no span edge is entirely inside or outside the span. Its events can therefore be pre-aggregated
    before any shuffle, to one row per group in ``group_cols`` with the earliest event's timestamp. If the edges are
    more than a day apart, each tile covers several days.
    """
    width = _compute_tile_width(edges)
    events = events.where(
        " AND ".join(f"{column} IS NOT NULL" for column in [*key, time])
    )
    input_exprs = [
        *key,
        *group_cols,
        time,
        *alias_expressions({name: agg.input for name, agg in aggregates.items()}),
    ]
    daily_partials = (
        events.selectExpr(*input_exprs, f"{time_bucket(time, width)} AS _day")
        .groupBy(*key, *group_cols, "_day")
        .agg(
            F.min(time).alias(time),
            *as_columns(build_merge_aggregates(aggregates)),
            expr(f"{_UNBOUNDED_TILE} AS _tile"),
        )
    )
    edge_events = prefilter_by_time_cell(
        anchors, events, key, time, edges, width
    ).selectExpr(*input_exprs, f"{time_bucket(time, width)} AS _tile")
    return union_by_name([daily_partials, edge_events])


def join_partials(
    anchors: DataFrame,
    anchor_time: str,
    partials: DataFrame,
    key: Sequence[str],
    edges: Span,
) -> DataFrame:
    """Join each anchor to the :func:`compute_daily_partials` rows that cover every event of its key exactly once.

    Raw events are used for the days that overlap ``edges``, and daily aggregates for all other days. However many
    events a key has, the task that handles its full history receives only one row per day.
    """
    first, last = edges.tiles(anchor_time, _compute_tile_width(edges))
    tiled = anchors.selectExpr(
        "*",
        f"explode(array_append(sequence({first}, {last}), {_UNBOUNDED_TILE})) AS _tile",
    )
    return partials.join(tiled, [*key, "_tile"]).where(
        f"_day IS NULL OR _day < {first} OR _day > {last}"
    )


def lookback_join(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    length: timedelta,
) -> DataFrame:
    """Join each anchor to the events with the same key in ``[T - length, T)``."""
    return span_join(anchors, events, key, time, lookback(length))


def followup_join(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    horizon: timedelta | None = None,
    include_anchor: bool = False,
) -> DataFrame:
    """Join each anchor to the events with the same key in ``(T, T + horizon]``."""
    return span_join(anchors, events, key, time, followup_span(horizon, include_anchor))
