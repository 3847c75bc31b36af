"""As-of joins: match each anchor to the previous, next or nearest event with the same key, at any distance.

Small anchor sets without hot keys use a broadcast join, which avoids shuffling the events. All others use a sort-merge:
anchors and events are sorted together once, by key and time bucket, and each anchor takes the preceding and following
event. Only the first and last event of a bucket can match anchors outside it. These go through a second, much smaller
pass, together with the anchors that have no match on one side. Buckets too large for one task are split into one-second
buckets by :mod:`anchorline.operators.bursts`.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame

from anchorline.functions.aggregates import highest, lowest
from anchorline.functions.times import DAY, interval_literal
from anchorline.functions.values import alias_expressions, value_if
from anchorline.operators.anchors import Anchors, HotKeySplit
from anchorline.operators.bursts import TimeSlabs
from anchorline.operators.events import union_by_name
from anchorline.operators.ordered import add_running_aggregates, get_top_per_group
from anchorline.operators.sieve import prefilter_events
from anchorline.operators.spans import Span
from anchorline.sources.scratch import materialize

Direction = Literal["backward", "forward", "nearest"]

_DIRECTION_PREDICATES = {
    "backward": "{0} <= {1}",
    "forward": "{0} >= {1}",
    "nearest": "{0} IS NOT NULL",
}


def asof_join(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    values: Sequence[str],
    direction: Direction = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the ``time`` and ``values`` of the closest event with the same key in ``direction``, within ``tolerance``.

    An event exactly at the anchor time matches in every direction. Ties are broken by earliest event, then by lowest
    values, nulls last. Unmatched anchors get nulls, and events with a null key or time are ignored.
    """
    if direction not in _DIRECTION_PREDICATES:
        raise ValueError(f"unknown direction {direction!r}")
    if tolerance is not None:
        events = prefilter_events(
            anchors, events, key, time, Span(-tolerance, tolerance)
        )
    events = events.where(
        " AND ".join(f"{column} IS NOT NULL" for column in [*key, time])
    ).select(*key, time, *values)

    def build_match_condition(event_time: str) -> str:
        within_tolerance = (
            "TRUE"
            if tolerance is None
            else f"abs({event_time} - {anchors.time}) <= {interval_literal(tolerance)}"
        )
        return f"{_DIRECTION_PREDICATES[direction].format(event_time, anchors.time)} AND {within_tolerance}"

    def match_by_join(rows: DataFrame) -> DataFrame:
        candidates_df = anchors.with_unmatched(
            events.join(rows, list(key)).where(build_match_condition(time)), rows
        )
        return get_top_per_group(
            candidates_df,
            rows.columns,
            [f"abs({time} - {anchors.time})", time, *values],
        )

    def match_by_merge(split: HotKeySplit) -> DataFrame:
        adjacent_df = add_adjacent_events(
            split.rows, anchors.time, split.own(events), key, time, values, split.slab
        )
        candidate_exprs = {
            side: value_if(build_match_condition(f"{side}.{time}"), side)
            for side in ("_before", "_after")
        }
        after_is_nearer = f"_before IS NULL OR _after.{time} - {anchors.time} < {anchors.time} - _before.{time}"
        return (
            adjacent_df.selectExpr(
                *anchors.columns, *alias_expressions(candidate_exprs)
            )
            .selectExpr(
                *anchors.columns, f"IF({after_is_nearer}, _after, _before) AS _closest"
            )
            .select(*anchors.columns, "_closest.*")
        )

    split = anchors.crowd(key)
    if (split and split.others is None) or anchors.need_shuffle:
        return match_by_merge(
            HotKeySplit(anchors.rows, slab=split.slab if split else DAY)
        )
    return anchors.answer(key, None, match_by_join, match_by_merge).select(
        *anchors.columns, time, *values
    )


def nearest_join(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    values: Sequence[str],
) -> DataFrame:
    """Run :func:`asof_join` to match each anchor to its nearest event in either direction, at any distance."""
    return asof_join(anchors, events, key, time, values, "nearest")


def add_adjacent_events(
    rows: DataFrame,
    anchor_time: str,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    values: Sequence[str],
    slab: timedelta = DAY,
) -> DataFrame:
    """Add structs ``_before`` and ``_after``: the key's last event at or before each anchor, and its first event after.

    Each holds ``time`` and ``values``, with ties broken by lowest values. Events must have a non-null key and time.
    """
    anchors_df = rows.selectExpr(
        *key, f"{anchor_time} AS _at", "TRUE AS _asks", "struct(*) AS _anchor"
    )
    combined_df = union_by_name(
        [
            events.selectExpr(*key, f"{time} AS _at", "FALSE AS _asks", *values),
            anchors_df,
        ]
    )
    buckets = TimeSlabs(tuple(key), "_at", slab).fitted_to(combined_df)
    merged_df = materialize(
        _match_within_buckets(
            _deduplicate_burst_events(combined_df, buckets, values),
            buckets,
            time,
            values,
        ),
        "as-of",
    )
    has_both_sides = "_before IS NOT NULL AND _after IS NOT NULL"
    fill_aggs = {"_earlier": highest("_event")}, {"_later": lowest("_event")}
    boundary_df = add_running_aggregates(
        merged_df.where(f"NOT ({has_both_sides})"),
        key,
        ["_at", "_asks"],
        buckets.number,
        *fill_aggs,
    )
    filled_df = boundary_df.where("_asks").selectExpr(
        "_anchor", "coalesce(_before, _earlier)", "coalesce(_after, _later)"
    )
    result_df = (
        merged_df.where(has_both_sides)
        .select("_anchor", "_before", "_after")
        .union(filled_df)
    )
    return result_df.select("_anchor.*", "_before", "_after")


def _deduplicate_burst_events(
    combined_df: DataFrame, buckets: TimeSlabs, values: Sequence[str]
) -> DataFrame:
    """Deduplicate burst events by key and timestamp before the shuffle, leaving at most a million per key and second."""
    if not buckets.bursts:
        return combined_df
    is_burst_event = f"NOT _asks AND {buckets.in_burst}"
    dedup_key = [*buckets.key, "_at", "_asks"]
    deduplicated_df = get_top_per_group(
        combined_df.where(is_burst_event).select(*dedup_key, *values),
        dedup_key,
        ["_at", *values],
    )
    return union_by_name(
        [combined_df.where(f"NOT ({is_burst_event})"), deduplicated_df]
    )


def _match_within_buckets(
    combined_df: DataFrame, buckets: TimeSlabs, time: str, values: Sequence[str]
) -> DataFrame:
    """Return anchors with their adjacent events in the same time bucket, plus each bucket's first and last event."""
    order_by = ", ".join(["_at", "_asks", *(f"{value} NULLS LAST" for value in values)])
    window = f"OVER (PARTITION BY {', '.join(buckets.key)}, _slab ORDER BY {order_by})"
    event_expr = value_if(
        "NOT _asks", f"struct({', '.join([f'_at AS {time}', *values])})"
    )
    adjacent_exprs = {
        "_before": f"lag(_event) IGNORE NULLS {window}",
        "_after": f"lead(_event) IGNORE NULLS {window}",
    }
    return (
        combined_df.selectExpr("*", f"{buckets.number} AS _slab")
        .selectExpr("*", f"lag(_at) {window} <=> _at AS _tied")
        .where("_asks OR NOT _tied")
        .selectExpr("*", f"{event_expr} AS _event")
        .selectExpr(
            *buckets.key,
            "_at",
            "_asks",
            "_anchor",
            "_event",
            *alias_expressions(adjacent_exprs),
        )
        .where("_asks OR _before IS NULL OR _after IS NULL")
    )
