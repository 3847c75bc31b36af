"""Aggregates of the events around each anchor."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from anchorline.functions.aggregates import (
    Aggregates,
    as_columns,
    can_decompose,
    count,
    decompose,
    highest,
    lowest,
    build_merge_aggregates,
    build_pushdown_filter,
    with_filter,
)
from anchorline.functions.times import (
    MICROSECOND,
    interval_literal,
    micros_between,
    shift_time,
    time_bucket,
)
from anchorline.functions.values import any_of, alias_expressions
from anchorline.operators.anchors import Anchors, HotKeySplit
from anchorline.operators.events import union_by_name
from anchorline.operators.joins import (
    compute_daily_partials,
    join_partials,
    window_join,
)
from anchorline.operators.sieve import prefilter_events
from anchorline.operators.spans import Span, enclosing_span, history_span, lookback
from anchorline.operators.sweep import Windows, sweep


def summarize(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    windows: Windows,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per anchor: its columns, then the aggregates of its key's events in each span of ``windows``.

    An anchor without events keeps its row, with each aggregate's default. If ``by`` names category columns of the
    events, the result instead has one row per anchor and category with an event in one of the spans.

    When the anchors are too large to broadcast, events are prefiltered to those near an anchor, and unbounded spans
    use daily partial aggregates.
    """
    aggregates = {
        name: aggregate
        for span_aggs in windows.values()
        for name, aggregate in span_aggs.items()
    }
    outer_span = enclosing_span(windows)
    length = outer_span and outer_span.length
    events = prefilter_events(
        anchors, events.where(build_pushdown_filter(aggregates)), key, time, outer_span
    )
    anchor_time = f"_anchor_{anchors.time}"

    def aggregate_matches(
        anchor_rows: DataFrame, matches: DataFrame, aggs_by_span: Windows
    ) -> DataFrame:
        aliased_anchors = _alias_anchor_columns(anchor_rows, key)
        span_filters = {
            span: span.holds(time, anchor_time)
            for span in aggs_by_span
            if span != outer_span
        }
        if not by:
            matches = anchors.with_unmatched(matches, aliased_anchors)
        elif outer_span not in aggs_by_span:
            matches = matches.where(any_of(span_filters.values()))
        filtered_aggs = {}
        for span, span_aggs in aggs_by_span.items():
            filtered_aggs |= with_filter(
                span_aggs, span_filters.get(span, f"{time} IS NOT NULL")
            )
        return (
            matches.groupBy(*aliased_anchors.columns, *by)
            .agg(*as_columns(filtered_aggs))
            .toDF(*anchor_rows.columns, *by, *filtered_aggs)
        )

    def aggregate_with_join(anchor_rows: DataFrame) -> DataFrame:
        aliased_anchors = anchors.for_join(_alias_anchor_columns(anchor_rows, key))
        matches = (
            window_join(aliased_anchors, anchor_time, events, key, time, outer_span)
            if outer_span
            else events.join(aliased_anchors, list(key))
        )
        return aggregate_matches(anchor_rows, matches, windows)

    def aggregate_with_daily_partials(anchor_rows: DataFrame) -> DataFrame:
        partial_aggs, final_exprs = decompose(aggregates)
        bounds = [
            bound
            for span in windows
            for bound in (span.first, span.last)
            if bound is not None
        ]
        bounds_span = Span(min(bounds), max(bounds))
        partials = compute_daily_partials(
            anchors, events, key, time, bounds_span, partial_aggs, by
        )
        matches = join_partials(
            anchors.for_join(_alias_anchor_columns(anchor_rows, key)),
            anchor_time,
            partials,
            key,
            bounds_span,
        )
        matches = (
            matches.where(outer_span.holds(time, anchor_time))
            if outer_span
            else matches
        )
        merge_aggs = {
            span: build_merge_aggregates(decompose(span_aggs)[0])
            for span, span_aggs in windows.items()
        }
        return aggregate_matches(anchor_rows, matches, merge_aggs).selectExpr(
            *anchor_rows.columns, *by, *alias_expressions(final_exprs)
        )

    def aggregate_with_sweep(hot_keys: HotKeySplit) -> DataFrame:
        return sweep(hot_keys, anchors.time, events, key, time, windows, by)

    def aggregate_with_best_strategy(anchor_rows: DataFrame) -> DataFrame:
        if length or not anchors.need_shuffle:
            return aggregate_with_join(anchor_rows)
        return (
            aggregate_with_daily_partials(anchor_rows)
            if can_decompose(aggregates)
            else aggregate_with_sweep(HotKeySplit(anchor_rows))
        )

    return anchors.answer(
        key, length, aggregate_with_best_strategy, aggregate_with_sweep
    )


def _alias_anchor_columns(anchors: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefix the non-key anchor columns to avoid name collisions with event columns."""
    return anchors.toDF(
        *(
            column if column in key else f"_anchor_{column}"
            for column in anchors.columns
        )
    )


def history_join(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    aggregates: Aggregates,
) -> DataFrame:
    """Aggregate all events of each anchor's key before ``T``. Returning the joined pairs would be quadratic."""
    return summarize(anchors, events, key, time, {history_span(): aggregates})


def summarize_by_step(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    step: timedelta,
    offsets: range,
    aggregates: Aggregates,
    offset_col: str,
) -> DataFrame:
    """Return one row per anchor and offset ``n`` that has events in ``[T + n * step, T + (n + 1) * step)``."""
    span = Span(offsets.start * step, offsets.stop * step - MICROSECOND)
    events = prefilter_events(
        anchors, events.where(build_pushdown_filter(aggregates)), key, time, span
    )

    def aggregate_with_join(anchor_rows: DataFrame) -> DataFrame:
        elapsed_micros = micros_between(shift_time(anchors.time, span.first), time)
        offset = f"{elapsed_micros} DIV {step // MICROSECOND} + {offsets.start}"
        matches = window_join(
            anchors.for_join(anchor_rows), anchors.time, events, key, time, span
        )
        return matches.groupBy(
            *anchor_rows.columns, expr(f"INT({offset}) AS {offset_col}")
        ).agg(*as_columns(aggregates))

    def aggregate_with_sweep(hot_keys: HotKeySplit) -> DataFrame:
        exploded = hot_keys.rows.selectExpr(
            "*",
            f"explode(sequence({offsets.start}, {offsets.stop - 1})) AS {offset_col}",
        )
        step_starts = exploded.selectExpr(
            "*", f"{anchors.time} + {offset_col} * {interval_literal(step)} AS _start"
        )
        windows = {
            Span(timedelta(0), step - MICROSECOND): {**aggregates, "_events": count()}
        }
        aggregated = sweep(
            replace(hot_keys, rows=step_starts), "_start", events, key, time, windows
        )
        return aggregated.where("_events > 0").drop("_start", "_events")

    return anchors.answer(
        key, len(offsets) * step, aggregate_with_join, aggregate_with_sweep
    )


def summarize_on_grid(
    anchors: DataFrame,
    anchor_time: str,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    length: timedelta,
    step: timedelta,
    aggregates: Aggregates,
) -> DataFrame:
    """Compute lookback aggregates for anchors aligned to multiples of ``step``, such as every clock hour.

    Events are pre-aggregated to one row per key and step. A sliding window then runs over those rows and the anchors,
    partitioned by key and tile (a fixed-width time bucket). Each tile also includes the preceding steps it needs.
    """
    num_steps, remainder = divmod(length, step)
    if remainder:
        raise ValueError("the lookback must be a whole number of steps")
    steps_per_tile = 16 * num_steps
    partial_aggs, final_exprs = decompose(aggregates)
    partials = (
        events.where(f"{time} IS NOT NULL AND ({build_pushdown_filter(aggregates)})")
        .dropna(subset=key)
        .groupBy(*key, expr(f"{time_bucket(time, step)} AS _step"))
        .agg(*as_columns(partial_aggs))
        .selectExpr(
            "*",
            f"explode(sequence((_step + 1) DIV {steps_per_tile}, (_step + {num_steps}) DIV {steps_per_tile})) AS _tile",
        )
    )
    anchor_step = time_bucket(anchor_time, step)
    probes = anchors.selectExpr(
        "*", f"{anchor_step} AS _step", f"{anchor_step} DIV {steps_per_tile} AS _tile"
    )
    window_spec = f"PARTITION BY {', '.join(key)}, _tile ORDER BY _step RANGE BETWEEN {num_steps} PRECEDING AND 1 PRECEDING"
    merge_exprs = {
        name: f"{agg.function}({name}) OVER ({window_spec})"
        for name, agg in partial_aggs.items()
    }
    return (
        union_by_name([partials, probes])
        .selectExpr(*anchors.columns, *alias_expressions(merge_exprs))
        .where(f"{anchor_time} IS NOT NULL")
        .selectExpr(*anchors.columns, *alias_expressions(final_exprs))
    )


def compute_recency_flags(
    anchors: Anchors,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    flag: str,
    horizons: Mapping[str, timedelta],
    others: Windows | None = None,
    condition: str = "TRUE",
) -> DataFrame:
    """Compute the maximum ``flag`` before each anchor per horizon, counting events older than the horizon as 0.

    The flags use only events that match ``condition``. ``others`` are extra aggregates to compute in the same pass.
    """
    windows = {span: dict(aggregates) for span, aggregates in (others or {}).items()}
    extra_columns = [name for aggregates in windows.values() for name in aggregates]
    windows.setdefault(history_span(), {})["_oldest"] = lowest(time).where(condition)
    for name, horizon in horizons.items():
        windows.setdefault(lookback(horizon), {})[name] = highest(flag).where(condition)
    flag_exprs = {
        name: f"coalesce(greatest({name}, IF(_oldest < {shift_time(anchors.time, -horizon)}, 0, NULL)), 0)"
        for name, horizon in horizons.items()
    }
    return summarize(anchors, events, key, time, windows).selectExpr(
        *anchors.columns, *extra_columns, *alias_expressions(flag_exprs)
    )
