"""Window aggregates computed from running aggregates, for hot keys with too many anchors to join to their events.

A span that is unbounded on one side needs a single running aggregate, read at its other bound. For a span of length
``L``, time is bucketed into tiles of length ``L``. The span then covers a suffix of one tile and a prefix of the next,
so it combines a backward and a forward running aggregate. Nothing is subtracted, so minima are supported and sums lose
no precision. The cost is a sort of the events and anchors, regardless of how many events each span contains.

For standard deviations, values are shifted by the first value of their running aggregate before squaring. That value
is among those summed, which avoids catastrophic cancellation however far the values are from 0. The two sides of a
span are then merged as central moments.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from anchorline.functions.aggregates import (
    Aggregate,
    Aggregates,
    as_columns,
    count,
    decompose,
    highest,
    lowest,
    build_merge_aggregates,
    total,
)
from anchorline.functions.times import shift_time, time_bucket
from anchorline.functions.values import any_of, alias_expressions, value_if
from anchorline.operators.anchors import HotKeySplit
from anchorline.operators.events import union_by_name
from anchorline.operators.ordered import lookup_running_aggregates
from anchorline.operators.spans import Span, history_span

Windows = Mapping[Span, Aggregates]


def sweep(
    hot_keys: HotKeySplit,
    anchor_time: str,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    windows: Windows,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the result of :func:`anchorline.operators.summaries.summarize` without building anchor-event pairs."""
    events = hot_keys.own(events).where(
        " AND ".join(f"{column} IS NOT NULL" for column in [*key, time])
    )
    events = events.withColumn("_at", col(time))
    if not by:
        return _aggregate_windows(
            hot_keys.rows, anchor_time, events, key, windows, hot_keys.slab
        )
    # Each category is a separate series. Join anchors to all categories of their key, then keep those with an event.
    # Wrapping the category in a struct makes joins on it null-safe.
    events = events.withColumn("_category", struct(*by))
    anchor_categories = hot_keys.rows.join(
        events.select(*key, "_category").distinct(), list(key)
    )
    count_cols = {span: f"_events{index}" for index, span in enumerate(windows)}
    windows_with_counts = {
        span: {**aggregates, count_cols[span]: count()}
        for span, aggregates in windows.items()
    }
    aggregated = _aggregate_windows(
        anchor_categories,
        anchor_time,
        events,
        [*key, "_category"],
        windows_with_counts,
        hot_keys.slab,
    )
    non_empty = aggregated.where(
        any_of(f"{count_col} > 0" for count_col in count_cols.values())
    )
    return non_empty.select(
        *hot_keys.rows.columns,
        "_category.*",
        *(name for span_aggs in windows.values() for name in span_aggs),
    )


def _aggregate_windows(
    anchors: DataFrame,
    anchor_time: str,
    events: DataFrame,
    series_key: Sequence[str],
    windows: Windows,
    bucket_width: timedelta,
) -> DataFrame:
    """Run one pass per span length and one per distinct count, then merge their partial aggregates."""
    merge_aggs, final_exprs, passes = {}, {}, []
    windows_by_length: dict[timedelta | None, dict[Span, dict[str, Aggregate]]] = {}
    for span, aggregates in windows.items():
        for name, aggregate in aggregates.items():
            if aggregate.function == "count_distinct":
                deltas, delta_span = _build_distinct_count_deltas(
                    events, series_key, aggregate.input, span
                )
                partial_aggs, final_expr = decompose({name: total("_step", default=0)})
                passes.append((deltas, {delta_span: partial_aggs}))
                merge_aggs |= build_merge_aggregates(partial_aggs)
            elif aggregate.function == "stddev_samp":
                windows_by_length.setdefault(span.length, {}).setdefault(span, {})[
                    name
                ] = aggregate
                merge_aggs |= {f"{name}_a": lowest(name), f"{name}_b": highest(name)}
                final_expr = {
                    name: aggregate.with_default(
                        _pooled_stddev_expr(f"{name}_a", f"{name}_b")
                    )
                }
            else:
                partial_aggs, final_expr = decompose({name: aggregate})
                windows_by_length.setdefault(span.length, {}).setdefault(
                    span, {}
                ).update(partial_aggs)
                merge_aggs |= build_merge_aggregates(partial_aggs)
            final_exprs |= final_expr
    passes += [(events, pass_windows) for pass_windows in windows_by_length.values()]
    return (
        union_by_name(
            _compute_edge_partials(
                anchors, anchor_time, df, series_key, pass_windows, bucket_width
            )
            for df, pass_windows in passes
        )
        .groupBy(*anchors.columns)
        .agg(*as_columns(merge_aggs))
        .selectExpr(*anchors.columns, *alias_expressions(final_exprs))
    )


def _compute_edge_partials(
    anchors: DataFrame,
    anchor_time: str,
    events: DataFrame,
    series_key: Sequence[str],
    windows: Windows,
    bucket_width: timedelta,
) -> DataFrame:
    """Compute partial aggregates for spans of equal length, with one row per anchor and bounded span edge."""
    length = next(iter(windows)).length
    forward_cols: dict[Aggregate, str] = {}
    backward_cols: dict[Aggregate, str] = {}
    centre_cols: dict[Aggregate, str] = {}

    def register_running_aggregate(
        agg: Aggregate, running_cols: dict[Aggregate, str]
    ) -> str:
        if agg.function != "stddev_samp":
            return running_cols.setdefault(
                agg, f"_total{len(forward_cols) + len(backward_cols)}"
            )
        is_forward = running_cols is forward_cols
        is_not_null = f"({agg.input}) IS NOT NULL"
        first_value = (lowest if is_forward else highest)(
            f"struct(_at, DOUBLE({agg.input}) AS value)"
        ).where(is_not_null)
        centre = (
            centre_cols.setdefault(first_value, f"_centre{len(centre_cols)}") + ".value"
        )
        offset = f"(({agg.input}) - {centre})"
        terms = value_if(is_not_null, "1L"), offset, f"pow({offset}, 2)"
        size, sum_offsets, sum_squares = (
            register_running_aggregate(total(term), running_cols) for term in terms
        )
        moments = {
            "side": str(is_forward),
            "size": size,
            "centre": register_running_aggregate(lowest(centre), running_cols),
        }
        moments |= {
            "offset": f"{sum_offsets} / {size}",
            "spread": f"greatest({sum_squares} - pow({sum_offsets}, 2) / {size}, 0D)",
        }
        return value_if(
            f"{size} > 0", f"struct({', '.join(alias_expressions(moments))})"
        )

    when_clauses: dict[str, list[str]] = {}
    probes = []
    for span, partial_aggs in windows.items():
        tile = (
            time_bucket(shift_time(anchor_time, span.first), length) if length else "0L"
        )
        next_tile = f"{tile} + 1" if length else tile
        for edge, edge_tile, running_cols in (
            (span.first, tile, backward_cols),
            (span.last, next_tile, forward_cols),
        ):
            if edge is None:
                continue
            for name, agg in partial_aggs.items():
                when_clauses.setdefault(name, []).append(
                    f"WHEN {len(probes)} THEN {register_running_aggregate(agg, running_cols)}"
                )
            probes.append(
                f"{len(probes)}, {edge_tile}, {shift_time(anchor_time, edge)}"
            )

    tiled_events = events.selectExpr(
        "*", f"{time_bucket('_at', length) if length else '0L'} AS _tile"
    )
    if centre_cols:
        tile_centres = tiled_events.groupBy(*series_key, "_tile").agg(
            *as_columns({name: agg for agg, name in centre_cols.items()})
        )
        tiled_events = tiled_events.join(tile_centres, [*series_key, "_tile"])
    probe_results = lookup_running_aggregates(
        anchors.selectExpr(
            "*", f"stack({len(probes)}, {', '.join(probes)}) AS (_probe, _tile, _at)"
        ),
        tiled_events,
        [*series_key, "_tile"],
        "_at",
        time_bucket("_at", bucket_width / 60),
        forward={column: agg for agg, column in forward_cols.items()},
        backward={column: agg for agg, column in backward_cols.items()},
    )
    partial_exprs = {
        name: f"CASE _probe {' '.join(clauses)} END"
        for name, clauses in when_clauses.items()
    }
    return probe_results.selectExpr(*anchors.columns, *alias_expressions(partial_exprs))


def _pooled_stddev_expr(a: str, b: str) -> str:
    """Build the sample standard deviation from the moments of a span's two sides.

    ``a`` and ``b`` hold the same moments if only one side has values.
    """
    between_sum_squares = f"pow({a}.centre - {b}.centre + ({a}.offset - {b}.offset), 2) / (1 / {a}.size + 1 / {b}.size)"
    combined_variance = (
        f"({a}.spread + {b}.spread + {between_sum_squares}) / ({a}.size + {b}.size - 1)"
    )
    return f"sqrt(IF({a}.side = {b}.side, try_divide({a}.spread, {a}.size - 1), {combined_variance}))"


def _build_distinct_count_deltas(
    events: DataFrame, series_key: Sequence[str], value: str, span: Span
) -> tuple[DataFrame, Span]:
    """Return +1/-1 deltas, and the span over which they sum to the number of distinct values in ``span``."""
    values = events.selectExpr(*series_key, "_at", f"{value} AS _value").where(
        "_value IS NOT NULL"
    )
    if span.length is None:
        boundary_time = F.min("_at") if span.first is None else F.max("_at")
        return (
            values.groupBy(*series_key, "_value").agg(
                boundary_time.alias("_at"), lit(1).alias("_step")
            ),
            span,
        )
    # The occurrences of a value within one tile keep it in the window for one contiguous interval. Clip the start of
    # that interval to the end of the previous tile's interval, so that the value is never counted twice.
    active_intervals = (
        values.selectExpr("*", "explode(array(0, 1)) AS _ahead")
        .groupBy(
            *series_key, "_value", expr(f"{time_bucket('_at', span.length)} + _ahead")
        )
        .agg(
            expr(
                f"{shift_time('min(IF(_ahead = 0, _at, NULL))', -span.last)} AS _enters"
            ),
            expr(
                f"{shift_time('max(IF(_ahead = 0, _at, NULL))', span.length - span.last)} AS _leaves"
            ),
            expr(
                f"{shift_time('max(IF(_ahead = 1, _at, NULL))', span.length - span.last)} AS _left"
            ),
        )
        .where("_enters IS NOT NULL")
    )
    deltas = active_intervals.selectExpr(
        *series_key,
        "stack(2, greatest(_enters, _left), 1, _leaves, -1) AS (_at, _step)",
    )
    return deltas, history_span(include_edge=True)
