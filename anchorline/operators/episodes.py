"""Operators on episodes: rows with a start time and an end time."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from anchorline.functions.aggregates import Aggregate, as_columns, count, highest, total
from anchorline.functions.times import (
    DAY,
    short_interval_date_column,
    micros_to_units,
    to_micros,
    micros_between,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from anchorline.operators.anchors import Anchors
from anchorline.operators.joins import span_join
from anchorline.operators.ordered import add_running_aggregates
from anchorline.operators.sieve import prefilter_intervals
from anchorline.operators.spans import Span, history_span
from anchorline.operators.summaries import summarize
from anchorline.operators.valid_time import valid_at_join


def sum_duration_micros(start: str, end: str) -> Aggregate:
    """Return an aggregate summing signed episode durations in microseconds, as a decimal to keep it exact."""
    return total(f"CAST({micros_between(start, end)} AS DECIMAL(28, 0))")


def endpoints(episodes: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Explode each episode into a start event and an end event, with the timestamp in ``output_col``."""
    return episodes.selectExpr("*", f"explode(array({start}, {end})) AS {output_col}")


def episode_join(
    anchors: Anchors,
    episodes: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    span: Span,
    mode: Literal["endpoints", "overlap"] = "endpoints",
) -> DataFrame:
    """Join each anchor to the episodes with the same key that match ``span``, returning each pair once.

    In ``endpoints`` mode, an episode matches if its start or end falls in the span, so one that extends past both
    bounds doesn't. In ``overlap`` mode, it matches if it starts at or before the span's end and ends at or after the
    span's start.
    """
    candidates = prefilter_intervals(anchors, episodes, start, span)
    episodes = candidates.drop(short_interval_date_column(start))
    start_matches = span_join(anchors, episodes, key, start, span)
    if mode == "endpoints":
        end_matches = span_join(anchors, episodes, key, end, span)
        return start_matches.unionByName(
            end_matches.where(f"({span.holds(start, anchors.time)}) IS NOT TRUE")
        )
    if mode != "overlap":
        raise ValueError(f"unknown mode {mode!r}")
    if span.first is None:
        return start_matches.where(f"{end} IS NOT NULL")
    span_start = shift_time(anchors.time, span.first)
    ongoing = valid_at_join(
        anchors.moved("_opening", span_start), candidates, key, start, end
    ).drop("_opening")
    return start_matches.where(f"{end} >= {span_start}").unionByName(ongoing)


def explode_to_time_grid(
    episodes: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    step: timedelta,
    output_col: str,
) -> DataFrame:
    """Return one row per key and multiple of ``step`` in ``(start, end]``, deduplicated across episodes.

    Episodes are split into blocks of 60 steps, each encoded as a bitmask of the steps it covers. Overlaps are merged
    with a bitwise OR before the grid points are exploded, and very long episodes are spread across many tasks.
    """
    stop_bit = "shiftleft(1L, INT(least(_last - 60 * _block, 59)) + 1)"
    start_bit = "shiftleft(1L, INT(greatest(_first - 60 * _block, 0)))"
    return (
        episodes.selectExpr(
            *key,
            f"{time_bucket(start, step)} + 1 AS _first",
            f"{time_bucket(end, step)} AS _last",
        )
        .where("_first <= _last")
        .selectExpr("*", "explode(sequence(_first DIV 60, _last DIV 60)) AS _block")
        .groupBy(*key, "_block")
        .agg(expr(f"bit_or({stop_bit} - {start_bit}) AS _mask"))
        .selectExpr("*", "explode(sequence(0, 59)) AS _bit")
        .where("getbit(_mask, _bit) = 1")
        .selectExpr(
            *key, f"{time_bucket_start('60 * _block + _bit', step)} AS {output_col}"
        )
    )


def to_duration_steps(
    episodes: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Convert each episode to a start row and a stop row with ``step_time``, ``step`` (+1 or -1) and ``step_from``.

    The cumulative duration at any time ``T`` is the sum of ``step * (T - step_from)`` over the steps before ``T``. An
    episode with a null end stays open, and one that ends before it starts adds its negative duration at its start.
    """
    stop_time = f"IF({end} < {start}, {start}, {end})"
    steps = f"stack(2, {start}, 1, {start}, {stop_time}, -1, {end}) AS (step_time, step, step_from)"
    return episodes.where(f"{start} IS NOT NULL").selectExpr(*key, steps)


def build_cumulative_duration(
    prefix: str, until: str
) -> tuple[dict[str, Aggregate], str]:
    """Return aggregates over the :func:`to_duration_steps` rows before ``until``, and SQL for the total microseconds."""
    aggregates = {
        f"{prefix}_clocks": total("step"),
        f"{prefix}_offset": total(
            f"CAST(step * {to_micros('step_from')} AS DECIMAL(28, 0))"
        ),
    }
    return (
        aggregates,
        f"(CAST({to_micros(until)} AS DECIMAL(18, 0)) * {prefix}_clocks - {prefix}_offset)",
    )


def add_episode_duration(
    anchors: Anchors,
    episodes: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    unit: timedelta,
    output_col: str,
) -> DataFrame:
    """Add the total duration of the episodes started before each anchor, clipped at the anchor; null if there are none.

    Overlapping episodes are counted separately. Apply :func:`to_disjoint_intervals` first to avoid double counting.
    """
    aggregates, micros = build_cumulative_duration("_run", anchors.time)
    summary = summarize(
        anchors,
        to_duration_steps(episodes, key, start, end),
        key,
        "step_time",
        {history_span(): aggregates},
    )
    return summary.selectExpr(
        *anchors.columns, f"{micros_to_units(micros, unit)} AS {output_col}"
    )


def to_disjoint_intervals(
    episodes: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return non-overlapping intervals that cover the same time as each key's episodes."""
    longest = (
        episodes.where(f"{start} < {end}")
        .groupBy(*key, start)
        .agg(F.max(end).alias(end))
    )
    with_max_end = add_running_aggregates(
        longest,
        key,
        [start],
        time_bucket(start, DAY),
        {"_reached": highest(end)},
        exclusive=True,
    )
    return with_max_end.selectExpr(
        *key, f"greatest({start}, _reached) AS {start}", end
    ).where(f"{start} < {end}")


def merge_episodes(
    episodes: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent episodes into courses. Episodes with ``end <= start`` are ignored.

    Returns the key and bounds of each course, its ``episode_count``, and its episodes' summed ``charted_micros``.
    """
    by_start = (
        episodes.where(f"{start} < {end}")
        .groupBy(*key, start)
        .agg(
            *as_columns(
                {
                    "_end": highest(end),
                    "episode_count": count(),
                    "charted_micros": sum_duration_micros(start, end),
                }
            )
        )
    )
    bucket = time_bucket(start, DAY)
    with_max_end = add_running_aggregates(
        by_start, key, [start], bucket, {"_reached": highest("_end")}, exclusive=True
    )
    course_start = highest(start).where(f"_reached IS NULL OR _reached < {start}")
    aggregates = {
        end: highest("_end"),
        "episode_count": total("episode_count"),
        "charted_micros": total("charted_micros"),
    }
    return (
        add_running_aggregates(
            with_max_end, key, [start], bucket, {"_course": course_start}
        )
        .groupBy(*key, "_course")
        .agg(*as_columns(aggregates))
        .withColumnRenamed("_course", start)
    )


def compute_overlap_stats(
    episodes: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Compute overlap statistics per key, using a sweep line over episode bounds instead of a self-join.

    Returns ``interval_count``, ``overlapping_pairs``, ``max_depth`` and ``overlap_micros``, the time covered by two or
    more episodes. Adjacent episodes don't count as overlapping, and episodes with ``end <= start`` are ignored.
    """
    bounds = (
        episodes.where(f"{start} < {end}")
        .selectExpr(
            *key, f"stack(2, {start}, 1, 0, {end}, 0, 1) AS (_at, _opens, _closes)"
        )
        .groupBy(*key, "_at")
        .agg(*as_columns({"opened": total("_opens"), "closed": total("_closes")}))
    )
    running_aggs = {
        "open_before": total("opened - closed", default=0),
        "previous": highest("_at"),
    }
    overlap_aggs = {
        "interval_count": total("opened"),
        "overlapping_pairs": total(
            "opened * (open_before - closed) + opened * (opened - 1) DIV 2"
        ),
        "max_depth": highest("open_before"),
        "overlap_micros": total(micros_between("previous", "_at"), default=0).where(
            "open_before > 1"
        ),
    }
    depths = add_running_aggregates(
        bounds, key, ["_at"], time_bucket("_at", DAY), running_aggs, exclusive=True
    )
    return depths.groupBy(*key).agg(*as_columns(overlap_aggs))
