"""Skew-resistant running aggregates and ranks that never send all rows of a key to a single task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, lit

from anchorline.functions.aggregates import (
    Aggregate,
    Aggregates,
    as_columns,
    build_merge_aggregates,
)
from anchorline.functions.times import DAY, time_bucket
from anchorline.functions.values import any_of, alias_expressions, value_if

_INCLUSIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_EXCLUSIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slab: str,
    forward: Aggregates | None = None,
    backward: Aggregates | None = None,
    exclusive: bool = False,
) -> DataFrame:
    """Add running sums, minima and maxima within each key.

    With rows sorted by ``order_by``, ``forward`` aggregates cover the current and preceding rows and ``backward``
    aggregates the current and following rows, ties included. If ``exclusive``, the current row is left out and the
    order of tied rows is undefined.

    ``slab`` is a SQL expression that splits a key's rows into independently sorted buckets. It must be non-decreasing
    in ``order_by``, and neither may be null. Each bucket starts with an extra carry-in row holding the aggregates of
    the preceding buckets, so the only step that processes a whole key reads one row per bucket.
    """
    aggregates = {**(forward or {}), **(backward or {})}
    if any(agg.function not in ("sum", "min", "max") for agg in aggregates.values()):
        raise ValueError(
            "only sums, minima and maxima can be carried from slab to slab"
        )

    def build_window_exprs(
        partition_cols: Sequence[str], order_cols: Sequence[str], frame: str
    ) -> dict[str, str]:
        window_exprs = {}
        for name, agg in aggregates.items():
            direction = "DESC" if backward and name in backward else "ASC"
            ordering = ", ".join(
                f"{column} {direction} NULLS FIRST" for column in order_cols
            )
            window_exprs[name] = (
                f"{agg.function}({name}) OVER ({_partition_by_clause(partition_cols)} ORDER BY {ordering} {frame})"
            )
        return window_exprs

    inputs = df.selectExpr(
        "*",
        f"{slab} AS _slab",
        *alias_expressions({name: agg.input for name, agg in aggregates.items()}),
    )
    carry_in = (
        inputs.groupBy(*key, "_slab")
        .agg(*as_columns(build_merge_aggregates(aggregates)))
        .selectExpr(
            *key,
            "_slab",
            *alias_expressions(
                build_window_exprs(key, ["_slab"], _EXCLUSIVE_ROWS_FRAME)
            ),
            "TRUE AS _carried",
        )
        .where(any_of(f"{name} IS NOT NULL" for name in aggregates))
    )
    result_exprs = build_window_exprs(
        [*key, "_slab"],
        order_by,
        _EXCLUSIVE_ROWS_FRAME if exclusive else _INCLUSIVE_RANGE_FRAME,
    )
    return (
        inputs.unionByName(carry_in, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_carried",
            *alias_expressions(_apply_aggregate_defaults(result_exprs, aggregates)),
        )
        .where("_carried IS NULL")
        .drop("_carried")
    )


def lookup_running_aggregates(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    position: str,
    tick: str,
    forward: Aggregates,
    backward: Aggregates,
) -> DataFrame:
    """Add to each probe the aggregates of its key's events up to (``forward``) or from (``backward``) its ``position``.

    ``tick`` is a non-negative integer expression that is non-decreasing in ``position``, with 60 ticks per bucket.
    Events with no probe between them can be combined. Each bucket therefore gets a bitmask of the ticks that contain a
    probe, and the events between those ticks are pre-aggregated before sorting. Key columns in ``events`` must not be
    null.
    """
    partial_cols = {
        agg: f"_part{i}"
        for i, agg in enumerate(dict.fromkeys({**forward, **backward}.values()))
    }

    def add_tick_columns(df: DataFrame) -> DataFrame:
        with_tick = df.selectExpr("*", f"{tick} AS _tick")
        return with_tick.selectExpr(
            "*", "_tick DIV 60 AS _slab", "shiftleft(1L, INT(_tick % 60)) AS _bit"
        )

    def bind_to_partials(aggregates: Aggregates) -> Aggregates:
        return {
            name: Aggregate(agg.function, partial_cols[agg])
            for name, agg in aggregates.items()
        }

    masks = (
        add_tick_columns(probes)
        .groupBy(*key, "_slab")
        .agg(F.expr("bit_or(_bit) AS _mask"))
    )
    segment_keys = [
        F.expr("bit_count(_mask & (_bit - 1))"),
        F.expr(value_if("_mask & _bit <> 0", position)),
    ]
    segments = (
        add_tick_columns(events)
        .join(masks, [*key, "_slab"], "left")
        .groupBy(*key, "_slab", *segment_keys)
        .agg(
            F.min(position).alias(position),
            *as_columns({name: agg for agg, name in partial_cols.items()}),
        )
        .selectExpr(*key, position, *partial_cols.values())
    )
    combined = segments.unionByName(
        probes.selectExpr("*", "TRUE AS _probing"), allowMissingColumns=True
    )
    aggregated = add_running_aggregates(
        combined,
        key,
        [position],
        f"{tick} DIV 60",
        bind_to_partials(forward),
        bind_to_partials(backward),
    )
    return aggregated.where("_probing").selectExpr(*probes.columns, *forward, *backward)


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def _apply_aggregate_defaults(
    exprs: Mapping[str, str], aggregates: Aggregates
) -> dict[str, str]:
    return {name: aggregates[name].with_default(expr) for name, expr in exprs.items()}


def rank_events(
    df: DataFrame,
    group_cols: Sequence[str],
    time: str,
    output_col: str,
    slab: timedelta = DAY,
) -> DataFrame:
    """Rank each group's rows by their non-null ``time``, from 1. As in SQL ``rank``, ties share a rank and leave a gap."""
    bucketed = df.withColumn("_slab", F.expr(time_bucket(time, slab)))
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy("_slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*group_cols, "_slab")
        .count()
        .select(
            *group_cols,
            "_slab",
            F.sum("count").over(preceding_buckets).alias("_earlier"),
        )
        .where("_earlier IS NOT NULL")
    )
    # As in `add_running_aggregates`, the offset is an extra first row in its bucket. It takes a rank, so subtract 1.
    within_bucket = Window.partitionBy(*group_cols, "_slab").orderBy(
        asc_nulls_first(time)
    )
    rank = F.rank().over(within_bucket) + coalesce(
        F.max("_earlier").over(within_bucket) - 1, lit(0)
    )
    ranked = bucketed.unionByName(offsets, allowMissingColumns=True).withColumn(
        output_col, rank
    )
    return ranked.where("_earlier IS NULL").select(*df.columns, output_col)


def get_earliest_events(
    df: DataFrame, group_cols: Sequence[str], time: str
) -> DataFrame:
    """Return the earliest rows of each group, including ties.

    Spark also applies the rank filter before the shuffle, so each task emits only its own earliest rows for a hot key.
    """
    rank = F.expr(f"rank() OVER ({_partition_by_clause(group_cols)} ORDER BY {time})")
    return df.withColumn("_place", rank).where("_place = 1").drop("_place")


def get_top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, nulls last, breaking ties on the remaining columns.

    This uses an aggregation rather than a window, so each task shuffles only its own top row per group.
    """
    value_cols = [column for column in df.columns if column not in group_cols]
    sort_keys = [
        f"({expr}) IS NULL AS _null{i}, {expr} AS _rank{i}"
        for i, expr in enumerate(order_by)
    ]
    top_rows = df.groupBy(*group_cols).agg(
        F.expr(f"min(struct({', '.join([*sort_keys, *value_cols])})) AS _best")
    )
    return top_rows.selectExpr(
        *[
            column if column in group_cols else f"_best.{column}"
            for column in df.columns
        ]
    )
