"""Splitting anchors into periods (date ranges with a bounded anchor count), and splitting tables to match.

Date-partitioned tables are split by partition. Most other tables are written in arrival order, so each file holds a
short time range plus a few late-arriving rows. Those rows widen the min/max statistics Spark uses for file skipping.
Instead, each file's rows are counted by day, and the file is read once, with the period that contains most of them.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, when

from anchorline.functions.times import DAY, time_bucket
from anchorline.functions.values import is_in
from anchorline.operators.anchors import Anchors
from anchorline.operators.spans import Span

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"
_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "SubqueryAlias")


class Period(NamedTuple):
    """The day numbers from ``first`` to ``last`` inclusive, overlapped by the spans of at most ``size`` anchors."""

    first: int
    last: int
    size: int

    def anchors(self, anchors: Anchors, span: Span) -> Anchors:
        """Return the anchors whose ``span`` overlaps this period."""
        first_day, last_day = span.tiles(anchors.time, DAY)
        overlapping = anchors.rows.where(
            f"{last_day} >= {self.first} AND {first_day} <= {self.last}"
        )
        return Anchors(overlapping, anchors.time, counted=self.size)


class PeriodSplit(NamedTuple):
    """The ``rows`` assigned to a ``period``. They can match only its anchors, unless the ``is_stray`` predicate is true."""

    period: Period
    rows: DataFrame
    is_stray: str = "FALSE"


def split_into_periods(
    anchors: Anchors, span: Span, max_anchors: int
) -> Iterator[Period]:
    """Yield periods in time order covering every day ``span`` overlaps. Only one-day periods can exceed ``max_anchors``."""
    anchor_days = anchors.rows.selectExpr(
        f"explode(sequence({', '.join(span.tiles(anchors.time, DAY))})) AS day"
    )
    daily_counts = sorted(anchor_days.groupBy("day").count().collect())
    first = last = daily_counts[0].day
    size = 0
    for day, count in daily_counts:
        if size and size + count > max_anchors:
            yield Period(first, last, size)
            first, size = day, 0
        last, size = day, size + count
    yield Period(first, last, size)


def split_by_date_partition(
    df: DataFrame, date: str, periods: Sequence[Period]
) -> tuple[list[PeriodSplit], DataFrame]:
    """Return one split per period of a table partitioned by ``date``, and the null-date rows. Other days are dropped."""
    day = time_bucket(date, DAY)
    splits = [
        PeriodSplit(period, df.where(f"{day} BETWEEN {period.first} AND {period.last}"))
        for period in periods
    ]
    return splits, df.where(f"{date} IS NULL")


def split_by_file(
    df: DataFrame, date: str, periods: Sequence[Period]
) -> tuple[list[PeriodSplit], DataFrame]:
    """Assign each file to the period containing most of its rows by ``date``. Return the splits and the unassigned rows.

    Days between two periods match no anchor and are assigned to the earlier period. The assignment costs a scan of the
    columns that ``date`` references, and one hash per file on the driver, which already lists all files.
    """
    if not _is_direct_file_scan(df):
        return [], df
    day = time_bucket(date, DAY)
    period_starts = [period.first for period in periods[1:]]
    files_by_period = _group_files_by_period(df, day, period_starts)
    splits = []
    for index, file_hashes in sorted(files_by_period.items()):
        out_of_range = [f"{day} IS NULL"]
        if index > 0:
            out_of_range.append(f"{day} < {period_starts[index - 1]}")
        if index < len(period_starts):
            out_of_range.append(f"{day} >= {period_starts[index]}")
        splits.append(
            PeriodSplit(
                periods[index],
                df.where(is_in(_FILE_HASH_EXPR, file_hashes)),
                " OR ".join(out_of_range),
            )
        )
    assigned = [
        file_hash
        for file_hashes in files_by_period.values()
        for file_hash in file_hashes
    ]
    return splits, (
        df.where(f"NOT ({is_in(_FILE_HASH_EXPR, assigned)})") if assigned else df
    )


def _group_files_by_period(
    df: DataFrame, day: str, period_starts: Sequence[int]
) -> dict[int, list[int]]:
    """Map period indexes to hashes of files with over half their rows there. ``period_starts`` omits the first period."""
    daily_counts = (
        df.selectExpr(f"{_FILE_HASH_EXPR} AS file", f"{day} AS day")
        .groupBy("file", "day")
        .count()
    )
    num_started = F.size(
        F.filter(
            lit(period_starts).cast("array<bigint>"), lambda start: start <= col("day")
        )
    )
    period_index = when(col("day").isNotNull(), num_started).alias("place")
    period_counts = daily_counts.groupBy("file", period_index).agg(
        F.sum("count").alias("n")
    )
    majority_periods = period_counts.groupBy("file").agg(
        expr("IF(2 * max(n) > sum(n), max_by(place, n), NULL) AS place")
    )
    return dict(
        majority_periods.dropna().groupBy("place").agg(collect_list("file")).collect()
    )


def _is_direct_file_scan(df: DataFrame) -> bool:
    """Return whether each row maps to one source file. After a join or ``distinct``, the file could vary between reads."""
    plan = node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    return node.nodeName() == "LogicalRelation" and plan.metadataOutput().nonEmpty()
