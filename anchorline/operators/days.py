"""Date filters for partition pruning and file skipping, built from the days present in a small batch."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from anchorline.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    date_partition_column,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from anchorline.functions.values import any_of, is_in
from anchorline.operators.spans import SAME_TIME, Span

MAX_RANGES = 64


def compute_covering_ranges(
    values: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover the sorted ``values`` as tightly as possible with at most ``max_ranges`` inclusive (first, last) ranges."""
    largest_gaps = sorted(itertools.pairwise(values), key=lambda gap: gap[0] - gap[1])[
        : max_ranges - 1
    ]
    inner_bounds = [
        bound
        for before, after in sorted(largest_gaps)
        if after - before > 1
        for bound in (before, after)
    ]
    return list(itertools.batched([*values[:1], *inner_bounds, *values[-1:]], 2))


@dataclass(frozen=True)
class Days:
    """Day numbers in ascending order. A late-arriving row adds only its own day, not the days in between."""

    numbers: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, time: str) -> "Days":
        """Collect the distinct days in the ``time`` column of ``df``."""
        days = df.selectExpr(f"{time_bucket(time, DAY)} AS day").dropna().distinct()
        return cls(tuple(sorted(row.day for row in days.collect())))

    def slabs(self, width: timedelta, span: Span = SAME_TIME) -> set[int]:
        """Return the IDs of the ``width``-sized buckets overlapping these days, extended by a bounded ``span``."""
        bounds = (
            (day * DAY + span.first, (day + 1) * DAY - MICROSECOND + span.last)
            for day in self.numbers
        )
        return {
            bucket
            for first, last in bounds
            for bucket in range(first // width, last // width + 1)
        }

    def narrow(self, df: DataFrame, time: str, span: Span = SAME_TIME) -> DataFrame:
        """Filter ``df`` by :meth:`reach`, also pruning partitions if the table is partitioned by date."""
        if date_partition_column(time) in df.columns:
            df = df.where(self.on_dates(date_partition_column(time), span))
        return df.where(self.reach(time, span))

    def on_dates(self, date: str, span: Span) -> str:
        """Return a SQL predicate testing whether ``date`` overlaps these days, extended by a bounded ``span``."""
        return is_in(time_bucket(date, DAY), sorted(self.slabs(DAY, span)))

    def seconds(self, span: Span = SAME_TIME) -> list[range]:
        """Return a range of one-second bucket IDs for each day overlapping these days, extended by a bounded ``span``."""
        return [
            range(day * DAY // SECOND, (day + 1) * DAY // SECOND)
            for day in sorted(self.slabs(DAY, span))
        ]

    def reach(self, time: str, span: Span = SAME_TIME) -> str:
        """Return a SQL predicate matching every ``time`` within these days, extended by a bounded ``span``.

        To keep the predicate short, only the largest gaps between days are excluded, so other times may match too.
        """
        return any_of(
            f"{time} >= {shift_time(time_bucket_start(str(first), DAY), span.first)}"
            f" AND {time} < {shift_time(time_bucket_start(str(last + 1), DAY), span.last)}"
            for first, last in compute_covering_ranges(self.numbers, MAX_RANGES)
        )
