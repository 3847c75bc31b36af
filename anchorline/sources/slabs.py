"""Range partitioning of a table's files by an integer expression, such as an id or a time.

A range partition (slab) is identified by its lower bound and extends to the lower bound of the next. A partition that
exceeds its size limit is split at its own quantiles. The boundaries therefore adapt to the data however ids are
assigned, and the partition that holds a given key stays small as the table grows.
"""

import bisect
import collections
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

FIRST_RANGE_PARTITION = -(2**63)
SLAB_BYTES = 64 << 20


class RangePartitionFile(NamedTuple):
    """A data file of ``size`` bytes whose rows all belong to the range partition with lower bound ``slab``."""

    slab: int
    name: str
    size: int


def group_by_range_partition(
    files: Iterable[RangePartitionFile],
) -> dict[int, list[RangePartitionFile]]:
    """Group files by range partition in ascending order. The first partition is included even if it is empty."""
    files_by_partition = {FIRST_RANGE_PARTITION: []}
    for file in sorted(files):
        files_by_partition.setdefault(file.slab, []).append(file)
    return files_by_partition


def range_partition_expr(place: str, lower_bounds: Sequence[int]) -> str:
    """Build SQL that finds the partition of the expression ``place`` by binary search over sorted ``lower_bounds``.

    Nulls map to the first partition.
    """
    if len(lower_bounds) == 1:
        return f"{lower_bounds[0]}L"
    bounds_array = (
        f"CAST(split('{','.join(map(str, lower_bounds))}', ',') AS ARRAY<BIGINT>)"
    )
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
    )
    search_step = f"(found, step) -> IF(get({bounds_array}, found + step) <= ({place}), found + step, found)"
    return f"{bounds_array}[aggregate(array({step_sizes}), 0, {search_step})]"


def find_partitions_for_rows(
    rows: DataFrame, place: str, lower_bounds: Sequence[int]
) -> set[int]:
    """Return the range partitions that may contain any of ``rows``."""
    if len(lower_bounds) == 1:
        return set(lower_bounds)
    return {
        partition
        for (partition,) in rows.selectExpr(range_partition_expr(place, lower_bounds))
        .distinct()
        .collect()
    }


def find_overlapping_partitions(
    ranges: Iterable[range], lower_bounds: Sequence[int]
) -> set[int]:
    """Return the range partitions that overlap any of ``ranges``."""
    index_ranges = (
        (
            bisect.bisect(lower_bounds, r.start) - 1,
            bisect.bisect_left(lower_bounds, r.stop),
        )
        for r in ranges
    )
    return {
        partition
        for start, stop in index_ranges
        for partition in lower_bounds[start:stop]
    }


def compute_split_points(rows: DataFrame, place: str, num_splits: int) -> set[int]:
    """Compute the boundaries that divide a partition's rows into ``num_splits`` parts of roughly equal size.

    A skewed value that fills a whole part gets its own partition.
    """
    value = expr(place).cast("long")
    quantiles_expr = percentile_approx(
        value,
        [i / num_splits for i in range(1, num_splits)],
        max(1000, 10 * num_splits),
    )
    min_value, max_value, quantiles = rows.agg(
        F.min(value), F.max(value), quantiles_expr
    ).first()
    counts = collections.Counter(quantiles)
    return {
        point
        for point in [*counts, *(point + 1 for point in counts if counts[point] > 1)]
        if min_value < point <= max_value
    }
