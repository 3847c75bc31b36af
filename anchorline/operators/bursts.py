"""Skew handling for bursts: (key, time bucket) pairs with more rows than a single task should sort.

Typical causes are a monitor uploading a waveform, or a loader assigning the same timestamp to every row. Bursts are
detected by sampling, and their buckets are split into one-second buckets. This only affects where rows are sorted,
never the results.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from anchorline.functions.times import MICROSECOND, SECOND, to_micros, time_bucket
from anchorline.functions.values import is_in

BURST_ROWS = 2_000_000
# Only the largest bursts are tracked. Any other burst holds less than 1 / MAX_BURSTS of all rows.
MAX_BURSTS = 4096
# Skip burst detection when Spark's size estimate for the input is below this threshold.
QUIET_BYTES = 32 << 20

_MIN_SAMPLES_PER_BURST = 100


@dataclass(frozen=True)
class TimeSlabs:
    """Fixed-``width`` buckets of each key's ``time``. Buckets whose hash is in ``bursts`` are split by second."""

    key: tuple[str, ...]
    time: str
    width: timedelta
    bursts: tuple[int, ...] = ()

    def fitted_to(self, rows: DataFrame) -> "TimeSlabs":
        """Return this bucketing with the bursts found in ``rows``. Reads only keys and times, and shuffles a sample."""
        if (
            rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            < QUIET_BYTES
        ):
            return self
        hashes = rows.selectExpr(f"{self._hash} AS slab")
        fraction = min(_MIN_SAMPLES_PER_BURST / BURST_ROWS, 1.0)
        skewed = (
            hashes.sample(fraction, seed=0)
            .groupBy("slab")
            .count()
            .where(col("count") > fraction * BURST_ROWS)
        )
        largest = skewed.orderBy(desc("count"), "slab").limit(MAX_BURSTS)
        return replace(self, bursts=tuple(row.slab for row in largest.collect()))

    @property
    def in_burst(self) -> str:
        """SQL predicate that is true for rows in a burst."""
        return is_in(self._hash, self.bursts) if self.bursts else "FALSE"

    @property
    def number(self) -> str:
        """SQL expression for each row's bucket ID, which is non-decreasing over time within a key."""
        bucket = time_bucket(self.time, self.width)
        if not self.bursts:
            return bucket
        width_micros = self.width // MICROSECOND
        second_offset = (
            f"{to_micros(self.time)} % {width_micros}L DIV {SECOND // MICROSECOND}"
        )
        return f"({bucket} * {width_micros}L + IF({self.in_burst}, {second_offset}, 0))"

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join([*self.key, time_bucket(self.time, self.width)])})"
