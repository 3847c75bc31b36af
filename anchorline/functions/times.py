"""Exact arithmetic on wall-clock timestamps.

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert a ``timestamp_ntz`` through the session time
zone, which shifts any time that falls in a daylight-saving gap. The expressions here use only subtraction, interval
addition and casts to ``date``, so their results are independent of the time zone.
"""

from datetime import timedelta

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Use year 1 as the epoch so that offsets are never negative and integer division rounds down.
MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
# Far-future sentinel: its distance from any recorded timestamp exceeds the distance between any two of them.
MAX_TIMESTAMP = "TIMESTAMP_NTZ'+25000-01-01 00:00:00'"


def interval_literal(length: timedelta) -> str:
    """Format a signed duration as a SQL interval literal."""
    return f"INTERVAL {length // MICROSECOND} MICROSECONDS"


def shift_time(timestamp: str, offset: timedelta) -> str:
    """Shift ``timestamp`` by a fixed, signed offset."""
    return f"({timestamp} + {interval_literal(offset)})" if offset else timestamp


def micros_between(start: str, end: str) -> str:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return f"CAST(CAST(({end}) - ({start}) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def to_micros(timestamp: str) -> str:
    """Convert ``timestamp`` to a non-negative integer number of microseconds since ``MIN_TIMESTAMP``."""
    return micros_between(MIN_TIMESTAMP, timestamp)


def micros_to_units(micros: str, unit: timedelta) -> str:
    """Convert microseconds to a fractional number of ``unit``."""
    return f"(CAST({micros} AS DOUBLE) / {unit // MICROSECOND})"


def elapsed(start: str, end: str, unit: timedelta, decimals: int | None = None) -> str:
    """Return the signed duration from ``start`` to ``end`` in ``unit``.

    Rounding uses integer microseconds, with ties rounded away from zero. Exact ties are common (nine
    minutes are 0.00625 days), and floating-point arithmetic would round them inconsistently.
    """
    micros = micros_between(start, end)
    if decimals is None:
        return micros_to_units(micros, unit)
    step, remainder = divmod(unit // MICROSECOND, 10**decimals)
    if remainder:
        raise ValueError(
            f"{decimals} decimals of {unit} are not a whole number of microseconds"
        )
    return f"((({micros} + IF(({end}) < ({start}), -1, 1) * {step // 2}) DIV {step}) / {10**decimals})"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width bucket containing ``timestamp``, using the cheapest exact conversion."""
    if not width % DAY:
        return f"(date_diff(CAST({timestamp} AS DATE), DATE'0001-01-01') DIV {width // DAY})"
    if not width % SECOND:
        return (
            f"(CAST(({timestamp}) - {MIN_TIMESTAMP} AS BIGINT) DIV {width // SECOND})"
        )
    return f"({to_micros(timestamp)} DIV {width // MICROSECOND})"


def date_partition_column(time_col: str) -> str:
    """Return the name of the date partition column derived from ``time_col``."""
    return f"{time_col}_date"


def short_interval_date_column(start_col: str) -> str:
    """Return the name of the partition column that stores :func:`short_interval_date` in an interval table."""
    return f"brief_{start_col}_date"


def short_interval_date(start: str, end: str) -> str:
    """Return the start date of an interval of at most one day, or null if it is longer, reversed or unbounded."""
    return f"IF({end} BETWEEN {start} AND {shift_time(start, DAY)}, CAST({start} AS DATE), NULL)"


def time_bucket_start(bucket: str, width: timedelta) -> str:
    """Return the start timestamp for a bucket index produced by :func:`time_bucket`."""
    return f"({MIN_TIMESTAMP} + ({bucket}) * {interval_literal(width)})"
