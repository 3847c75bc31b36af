"""Time ranges relative to an anchor."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from anchorline.functions.times import MICROSECOND, shift_time, time_bucket


@dataclass(frozen=True)
class Span:
    """The closed interval ``[T + first, T + last]`` for an anchor time ``T``.

    None leaves that side unbounded. Timestamps have microsecond precision, so an exclusive bound is represented as an
    inclusive bound one microsecond further in.
    """

    first: timedelta | None
    last: timedelta | None

    def __post_init__(self):
        if self.first is None and self.last is None:
            raise ValueError("a span needs at least one edge")
        if self.length is not None and self.length < MICROSECOND:
            raise ValueError("a span must hold at least one instant")

    @property
    def length(self) -> timedelta | None:
        """The duration of the span, or None if it is unbounded."""
        return (
            None
            if self.first is None or self.last is None
            else self.last - self.first + MICROSECOND
        )

    def holds(self, time: str, anchor_time: str) -> str:
        """Return a SQL predicate testing whether ``time`` falls in the span around ``anchor_time``."""
        bounds = [(self.first, ">="), (self.last, "<=")]
        conditions = [
            f"{time} {op} {shift_time(anchor_time, offset)}"
            for offset, op in bounds
            if offset is not None
        ]
        return " AND ".join(conditions)

    def tiles(self, anchor_time: str, width: timedelta) -> tuple[str, str]:
        """Return SQL expressions for the IDs of the first and last ``width``-sized buckets a bounded span overlaps."""
        return time_bucket(shift_time(anchor_time, self.first), width), time_bucket(
            shift_time(anchor_time, self.last), width
        )


SAME_TIME = Span(timedelta(0), timedelta(0))


def lookback(length: timedelta) -> Span:
    """Return the lookback window ``[T - length, T)``."""
    return Span(-length, -MICROSECOND)


def history_span(until: timedelta = timedelta(0), include_edge: bool = False) -> Span:
    """Return the span of all time before ``T + until``, with no lower bound."""
    return Span(None, until if include_edge else until - MICROSECOND)


def followup_span(
    horizon: timedelta | None = None, include_anchor: bool = False
) -> Span:
    """Return the follow-up window ``(T, T + horizon]``, with no upper bound if ``horizon`` is None."""
    return Span(timedelta(0) if include_anchor else MICROSECOND, horizon)


def enclosing_span(spans: Collection[Span]) -> Span | None:
    """Return the smallest span containing all ``spans``, or None if it would be unbounded on both sides."""
    lower_bounds = [span.first for span in spans]
    upper_bounds = [span.last for span in spans]
    if None in lower_bounds and None in upper_bounds:
        return None
    return Span(
        None if None in lower_bounds else min(lower_bounds),
        None if None in upper_bounds else max(upper_bounds),
    )
