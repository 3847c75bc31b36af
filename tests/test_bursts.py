"""Test that keys skewed toward a single day or timestamp are spread across tasks without changing the results."""

import random
from datetime import datetime

import pytest

from anchorline.functions.times import DAY, HOUR, MICROSECOND, SECOND
from anchorline.operators import asof, bursts
from anchorline.operators.anchors import build_hot_key_anchors
from anchorline.operators.asof import asof_join, nearest_join
from anchorline.operators.bursts import TimeSlabs
from anchorline.sources.scratch import materialize
from tests.executed import get_shuffles

MIDNIGHT = datetime(2024, 3, 10)
START = f"TIMESTAMP_NTZ'{MIDNIGHT}'"


@pytest.fixture
def small_bursts(monkeypatch):
    monkeypatch.setattr(bursts, "BURST_ROWS", 50)
    monkeypatch.setattr(bursts, "QUIET_BYTES", 0)


def generate_burst_rows():
    """Return anchor and event rows with bursts that span midnight.

    Key 1 has a burst with many tied timestamps. Key 3 and the null key have bursts of anchors only.
    """
    rng = random.Random(0)

    def random_time_near_midnight():
        return (
            MIDNIGHT
            + rng.randint(-150, 150) * SECOND
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    def random_time():
        return MIDNIGHT + rng.randint(-100, 100) * HOUR

    events = [
        (1, random_time_near_midnight(), rng.choice([None, 1.0, 2.0]))
        for _ in range(400)
    ]
    events += [
        (rng.choice([1, 2, 3, None]), random_time(), rng.random()) for _ in range(60)
    ] + [(1, None, 0.0)]
    anchors = {
        (rng.choice([1, 3, None]), random_time_near_midnight()) for _ in range(500)
    }
    return (
        list(anchors | {(rng.choice([1, 2, 4]), random_time()) for _ in range(60)}),
        events + events[:100],
    )


def closest(key, anchor_time, events, direction):
    is_excluded = {
        "backward": lambda t: t > anchor_time,
        "forward": lambda t: t < anchor_time,
        "nearest": lambda t: False,
    }[direction]
    candidates = [
        (t, value)
        for k, t, value in events
        if k is not None and k == key and t and not is_excluded(t)
    ]
    return min(
        candidates,
        key=lambda e: (abs(e[0] - anchor_time), e[0], e[1] is None, e[1] or 0),
        default=(None, None),
    )


@pytest.mark.parametrize(
    "direction, values", [("backward", ["v"]), ("forward", []), ("nearest", ["v"])]
)
def test_asof_join_with_bursts_matches_brute_force(
    spark, small_bursts, direction, values
):
    anchor_rows, event_rows = generate_burst_rows()
    anchors = build_hot_key_anchors(
        spark.createDataFrame(anchor_rows, "k int, t timestamp_ntz").coalesce(1), "t"
    )
    events_df = spark.createDataFrame(
        event_rows, "k bigint, seen timestamp_ntz, v double"
    ).coalesce(2)
    actual = asof_join(anchors, events_df, ["k"], "seen", values, direction).collect()
    assert len(actual) == len(anchor_rows)
    assert set(actual) == {
        (*anchor, *closest(*anchor, event_rows, direction)[: 1 + len(values)])
        for anchor in anchor_rows
    }


def test_only_skewed_bucket_is_split_into_seconds(spark):
    """A third of the nine million rows fall in a single key and hour."""
    df = spark.range(9_000_000).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 100) AS k",
        f"{START} + id % 3601 * INTERVAL 1 SECOND AS t",
    )
    buckets = TimeSlabs(("k",), "t", DAY).fitted_to(df)
    bucket_sizes = (
        df.selectExpr("k", f"{buckets.number} AS slab")
        .groupBy("k", "slab")
        .count()
        .collect()
    )
    assert len(buckets.bursts) == 1 and len(bucket_sizes) == 3601 + 100
    assert max(size for *_, size in bucket_sizes) <= 60_000


def test_events_with_same_timestamp_are_reduced_before_shuffle(
    spark, small_bursts, monkeypatch
):
    shuffle_row_counts = []

    def materialize_spy(df, purpose):
        df.collect()
        shuffle_row_counts.extend(shuffle.rows for shuffle in get_shuffles(df))
        return materialize(df, purpose)

    monkeypatch.setattr(asof, "materialize", materialize_spy)
    anchors = build_hot_key_anchors(
        spark.range(1).selectExpr("id AS k", f"{START} + INTERVAL 1 HOUR AS t"), "t"
    )
    events_df = spark.range(500_000, numPartitions=4).selectExpr(
        "0L AS k", f"{START} AS seen", "-id AS v"
    )
    assert [
        row.v
        for row in nearest_join(anchors, events_df, ["k"], "seen", ["v"]).collect()
    ] == [-499_999]
    assert max(shuffle_row_counts) <= 4


def test_small_input_skips_burst_detection(spark):
    unreadable_df = spark.range(10).selectExpr(
        "BIGINT(raise_error('read')) AS k", f"{START} AS t"
    )
    assert TimeSlabs(("k",), "t", DAY).fitted_to(unreadable_df).bursts == ()
