"""Test that prefiltering arrival-ordered tables preserves late rows when the anchors exceed one Bloom filter's capacity."""

import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from anchorline.functions.aggregates import count
from anchorline.functions.times import DAY, HOUR, MINUTE
from anchorline.operators import bloom
from anchorline.operators.anchors import Anchors
from anchorline.operators.episodes import endpoints
from anchorline.operators.joins import lookback_join
from anchorline.operators.periods import split_into_periods, split_by_file
from anchorline.operators.sieve import prefilter_events
from anchorline.operators.spans import lookback
from anchorline.operators.summaries import summarize
from anchorline.operators.valid_time import valid_at_join
from anchorline.sources.scratch import materialize
from tests.executed import count_files_read, get_shuffles, without_broadcasts

START = datetime(2024, 3, 1)
DAYS, KEYS, WINDOW = 18, 12, 4 * HOUR
# One anchor per day, except for a two-day gap. Covers anchors at midnight and windows that cross midnight.
ANCHORS = [
    (day % KEYS, START + day * DAY + day * 7 % 24 * HOUR)
    for day in range(DAYS)
    if day not in (8, 9)
]


def generate_batches() -> list[list[tuple]]:
    """Generate hourly rows batched by arrival day, with about 2% arriving days late and a final batch spanning all days."""
    rng = random.Random(0)
    batches = [[] for _ in range(DAYS + 1)]
    for hour in range(24 * DAYS):
        for key in range(KEYS):
            arrival_day = min(
                hour // 24 + (rng.randint(1, 9) if rng.random() < 0.02 else 0), DAYS - 1
            )
            batches[arrival_day].append(
                (key, START + hour * HOUR, START + (hour + 1) * HOUR)
            )
    for key, time in ANCHORS:
        for arrival_day in (0, DAYS // 2, DAYS - 1, DAYS):
            batches[arrival_day].append((key, time - MINUTE, time))
    batches[3] += [
        (1, None, START),
        (None, START, START + HOUR),
        (2, START + 3 * DAY, START + 40 * DAY),
    ]
    return batches


BATCHES = generate_batches()
ROWS = [row for batch in BATCHES for row in batch]


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("arrivals") / "readings.parquet"
    table_dir.mkdir()
    for batch_id, batch in enumerate(BATCHES):
        pq.write_table(
            pa.table(list(zip(*batch)), ["k", "seen", "until"]),
            table_dir / f"{batch_id}.parquet",
        )
    return without_broadcasts(spark).read.parquet(str(table_dir))


@pytest.fixture(scope="module")
def anchors(readings):
    return Anchors(
        materialize(
            readings.sparkSession.createDataFrame(ANCHORS, "k int, t timestamp_ntz"),
            "asked",
        ),
        "t",
    )


@pytest.fixture(autouse=True)
def small_filters(monkeypatch):
    monkeypatch.setattr(bloom, "CAPACITY", 30)


def test_lookback_join_includes_late_rows_and_limits_shuffle(anchors, readings):
    joined_df = lookback_join(anchors, readings, ["k"], "seen", WINDOW)
    expected = [
        (k, t, *row[1:])
        for k, t in ANCHORS
        for row in ROWS
        if row[0] == k and in_window(row[1], t)
    ]
    assert Counter(joined_df.collect()) == Counter(expected)
    assert max(shuffle.rows for shuffle in get_shuffles(joined_df)) < len(ROWS) / 10


def in_window(time, anchor_time) -> bool:
    return time is not None and anchor_time - WINDOW <= time < anchor_time


def test_valid_at_join_includes_late_and_long_intervals(anchors, readings):
    joined_df = valid_at_join(anchors, readings, ["k"], "seen", "until")
    expected = [
        (k, t, start, end)
        for k, t in ANCHORS
        for key, start, end in ROWS
        if key == k and start and start < t <= end
    ]
    assert Counter(joined_df.collect()) == Counter(expected)
    assert max(shuffle.rows for shuffle in get_shuffles(joined_df)) < len(ROWS) / 10


def test_episode_endpoints_are_prefiltered(anchors, readings):
    endpoints_df = endpoints(readings, "seen", "until", "bound")
    summary_df = summarize(
        anchors, endpoints_df, ["k"], "bound", {lookback(WINDOW): {"n": count()}}
    )
    expected = {
        (
            k,
            t,
            sum(
                in_window(bound, t) for row in ROWS if row[0] == k for bound in row[1:]
            ),
        )
        for k, t in ANCHORS
    }
    assert set(summary_df.collect()) == expected
    assert (
        max(shuffle.rows for shuffle in get_shuffles(summary_df)) < 2 * len(ROWS) / 10
    )


def test_split_by_file_reads_each_file_once(anchors, readings):
    splits, remainder_df = split_by_file(
        readings, "DATE(seen)", list(split_into_periods(anchors, lookback(WINDOW), 6))
    )
    split_dfs = [*(split.rows for split in splits), remainder_df]
    assert Counter(row for df in split_dfs for row in df.collect()) == Counter(ROWS)
    file_counts = [sum(count_files_read(df, "readings")) for df in split_dfs]
    assert len(splits) > 2 and sum(file_counts) == len(BATCHES) and file_counts[-1] == 1


def test_prefilter_keeps_all_rows_without_source_file_metadata(anchors, readings):
    for df in (readings.distinct(), readings.union(readings), readings.limit(100)):
        assert (
            prefilter_events(anchors, df, ["k"], "seen", lookback(WINDOW)).count()
            == df.count()
        )


def test_prefilter_handles_empty_input(anchors, readings):
    assert prefilter_events(
        anchors, readings.where("k < 0"), ["k"], "seen", lookback(WINDOW)
    ).isEmpty()


def test_day_exceeding_filter_capacity_is_not_materialized(
    anchors, readings, monkeypatch
):
    monkeypatch.setattr(bloom, "CAPACITY", 1)
    result_df = prefilter_events(anchors, readings, ["k"], "seen", lookback(WINDOW))
    assert result_df.count() == len(ROWS) and set(result_df.inputFiles()) == set(
        readings.inputFiles()
    )
