"""Test the operators against brute-force Python references, using sparse, non-broadcast, hot-key and auto-split anchors."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import pytest

from anchorline.functions import aggregates as agg
from anchorline.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from anchorline.operators.anchors import (
    KEY_FANOUT,
    SPAN_FANOUT,
    Anchors,
    build_hot_key_anchors,
    split_anchors,
)
from anchorline.operators.asof import asof_join, nearest_join
from anchorline.operators.changes import diff_snapshots
from anchorline.operators.days import Days
from anchorline.operators.episodes import (
    to_disjoint_intervals,
    add_episode_duration,
    episode_join,
    explode_to_time_grid,
    merge_episodes,
    compute_overlap_stats,
)
from anchorline.operators.joins import window_join
from anchorline.operators.ordered import (
    get_earliest_events,
    rank_events,
    add_running_aggregates,
    get_top_per_group,
)
from anchorline.operators.spans import Span, followup_span, history_span, lookback
from anchorline.operators.summaries import (
    summarize,
    summarize_by_step,
    summarize_on_grid,
)
from anchorline.operators.valid_time import (
    attach_interval_aggregates,
    summarize_valid_intervals,
    valid_at_join,
)
from tests.comparison import assert_rows_equal
from tests.executed import without_broadcasts

rng = random.Random(11)
# Timestamps straddle the Unix epoch to cover both negative and positive epoch offsets.
START = datetime(1969, 12, 30)


def random_timestamp():
    return START + rng.randrange(96) * HOUR + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND


def key():
    return rng.choice([0, 0, rng.randrange(12)])


def maybe_null(value):
    return None if rng.random() < 0.1 else value


def random_episode():
    start = random_timestamp()
    duration = rng.choice(
        [
            -2 * HOUR,
            0 * HOUR,
            MICROSECOND,
            2 * MICROSECOND,
            HOUR,
            HOUR,
            3 * HOUR,
            9 * HOUR,
            2 * DAY,
        ]
    )
    return (
        key(),
        maybe_null(start),
        maybe_null(start + duration),
        maybe_null(rng.randrange(9)),
    )


ANCHORS = sorted({(key(), random_timestamp()) for _ in range(90)} | {(99, START)})
EVENTS = [
    (
        maybe_null(key()),
        maybe_null(random_timestamp()),
        maybe_null(rng.randrange(40) / 4),
        rng.choice("ab"),
    )
    for _ in range(500)
]
EVENTS += EVENTS[:40]
EPISODES = [random_episode() for _ in range(120)]
EPISODES += EPISODES[:10]
VALID_EPISODES = [
    episode
    for episode in EPISODES
    if episode[1] and episode[2] and episode[1] < episode[2]
]
INTERVAL_COLUMNS = (["k"], "starts", "ends")


@pytest.fixture(scope="module")
def anchor_rows(spark):
    return spark.createDataFrame(ANCHORS, "k int, t timestamp_ntz").coalesce(2).cache()


@pytest.fixture(scope="module")
def events(spark):
    return (
        spark.createDataFrame(
            EVENTS, "k int, seen timestamp_ntz, x double, kind string"
        )
        .coalesce(2)
        .cache()
    )


@pytest.fixture(scope="module")
def episodes(spark):
    return (
        spark.createDataFrame(
            EPISODES, "k int, starts timestamp_ntz, ends timestamp_ntz, x int"
        )
        .coalesce(2)
        .cache()
    )


@pytest.fixture(scope="module", params=["sparse", "crowded", "split", "many"])
def anchors(request, spark, anchor_rows):
    if request.param == "many":
        return Anchors(
            without_broadcasts(spark).createDataFrame(
                anchor_rows.toArrow(), anchor_rows.schema
            ),
            "t",
        )
    if request.param == "sparse":
        return Anchors(anchor_rows, "t")
    if request.param == "crowded":
        return build_hot_key_anchors(anchor_rows, "t", slab=90 * MINUTE)
    return split_anchors(anchor_rows, "t", ["k"], key_fanout=8, span_fanout=8)


def is_in_span(span, time, anchor_time):
    if time is None:
        return False
    return (span.first is None or time >= anchor_time + span.first) and (
        span.last is None or time <= anchor_time + span.last
    )


def get_matching_events(span, k, t):
    return [
        event for event in EVENTS if event[0] == k and is_in_span(span, event[1], t)
    ]


def values(matches):
    return [event[2] for event in matches if event[2] is not None]


def get_active_episodes(k, t):
    return [
        episode
        for episode in VALID_EPISODES
        if episode[0] == k and episode[1] < t <= episode[2]
    ]


def test_split_anchors_isolates_only_hot_keys(anchor_rows):
    anchors_df = anchor_rows.selectExpr("*", "xxhash64(k, t) AS own")
    split = split_anchors(anchors_df, "t", ["k", "own"], key_fanout=30, span_fanout=30)
    hot_key_group = split.crowd(["k"], 28 * DAY)
    assert {row.k for row in hot_key_group.rows.collect()} == {0}
    assert_rows_equal(
        hot_key_group.rows.union(hot_key_group.others).drop("own"), ANCHORS
    )
    assert split.crowd(["own"]) is None
    assert split.crowd(["k"], 4 * HOUR) is None
    assert not split_anchors(anchor_rows, "t", ["k"], key_fanout=100).crowds


def test_hot_keys_over_limit_are_not_broadcast(anchor_rows, events, monkeypatch):
    monkeypatch.setattr("anchorline.operators.anchors.BROADCAST_KEYS", 1)
    split = split_anchors(anchor_rows, "t", ["k"], key_fanout=2)
    assert split.crowd(["k"]).values is None
    summary_df = summarize(
        split, events, ["k"], "seen", {history_span(): {"n": agg.count()}}
    )
    assert_rows_equal(
        summary_df,
        [(k, t, len(get_matching_events(history_span(), k, t))) for k, t in ANCHORS],
    )


@pytest.mark.parametrize(
    "span",
    [
        lookback(4 * HOUR),
        followup_span(2 * DAY),
        Span(-HOUR, HOUR),
        history_span(),
        followup_span(),
    ],
)
def test_window_join(anchor_rows, events, span):
    expected = [
        (k, t, *event[1:])
        for k, t in ANCHORS
        for event in get_matching_events(span, k, t)
    ]
    assert_rows_equal(
        window_join(anchor_rows, "t", events, ["k"], "seen", span), expected
    )


def test_summarize_all_aggregates_and_span_types(anchors, events):
    spans = [
        lookback(4 * HOUR),
        followup_span(4 * HOUR),
        Span(-HOUR, 2 * HOUR),
        history_span(),
        followup_span(include_anchor=True),
    ]
    reference_fns = {
        agg.count: len,
        agg.distinct_count: lambda xs: len(set(xs)),
        agg.total: lambda xs: sum(xs) if xs else None,
        agg.mean: lambda xs: statistics.fmean(xs) if xs else None,
        agg.lowest: lambda xs: min(xs, default=None),
        agg.highest: lambda xs: max(xs, default=None),
        agg.deviation: lambda xs: statistics.stdev(xs) if len(xs) > 1 else None,
    }
    windows = {
        span: {f"{agg_fn.__name__}{i}": agg_fn("x") for agg_fn in reference_fns}
        for i, span in enumerate(spans)
    }
    expected = [
        (
            k,
            t,
            *(
                fn(values(get_matching_events(span, k, t)))
                for span in spans
                for fn in reference_fns.values()
            ),
        )
        for k, t in ANCHORS
    ]
    assert_rows_equal(summarize(anchors, events, ["k"], "seen", windows), expected)


def test_summarize_by_category_omits_categories_without_matching_events(
    anchors, events
):
    before = Span(-5 * HOUR, -3 * HOUR)
    after = followup_span(HOUR)
    counts = [
        (
            k,
            t,
            kind,
            *(
                sum(event[3] == kind for event in get_matching_events(span, k, t))
                for span in (before, after)
            ),
        )
        for (k, t), kind in itertools.product(ANCHORS, "ab")
    ]
    windows = {before: {"m": agg.count()}, after: {"n": agg.count()}}
    summary_df = summarize(anchors, events, ["k"], "seen", windows, by=["kind"])
    assert_rows_equal(summary_df, [row for row in counts if row[3] or row[4]])


@pytest.mark.parametrize(
    "span, most_joined",
    [(history_span(), KEY_FANOUT), (lookback(4 * HOUR), SPAN_FANOUT)],
)
@pytest.mark.parametrize("extra", [0, 1])
def test_join_and_sweep_agree_at_fanout_threshold(spark, span, most_joined, extra):
    anchor_times = [START + i * 2 * MINUTE for i in range(most_joined + extra)]
    baselines = {"million": 1e6, "billion": 1e9, None: 96.0}
    readings = [
        (1, START + step * 37 * MINUTE, baseline + step % 3 / 100, kind)
        for kind, baseline in baselines.items()
        for step in range(-5, 20)
    ]
    readings.append((1, START + 15 * HOUR, -1e15, "million"))
    split = split_anchors(
        spark.createDataFrame([(1, t) for t in anchor_times], "k int, t timestamp_ntz"),
        "t",
        ["k"],
    )
    assert (split.crowd(["k"], span.length) is not None) == bool(extra)

    expected = []
    for t, kind in itertools.product(anchor_times, baselines):
        window_values = [
            x
            for _, seen, x, row_kind in readings
            if row_kind == kind and is_in_span(span, seen, t)
        ]
        expected.append(
            (1, t, kind, len(window_values), statistics.stdev(window_values))
        )
    readings_df = spark.createDataFrame(
        readings, "k int, seen timestamp_ntz, x double, kind string"
    )
    summary_df = summarize(
        split,
        readings_df,
        ["k"],
        "seen",
        {span: {"n": agg.count(), "sd": agg.deviation("x")}},
        by=["kind"],
    )
    # Doubles near 1e9 are only precise to about 1e-7.
    assert_rows_equal(summary_df, expected, tolerance=2e-7)


def test_pruning_events_by_anchor_days_preserves_results(anchor_rows, events):
    anchors_df = anchor_rows.where("day(t) IN (30, 2)")
    batch = Anchors(anchors_df, "t", days=Days.of(anchors_df, "t"))
    span = Span(-5 * HOUR, HOUR)
    summary_df = summarize(batch, events, ["k"], "seen", {span: {"n": agg.count()}})
    assert_rows_equal(
        summary_df,
        [
            (k, t, len(get_matching_events(span, k, t)))
            for k, t in ANCHORS
            if t.day in (30, 2)
        ],
    )


def test_summarize_by_step(anchors, events):
    expected = []
    for (k, t), step in itertools.product(ANCHORS, range(-3, 2)):
        if matches := get_matching_events(
            Span(step * 2 * HOUR, (step + 1) * 2 * HOUR - MICROSECOND), k, t
        ):
            expected.append((k, t, step, max(values(matches), default=None)))
    summary_df = summarize_by_step(
        anchors,
        events,
        ["k"],
        "seen",
        2 * HOUR,
        range(-3, 2),
        {"top": agg.highest("x")},
        "n",
    )
    assert_rows_equal(summary_df, expected)


def test_summarize_on_grid(spark, events):
    grid = [(k, START + hour * HOUR) for k in (0, 3, None) for hour in range(100)]
    grid_df = spark.createDataFrame(grid, "k int, t timestamp_ntz")
    summary_df = summarize_on_grid(
        grid_df,
        "t",
        events,
        ["k"],
        "seen",
        2 * HOUR,
        HOUR,
        {"x": agg.total("x", default=0.0)},
    )
    expected = [
        (
            k,
            t,
            (
                0.0
                if k is None
                else sum(values(get_matching_events(lookback(2 * HOUR), k, t)), 0.0)
            ),
        )
        for k, t in grid
    ]
    assert_rows_equal(summary_df, expected)


def test_nearest_join(anchors, events):
    def find_nearest(k, t):
        candidates = [event[1:3] for event in EVENTS if event[0] == k and event[1]]
        return min(
            candidates,
            key=lambda e: (abs(e[0] - t), e[0], e[1] is None, e[1] or 0),
            default=(None, None),
        )

    assert_rows_equal(
        nearest_join(anchors, events, ["k"], "seen", ["x"]),
        [(k, t, *find_nearest(k, t)) for k, t in ANCHORS],
    )


@pytest.mark.parametrize(
    "direction, tolerance",
    [("backward", None), ("forward", 3 * HOUR), ("nearest", 0 * HOUR)],
)
def test_asof_join(anchors, events, direction, tolerance):
    max_gap = tolerance if tolerance is not None else 100 * DAY
    span = Span(
        -max_gap * (direction != "forward"), max_gap * (direction != "backward")
    )

    def find_nearest(k, t):
        candidates = [event[1:] for event in get_matching_events(span, k, t)]
        return min(
            candidates,
            key=lambda e: (abs(e[0] - t), e[0], e[1] is None, e[1] or 0, e[2]),
            default=(None,) * 3,
        )

    joined_df = asof_join(
        anchors, events, ["k"], "seen", ["x", "kind"], direction, tolerance
    )
    assert_rows_equal(joined_df, [(k, t, *find_nearest(k, t)) for k, t in ANCHORS])


def test_summarize_by_category_with_bounded_and_unbounded_spans(anchors, events):
    spans = [
        history_span(until=-30 * HOUR),
        lookback(4 * HOUR),
        followup_span(include_anchor=True),
    ]
    expected = []
    for (k, t), kind in itertools.product(ANCHORS, "ab"):
        span_matches = [
            [event for event in get_matching_events(span, k, t) if event[3] == kind]
            for span in spans
        ]
        if any(span_matches):
            expected.append(
                (
                    k,
                    t,
                    kind,
                    *(
                        statistics.fmean(values(matches)) if values(matches) else None
                        for matches in span_matches
                    ),
                )
            )
    windows = {span: {f"mean{i}": agg.mean("x")} for i, span in enumerate(spans)}
    assert_rows_equal(
        summarize(anchors, events, ["k"], "seen", windows, by=["kind"]), expected
    )


def test_valid_at_join(anchors, episodes):
    expected = [
        (k, t, *episode[1:])
        for k, t in ANCHORS
        for episode in get_active_episodes(k, t)
    ]
    assert_rows_equal(valid_at_join(anchors, episodes, *INTERVAL_COLUMNS), expected)


def get_active_count_and_max(k, t):
    active_episodes = get_active_episodes(k, t)
    return len(active_episodes), max(
        (episode[3] for episode in active_episodes if episode[3] is not None),
        default=None,
    )


def test_summarize_valid_intervals(anchors, episodes):
    summary_df = summarize_valid_intervals(
        anchors,
        episodes,
        *INTERVAL_COLUMNS,
        {"n": agg.count(), "top": agg.highest("x")},
    )
    assert_rows_equal(
        summary_df, [(k, t, *get_active_count_and_max(k, t)) for k, t in ANCHORS]
    )


def test_attach_interval_aggregates_preserves_duplicate_events(events, episodes):
    non_null_df = events.dropna(subset=["k", "seen"])
    result_df = attach_interval_aggregates(
        non_null_df,
        "seen",
        episodes,
        "k",
        "starts",
        "ends",
        {"n": agg.count(), "top": agg.highest("x")},
    )
    assert_rows_equal(
        result_df,
        [
            (*e, *get_active_count_and_max(e[0], e[1]))
            for e in EVENTS
            if e[0] is not None and e[1]
        ],
    )


def test_episode_join_in_endpoints_and_overlap_modes(anchors, episodes):
    span = lookback(4 * HOUR)
    predicates = {
        "endpoints": lambda start, end, t: is_in_span(span, start, t)
        or is_in_span(span, end, t),
        "overlap": lambda start, end, t: start
        and end
        and start < t
        and end >= t - 4 * HOUR,
    }
    for mode, predicate in predicates.items():
        expected = [
            (k, t, *e[1:])
            for k, t in ANCHORS
            for e in EPISODES
            if e[0] == k and predicate(e[1], e[2], t)
        ]
        assert_rows_equal(
            episode_join(anchors, episodes, *INTERVAL_COLUMNS, span, mode), expected
        )


def test_add_episode_duration(anchors, episodes):
    def sum_hours(k, t):
        durations = [
            (min(e[2] or t, t) - e[1]) / HOUR
            for e in EPISODES
            if e[0] == k and e[1] and e[1] < t
        ]
        return sum(durations) if durations else None

    assert_rows_equal(
        add_episode_duration(anchors, episodes, *INTERVAL_COLUMNS, HOUR, "h"),
        [(k, t, sum_hours(k, t)) for k, t in ANCHORS],
    )


def courses(intervals):
    merged = []
    for k, start, end in sorted(interval[:3] for interval in intervals):
        if not merged or merged[-1][0] != k or merged[-1][2] < start:
            merged.append([k, start, end, 0, 0])
        course = merged[-1]
        course[2:] = (
            max(course[2], end),
            course[3] + 1,
            course[4] + (end - start) // MICROSECOND,
        )
    return merged


def test_merge_episodes(episodes):
    merged = merge_episodes(episodes, *INTERVAL_COLUMNS).collect()
    assert_rows_equal(
        [(*row[:4], int(row.charted_micros)) for row in merged], courses(VALID_EPISODES)
    )


def test_to_disjoint_intervals_preserves_coverage_without_overlap(episodes):
    merged = courses(to_disjoint_intervals(episodes, *INTERVAL_COLUMNS).collect())
    assert [course[:3] for course in merged] == [
        course[:3] for course in courses(VALID_EPISODES)
    ]
    assert all(
        micros == (end - start) // MICROSECOND for _, start, end, _, micros in merged
    )


def test_compute_overlap_stats(episodes):
    expected = []
    for k in {episode[0] for episode in VALID_EPISODES}:
        key_episodes = [episode for episode in VALID_EPISODES if episode[0] == k]
        pair_count = sum(
            a[1] < b[2] and b[1] < a[2]
            for a, b in itertools.combinations(key_episodes, 2)
        )
        bounds = sorted({time for episode in key_episodes for time in episode[1:3]})
        overlap = sum(
            (
                b - a
                for a, b in itertools.pairwise(bounds)
                if len(get_active_episodes(k, b)) > 1
            ),
            timedelta(0),
        )
        expected.append(
            (
                k,
                len(key_episodes),
                pair_count,
                max(len(get_active_episodes(k, b)) for b in bounds),
                overlap // MICROSECOND,
            )
        )
    assert_rows_equal(compute_overlap_stats(episodes, *INTERVAL_COLUMNS), expected)


def test_explode_to_time_grid(episodes):
    grid = [START + i * 20 * MINUTE for i in range(-3, 500)]
    expected = [(k, t) for k in range(12) for t in grid if get_active_episodes(k, t)]
    assert_rows_equal(
        explode_to_time_grid(episodes, *INTERVAL_COLUMNS, 20 * MINUTE, "t"), expected
    )


@pytest.mark.parametrize("slab", ["0", "place DIV 7", "place"])
def test_running_aggregates_are_independent_of_bucketing(spark, slab):
    rows = [(i % 3, i * i % 50, maybe_null(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "k int, place int, x int")
    result_df = add_running_aggregates(
        df,
        ["k"],
        ["place"],
        slab,
        {"up": agg.total("x", default=0)},
        {"down": agg.lowest("x")},
    )

    def get_window_values(k, predicate):
        return [
            x
            for row_key, position, x in rows
            if row_key == k and predicate(position) and x is not None
        ]

    expected = [
        (
            k,
            p,
            x,
            sum(get_window_values(k, p.__ge__)),
            min(get_window_values(k, p.__le__), default=None),
        )
        for k, p, x in rows
    ]
    assert_rows_equal(result_df, expected)


def test_rank_events_and_get_earliest_events_preserve_ties(events):
    key_times = [event[:2] for event in EVENTS if event[1]]
    ranks = [
        (
            k,
            t,
            1
            + sum(
                other_key == k and other_time < t for other_key, other_time in key_times
            ),
        )
        for k, t in key_times
    ]
    df = events.select("k", "seen").where("seen IS NOT NULL")
    assert_rows_equal(rank_events(df, ["k"], "seen", "n"), ranks)
    assert_rows_equal(
        get_earliest_events(df, ["k"], "seen"),
        [rank[:2] for rank in ranks if rank[2] == 1],
    )


def test_get_top_per_group_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "c"), (1, 5, "b"), (2, None, "d")],
        "k int, x int, tag string",
    )
    assert_rows_equal(
        get_top_per_group(df, ["k"], ["x"]), [(1, 5, "b"), (2, None, "d")]
    )


def test_diff_snapshots_uses_null_safe_equality(spark):
    before_df = spark.createDataFrame([(1, None), (2, None), (3, 3)], "k int, x int")
    after_df = spark.createDataFrame([(1, None), (2, 2), (4, None)], "k int, x int")
    expected = [
        (1, None, "unchanged"),
        (2, 2, "updated"),
        (3, None, "deleted"),
        (4, None, "inserted"),
    ]
    assert_rows_equal(diff_snapshots(before_df, after_df, ["k"], ["x"]), expected)


def test_empty_or_fully_unbounded_spans_are_rejected():
    with pytest.raises(ValueError):
        lookback(timedelta(0))
    with pytest.raises(ValueError):
        Span(None, None)
