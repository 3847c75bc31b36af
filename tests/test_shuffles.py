"""Test that results are unchanged and shuffles stay small when the anchors are too large to broadcast."""

import pytest

from anchorline.functions.aggregates import count, mean
from anchorline.functions.times import DAY, HOUR
from anchorline.operators import bloom
from anchorline.operators.anchors import Anchors
from anchorline.operators.asof import nearest_join
from anchorline.operators.bloom import BloomFilter
from anchorline.operators.spans import followup_span, lookback
from anchorline.operators.summaries import history_join, summarize
from anchorline.operators.valid_time import valid_at_join
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.matrix import build_matrix
from anchorline.specs import build_specification
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.executed import get_shuffles, without_broadcasts

NUM_EVENTS = 2_000_000
START = "TIMESTAMP_NTZ'2024-01-01'"


@pytest.fixture(scope="module")
def session(spark):
    return without_broadcasts(spark, **{"adaptive.skewJoin.enabled": False})


@pytest.fixture(scope="module")
def study(session, sample):
    return load_study_inputs(session, sample)


@pytest.fixture(scope="module")
def matrix_shuffles(study, sample):
    matrix_df = build_matrix(*study)
    assert_matches_sql(matrix_df, sample, build_specification("feature_matrix"))
    return get_shuffles(matrix_df)


@pytest.mark.parametrize(
    "table, share", [("vital_signs", 1 / 8), ("lab_results", 1 / 5), ("sofa", 1 / 25)]
)
def test_matrix_shuffles_small_fraction_of_largest_tables(
    study, matrix_shuffles, table, share
):
    shuffled_rows = sum(
        shuffle.rows for shuffle in matrix_shuffles if table in shuffle.reads
    )
    assert 0 < shuffled_rows < share * study[1][table].count()


def test_fluid_features_join_on_time_buckets(matrix_shuffles):
    shuffle_keys = [
        shuffle.keys for shuffle in matrix_shuffles if "stay_events" in shuffle.reads
    ]
    assert shuffle_keys and all("_tile" in key or "_day" in key for key in shuffle_keys)


def test_feature_blocks_do_not_shuffle_anchors_on_bucket_key(matrix_shuffles):
    anchor_key_shuffles = [
        shuffle for shuffle in matrix_shuffles if "extubate_time" in shuffle.keys
    ]
    assert anchor_key_shuffles and not any(
        "anchors-" in shuffle.reads for shuffle in anchor_key_shuffles
    )


def test_matrix_on_edge_case_sources_matches_spec_without_broadcasts(session, awkward):
    assert_matches_sql(
        build_matrix(*load_study_inputs(session, awkward)),
        awkward,
        build_specification("feature_matrix"),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), "xxhash64(id)", 50_000)
    filtered_df = bloom_filter.keep(spark.range(1_050_000), "xxhash64(id)")
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 50000)", "count_if(id >= 50000)"
    ).first()
    assert true_positives == 50_000 and false_positives < 10_000


def test_bloom_filter_sql_and_array_lookups_agree(spark):
    bloom_filter = BloomFilter.of(spark.range(2_000), "xxhash64(id)", 500)
    probes_df = spark.range(20_000).selectExpr("xxhash64(id) AS probe")
    hashes = probes_df.toArrow()["probe"].to_numpy()
    assert set(hashes[bloom_filter.for_arrays()(hashes)]) == {
        row.probe for row in bloom_filter.keep(probes_df, "probe").collect()
    }


def test_saturated_bloom_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 10)
    bloom_filter = BloomFilter.of(spark.range(5_000), "xxhash64(id)", 5_000)
    assert len(bloom_filter.words.first().words) == 10
    assert bloom_filter.keep(spark.range(5_000), "xxhash64(id)").count() == 5_000


@pytest.fixture(scope="module")
def one_anchor(session):
    return Anchors(
        session.range(1).selectExpr(
            "0 AS k", f"{START} + INTERVAL 600000 MINUTES AS t"
        ),
        "t",
    )


@pytest.fixture(scope="module")
def every_minute(session):
    """Return one event per minute. The join key is a bigint here but an int on the anchor side."""
    return session.range(NUM_EVENTS).selectExpr(
        "id DIV 1000000000 AS k", f"{START} + id * INTERVAL 1 MINUTE AS seen", "id"
    )


def test_key_with_millions_of_events_does_not_require_skew_join(
    one_anchor, every_minute
):
    history_df = history_join(
        one_anchor, every_minute, ["k"], "seen", {"n": count(), "mean": mean("id")}
    )
    followup_df = summarize(
        one_anchor, every_minute, ["k"], "seen", {followup_span(): {"n": count()}}
    )
    lookback_df = summarize(
        one_anchor, every_minute, ["k"], "seen", {lookback(4 * HOUR): {"n": count()}}
    )
    for summary_df, expected in (
        (history_df, (600_000, 299_999.5)),
        (followup_df, (NUM_EVENTS - 600_001,)),
        (lookback_df, (240,)),
    ):
        assert [row[2:] for row in summary_df.collect()] == [expected]
        assert max(shuffle.rows for shuffle in get_shuffles(summary_df)) < 4 * DAY // (
            HOUR / 60
        )


def test_intervals_far_from_any_anchor_are_not_shuffled(one_anchor, every_minute):
    intervals_df = every_minute.selectExpr("*", "seen + INTERVAL 1 MINUTE AS until")
    joined_df = valid_at_join(one_anchor, intervals_df, ["k"], "seen", "until")
    assert [row.id for row in joined_df.collect()] == [599_999]
    assert max(shuffle.rows for shuffle in get_shuffles(joined_df)) < NUM_EVENTS / 100


def test_asof_merge_materializes_at_most_two_events_per_day(
    session, one_anchor, every_minute
):
    nearest_df = nearest_join(one_anchor, every_minute, ["k"], "seen", ["id"])
    assert_rows_equal(nearest_df.select("id"), [(600_000,)])
    assert (
        session.read.parquet(*nearest_df.inputFiles()).count()
        <= 2 * (NUM_EVENTS // 1440 + 1) + 1
    )
