"""Test that date-partitioned sources give the same results as unpartitioned ones and support partition pruning."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from anchorline.features.bedside import VITALS, vitals_before
from anchorline.functions.aggregates import count
from anchorline.functions.times import DAY, HOUR, MICROSECOND
from anchorline.operators import bloom
from anchorline.operators.anchors import Anchors
from anchorline.operators.days import Days
from anchorline.operators.episodes import episode_join
from anchorline.operators.sieve import prefilter_events
from anchorline.operators.spans import lookback
from anchorline.operators.valid_time import summarize_valid_intervals, valid_at_join
from anchorline.plans.by_day import build_matrix_for_days
from anchorline.plans.cohort import cohort, load_study_inputs
from anchorline.plans.study import ID_COLUMNS, LOOKBACK
from anchorline.recipes.around_extubation import (
    infusions_before_extubation,
    readings_before_extubation,
)
from anchorline.sources.dated import (
    FULL_HISTORY_PARTITIONS,
    write_date_partitions,
    select_full_history_rows,
    partition_by_date,
)
from anchorline.sources.schemas import CHART_TIME_COLUMNS, ORGAN_SCORES, SOURCE_SCHEMAS
from anchorline.sources.tables import SourceFolder
from anchorline.specs import build_specification
from anchorline.streaming.procedures import stream_airway_events
from tests.comparison import assert_matches_sql
from tests.executed import count_files_read, get_shuffles, without_broadcasts
from tests.made_up import START


@pytest.fixture(scope="module")
def dated(spark, awkward, tmp_path_factory):
    """Return the edge-case sources partitioned by date, written in two batches that each cover every date."""
    tables = SourceFolder(spark, awkward)
    partitioned = SourceFolder(spark, str(tmp_path_factory.mktemp("dated")))
    partition_by_date(
        {
            **tables,
            **{
                name: tables[name].where("hash(storetime) > 0")
                for name in CHART_TIME_COLUMNS
            },
        },
        partitioned,
    )
    for name in CHART_TIME_COLUMNS:
        write_date_partitions(
            tables[name].where("hash(storetime) <= 0"), partitioned, name
        )
    partitioned.check()
    return partitioned


def count_expected_files(intervals_df, dates) -> int:
    """Count the files in the given date partitions (short intervals) and the null partition (all other intervals)."""
    partition_suffixes = (
        *(f"={date:%Y-%m-%d}" for date in dates),
        "=__HIVE_DEFAULT_PARTITION__",
    )
    return sum(
        Path(file).parent.name.endswith(partition_suffixes)
        for file in intervals_df.inputFiles()
    )


def test_single_day_batch_reads_only_partitions_overlapping_its_windows(
    spark, awkward, dated
):
    day = (START + timedelta(days=1)).date()
    matrix_df = build_matrix_for_days(cohort(spark, dated.folder), dated, [day])
    assert_matches_sql(
        matrix_df,
        awkward,
        f"FROM ({build_specification('feature_matrix')}) WHERE extubate_time::DATE = '{day}'",
    )
    for table in ("vital_signs", "lab_results", "ventilator_setting", "stay_events"):
        files = [
            str(file) for file in Path(dated.location(table)).glob("*/**/*.parquet")
        ]
        window_file_count = sum(
            f"={day}/" in file or f"={day - timedelta(days=1)}/" in file
            for file in files
        )
        history_file_counts = (
            [
                sum(
                    f"/{FULL_HISTORY_PARTITIONS[table].column}=1/" in file
                    for file in files
                )
            ]
            if table in FULL_HISTORY_PARTITIONS
            else []
        )
        assert set(count_files_read(matrix_df, table)) == {
            window_file_count,
            *history_file_counts,
        } and max([window_file_count, *history_file_counts]) < len(files)
    # The medication window starts on the previous day, and a short episode ending in it may start a day before that.
    for table, days_back in (("sofa", 1), ("medications", 2)):
        window_file_count = count_expected_files(
            dated[table], [day - offset * DAY for offset in range(days_back + 1)]
        )
        assert (
            max(count_files_read(matrix_df, table))
            == window_file_count
            < len(dated[table].inputFiles())
        )


@pytest.mark.parametrize("name", FULL_HISTORY_PARTITIONS)
def test_full_history_rows_are_read_without_full_table_scan(
    spark, awkward, dated, name
):
    unpartitioned_df = select_full_history_rows(SourceFolder(spark, awkward), name)
    partitioned_df = select_full_history_rows(dated, name)
    assert Counter(
        row[: len(SOURCE_SCHEMAS[name])] for row in partitioned_df.collect()
    ) == Counter(unpartitioned_df.collect())
    history_files = [
        file
        for file in dated[name].inputFiles()
        if f"/{FULL_HISTORY_PARTITIONS[name].column}=1/" in file
    ]
    assert (
        count_files_read(partitioned_df, name) == [len(history_files)]
        and spark.read.parquet(*history_files).count() == unpartitioned_df.count() > 0
    )


@pytest.mark.parametrize(
    "job",
    [readings_before_extubation, infusions_before_extubation, stream_airway_events],
)
def test_partition_column_does_not_leak_into_results(spark, awkward, dated, job):
    assert_matches_sql(
        job(spark, dated.folder), awkward, build_specification(job.__name__)
    )


def test_events_are_prefiltered_per_period_when_anchors_exceed_bloom_capacity(
    spark, awkward, dated, monkeypatch
):
    monkeypatch.setattr(bloom, "CAPACITY", 600)
    session = without_broadcasts(spark)
    study_anchors, tables = load_study_inputs(session, dated.folder)
    anchors = Anchors(study_anchors.rows, study_anchors.time)
    vitals_df = vitals_before(anchors, tables).select(*ID_COLUMNS, *VITALS)
    assert_matches_sql(vitals_df, awkward, build_specification("bedside_vitals"))
    assert (
        len({Path(file).parent for file in vitals_df.inputFiles() if "sifted" in file})
        > 2
    )

    unpartitioned_df = SourceFolder(session, awkward)["vital_signs"]
    assert (
        prefilter_events(
            anchors, unpartitioned_df, ["subject_id"], "charttime", lookback(LOOKBACK)
        ).count()
        == unpartitioned_df.count()
    )


MIDNIGHT = datetime(2024, 3, 10)
INTERVAL_COLUMNS = (["stay_id"], "starttime", "endtime")
TIMES = [
    MIDNIGHT,
    MIDNIGHT + MICROSECOND,
    MIDNIGHT + DAY - MICROSECOND,
    MIDNIGHT + 5 * DAY + 2 * HOUR,
]
INTERVALS = [
    (MIDNIGHT + hour * HOUR, MIDNIGHT + (hour + 1) * HOUR) for hour in range(-200, 200)
] + [
    (MIDNIGHT - DAY, MIDNIGHT),
    (MIDNIGHT - DAY - MICROSECOND, MIDNIGHT),
    (MIDNIGHT - DAY - LOOKBACK, MIDNIGHT - LOOKBACK),
    (MIDNIGHT - 30 * DAY, MIDNIGHT + 30 * DAY),
    (MIDNIGHT + 20 * DAY, MIDNIGHT - HOUR),
    (None, MIDNIGHT - HOUR),
    (MIDNIGHT - HOUR, None),
]
EXPECTED_MATCHES = sorted(
    (t, start, end)
    for t in TIMES
    for start, end in INTERVALS
    if start and end and start < t <= end
)


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    """Return ``INTERVALS`` as a date-partitioned SOFA table for one stay, with broadcast joins disabled."""
    source = SourceFolder(
        without_broadcasts(spark), str(tmp_path_factory.mktemp("scores"))
    )
    intervals_df = spark.createDataFrame(
        INTERVALS, "starttime timestamp_ntz, endtime timestamp_ntz"
    )
    write_date_partitions(
        intervals_df.withColumns(dict.fromkeys(["stay_id", *ORGAN_SCORES], lit(1))),
        source,
        "sofa",
    )
    return source["sofa"]


@pytest.fixture(scope="module")
def moments(scores):
    values_sql = ", ".join(f"(1L, TIMESTAMP_NTZ'{time}')" for time in TIMES)
    return scores.sparkSession.sql(f"VALUES {values_sql} AS moments(stay_id, t)")


def test_partition_pruning_preserves_intervals_of_any_length(scores, moments):
    batch_anchors = Anchors(moments, "t", days=Days.of(moments, "t"))
    joined_df = valid_at_join(batch_anchors, scores, *INTERVAL_COLUMNS)
    assert sorted(row[1:4] for row in joined_df.collect()) == EXPECTED_MATCHES
    assert joined_df.columns[4:] == list(ORGAN_SCORES)
    assert count_files_read(joined_df, "sofa") == [
        count_expected_files(scores, [MIDNIGHT + day * DAY for day in (-1, 0, 4, 5)])
    ]

    expected_episodes = {
        (t, *bounds)
        for t in TIMES
        for bounds in INTERVALS
        if any(b and t - LOOKBACK <= b < t for b in bounds)
    }
    assert {
        row[1:4]
        for row in episode_join(
            batch_anchors, scores, *INTERVAL_COLUMNS, lookback(LOOKBACK)
        ).collect()
    } == expected_episodes


def test_intervals_are_prefiltered_per_period(scores, moments, monkeypatch):
    monkeypatch.setattr(bloom, "CAPACITY", 12)
    joined_df = valid_at_join(Anchors(moments, "t"), scores, *INTERVAL_COLUMNS)
    assert sorted(row[1:4] for row in joined_df.collect()) == EXPECTED_MATCHES
    assert (
        max(shuffle.rows for shuffle in get_shuffles(joined_df)) < len(INTERVALS) / 10
    )

    counts_df = summarize_valid_intervals(
        Anchors(moments, "t"), scores, *INTERVAL_COLUMNS, {"n": count()}
    )
    assert {row.t: row.n for row in counts_df.collect()} == {
        t: sum(match[0] == t for match in EXPECTED_MATCHES) for t in TIMES
    }
    assert (
        len(
            {Path(file).parent for file in counts_df.inputFiles() if "/sifted-" in file}
        )
        > 2
    )
