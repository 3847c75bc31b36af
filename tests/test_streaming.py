"""Check that streaming jobs match the batch result despite out-of-order data, restarts and replayed micro-batches."""

import functools
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from anchorline.catalog import get_all_jobs
from anchorline.concurrency import run_in_parallel
from anchorline.functions.times import DAY, HOUR
from anchorline.models.bedside import odds_model_table
from anchorline.sources import slabs
from anchorline.sources.scratch import make_scratch_path
from anchorline.specs import build_specification
from anchorline.stats.logistic import LogisticModel, Term, save_model
from anchorline.streaming import procedures, readings
from anchorline.streaming.jobs import StreamJob, arriving, unseen
from tests.comparison import assert_matches_sql
from tests.made_up import SCHEMAS, START, write_tables

JOBS = {
    "stream_airway_events": procedures.airway_events_job,
    "stream_cohort": procedures.cohort_job,
    "stream_reintubations": procedures.reintubations_job,
    "stream_extubation_vitals": readings.extubation_vitals_job,
    "stream_rolling_vitals": readings.rolling_vitals_job,
    "stream_fluid_balance": readings.fluid_balance_job,
}


def split_into_batches(sample, streamed_tables):
    """Split the streamed tables randomly into three batches. The first also contains all other tables in full."""
    tables = {
        name: pq.read_table(f"{sample}/{name}.parquet").to_pylist() for name in SCHEMAS
    }
    for name in streamed_tables:
        random.Random(3).shuffle(tables[name])
    return [
        (tables if n == 0 else {})
        | {name: tables[name][n::3] for name in streamed_tables}
        for n in range(3)
    ]


def write_batch(source, tables, part):
    write_tables(source, tables, part)
    if part == 2:
        # Simulate files copied from an archive, which keep their old modification times.
        for file in Path(source).glob("*/part-2.parquet"):
            os.utime(file, (1e9, 1e9))


def catch_up(job, crash_first):
    if crash_first:

        def apply_and_crash(batch_df, tag):
            job.apply(batch_df, tag)
            raise InterruptedError("stopped between the write and the checkpoint")

        with pytest.raises(StreamingQueryException, match="stopped between"):
            StreamJob(job.rows, job.table, apply_and_crash, job.output_mode).catch_up()
    return job.catch_up()


@pytest.fixture(scope="module")
def final_tables(spark, sample, tmp_path_factory):
    source = str(tmp_path_factory.mktemp("arriving"))
    target = str(tmp_path_factory.mktemp("live"))
    for part, tables in enumerate(
        split_into_batches(sample, ["procedureevents", "vital_signs", "stay_events"])
    ):
        write_batch(source, tables, part)
        jobs = [create_job(spark, source, target) for create_job in JOBS.values()]
        run_in_parallel(spark, functools.partial(catch_up, crash_first=part == 1), jobs)
    return {name: get_all_jobs()[name](spark, source, target) for name in JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_final_table_matches_batch_result(final_tables, sample, name):
    assert_matches_sql(final_tables[name], sample, build_specification(name))


def test_each_extubation_is_scored_once_with_the_stored_model(spark, sample, tmp_path):
    source = str(tmp_path / "arriving")
    target = str(tmp_path / "live")
    save_model(
        LogisticModel(-2.0, {Term("resp_rate", None, 20.0, 4.0): 0.5}),
        odds_model_table(spark, target),
    )
    for part, tables in enumerate(split_into_batches(sample, ["procedureevents"])):
        write_batch(source, tables, part)
        scores_df = catch_up(
            procedures.risk_scores_job(spark, source, target), crash_first=part == 1
        )
    expected_sql = f"""
        SELECT subject_id, hadm_id, stay_id, extubate_time, 1 / (1 + exp(2 - ifnull(resp_rate - 20, 0) / 8)) AS risk
        FROM ({build_specification("stream_extubation_vitals")})
    """
    assert_matches_sql(scores_df.drop("missing_inputs"), sample, expected_sql)


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "procedureevents.parquet").mkdir()
    assert procedures.stream_airway_events(spark, str(tmp_path)).collect() == []


def test_files_read_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "arriving"
    target = str(tmp_path / "live")
    files_read = []

    def spy_on_unseen(events_df, table):
        new_events_df = unseen(events_df, table)
        files_read.append(sum(target in file for file in new_events_df.inputFiles()))
        return new_events_df

    # At this size, two single-row files fill a partition.
    monkeypatch.setattr(slabs, "SLAB_BYTES", 2_500)
    monkeypatch.setattr(procedures, "unseen", spy_on_unseen)
    monkeypatch.setattr(
        procedures, "arriving", functools.partial(arriving, files_per_batch=1)
    )
    for batch in range(30):
        # One batch also contains a duplicate of the first event and a late-arriving event from the same day.
        times = [
            START + batch * 8 * DAY,
            *([START, START + HOUR] if batch == 27 else []),
        ]
        ids = {"subject_id": 1, "hadm_id": 1, "stay_id": 1, "itemid": 227194}
        write_tables(
            source,
            {"procedureevents": [ids | {"starttime": time} for time in times]},
            batch,
        )
        if batch in (14, 29):
            events_df = procedures.stream_airway_events(spark, str(source), target)
    assert_matches_sql(events_df, source, build_specification("stream_airway_events"))
    assert len(files_read) == 30 and max(files_read) <= 3


def test_batch_cleans_up_scratch_tables(spark, sample, tmp_path):
    scratch_dir = Path(make_scratch_path(spark, "any")).parent
    paths_before = set(scratch_dir.glob("*"))
    procedures.stream_reintubations(spark, sample, str(tmp_path))
    assert set(scratch_dir.glob("*")) == paths_before
