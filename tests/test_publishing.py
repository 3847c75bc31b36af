"""Test releases and corrections across interruptions and reruns, as seen by plain Spark readers."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from anchorline.plans import corrections, stages
from anchorline.plans.corrections import study_corrections
from anchorline.plans.releases import ReleaseError, ReleaseStore
from anchorline.plans.stages import STAGES
from anchorline.sources.files import Folder
from anchorline.specs import build_specification
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import write_tables

FREEZE_TIME = datetime(2023, 1, 1)


def get_file_mtimes(folder):
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def stop(*_):
    raise InterruptedError


@pytest.fixture(autouse=True)
def no_folder_is_renamed(monkeypatch):
    original_rename = Folder.rename

    def rename_file(folder, name, new_name):
        assert os.path.isfile(f"{folder.path}/{name}")
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_file)


def make_extubation_tables(*records):
    id_fields = [
        dict.fromkeys(["subject_id", "hadm_id", "stay_id"], patient_id)
        for patient_id, _ in records
    ]
    event_fields = [
        {"itemid": 227194, "starttime": datetime(2022, 6, 1), "storetime": store_time}
        for _, store_time in records
    ]
    return {
        "procedureevents": [ids | event for ids, event in zip(id_fields, event_fields)]
    }


def test_publish_is_atomic_and_finished_releases_are_immutable(
    spark, tmp_path, monkeypatch
):
    source = write_tables(
        tmp_path / "source",
        make_extubation_tables((1, datetime(2022, 6, 1)), (2, FREEZE_TIME), (3, None)),
    )
    releases = ReleaseStore(spark, str(tmp_path / "releases"))

    def get_row_counts(release_number=None):
        return [
            spark.table(releases.name(table, release_number)).count()
            for table in STAGES
        ]

    with pytest.raises(ReleaseError, match="cannot follow"):
        releases.publish(2, source)
    releases.publish(1, source, FREEZE_TIME)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "outcomes_after", stop)
        releases.publish(2, source)
    assert releases.finished() == [1] and get_row_counts() == [1] * 4

    interrupted_mtimes = get_file_mtimes(releases.target)
    releases.publish(2, source)
    finished_mtimes = get_file_mtimes(releases.target)
    assert interrupted_mtimes.items() < finished_mtimes.items()

    write_tables(source, make_extubation_tables((4, datetime(2022, 7, 1))), part=1)
    releases.publish(1, source, FREEZE_TIME)
    with pytest.raises(ReleaseError, match="was published as"):
        releases.publish(1, source)
    assert get_file_mtimes(releases.target) == finished_mtimes
    assert (
        get_row_counts() == get_row_counts(2) == [3] * 4
        and get_row_counts(1) == [1] * 4
    )
    assert (
        spark.read.parquet(f"{releases.target}/release-1/feature_matrix").count() == 1
    )
    assert_rows_equal(
        releases.describe([2]).select("row_count", "added_rows", "removed_rows"),
        [(3, 2, 0)] * 4,
    )


def test_resumed_correction_matches_full_rebuild_and_is_idempotent(
    spark, sample, tmp_path, monkeypatch
):
    target = str(tmp_path / "study")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "outcomes_after", stop)
        study_corrections(spark, sample, target, "corrected")
    assert_matches_sql(
        spark.table("corrected.feature_matrix"),
        sample,
        build_specification("feature_matrix"),
    )

    changes_df = study_corrections(spark, sample, target, "corrected")
    assert_matches_sql(changes_df, sample, build_specification("study_corrections"))
    for table in STAGES:
        rebuild_sql = build_specification("corrected_matrix").replace(
            build_specification("feature_matrix"), build_specification(table)
        )
        for df in (
            spark.table(f"corrected.{table}"),
            spark.read.parquet(f"{target}/{table}"),
        ):
            assert_matches_sql(df, sample, rebuild_sql)

    finished_mtimes = get_file_mtimes(target)
    assert_rows_equal(study_corrections(spark, sample, target, "corrected"), changes_df)
    assert get_file_mtimes(target) == finished_mtimes
    reasons = {
        row.reason
        for row in spark.read.parquet(f"{target}/withdrawn/medications").collect()
    }
    assert reasons == {"orphan", "untimed", "reversed", "repeated"}
