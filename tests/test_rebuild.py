"""Test interrupting, resuming and invalidating a rebuild."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from anchorline.plans import stages
from anchorline.plans.late_merges import cohort_late_merge
from anchorline.plans.stages import (
    StaleStageError,
    StoredStudy,
    study_rebuild,
    get_study_tables,
)
from anchorline.plans.study import Study
from anchorline.sources.schemas import SOURCE_SCHEMAS
from anchorline.sources.stored import resolve_target_folder
from anchorline.sources.tables import SourceError, SourceFolder
from anchorline.specs import build_specification
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import START, make_arrow_table, write_tables


def make_extubation_tables(patient_id):
    ids = dict.fromkeys(["subject_id", "hadm_id", "stay_id"], patient_id)
    return {"procedureevents": [ids | {"itemid": 227194, "starttime": START}]}


def get_table_versions(spark, target):
    return [table.version for table in get_study_tables(spark, target).values()]


def interrupt_rebuild_before_labels(monkeypatch, *args, **options):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "outcomes_after", raise_interrupted)
        study_rebuild(*args, **options)


def test_rebuild_resumes_skips_finished_stages_and_invalidates_on_source_change(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "source", make_extubation_tables(1))
    target = resolve_target_folder(spark, None, "study_rebuild", source)
    interrupt_rebuild_before_labels(monkeypatch, spark, source)
    interrupted_versions = get_table_versions(spark, target)
    assert [version is not None for version in interrupted_versions] == [
        True,
        True,
        False,
        False,
    ]

    report_df = study_rebuild(spark, source)
    assert_matches_sql(report_df, source, build_specification("study_rebuild"))
    finished_versions = get_table_versions(spark, target)
    assert finished_versions[:2] == interrupted_versions[:2]
    for name in stages.STAGES:
        assert_matches_sql(
            spark.read.parquet(f"{target}/{name}"), source, build_specification(name)
        )

    assert_rows_equal(study_rebuild(spark, source, target), report_df)
    assert get_table_versions(spark, target) == finished_versions

    write_tables(source, make_extubation_tables(2), part=1)
    interrupt_rebuild_before_labels(monkeypatch, spark, source, target)
    assert get_table_versions(spark, target)[2:] == [None, None]
    assert get_study_tables(spark, target)["extubation_cohort"].read().count() == 2


def test_force_or_changed_parameters_rebuild_finished_stage(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "source", make_extubation_tables(1))
    target = str(tmp_path / "target")
    cohort_versions = set()
    for options in ({}, {"force": True}, {"study": Study(min_age=21)}):
        interrupt_rebuild_before_labels(monkeypatch, spark, source, target, **options)
        cohort_versions.add(get_table_versions(spark, target)[1])
    assert len(cohort_versions) == 3


def test_single_stage_reads_stored_upstream_stages_and_invalidates_downstream(
    spark, tmp_path, monkeypatch
):
    source = write_tables(tmp_path / "source", make_extubation_tables(1))
    target = str(tmp_path / "target")
    stored_study = StoredStudy(spark, SourceFolder(spark, source), target)
    with pytest.raises(StaleStageError, match="airway_events"):
        stored_study.run_stage("outcome_labels")
    stages.airway_events(spark, source, target)
    monkeypatch.delattr(stages, "decode_airway")
    stages.extubation_cohort(spark, source, target)
    assert_matches_sql(
        stored_study.run_stage("outcome_labels"),
        source,
        build_specification("outcome_labels"),
    )
    with pytest.raises(StaleStageError, match="outcome_labels"):
        StoredStudy(
            spark, stored_study.sources, target, Study(support=("HighFlow",))
        ).run_stage("feature_matrix")
    cohort_late_merge(spark, source, target)
    assert [version is not None for version in get_table_versions(spark, target)] == [
        True,
        True,
        False,
        False,
    ]


def test_stage_is_idempotent(spark, sample, tmp_path):
    source = tmp_path / "never-used-before"
    source.symlink_to(sample)
    for _ in range(2):
        row_count = stages.airway_events(spark, str(source)).count()
    target_dir = Path(resolve_target_folder(spark, None, "airway_events", str(source)))
    assert [path.name for path in target_dir.iterdir()] == ["airway_events"]
    assert (
        sum(pq.read_metadata(file).num_rows for file in target_dir.rglob("*.parquet"))
        == row_count
    )


def test_invalid_sources_are_rejected_before_any_write(spark, tmp_path):
    tables = {
        name: make_arrow_table(name, []) for name in SOURCE_SCHEMAS if name != "sofa"
    }
    tables["patients"] = tables["patients"].drop_columns("gender")
    tables["icustays"] = tables["icustays"].set_column(
        0, "stay_id", pa.array([], pa.string())
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with pytest.raises(
        SourceError,
        match="patients.gender is missing.*icustays.stay_id is string.*table sofa",
    ):
        study_rebuild(spark, str(tmp_path), str(tmp_path / "target"))
    assert not (tmp_path / "target").exists()
