"""Test that incremental merges are idempotent and match a full rebuild, regardless of how rows are batched."""

import pytest

from anchorline.operators.events import union_by_name
from anchorline.plans import late_merges
from anchorline.plans.cohort import as_anchors, cohort_table, build_included_anchors
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources import slabs
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable
from anchorline.sources.tables import SourceFolder
from anchorline.specs import build_specification
from anchorline.streaming.procedures import select_charted_extubations, cohort_job
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import write_tables


@pytest.fixture
def tables(spark, sample):
    return SourceFolder(spark, sample)


def make_batches_with_replay(df):
    """Split the rows into two batches, followed by a replay of the first."""
    return [
        (f"batch{n}", df.where(f"pmod(hash(storetime), 2) = {n}")) for n in (0, 1, 0)
    ]


def test_cohort_merge_matches_full_rebuild(spark, sample, tables, tmp_path):
    table = cohort_table(spark, str(tmp_path))
    for batch_id, procedures_df in make_batches_with_replay(tables["procedureevents"]):
        late_merges.merge_cohort(table, procedures_df, tables["admissions"], batch_id)
    assert_matches_sql(table.read(), sample, build_specification("extubation_cohort"))


def test_label_merge_matches_full_rebuild(spark, sample, tables, tmp_path):
    table = late_merges.mergeable_label_table(spark, str(tmp_path))
    ingested_df = tables["procedureevents"].limit(0)
    for batch_id, procedures_df in make_batches_with_replay(tables["procedureevents"]):
        late_merges.merge_labels(
            table, procedures_df, {**tables, "procedureevents": ingested_df}, batch_id
        )
        ingested_df = ingested_df.union(procedures_df)
    assert_matches_sql(
        table.read().withColumnRenamed("extubate_time", "t"),
        sample,
        build_specification("anchor_outcomes"),
    )


def test_vitals_merge_matches_full_rebuild(spark, sample, tables, tmp_path):
    table = late_merges.vital_sum_table(spark, str(tmp_path))
    table.replace(
        late_merges.compute_vital_sums(
            build_included_anchors(tables), tables["vital_signs"].limit(0)
        )
    )
    for batch_id, readings_df in make_batches_with_replay(tables["vital_signs"]):
        late_merges.merge_vitals(table, readings_df, batch_id)
    assert_matches_sql(
        late_merges.finalize_vitals(table.read()),
        sample,
        build_specification("vitals_late_merge"),
    )


def test_merged_table_is_readable_as_plain_parquet(spark, sample, tmp_path):
    late_merges.cohort_late_merge(spark, sample, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/extubation_cohort"),
        sample,
        build_specification("extubation_cohort"),
    )


def make_extubations(spark, start, stop):
    """Build one extubation per admission in ``range(start, stop)``, with IDs hashed so they are unordered."""
    id_exprs = [f"xxhash64(id) AS {key}" for key in ID_COLUMNS]
    time_expr = "TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 10 MINUTES"
    return spark.range(start, stop).selectExpr(
        *id_exprs, f"{time_expr} AS starttime", "227194L AS itemid"
    )


@pytest.fixture
def bytes_read(monkeypatch):
    """Record the total file size of each stored-table scan, with the target partition size set to 40 kB."""
    scan_sizes, original_scan = [], StoredTable._scan
    monkeypatch.setattr(slabs, "SLAB_BYTES", 40_000)
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda *args: scan_sizes.append(sum(f.size for f in args[1]))
        or original_scan(*args),
    )
    return scan_sizes


@pytest.mark.parametrize("admissions", [1_000, 16_000])
def test_single_admission_merge_scan_size_is_independent_of_cohort_size(
    spark, tables, tmp_path, bytes_read, admissions
):
    merged_table = cohort_table(spark, str(tmp_path))
    source = write_tables(tmp_path / "source", {})
    streaming_job = cohort_job(spark, source, str(tmp_path))
    for batch_id, procedures_df in enumerate(
        [make_extubations(spark, 1, admissions), make_extubations(spark, 0, 1)]
    ):
        bytes_read.clear()
        late_merges.merge_cohort(
            merged_table, procedures_df, tables["admissions"], f"batch{batch_id}"
        )
        streaming_job.apply(select_charted_extubations(procedures_df), batch_id)
    assert 0 < max(bytes_read) < 1.5 * slabs.SLAB_BYTES
    assert (
        merged_table.read().count() == streaming_job.table.read().count() == admissions
    )


def test_single_reading_merge_scans_only_affected_dates(
    spark, tables, tmp_path, bytes_read
):
    table = late_merges.vital_sum_table(spark, str(tmp_path))
    anchors_df = select_charted_extubations(make_extubations(spark, 0, 16_000))
    table.replace(
        late_merges.compute_vital_sums(
            as_anchors(anchors_df), tables["vital_signs"].limit(0)
        )
    )
    reading_df = anchors_df.limit(1).selectExpr(
        "subject_id", "extubate_time - INTERVAL 1 HOUR AS charttime", "80D AS spo2"
    )
    bytes_read.clear()
    late_merges.merge_vitals(
        table, union_by_name([tables["vital_signs"].limit(0), reading_df]), "one"
    )
    assert 0 < max(bytes_read) < 2 * slabs.SLAB_BYTES
    assert [
        row.spo2
        for row in late_merges.finalize_vitals(table.read())
        .where("readings > 0")
        .collect()
    ] == [80]


def test_single_reading_materializes_only_anchors_for_its_patient(
    spark, tables, monkeypatch
):
    anchors_df = build_included_anchors(tables).rows
    materialized = {}
    first_anchor_df = anchors_df.orderBy("hadm_id").limit(1)
    reading_df = first_anchor_df.selectExpr(
        "subject_id", "extubate_time - INTERVAL 1 HOUR AS charttime"
    )
    monkeypatch.setattr(
        late_merges,
        "materialize",
        lambda df, purpose: materialized.setdefault(purpose, materialize(df, purpose)),
    )
    affected = late_merges.find_affected_admissions(
        anchors_df, {"lab_results": reading_df}
    )
    assert_rows_equal(
        materialized["anchors"], anchors_df.join(reading_df, "subject_id", "left_semi")
    )
    assert affected.batch.collect() == anchors_df.selectExpr("min(hadm_id)").collect()
