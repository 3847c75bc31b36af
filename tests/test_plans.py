"""Test that the physical plans scale to large tables."""

import contextlib
import io
import re

import pytest

from anchorline.analyses.measurements import gas_oximetry_pairs
from anchorline.analyses.sensitivity import hourly_readiness_features
from anchorline.analyses.ventilation import ventilation_courses
from anchorline.features.fluids import renal_replacement
from anchorline.functions.aggregates import count
from anchorline.operators import asof
from anchorline.operators.anchors import Anchors, build_hot_key_anchors
from anchorline.operators.asof import nearest_join
from anchorline.operators.spans import followup_span
from anchorline.operators.summaries import summarize
from anchorline.operators.valid_time import valid_at_join
from anchorline.plans.airway import decode_airway, select_planned_extubations
from anchorline.plans.cohort import (
    as_anchors,
    cohort,
    prune_to_anchor_batch,
    select_included_extubations,
    load_study_inputs,
)
from anchorline.plans.matrix import build_matrix
from anchorline.quality.sources import valid_time_overlaps
from anchorline.recipes.single_blocks import coma_score, shallow_breathing_index
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import SourceFolder


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def find_table_scans(plan, table):
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


def assert_plan_is_scalable(plan):
    assert not re.search(
        "CartesianProduct|NestedLoop|Broadcast|EvalPython|SinglePartition", plan
    )
    window_specs = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan
    )
    assert all("_slab" in spec or "_tile" in spec for spec in window_specs)


def test_matrix_avoids_broadcasts_and_reads_lab_panels_in_one_scan(spark, sample):
    plan = get_plan(build_matrix(*load_study_inputs(spark, sample)))
    assert_plan_is_scalable(plan)
    assert [
        len(find_table_scans(plan, table))
        for table in ("lab_results", "ventilator_setting")
    ] == [1, 1]
    # Breathing trials are scanned separately from fluids: once for daily totals and once for the days near an anchor.
    assert sorted(
        "EqualTo(kind,sbt)" in scan for scan in find_table_scans(plan, "stay_events")
    ) == [False, True, True]


def test_nearest_join_uses_one_scan_and_one_sort(spark, sample, monkeypatch):
    materialized_plans = []
    monkeypatch.setattr(
        asof,
        "materialize",
        lambda rows, name: materialized_plans.append(get_plan(rows))
        or materialize(rows, name),
    )
    final_plan = get_plan(gas_oximetry_pairs(spark, sample))
    (merge_plan,) = materialized_plans
    assert_plan_is_scalable(merge_plan + final_plan)
    assert (
        len(find_table_scans(merge_plan + final_plan, "vital_signs"))
        == len(re.findall(r"\) Sort", merge_plan))
        == 1
    )
    assert len(re.findall(r"\) Exchange", merge_plan + final_plan)) <= 5


def test_matrix_with_hot_key_anchors_avoids_single_task_sort_per_key(spark, sample):
    anchors, tables = load_study_inputs(spark, sample)
    assert_plan_is_scalable(
        get_plan(
            build_matrix(
                build_hot_key_anchors(anchors.rows, anchors.time),
                tables,
                one_row_each=True,
            )
        )
    )


@pytest.mark.parametrize(
    "job", [cohort, ventilation_courses, valid_time_overlaps, hourly_readiness_features]
)
def test_ordered_jobs_avoid_single_task_sort_per_key(spark, sample, job):
    assert_plan_is_scalable(get_plan(job(spark, sample)))


def test_later_extubations_are_filtered_before_shuffle_by_admission(spark, sample):
    tables = SourceFolder(spark, sample)
    extubations_df = select_planned_extubations(
        decode_airway(tables["procedureevents"])
    )
    plan = get_plan(select_included_extubations(extubations_df, tables["admissions"]))
    assert re.search(r"rank\(.*\), 1, Partial", plan)
    assert (
        "itemid"
        in re.search(
            "PushedFilters: .*", *find_table_scans(plan, "procedureevents")
        ).group()
    )


@pytest.mark.parametrize(
    "search",
    [
        lambda anchors, events_df: summarize(
            anchors, events_df, ["k"], "seen", {followup_span(): {"n": count()}}
        ),
        lambda anchors, events_df: nearest_join(
            anchors, events_df, ["k"], "seen", ["until"]
        ),
        lambda anchors, events_df: valid_at_join(
            anchors, events_df, ["k"], "seen", "until"
        ),
    ],
    ids=["summarize", "nearest_join", "valid_at_join"],
)
def test_unbounded_search_includes_time_bucket_in_every_join_key(spark, search):
    time_expr = "TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 1 SECOND"
    anchors = Anchors(spark.range(50).selectExpr("id AS k", f"{time_expr} AS t"), "t")
    events_df = spark.range(100_000).selectExpr(
        "IF(id < 500, id, 0) AS k", f"{time_expr} AS seen"
    )
    plan = get_plan(
        search(anchors, events_df.selectExpr("*", "seen + INTERVAL 1 SECOND AS until"))
    )
    assert_plan_is_scalable(plan)
    assert all("_tile" in join_keys for join_keys in re.findall("Left keys .*", plan))


def test_feature_block_prunes_columns_and_joins_on_key_and_time_bucket(spark, sample):
    plan = get_plan(coma_score(spark, sample))
    assert (
        "ReadSchema: struct<subject_id:bigint,charttime:timestamp_ntz,gcs:double>"
        in find_table_scans(plan, "vital_signs")[0]
    )
    assert re.search(r"hashpartitioning\(subject_id#\d+L, _tile", plan)


def test_predicates_are_pushed_down_to_scan(spark, sample):
    (scan,) = find_table_scans(
        get_plan(renal_replacement(spark, sample)), "stay_events"
    )
    assert "EqualTo(kind,crrt), EqualTo(system_active,1)" in scan


def test_unused_feature_block_is_not_computed(spark, sample):
    assert not find_table_scans(
        get_plan(shallow_breathing_index(spark, sample)), "lab_results"
    )


def test_small_anchor_batch_prunes_every_scan_before_shuffle(spark, sample):
    anchors, tables = load_study_inputs(spark, sample)
    plan = get_plan(
        build_matrix(
            *prune_to_anchor_batch(
                as_anchors(materialize(anchors.rows.limit(1), "anchors")), tables
            )
        )
    )
    all_scans = [scan for table in tables for scan in find_table_scans(plan, table)]
    assert all(re.search(r"LessThanOrEqual\(\w+_id,", scan) for scan in all_scans)
    assert plan.count("BroadcastHashJoin LeftSemi") == len(all_scans)
    for table in ("vital_signs", "lab_results", "ventilator_setting", "stay_events"):
        assert any(
            "LessThan(charttime," in scan for scan in find_table_scans(plan, table)
        )
