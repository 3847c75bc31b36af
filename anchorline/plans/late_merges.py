"""Incrementally merge late-arriving rows into stored tables, with the same result as a full rebuild.

Each ``merge_*`` function recomputes and writes only the rows affected by its batch. The batch ID is recorded with the
write, so retries and restarts are idempotent. The jobs at the end of this module replay a source in arrival order:
on-time rows first, then late rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.concurrency import run_in_parallel
from anchorline.features.bedside import VITALS, vitals_before
from anchorline.features.drugs import IS_ANTIBIOTIC
from anchorline.functions.aggregates import count, decompose
from anchorline.functions.times import HOUR, SECOND, shift_time, time_bucket
from anchorline.functions.values import any_of, alias_expressions
from anchorline.operators.anchors import Anchors
from anchorline.operators.changes import (
    AffectedKeys,
    merge_partial_aggregates,
    diff_snapshots,
)
from anchorline.operators.days import Days
from anchorline.operators.events import union_by_name, union_distinct
from anchorline.operators.spans import followup_span, history_span, lookback
from anchorline.operators.summaries import summarize
from anchorline.plans.airway import (
    decode_airway,
    select_intubations,
    select_planned_extubations,
)
from anchorline.plans.cohort import (
    as_anchors,
    build_cohort,
    cohort_table,
    prune_to_anchor_batch,
    build_included_anchors,
    select_included_extubations,
)
from anchorline.plans.matrix import build_matrix, matrix_table
from anchorline.plans.outcomes import OUTCOME_SCHEMA, outcomes_after
from anchorline.plans.stages import COHORT, StoredStudy
from anchorline.plans.study import (
    ANCHOR_COLUMNS,
    ANCHOR_SCHEMA,
    ADMISSION_TABLE_OPTIONS,
    FLUID_LOOKBACK,
    ID_COLUMNS,
    LOOKBACK,
    Study,
)
from anchorline.sources.schemas import (
    CHART_TIME_COLUMNS,
    SOURCE_SCHEMAS,
    partial_aggregate_schema,
)
from anchorline.sources.scratch import materialize, short_lived_scratch
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder, Tables

GRACE_PERIOD = 24 * HOUR


def is_late_expr(time: str, grace_period: timedelta = GRACE_PERIOD) -> str:
    """Return a non-null SQL predicate: ``storetime`` is null or more than ``grace_period`` after ``time``."""
    return (
        f"(storetime IS NULL OR (storetime > {shift_time(time, grace_period)}) IS TRUE)"
    )


def split_by_lateness(rows: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into on-time and late-arriving DataFrames, in that order."""
    return rows.where(f"NOT {is_late_expr(time)}"), rows.where(is_late_expr(time))


def merge_cohort(
    table: StoredTable,
    procedures_df: DataFrame,
    admissions: DataFrame,
    batch: str,
    study: Study = Study(),
) -> None:
    """Merge a batch of procedures into the stored cohort, renumbering the extubations of affected admissions."""
    if table.needs(batch):
        with short_lived_scratch(table.spark):
            new_df = materialize(
                select_planned_extubations(decode_airway(procedures_df)), "arrived"
            )
            affected_keys = AffectedKeys(new_df, ["hadm_id"])
            extubations_df = union_distinct(
                [affected_keys.narrow(table.read_near(new_df), "hadm_id"), new_df],
                ANCHOR_COLUMNS,
            )
            table.upsert(
                build_cohort(
                    extubations_df, affected_keys.narrow(admissions, "hadm_id"), study
                ),
                batch,
            )


def mergeable_label_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the outcome label table that includes the patient ID and extubation time needed for merges."""
    return StoredTable(
        spark,
        f"{target}/anchored_labels",
        ANCHOR_SCHEMA | OUTCOME_SCHEMA,
        **ADMISSION_TABLE_OPTIONS,
    )


def _build_airway_anchors(
    airway_df: DataFrame, admissions: DataFrame, study: Study
) -> Anchors:
    included_df = select_included_extubations(
        select_planned_extubations(airway_df), admissions, study.min_age
    )
    return as_anchors(materialize(included_df, "anchors"))


def _admissions_with_airway_changes(airway_df: DataFrame) -> DataFrame:
    return union_distinct(
        [select_planned_extubations(airway_df), select_intubations(airway_df)],
        ["hadm_id"],
    )


def merge_labels(
    table: StoredTable,
    procedures_df: DataFrame,
    tables: Tables,
    batch: str,
    study: Study = Study(),
) -> None:
    """Recompute labels for admissions where new procedures may add a reintubation or change the first extubation.

    The result is the same whether or not ``tables`` already includes the batch.
    """
    if table.needs(batch):
        with short_lived_scratch(table.spark):
            new_airway_df = decode_airway(procedures_df)
            affected_keys = AffectedKeys(
                materialize(_admissions_with_airway_changes(new_airway_df), "touched"),
                ["hadm_id"],
            )
            airway_df = affected_keys.narrow(
                union_by_name(
                    [decode_airway(tables["procedureevents"]), new_airway_df]
                ),
                "hadm_id",
            )
            airway_df = materialize(airway_df, "touched-airway")
            anchors = _build_airway_anchors(
                airway_df, affected_keys.narrow(tables["admissions"], "hadm_id"), study
            )
            table.upsert(
                outcomes_after(
                    *prune_to_anchor_batch(anchors, tables), airway_df, study
                ),
                batch,
                affected_keys.batch,
            )


# Store means as sums and counts so that a batch can be merged without rescanning earlier readings.
_VITAL_PARTS, _VITAL_RESULTS = decompose(
    {"readings": count(), "late_readings": count().where(is_late_expr("charttime"))}
    | VITALS
)


def vital_sum_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of partial aggregates (sums, counts and minima) consumed by :func:`finalize_vitals`."""
    schema = ANCHOR_SCHEMA | partial_aggregate_schema(_VITAL_PARTS)
    return StoredTable(
        spark,
        f"{target}/bedside_vital_sums",
        schema,
        ANCHOR_COLUMNS,
        place=time_bucket("extubate_time", SECOND),
    )


def compute_vital_sums(anchors: Anchors, readings: DataFrame) -> DataFrame:
    """Compute the partial aggregates stored in :func:`vital_sum_table` for the given anchors and readings."""
    return vitals_before(anchors, {"vital_signs": readings}, _VITAL_PARTS)


def finalize_vitals(sums: DataFrame) -> DataFrame:
    """Convert partial aggregates into the bedside features, with counts of total and late readings."""
    return sums.selectExpr(*ID_COLUMNS, *alias_expressions(_VITAL_RESULTS))


def merge_vitals(table: StoredTable, readings: DataFrame, batch: str) -> None:
    """Merge a batch of bedside readings into the partial aggregates of anchors whose windows contain them."""
    if table.needs(batch):
        with short_lived_scratch(table.spark):
            anchor_time_ranges = Days.of(readings, "charttime").seconds(
                followup_span(LOOKBACK)
            )
            existing_df = AffectedKeys(readings, ["subject_id"]).narrow(
                table.read_within(anchor_time_ranges), "subject_id"
            )
            existing_df = materialize(existing_df, "touched")
            sums = compute_vital_sums(
                as_anchors(existing_df.select(*ANCHOR_COLUMNS)), readings
            )
            increments_df = materialize(sums.where("readings_count > 0"), "added")
            table.upsert(
                merge_partial_aggregates(
                    existing_df, increments_df, ANCHOR_COLUMNS, _VITAL_PARTS
                ),
                batch,
            )


def find_affected_admissions(
    matrix_df: DataFrame, changed_tables: Tables, study: Study = Study()
) -> AffectedKeys:
    """Return the admissions whose study rows may change when the given source rows are inserted or deleted.

    ``changed_tables`` may contain rows from any table except patients, admissions and stays. Only anchors in
    ``matrix_df`` with a matching patient or stay are checked. A changed height, interval or drug episode affects all
    matching anchors, regardless of time.
    """
    lookback_filters = {lookback(study.lookback): "TRUE"}
    # For each readings table, map each span around an anchor to the predicate that selects its relevant rows.
    span_filters = {
        "vital_signs": lookback_filters,
        "lab_results": lookback_filters,
        "ventilator_setting": lookback_filters,
        "stay_events": {
            lookback(FLUID_LOOKBACK): "TRUE",
            history_span(): "kind = 'sbt'",
        },
    }

    def match_anchors(rows: DataFrame, join_key: str) -> DataFrame:
        return (
            AffectedKeys(rows, [join_key])
            .narrow(matrix_df, join_key)
            .select(*ANCHOR_COLUMNS)
        )

    def find_affected_rows(name: str) -> DataFrame:
        rows = changed_tables[name]
        join_key = next(iter(SOURCE_SCHEMAS[name]))
        if name == "procedureevents":
            return decode_airway(rows)
        if name == "medications":
            return match_anchors(rows.where(IS_ANTIBIOTIC), "subject_id").union(
                match_anchors(rows, "stay_id")
            )
        if name not in span_filters:
            return match_anchors(rows, join_key)
        windows = {
            span: {f"rows{n}": count().where(predicate)}
            for n, (span, predicate) in enumerate(span_filters[name].items())
        }
        anchors = as_anchors(
            materialize(match_anchors(rows, join_key).distinct(), "anchors")
        )
        matched_df = summarize(
            anchors, rows, [join_key], CHART_TIME_COLUMNS[name], windows
        )
        matched_df = matched_df.where(
            any_of(f"rows{n} > 0" for n in range(len(windows)))
        )
        return (
            union_by_name(
                [matched_df, match_anchors(rows.where("height IS NOT NULL"), join_key)]
            )
            if name == "vital_signs"
            else matched_df
        )

    affected_df = union_distinct(
        run_in_parallel(matrix_df.sparkSession, find_affected_rows, changed_tables),
        ["hadm_id"],
    )
    return AffectedKeys(materialize(affected_df, "touched"), ["hadm_id"])


def merge_matrix(
    table: StoredTable,
    new_rows: Tables,
    tables: Tables,
    batch: str,
    study: Study = Study(),
) -> None:
    """Recompute the feature matrix for the admissions that newly charted rows can affect.

    ``new_rows`` holds the new rows for any of the event and interval tables. ``tables`` must already include them.
    """
    if table.needs(batch):
        with short_lived_scratch(table.spark):
            affected_keys = find_affected_admissions(table.read(), new_rows, study)
            airway_df = decode_airway(
                affected_keys.narrow(tables["procedureevents"], "hadm_id")
            )
            anchors = _build_airway_anchors(
                airway_df, affected_keys.narrow(tables["admissions"], "hadm_id"), study
            )
            table.upsert(
                build_matrix(*prune_to_anchor_batch(anchors, tables), study=study),
                batch,
                affected_keys.batch,
            )


@job
def cohort_late_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the cohort from on-time procedures, merge the late ones, and return it with a ``change`` column."""
    tables = SourceFolder(spark, source)
    on_time_df, late_df = split_by_lateness(tables["procedureevents"], "starttime")
    target = resolve_target_folder(spark, target, "cohort_late_merge", source)
    StoredStudy(spark, tables, target).invalidate_after(COHORT)
    table = cohort_table(spark, target)
    initial_df = table.replace(
        build_cohort(
            select_planned_extubations(decode_airway(on_time_df)), tables["admissions"]
        )
    )
    before_df = materialize(initial_df.select(*ANCHOR_COLUMNS, "ext_num"), "before")
    merge_cohort(table, late_df, tables["admissions"], batch="late")
    return diff_snapshots(before_df, table.read(), ANCHOR_COLUMNS, ["ext_num"])


@job
def labels_late_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the labels from on-time procedures, merge the late ones, and return the inserts, updates and deletes."""
    tables = SourceFolder(spark, source)
    on_time_df, late_df = split_by_lateness(tables["procedureevents"], "starttime")
    target = resolve_target_folder(spark, target, "labels_late_merge", source)
    table = mergeable_label_table(spark, target)
    airway_df = decode_airway(on_time_df)
    initial_df = table.replace(
        outcomes_after(
            _build_airway_anchors(airway_df, tables["admissions"], Study()),
            tables,
            airway_df,
        )
    )
    compare_columns = ["extubate_time", "reintubate_time", "niv_time"]
    before_df = materialize(initial_df.select(*ID_COLUMNS, *compare_columns), "before")
    merge_labels(table, late_df, tables, batch="late")
    changes_df = diff_snapshots(before_df, table.read(), ID_COLUMNS, compare_columns)
    return changes_df.select(*ID_COLUMNS, "change", "extubate_time", *OUTCOME_SCHEMA)


@job
def vitals_late_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write partial aggregates of on-time readings, merge the late readings, and return the bedside features."""
    tables = SourceFolder(spark, source)
    on_time_df, late_df = split_by_lateness(tables["vital_signs"], "charttime")
    target = resolve_target_folder(spark, target, "vitals_late_merge", source)
    table = vital_sum_table(spark, target)
    table.replace(compute_vital_sums(build_included_anchors(tables), on_time_df))
    merge_vitals(table, late_df, batch="late")
    return finalize_vitals(table.read())


@job
def matrix_late_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the feature matrix from on-time rows, merge the late rows of five tables, and return the result."""
    tables = SourceFolder(spark, source)
    on_time_tables, late_tables = dict(tables), {}
    for name, time_col in CHART_TIME_COLUMNS.items():
        on_time_tables[name], late_tables[name] = split_by_lateness(
            tables[name], time_col
        )
    target = resolve_target_folder(spark, target, "matrix_late_merge", source)
    table = matrix_table(spark, target)
    table.replace(build_matrix(build_included_anchors(on_time_tables), on_time_tables))
    merge_matrix(table, late_tables, tables, batch="late")
    return table.read()
