"""Run the four persisted stages of a study, either individually or as a resumable pipeline."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from anchorline.catalog import job
from anchorline.operators.anchors import Anchors
from anchorline.operators.events import union_by_name
from anchorline.plans.airway import (
    airway_table,
    decode_airway,
    select_planned_extubations,
)
from anchorline.plans.cohort import (
    build_cohort,
    get_cohort_anchors,
    cohort_table,
    build_included_anchors,
)
from anchorline.plans.matrix import build_matrix, matrix_table
from anchorline.plans.outcomes import (
    OUTCOME_SCHEMA,
    failed_within_expr,
    label_table,
    outcomes_after,
)
from anchorline.plans.study import (
    ANCHOR_COLUMNS,
    HIGH_FLOW,
    ID_COLUMNS,
    NONINVASIVE,
    Study,
)
from anchorline.sources.names import check_name_conflicts
from anchorline.sources.schemas import SOURCE_SCHEMAS
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder, Tables

EVENTS, COHORT, LABELS, MATRIX = STAGES = (
    "airway_events",
    "extubation_cohort",
    "outcome_labels",
    "feature_matrix",
)
# Maps each stage to the source tables it reads (in addition to upstream stages) and the study parameters it depends on.
_DEPENDENCIES = {
    EVENTS: (["procedureevents"], []),
    COHORT: (["admissions"], ["lookback", "min_age"]),
    LABELS: (["admissions", "ventilation_durations"], ["horizon", "support"]),
    MATRIX: ([name for name in SOURCE_SCHEMAS if name != "procedureevents"], []),
}


class StaleStageError(RuntimeError):
    """Raised when a stage cannot run because an upstream stage is missing or stale."""


def get_study_tables(
    spark: SparkSession, target: str, namespace: str | None = None
) -> dict[str, StoredTable]:
    """Return the study's four stored tables in build order, with catalog names if ``namespace`` is given."""
    factories = dict(
        zip(STAGES, (airway_table, cohort_table, label_table, matrix_table))
    )
    catalog_names = (
        {stage: f"{namespace}.{stage}" for stage in STAGES} if namespace else {}
    )
    check_name_conflicts(spark, list(catalog_names.values()))
    return {
        stage: dataclasses.replace(
            factory(spark, target), name=catalog_names.get(stage)
        )
        for stage, factory in factories.items()
    }


class StoredStudy:
    """Build and persist the stages of ``study`` under ``target`` from ``sources``, a source folder or other tables.

    Each stored stage is tagged with its lineage (its parameters and the previous stage's version) and a fingerprint of
    its source files. Sources other than a source folder cannot be fingerprinted, so they always count as changed.

    If ``namespace`` is given, it must already exist, and each stage is also published there under the stage name.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Tables,
        target: str,
        study: Study = Study(),
        namespace: str | None = None,
    ):
        self.sources = sources
        self.study = dataclasses.replace(
            study, min_age=float(study.min_age), support=tuple(sorted(study.support))
        )
        self.tables = get_study_tables(spark, target, namespace)

    def rebuild(self, force: bool = False) -> None:
        """Rebuild missing or stale stages, or all stages if ``force`` is set. Invalid sources fail before any write."""
        self._check(STAGES)
        for stage in STAGES:
            if force or not self._is_up_to_date(stage):
                self._store(stage, _before(stage))
            else:
                self.tables[stage].publish()

    def run_stage(self, stage: str) -> DataFrame:
        """Build and write one stage from its stored upstream stages, without checking their sources for changes."""
        if stale_stages := [
            upstream for upstream in _before(stage) if not self._follows_on(upstream)
        ]:
            raise StaleStageError(
                f"{stage} needs {stale_stages[0]}, which is missing or stale"
            )
        self._check([stage])
        return self._store(stage, _before(stage))

    def compute(self, stage: str) -> DataFrame:
        """Build and write one stage, reusing up-to-date upstream stages and computing the rest from the sources."""
        reusable_stages = []
        for upstream in _before(stage):
            if not self._is_up_to_date(upstream):
                break
            reusable_stages.append(upstream)
        return self._store(stage, tuple(reusable_stages))

    def invalidate_after(self, stage: str) -> None:
        """Mark all stages downstream of ``stage`` as stale."""
        for downstream in reversed(STAGES[STAGES.index(stage) + 1 :]):
            self.tables[downstream].invalidate()

    def _store(self, stage: str, stored: tuple[str, ...]) -> DataFrame:
        tags = (
            [self._lineage(stage), self._source_files(stage)]
            if stored == _before(stage)
            else []
        )
        self.invalidate_after(stage)
        return self.tables[stage].replace(
            self._rows(stage, stored), *filter(None, tags)
        )

    def _rows(self, stage: str, stored: tuple[str, ...]) -> DataFrame:
        upstream_dfs = {name: self.tables[name].read() for name in stored}
        events_df = (
            upstream_dfs[EVENTS]
            if EVENTS in upstream_dfs
            else decode_airway(self.sources["procedureevents"])
        )
        if stage == EVENTS:
            return events_df
        if stage == COHORT:
            return build_cohort(
                select_planned_extubations(events_df),
                self.sources["admissions"],
                self.study,
            )

        def get_outcomes(anchors: Anchors, tables: Tables) -> DataFrame:
            if LABELS not in upstream_dfs:
                return outcomes_after(anchors, tables, events_df, self.study)
            # Labels have no patient ID, so anchors that differ only by it have identical labels. Deduplicate to avoid fan-out.
            return anchors.for_join(anchors.rows).join(
                upstream_dfs[LABELS].distinct(), ["hadm_id", "stay_id"]
            )

        if COHORT in upstream_dfs:
            included_anchors = get_cohort_anchors(upstream_dfs[COHORT])
        else:
            included_anchors = build_included_anchors(self.sources, self.study.min_age)
        if stage == LABELS:
            return get_outcomes(included_anchors, self.sources)
        return build_matrix(included_anchors, self.sources, get_outcomes, self.study)

    def _lineage(self, stage: str) -> str:
        parameters = [getattr(self.study, name) for name in _DEPENDENCIES[stage][1]]
        return repr(
            [
                *parameters,
                *(self.tables[upstream].version for upstream in _before(stage)[-1:]),
            ]
        )

    def _follows_on(self, stage: str) -> bool:
        return self.tables[stage].has_applied(self._lineage(stage))

    def _is_up_to_date(self, stage: str) -> bool:
        return self._follows_on(stage) and self.tables[stage].has_applied(
            self._source_files(stage)
        )

    def _source_files(self, stage: str) -> str:
        return (
            self.sources.fingerprint(_DEPENDENCIES[stage][0])
            if isinstance(self.sources, SourceFolder)
            else ""
        )

    def _check(self, stages: Sequence[str]) -> None:
        if isinstance(self.sources, SourceFolder):
            self.sources.check(
                [
                    name
                    for name in SOURCE_SCHEMAS
                    if any(name in _DEPENDENCIES[stage][0] for stage in stages)
                ]
            )


def _before(stage: str) -> tuple[str, ...]:
    return STAGES[: STAGES.index(stage)]


def _open_stored_study(
    spark: SparkSession, source: str, target: str | None, name: str, study: Study
) -> StoredStudy:
    return StoredStudy(
        spark,
        SourceFolder(spark, source),
        resolve_target_folder(spark, target, name, source),
        study,
    )


@job
def airway_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decode and write the airway procedures so that downstream stages do not rescan all procedures."""
    return _open_stored_study(spark, source, target, EVENTS, Study()).compute(EVENTS)


@job
def extubation_cohort(
    spark: SparkSession, source: str, target: str | None = None, study: Study = Study()
) -> DataFrame:
    """Write every planned extubation with its sequence number, four-hour window and exclusion status."""
    return _open_stored_study(spark, source, target, COHORT, study).compute(COHORT)


@job
def outcome_labels(
    spark: SparkSession, source: str, target: str | None = None, study: Study = Study()
) -> DataFrame:
    """Write the times from each included extubation to death, discharge, reintubation and non-invasive ventilation."""
    return _open_stored_study(spark, source, target, LABELS, study).compute(LABELS)


@job
def feature_matrix(
    spark: SparkSession, source: str, target: str | None = None, study: Study = Study()
) -> DataFrame:
    """Write the study's analysis table: 6 key and time columns, 106 features and 9 outcomes per included extubation."""
    return _open_stored_study(spark, source, target, MATRIX, study).compute(MATRIX)


@job
def study_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    study: Study = Study(),
    force: bool = False,
) -> DataFrame:
    """Write the airway events, cohort, labels and feature matrix in that order, and return a summary of each table.

    Complete, up-to-date stages are skipped unless ``force`` is set, so an interrupted run resumes at the first
    incomplete stage.
    """
    stored_study = _open_stored_study(spark, source, target, "study_rebuild", study)
    stored_study.rebuild(force)
    return describe_study(spark, stored_study.tables)


@job
def study_relabel(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    support: tuple[str, ...] = (NONINVASIVE, HIGH_FLOW),
) -> DataFrame:
    """Rerun the label and matrix stages with different ``support`` statuses, and return old and new failure flags."""
    original_study = _open_stored_study(spark, source, target, "study_relabel", Study())
    original_study.rebuild()
    old_label_exprs = [
        "niv_time AS old_niv_time",
        f"{failed_within_expr()} AS old_failed",
    ]
    before_df = materialize(
        original_study.tables[MATRIX]
        .read()
        .selectExpr(*ID_COLUMNS, *old_label_exprs)
        .distinct(),
        "old-labels",
    )

    relabeled_study = _open_stored_study(
        spark, source, target, "study_relabel", Study(support=support)
    )
    relabeled_study.run_stage(LABELS)
    after_df = (
        relabeled_study.run_stage(MATRIX)
        .groupBy(*ANCHOR_COLUMNS, *OUTCOME_SCHEMA)
        .agg(count("*").alias("matrix_rows"))
    )
    # Use a sort-merge join: both sides have a row for every case, so neither should be broadcast.
    return after_df.join(before_df.hint("merge"), ID_COLUMNS).selectExpr(
        *ANCHOR_COLUMNS,
        "matrix_rows",
        *OUTCOME_SCHEMA,
        "old_niv_time",
        "old_failed",
        f"{failed_within_expr()} AS failed",
    )


def describe_study(spark: SparkSession, stored: dict[str, StoredTable]) -> DataFrame:
    """Return one row per stored table with its column, row, admission and stay counts."""
    values_sql = ", ".join(
        f"({stage_num}, '{name}', {len(stored[name].schema)})"
        for stage_num, name in enumerate(stored, 1)
    )
    ids_df = union_by_name(
        table.read().selectExpr(f"'{name}' AS table_name", "hadm_id", "stay_id")
        for name, table in stored.items()
    )
    counts_df = ids_df.groupBy("table_name").agg(
        count("*").alias("row_count"),
        count_distinct("hadm_id").alias("admission_count"),
        count_distinct("stay_id").alias("stay_count"),
    )
    stages_df = spark.sql(
        f"VALUES {values_sql} AS stages(stage, table_name, column_count)"
    )
    return (
        stages_df.join(counts_df, "table_name", "left")
        .fillna(0)
        .select(*stages_df.columns, *counts_df.columns[1:])
    )
