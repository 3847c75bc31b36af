"""Remove faulty source rows from a published study, with the same result as a full rebuild without them.

Source tables are never modified. Faulty rows are quarantined with their reason, and the matrix rows that the
correction supersedes are stored alongside them. Only the admissions that a faulty row can affect are recomputed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from anchorline.catalog import job
from anchorline.concurrency import run_in_parallel
from anchorline.functions.aggregates import as_columns, count, highest
from anchorline.functions.values import literal
from anchorline.operators.changes import AffectedKeys
from anchorline.operators.events import unpivot_non_null, union_by_name
from anchorline.plans.airway import decode_airway, select_planned_extubations
from anchorline.plans.cohort import (
    build_cohort,
    get_cohort_anchors,
    prune_to_anchor_batch,
)
from anchorline.plans.late_merges import find_affected_admissions
from anchorline.plans.matrix import MATRIX_SCHEMA, build_matrix
from anchorline.plans.outcomes import outcomes_after
from anchorline.plans.stages import COHORT, EVENTS, LABELS, MATRIX, StoredStudy
from anchorline.plans.study import ID_COLUMNS
from anchorline.quality.faults import (
    FAULT_SCHEMA,
    CLEANABLE_TABLES,
    find_faulty_rows,
    remove_faulty_rows,
)
from anchorline.sources.names import ensure_namespace
from anchorline.sources.schemas import SOURCE_SCHEMAS
from anchorline.sources.scratch import materialize, short_lived_scratch
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder, Tables, LazyTables

TOLERANCE = 1e-6

_COMPARED_COLUMNS = [
    name
    for name, dtype in MATRIX_SCHEMA.items()
    if dtype in ("int", "bigint", "double") and name not in ID_COLUMNS
]


class Correction:
    """A removal of faulty rows from ``stored``, quarantined in ``folder``. ``batch`` is its idempotency key."""

    def __init__(
        self, spark: SparkSession, stored: StoredStudy, folder: str, batch: str
    ):
        self.spark = spark
        self.stored = stored
        self.batch = batch
        self.quarantine = {
            n: StoredTable(spark, f"{folder}/{n}", SOURCE_SCHEMAS[n] | FAULT_SCHEMA)
            for n in CLEANABLE_TABLES
        }
        # An affected admission that had no matrix row gets a placeholder row here with only its ID.
        self.superseded = StoredTable(spark, f"{folder}/{MATRIX}", MATRIX_SCHEMA)

    @property
    def has_begun(self) -> bool:
        """Whether the correction has already been applied to any of the study's tables."""
        return self.stored.tables[EVENTS].has_applied(self.batch)

    def apply(self, faulty_rows: Tables) -> None:
        """Quarantine ``faulty_rows``, as returned by :func:`find_faulty_rows`, and correct the four study tables.

        Safe to rerun: steps completed by an interrupted or finished run are skipped.
        """
        tables = self.stored.tables
        if not [table for table in tables.values() if table.needs(self.batch)]:
            return

        def quarantine_rows(name: str) -> DataFrame:
            table = self.quarantine[name]
            return (
                table.replace(faulty_rows[name], self.batch)
                if table.needs(self.batch)
                else table.read()
            )

        with short_lived_scratch(self.spark):
            quarantined = dict(
                zip(
                    CLEANABLE_TABLES,
                    run_in_parallel(self.spark, quarantine_rows, CLEANABLE_TABLES),
                )
            )
            if not self.has_begun:
                affected_keys = find_affected_admissions(
                    tables[MATRIX].read(), quarantined, self.stored.study
                )
                old_rows = affected_keys.narrow(
                    tables[MATRIX].read_near(affected_keys.batch), "hadm_id"
                )
                self.superseded.replace(
                    affected_keys.batch.join(old_rows.hint("merge"), "hadm_id", "left")
                )
            self._recompute(self._affected(), quarantined)

    def changed_values(self) -> DataFrame:
        """Return the :func:`diff_matrices` result for an applied correction.

        The new rows are read by table name if the matrix table has one.
        """
        table = self.stored.tables[MATRIX]
        current = self.spark.table(table.name) if table.name else table.read()
        before = self.superseded.read().where("stay_id IS NOT NULL")
        return diff_matrices(before, self._affected().narrow(current, "hadm_id"))

    def _affected(self) -> AffectedKeys:
        return AffectedKeys(self.superseded.read().select("hadm_id"), ["hadm_id"])

    def _recompute(
        self, affected_keys: AffectedKeys, quarantined: Mapping[str, DataFrame]
    ) -> None:
        sources = self.stored.sources
        study = self.stored.study

        def upsert_stage(stage: str, df: DataFrame) -> DataFrame:
            df = materialize(df, stage)
            self.stored.tables[stage].upsert(df, self.batch, affected_keys.batch)
            return df

        procedures = remove_faulty_rows(
            *(
                affected_keys.narrow(tables["procedureevents"], "hadm_id")
                for tables in (sources, quarantined)
            )
        )
        airway = upsert_stage(EVENTS, decode_airway(procedures))
        admissions = affected_keys.narrow(sources["admissions"], "hadm_id")
        cohort = upsert_stage(
            COHORT, build_cohort(select_planned_extubations(airway), admissions, study)
        )
        anchors, pruned_tables = prune_to_anchor_batch(
            get_cohort_anchors(cohort), sources
        )
        clean_tables = LazyTables(
            lambda name: (
                remove_faulty_rows(pruned_tables[name], quarantined[name])
                if name in quarantined
                else pruned_tables[name]
            )
        )
        labels = upsert_stage(
            LABELS, outcomes_after(anchors, clean_tables, airway, study)
        )
        upsert_stage(
            MATRIX, build_matrix(anchors, clean_tables, lambda *_: labels, study)
        )


def diff_matrices(
    before: DataFrame, after: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per case and numeric column that is null in only one matrix or differs by over ``tolerance``.

    A case with multiple rows in a matrix is compared by its maximum value. Its row count is compared as
    ``matrix_rows``.
    """
    case_aggs = {name: highest(f"DOUBLE({name})") for name in _COMPARED_COLUMNS} | {
        "matrix_rows": count()
    }
    unpivoted = [
        unpivot_non_null(
            matrix.groupBy(*ID_COLUMNS).agg(*as_columns(case_aggs)),
            ID_COLUMNS,
            list(case_aggs),
            "column_name",
            value_col,
        )
        for value_col, matrix in (("old_value", before), ("new_value", after))
    ]
    default_row_count = when(col("column_name") == "matrix_rows", 0.0)
    value_aggs = [
        coalesce(F.max(value_col), default_row_count).alias(value_col)
        for value_col in ("old_value", "new_value")
    ]
    is_changed = f"(abs(old_value - new_value) <= {literal(tolerance)}) IS NOT TRUE"
    return (
        union_by_name(unpivoted)
        .groupBy(*ID_COLUMNS, "column_name")
        .agg(*value_aggs)
        .where(is_changed)
    )


@job
def study_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the study, remove its faulty rows, and return the values that change.

    Faulty rows are orphans, duplicates, and rows with missing or reversed timestamps.
    """
    sources = SourceFolder(spark, source)
    target = resolve_target_folder(spark, target, "study_corrections", source)
    stored = StoredStudy(
        spark, sources, target, namespace=ensure_namespace(spark, namespace, target)
    )
    correction = Correction(
        spark, stored, f"{target}/withdrawn", batch=f"faults in {sources.fingerprint()}"
    )
    if not correction.has_begun:
        stored.rebuild()
    correction.apply(find_faulty_rows(sources))
    return correction.changed_values()
