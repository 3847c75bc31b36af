"""Stage 2: select the study's cohort of extubations.

Only an admission's first planned extubation is included, because a later one is already a consequence of failure.
Stays that tie for first are all kept. Minors are excluded, but patients of unknown age are not.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lag, lit

from anchorline.catalog import job
from anchorline.functions.values import flag, literal
from anchorline.operators.anchors import Anchors, split_anchors
from anchorline.operators.assembly import attach_attributes
from anchorline.operators.changes import AffectedKeys
from anchorline.operators.days import Days
from anchorline.operators.events import add_window_bounds, flag_exclusions
from anchorline.operators.ordered import get_earliest_events, rank_events
from anchorline.plans.airway import (
    PLANNED_EXTUBATION,
    decode_airway,
    select_planned_extubations,
)
from anchorline.plans.study import (
    ANCHOR_COLUMNS,
    ANCHOR_SCHEMA,
    ADMISSION_TABLE_OPTIONS,
    ID_COLUMNS,
    MIN_AGE,
    Study,
)
from anchorline.sources.schemas import SOURCE_SCHEMAS, TIMESTAMP_TYPE
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable
from anchorline.sources.tables import SourceFolder, Tables, LazyTables

COHORT_SCHEMA = ANCHOR_SCHEMA | {
    "age": "double",
    "ext_num": "bigint",
    "starttime": TIMESTAMP_TYPE,
    "endtime": TIMESTAMP_TYPE,
    "excluded": "int",
}


def _is_minor_expr(min_age: float) -> str:
    return f"age < {literal(min_age)}"


def build_cohort(
    extubations: DataFrame, admissions: DataFrame, study: Study = Study()
) -> DataFrame:
    """Rank distinct extubations within each admission, and flag those that the study excludes."""
    ranked = rank_events(extubations, ["hadm_id"], "extubate_time", "ext_num")
    with_age = attach_attributes(ranked, admissions, "hadm_id", ["age"])
    with_bounds = add_window_bounds(with_age, "extubate_time", study.lookback)
    return flag_exclusions(
        with_bounds, [_is_minor_expr(study.min_age), "ext_num > 1"]
    ).select(*COHORT_SCHEMA)


def select_included_extubations(
    extubations: DataFrame, admissions: DataFrame, min_age: float = MIN_AGE
) -> DataFrame:
    """Return the extubations that :func:`build_cohort` includes, without ranking the others."""
    minors = admissions.where(_is_minor_expr(min_age))
    first_extubations = get_earliest_events(extubations, ["hadm_id"], "extubate_time")
    return first_extubations.join(minors, "hadm_id", "left_anti").select(
        *extubations.columns
    )


def as_anchors(stored_extubations: DataFrame) -> Anchors:
    """Convert stored, distinct extubations to anchors that join to events by patient, admission or stay."""
    return split_anchors(
        stored_extubations,
        "extubate_time",
        [key for key in ID_COLUMNS if key in stored_extubations.columns],
    )


def get_cohort_anchors(stored_cohort: DataFrame) -> Anchors:
    """Return the included rows of a stored cohort as anchors."""
    return as_anchors(stored_cohort.where("excluded = 0").select(*ANCHOR_COLUMNS))


def build_included_anchors(tables: Tables, min_age: float = MIN_AGE) -> Anchors:
    """Build anchors for the included extubations directly from the source tables."""
    extubations = select_planned_extubations(decode_airway(tables["procedureevents"]))
    return as_anchors(
        materialize(
            select_included_extubations(extubations, tables["admissions"], min_age),
            "anchors",
        )
    )


def load_study_inputs(spark: SparkSession, source: str) -> tuple[Anchors, Tables]:
    """Load the two inputs of every feature block: a source folder's included extubations and its tables."""
    tables = SourceFolder(spark, source)
    return build_included_anchors(tables), tables


def prune_to_anchor_batch(anchors: Anchors, tables: Tables) -> tuple[Anchors, Tables]:
    """Prune a feature block's inputs to a batch of anchors: filter tables by its IDs and window scans by its days."""
    affected_keys = AffectedKeys(anchors.rows, ID_COLUMNS)

    def prune_table(name: str) -> DataFrame:
        df = tables[name]
        if name == "medications":
            antibiotics = affected_keys.narrow(
                df.where("drug = 'antibiotic'"), "subject_id"
            )
            return antibiotics.unionByName(
                affected_keys.narrow(df.where("drug <> 'antibiotic'"), "stay_id")
            )
        return affected_keys.narrow(
            df,
            (
                "hadm_id"
                if name == "procedureevents"
                else next(iter(SOURCE_SCHEMAS[name]))
            ),
        )

    return replace(anchors, days=Days.of(anchors.rows, anchors.time)), LazyTables(
        prune_table
    )


def cohort_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the stored cohort table."""
    return StoredTable(
        spark, f"{target}/extubation_cohort", COHORT_SCHEMA, **ADMISSION_TABLE_OPTIONS
    )


@job
def cohort(spark: SparkSession, source: str, study: Study = Study()) -> DataFrame:
    """Build the cohort for any lookback and minimum age, without storing it."""
    tables = SourceFolder(spark, source)
    return build_cohort(
        select_planned_extubations(decode_airway(tables["procedureevents"])),
        tables["admissions"],
        study,
    )


@job
def cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, admissions and patients left after each selection rule, for the study's flow chart."""
    tables = SourceFolder(spark, source)
    extubations = tables["procedureevents"].where(col("itemid") == PLANNED_EXTUBATION)
    first_times = extubations.groupBy("hadm_id").agg(
        F.min("starttime").alias("first_time")
    )
    last_step = f"IF(starttime > first_time, 2, 4 - {flag(_is_minor_expr(MIN_AGE))})"
    step_counts = (
        extubations.groupBy(*ID_COLUMNS, "starttime")
        .count()
        .join(
            attach_attributes(first_times, tables["admissions"], "hadm_id", ["age"]),
            "hadm_id",
        )
        .selectExpr("*", f"explode(sequence(1, {last_step})) AS step")
        .groupBy("step")
        .agg(
            expr("sum(IF(step = 1, count, 1)) AS row_count"),
            count_distinct("hadm_id").alias("admission_count"),
            count_distinct("subject_id").alias("patient_count"),
        )
    )
    steps = spark.sql(
        "VALUES (1, 'charted'), (2, 'distinct'), (3, 'first'), (4, 'included') AS steps(step, step_name)"
    )
    removed_count = lag("row_count").over(Window.orderBy("step")) - col("row_count")
    return (
        steps.join(step_counts, "step", "left")
        .fillna(0)
        .withColumn("removed", coalesce(removed_count, lit(0)))
    )
