"""Validate keys, timestamps and intervals in the source tables without modifying them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.catalog import job
from anchorline.functions.aggregates import as_columns, count, total
from anchorline.functions.times import HOUR, micros_to_units
from anchorline.functions.values import any_of, literal, value_if
from anchorline.operators.assembly import attach_attributes, add_missing_groups
from anchorline.operators.episodes import compute_overlap_stats
from anchorline.operators.events import union_by_name
from anchorline.plans.airway import PLANNED_EXTUBATION
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources.schemas import SOURCE_SCHEMAS, typed_columns
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder, Tables

PARENT_TABLES = {
    "subject_id": "patients",
    "hadm_id": "admissions",
    "stay_id": "icustays",
}
EVENT_TIME_COLUMNS = ("charttime", "starttime")
INTERVAL_COLUMNS = {
    "starttime": "endtime",
    "admittime": "dischtime",
    "intime": "outtime",
}
VALID_TIME_TABLES = ("sofa", "weight_durations")

COUNT_COLUMNS = (
    "row_count",
    "repeated_rows",
    "orphan_rows",
    "untimed_rows",
    "reversed_rows",
)
VALIDATION_SCHEMA = {"table_name": "string"} | typed_columns("bigint", COUNT_COLUMNS)


def is_missing_time_expr(columns: Collection[str]) -> str:
    """Return a SQL predicate that is true when any event time column in ``columns`` is null."""
    return any_of(
        f"{time_col} IS NULL" for time_col in EVENT_TIME_COLUMNS if time_col in columns
    )


def is_reversed_expr(columns: Collection[str]) -> str:
    """Return a SQL predicate that is true when any interval in ``columns`` ends before it starts."""
    return any_of(
        f"{end_col} < {start_col}"
        for start_col, end_col in INTERVAL_COLUMNS.items()
        if end_col in columns
    )


def count_faults_by_id(tables: Tables, table_name: str) -> DataFrame:
    """Count a table's rows and faults for each combination of its foreign keys.

    Rows are aggregated before the joins to the parent tables, so a hot key is not looked up for every row.
    """
    columns = list(SOURCE_SCHEMAS[table_name])
    foreign_keys = [
        key
        for key, parent_table in PARENT_TABLES.items()
        if key in columns and parent_table != table_name
    ]
    row_count = total("copies")
    aggregates = {
        "row_count": row_count,
        "repeated_rows": total("copies - 1"),
        "untimed_rows": row_count.where(is_missing_time_expr(columns)),
        "reversed_rows": row_count.where(is_reversed_expr(columns)),
    }
    distinct_df = tables[table_name].groupBy(*columns).agg(F.count("*").alias("copies"))
    fault_counts = distinct_df.groupBy(*foreign_keys).agg(*as_columns(aggregates))
    for key in foreign_keys:
        fault_counts = fault_counts.join(
            tables[PARENT_TABLES[key]].selectExpr(key, f"TRUE AS known_{key}"),
            key,
            "left",
        )
    orphan_count_expr = value_if(
        any_of(f"{key} IS NOT NULL AND known_{key} IS NULL" for key in foreign_keys),
        "row_count",
    )
    return fault_counts.selectExpr(
        f"'{table_name}' AS table_name",
        *foreign_keys,
        *aggregates,
        f"{orphan_count_expr} AS orphan_rows",
    )


@job
def source_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate each table's schema, then write its counts of duplicates, orphans, null times and reversed intervals."""
    tables = SourceFolder(spark, source)
    tables.check()
    fault_counts = union_by_name(
        count_faults_by_id(tables, name) for name in SOURCE_SCHEMAS
    )
    totals = fault_counts.groupBy("table_name").agg(
        *as_columns({column: total(column) for column in COUNT_COLUMNS})
    )
    target = resolve_target_folder(spark, target, "source_validation", source)
    table = StoredTable(spark, f"{target}/source_validation", VALIDATION_SCHEMA)
    return table.replace(
        add_missing_groups(totals, "table_name", SOURCE_SCHEMAS, zero=COUNT_COLUMNS)
    )


@job
def procedure_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find procedure ID combinations that violate the patient, admission and stay hierarchy, one row per violation.

    The study joins on all three keys, so such a procedure can get its features from more than one patient.
    """
    tables = SourceFolder(spark, source)
    aggregates = {
        "procedure_rows": count(),
        "extubation_rows": count().where(f"itemid = {PLANNED_EXTUBATION}"),
    }
    keys_df = (
        tables["procedureevents"].groupBy(*ID_COLUMNS).agg(*as_columns(aggregates))
    )
    keys_df = attach_attributes(
        keys_df, tables["patients"], "subject_id", ["subject_id AS patient"]
    )
    keys_df = attach_attributes(
        keys_df, tables["admissions"], "hadm_id", ["subject_id AS admitted"]
    )
    keys_df = attach_attributes(
        keys_df,
        tables["icustays"],
        "stay_id",
        ["subject_id AS staying", "hadm_id AS stay_in"],
    )
    problem_conditions = {
        "unknown_patient": "patient IS NULL",
        "unknown_admission": "admitted IS NULL",
        "unknown_stay": "staying IS NULL",
        "wrong_admission": "stay_in <> hadm_id",
        "wrong_patient": "staying <> subject_id OR admitted <> subject_id",
    }
    problems_sql = ", ".join(
        value_if(condition, literal(problem))
        for problem, condition in problem_conditions.items()
    )
    return keys_df.selectExpr(
        *ID_COLUMNS, f"explode(array({problems_sql})) AS problem", *aggregates
    ).where("problem IS NOT NULL")


@job
def valid_time_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find stays with overlapping SOFA score or weight intervals, which cause join fan-out in the feature matrix."""
    tables = SourceFolder(spark, source)
    intervals = union_by_name(
        tables[name].selectExpr(
            f"{table_number} AS table_number", "stay_id", "starttime", "endtime"
        )
        for table_number, name in enumerate(VALID_TIME_TABLES, 1)
    )
    return (
        compute_overlap_stats(
            intervals, ["table_number", "stay_id"], "starttime", "endtime"
        )
        .where("overlapping_pairs > 0")
        .selectExpr(
            f"elt(table_number, {', '.join(map(literal, VALID_TIME_TABLES))}) AS table_name",
            "stay_id",
            "interval_count",
            "overlapping_pairs",
            "max_depth",
            f"{micros_to_units('overlap_micros', HOUR)} AS overlap_hours",
        )
    )
