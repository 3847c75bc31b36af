"""Load a CSV extract of laboratory results into a typed table partitioned by status and panel."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.functions.aggregates import (
    as_columns,
    count,
    distinct_count,
    highest,
    lowest,
    with_filter,
    total,
)
from anchorline.functions.values import literal
from anchorline.sources.formats import read_options
from anchorline.sources.schemas import SOURCE_SCHEMAS, Schema, to_ddl, typed_columns
from anchorline.sources.stored import StoredTable, resolve_target_folder

LAB_SCHEMA = SOURCE_SCHEMAS["lab_results"]
_LOADED = "status = 'loaded'"
_REJECTED = "status = 'rejected'"


def read_extract(
    spark: SparkSession, location: str, schema: Schema, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema. Malformed records keep their original text in ``raw_record``."""
    reader = spark.read.schema(to_ddl({**schema, "raw_record": "string"})).options(
        **read_options("csv")
    )
    return reader.csv(
        location, lineSep=line_end, columnNameOfCorruptRecord="raw_record"
    )


def _panel_partition_value(panel_expr: str) -> str:
    """Build SQL that returns the panel name if it is a safe directory name on any file system, or else its hash."""
    return f"IF({panel_expr} RLIKE r'\\A[a-z][a-z0-9_]{{0,63}}\\z', {panel_expr}, 'x-' || sha2({panel_expr}, 256))"


def landing_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that holds the latest load.

    It is partitioned by status and panel, so a single write replaces both loaded and quarantined records.
    """
    schema = {**LAB_SCHEMA, **typed_columns("string", "raw_record status panel_folder")}
    return StoredTable(
        spark, f"{target}/lab_extract", schema, partition_by=["status", "panel_folder"]
    )


def read_loaded_panel(spark: SparkSession, target: str, panel: str) -> DataFrame:
    """Read the loaded rows of one panel, scanning only its partition."""
    partition_filter = (
        f"{_LOADED} AND panel_folder = {_panel_partition_value(literal(panel))}"
    )
    return (
        landing_table(spark, target).read().where(partition_filter).select(*LAB_SCHEMA)
    )


def read_quarantined_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the rejected records, including any fields that could be parsed."""
    return (
        landing_table(spark, target)
        .read()
        .where(_REJECTED)
        .select(*LAB_SCHEMA, "raw_record")
    )


def load_lab_extract(
    spark: SparkSession, extract: str, target: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Load an extract in a single pass, overwriting any previous load, and return summary statistics per panel.

    A record is quarantined in full if it has a malformed field or is missing its patient or panel.
    """
    is_valid = "raw_record IS NULL AND subject_id IS NOT NULL AND panel IS NOT NULL"
    records_df = read_extract(spark, extract, LAB_SCHEMA, line_end).selectExpr(
        "*",
        f"IF({is_valid}, 'loaded', 'rejected') AS status",
        f"{_panel_partition_value('panel')} AS panel_folder",
    )
    target = resolve_target_folder(spark, target, "load_lab_extract", extract)
    stored_df = landing_table(spark, target).replace(records_df)
    panel_stats = {
        "patient_count": distinct_count("subject_id"),
        "first_time": lowest("charttime"),
        "last_time": highest("charttime"),
        "comment_rows": count("comments"),
        "comment_chars": total("char_length(comments)", default=0),
    }
    row_counts = {
        "loaded_rows": count().where(_LOADED),
        "rejected_rows": count().where(_REJECTED),
    }
    return stored_df.groupBy("panel").agg(
        *as_columns(row_counts | with_filter(panel_stats, _LOADED))
    )
