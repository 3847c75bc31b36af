"""Audit late-arriving data in the feature lookback windows."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import count, highest
from anchorline.functions.times import shift_time
from anchorline.operators.anchors import Anchors
from anchorline.operators.events import union_by_name
from anchorline.operators.valid_time import summarize_valid_intervals
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import FLUID_LOOKBACK, ID_COLUMNS, LOOKBACK
from anchorline.sources.tables import Tables

# The join key and lookback that the features use for each table.
AUDITED_TABLES = {
    "vital_signs": ("subject_id", LOOKBACK),
    "lab_results": ("subject_id", LOOKBACK),
    "ventilator_setting": ("subject_id", LOOKBACK),
    "stay_events": ("stay_id", FLUID_LOOKBACK),
}


def count_charting_delays(
    anchors: Anchors, tables: Tables, table_name: str
) -> DataFrame:
    """Count a table's rows in each anchor's window, split by whether they were recorded before the anchor time.

    A row is in the window of every anchor in ``(charttime, charttime + lookback]``. Its ``storetime`` splits that
    interval in two: the row is late for anchors at or before ``storetime``, and known for anchors after it.
    """
    join_key, lookback = AUDITED_TABLES[table_name]
    expiry_expr = shift_time("charttime", lookback)
    intervals = (
        tables[table_name]
        .where("charttime IS NOT NULL")
        .selectExpr(
            join_key,
            "storetime",
            f"""stack(2,
            FALSE, charttime, least(storetime, {expiry_expr}),
            TRUE, IF(storetime < charttime, charttime, storetime), {expiry_expr}
        ) AS (known, since, until)""",
        )
    )
    aggregates = {
        "window_rows": count(),
        "known_rows": count().where("known"),
        "late_rows": count("storetime").where("NOT known"),
        "undated_rows": count().where("storetime IS NULL"),
        "complete_time": highest("storetime"),
    }
    summary_df = summarize_valid_intervals(
        anchors, intervals, [join_key], "since", "until", aggregates, longest=lookback
    )
    return summary_df.selectExpr(
        *ID_COLUMNS, f"'{table_name}' AS table_name", *aggregates
    )


@job
def late_charting_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each pre-extubation window that were recorded too late for a real-time prediction."""
    anchors, tables = load_study_inputs(spark, source)
    return union_by_name(
        count_charting_delays(anchors, tables, name) for name in AUDITED_TABLES
    )
