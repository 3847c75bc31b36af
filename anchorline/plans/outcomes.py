"""Stage 3: compute the outcome labels for each included extubation.

Every ``time_to_*`` column is in days since extubation, rounded to four decimals, and is null if there was no event.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import (
    as_columns,
    lowest,
    build_merge_aggregates,
    with_filter,
)
from anchorline.functions.times import (
    DAY,
    HOUR,
    micros_to_units,
    micros_between,
    shift_time,
)
from anchorline.functions.values import any_of, flag, literal, is_in
from anchorline.operators.anchors import Anchors
from anchorline.operators.assembly import (
    assemble_features,
    attach_attributes,
    add_elapsed_time,
)
from anchorline.operators.episodes import sum_duration_micros
from anchorline.operators.spans import followup_span
from anchorline.operators.summaries import summarize
from anchorline.plans.airway import decode_airway, select_intubations
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import (
    ADMISSION_TABLE_OPTIONS,
    HIGH_FLOW,
    HORIZON,
    ID_COLUMNS,
    NONINVASIVE,
    Study,
)
from anchorline.sources.schemas import TIMESTAMP_TYPE, typed_columns
from anchorline.sources.stored import StoredTable
from anchorline.sources.tables import Tables

FAILURE_WINDOW = 48 * HOUR
FAILURE_TIME_COLUMNS = {
    "reintubation": "reintubate_time",
    "niv": "niv_time",
    "death": "deathtime",
}

OUTCOME_SCHEMA = {
    "deathtime": TIMESTAMP_TYPE,
    "time_to_death": "double",
    "dischtime": TIMESTAMP_TYPE,
    "time_to_disch": "double",
    "reintubate_time": TIMESTAMP_TYPE,
    "time_to_reintubation": "double",
    "niv_time": TIMESTAMP_TYPE,
    "niv_duration": "double",
    "time_to_niv": "double",
}
LABEL_SCHEMA = typed_columns("bigint", "hadm_id stay_id") | OUTCOME_SCHEMA

# Anchors are joined to intubations, support episodes and admissions.
_OUTCOME_JOIN_COUNT = 3


def occurred_within_expr(time_col: str, window: timedelta) -> str:
    """Return a SQL predicate that is true when ``time_col`` is in ``[extubate_time, extubate_time + window]``."""
    return followup_span(window, include_anchor=True).holds(time_col, "extubate_time")


def failed_within_expr(window: timedelta = FAILURE_WINDOW) -> str:
    """Return a 0/1 SQL flag for reintubation, non-invasive ventilation or death within ``window`` after extubation."""
    return flag(
        any_of(
            occurred_within_expr(time_col, window)
            for time_col in FAILURE_TIME_COLUMNS.values()
        )
    )


def with_follow_up(outcomes_df: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Add ``follow_up`` in microseconds and the ``reintubated`` event flag, keeping only rows with positive follow-up.

    Follow-up is censored at death, discharge or the horizon, unless reintubation occurs at the same time.
    """
    end_expr = f"least(reintubate_time, deathtime, dischtime, {shift_time('extubate_time', horizon)})"
    return outcomes_df.selectExpr(
        "*",
        f"{micros_between('extubate_time', end_expr)} AS follow_up",
        f"{flag(f'reintubate_time = {end_expr}')} AS reintubated",
    ).where("follow_up > 0")


def find_first_reintubation(
    anchors: Anchors, airway: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Find the first intubation in ``(T, T + horizon]`` for each anchor time ``T``, across the admission's stays."""
    windows = {followup_span(horizon): {"reintubate_time": lowest("intubate_time")}}
    reintubations_df = summarize(
        anchors, select_intubations(airway), ["hadm_id"], "intubate_time", windows
    )
    return add_elapsed_time(
        reintubations_df, anchors.time, {"time_to_reintubation": "reintubate_time"}, DAY
    )


def summarize_support_by_admission(
    anchors: Anchors, tables: Tables, statuses: Sequence[str]
) -> DataFrame:
    """Aggregate, per admission, the respiratory support that started at or after each anchor in the same stay.

    Returns the earliest start as ``support_time``, the earliest non-invasive ventilation start as ``niv_time``, and
    the total ``support_duration`` in days. Overlapping episodes are each counted in full. Admissions without support
    may have no row.
    """
    aggregates = {
        "support_time": lowest("starttime"),
        "niv_time": lowest("starttime").where(
            f"ventilation_status = {literal(NONINVASIVE)}"
        ),
        "micros": sum_duration_micros("starttime", "endtime"),
    }
    windows = {
        followup_span(include_anchor=True): with_filter(
            aggregates, is_in("ventilation_status", statuses)
        )
    }
    matched_anchors = replace(anchors, matched_only=True)
    return (
        summarize(
            matched_anchors,
            tables["ventilation_durations"],
            ["stay_id"],
            "starttime",
            windows,
        )
        .groupBy("hadm_id")
        .agg(*as_columns(build_merge_aggregates(aggregates)))
        .selectExpr(
            "hadm_id",
            "support_time",
            "niv_time",
            f"{micros_to_units('micros', DAY)} AS support_duration",
        )
    )


def with_noninvasive_support(
    df: DataFrame, anchors: Anchors, tables: Tables, study: Study = Study()
) -> DataFrame:
    """Add the start time of non-invasive support after the anchor, the days until then, and its duration in days."""
    support_df = summarize_support_by_admission(anchors, tables, study.support)
    columns = ["support_time AS niv_time", "support_duration AS niv_duration"]
    joined_df = attach_attributes(anchors.for_join(df), support_df, "hadm_id", columns)
    return add_elapsed_time(joined_df, anchors.time, {"time_to_niv": "niv_time"}, DAY)


def with_death_and_discharge(df: DataFrame, tables: Tables) -> DataFrame:
    """Add death and discharge times and the days until each, which are negative for times before the extubation."""
    joined_df = attach_attributes(
        df, tables["admissions"], "hadm_id", ["deathtime", "dischtime"]
    )
    return add_elapsed_time(
        joined_df,
        "extubate_time",
        {"time_to_death": "deathtime", "time_to_disch": "dischtime"},
        DAY,
    )


def outcomes_after(
    anchors: Anchors,
    tables: Tables,
    airway: DataFrame | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Return each anchor with its nine outcome columns. Pass ``airway`` to reuse already decoded airway events."""
    if airway is None:
        airway = decode_airway(tables["procedureevents"])
    anchors = anchors.shared_by(_OUTCOME_JOIN_COUNT)
    reintubations_df = find_first_reintubation(
        replace(anchors, matched_only=anchors.need_shuffle), airway, study.horizon
    )
    if anchors.need_shuffle:
        reintubations_df = assemble_features(
            [anchors.bucketed(), reintubations_df], anchors.columns
        )
    outcomes_df = with_noninvasive_support(reintubations_df, anchors, tables, study)
    return with_death_and_discharge(anchors.for_join(outcomes_df), tables).select(
        *anchors.columns, *OUTCOME_SCHEMA
    )


def label_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the stored outcome label table."""
    return StoredTable(
        spark, f"{target}/outcome_labels", LABEL_SCHEMA, **ADMISSION_TABLE_OPTIONS
    )


@job
def support_with_high_flow(
    spark: SparkSession, source: str, statuses: Sequence[str] = (NONINVASIVE, HIGH_FLOW)
) -> DataFrame:
    """Compute the non-invasive support outcome including high-flow oxygen, as a sensitivity analysis.

    ``high_flow_first`` flags the extubations whose outcome time changes under the broader definition.
    """
    anchors, tables = load_study_inputs(spark, source)
    joined_df = anchors.rows.join(
        summarize_support_by_admission(anchors, tables, statuses), "hadm_id", "left"
    )
    high_flow_first_expr = flag(
        "support_time IS NOT NULL AND NOT support_time <=> niv_time"
    )
    return add_elapsed_time(
        joined_df, anchors.time, {"time_to_support": "support_time"}, DAY
    ).selectExpr(
        *ID_COLUMNS,
        "support_time",
        "time_to_support",
        "support_duration",
        f"{high_flow_first_expr} AS high_flow_first",
    )
