"""Reconstruct ventilation timelines from charted episodes and procedures."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features.weaning import get_invasive_episodes
from anchorline.functions.aggregates import as_columns, count, exists_flag, lowest
from anchorline.functions.times import (
    DAY,
    HOUR,
    elapsed,
    micros_to_units,
    shift_time,
    time_bucket,
)
from anchorline.functions.values import flag, is_in
from anchorline.operators.assembly import attach_attributes
from anchorline.operators.episodes import (
    to_disjoint_intervals,
    episode_join,
    merge_episodes,
    sum_duration_micros,
)
from anchorline.operators.events import union_by_name
from anchorline.operators.ordered import rank_events, add_running_aggregates
from anchorline.operators.spans import followup_span
from anchorline.plans.airway import AIRWAY_PROCEDURES, INTUBATION
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import HORIZON, ID_COLUMNS
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import SourceFolder


@job
def ventilation_courses(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping and adjacent episodes into continuous courses per stay and ventilation status.

    The excess of ``charted_hours`` over ``course_hours`` is the overlap that the study's simple sums double-count.
    """
    group_cols = ["stay_id", "ventilation_status"]
    episodes = SourceFolder(spark, source)["ventilation_durations"].where(
        "ventilation_status IS NOT NULL"
    )
    return merge_episodes(episodes, group_cols, "starttime", "endtime").selectExpr(
        *group_cols,
        "starttime AS course_start",
        "endtime AS course_end",
        "episode_count",
        f"{elapsed('starttime', 'endtime', HOUR)} AS course_hours",
        f"{micros_to_units('charted_micros', HOUR)} AS charted_hours",
    )


@job
def intubation_spells(spark: SparkSession, source: str) -> DataFrame:
    """Group each admission's intubations into spells that end at the next extubation or tracheostomy."""
    procedure_aggs = {
        "intubated": exists_flag(f"itemid = {INTUBATION}"),
        "end_itemid": lowest("itemid").where(f"itemid <> {INTUBATION}"),
    }
    airway_events = (
        SourceFolder(spark, source)["procedureevents"]
        .where(is_in("itemid", AIRWAY_PROCEDURES))
        .groupBy("hadm_id", "starttime")
        .agg(*as_columns(procedure_aggs))
    )
    next_end_agg = {
        "ending": lowest("struct(starttime AS end_time, end_itemid)").where(
            "end_itemid IS NOT NULL"
        )
    }
    spells = (
        add_running_aggregates(
            airway_events,
            ["hadm_id"],
            ["starttime"],
            time_bucket("starttime", DAY),
            backward=next_end_agg,
            exclusive=True,
        )
        .where("intubated = 1")
        .groupBy("hadm_id", "ending.end_time", "ending.end_itemid")
        .agg(
            *as_columns(
                {"intubate_time": lowest("starttime"), "intubation_count": count()}
            )
        )
    )
    return rank_events(
        materialize(spells, "spells"), ["hadm_id"], "intubate_time", "spell_num"
    ).selectExpr(
        "hadm_id",
        "spell_num",
        "intubate_time",
        "intubation_count",
        "end_time",
        "end_itemid",
        f"{elapsed('intubate_time', 'end_time', HOUR)} AS spell_hours",
    )


@job
def ventilator_free_days(spark: SparkSession, source: str) -> DataFrame:
    """Compute days free of invasive ventilation in the 28 days after extubation, or 0 if the patient died by then.

    Includes ventilation in the extubation's own stay and in every stay of its admission. Overlaps are counted once.
    """
    anchors, tables = load_study_inputs(spark, source)
    stay_episodes = get_invasive_episodes(tables)
    admission_episodes = stay_episodes.join(tables["icustays"], "stay_id").select(
        "hadm_id", "starttime", "endtime"
    )
    horizon_end = shift_time(anchors.time, HORIZON)

    def clip_to_horizon(episodes: DataFrame, join_key: str) -> DataFrame:
        if anchors.crowd([join_key], HORIZON):
            # Hot keys have many overlapping episodes. Merge them first so each anchor joins only a few disjoint courses.
            episodes = materialize(
                merge_episodes(episodes, [join_key], "starttime", "endtime"), "courses"
            )
        span = followup_span(HORIZON, include_anchor=True)
        return episode_join(
            anchors, episodes, [join_key], "starttime", "endtime", span, mode="overlap"
        ).selectExpr(
            *ID_COLUMNS,
            f"greatest(starttime, {anchors.time}) AS starttime",
            f"least(endtime, {horizon_end}) AS endtime",
        )

    clipped = union_by_name(
        [
            clip_to_horizon(stay_episodes, "stay_id"),
            clip_to_horizon(admission_episodes, "hadm_id"),
        ]
    )
    ventilated_time = (
        to_disjoint_intervals(clipped, ID_COLUMNS, "starttime", "endtime")
        .groupBy(*ID_COLUMNS)
        .agg(*as_columns({"micros": sum_duration_micros("starttime", "endtime")}))
    )
    return (
        attach_attributes(
            anchors.rows.join(ventilated_time, ID_COLUMNS, "left"),
            tables["admissions"],
            "hadm_id",
            ["deathtime"],
        )
        .selectExpr(
            *ID_COLUMNS,
            f"{micros_to_units('coalesce(micros, 0)', DAY)} AS ventilated_days",
            f"{flag(f'deathtime <= {horizon_end}')} AS died",
        )
        .selectExpr(
            "*", f"IF(died = 1, 0D, {HORIZON.days} - ventilated_days) AS free_days"
        )
    )
