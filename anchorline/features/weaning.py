"""Weaning features over the full history before an anchor: breathing trials and ventilation duration."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import outcome_counts, with_filter
from anchorline.functions.times import HOUR
from anchorline.operators.anchors import Anchors
from anchorline.operators.episodes import add_episode_duration
from anchorline.operators.spans import history_span
from anchorline.operators.summaries import compute_recency_flags
from anchorline.plans.cohort import load_study_inputs
from anchorline.sources.dated import select_full_history_rows
from anchorline.sources.tables import Tables

TRIAL_COUNTS = outcome_counts(
    "success", passed="sbt_success_times", failed="sbt_failure_times"
)
TRIAL_PASS_WINDOWS = {"sbt_24h": 24 * HOUR, "sbt_12h": 12 * HOUR, "sbt_4h": 4 * HOUR}

_IS_TRIAL_WITH_OUTCOME = "kind = 'sbt' AND success IS NOT NULL"


def get_invasive_episodes(tables: Tables) -> DataFrame:
    """Return the stay ID, start time and end time of each invasive ventilation episode."""
    episodes = tables["ventilation_durations"].where(
        "ventilation_status = 'InvasiveVent'"
    )
    return episodes.select("stay_id", "starttime", "endtime")


def judged_trials(tables: Tables) -> DataFrame:
    """Return the spontaneous breathing trials that have a recorded outcome."""
    return (
        select_full_history_rows(tables, "stay_events")
        .where(_IS_TRIAL_WITH_OUTCOME)
        .select("stay_id", "charttime", "success")
    )


def trials_before(anchors: Anchors, tables: Tables) -> DataFrame:
    """Count the stay's passed and failed breathing trials before each anchor, and flag recent passes."""
    windows = {history_span(): with_filter(TRIAL_COUNTS, _IS_TRIAL_WITH_OUTCOME)}
    events = select_full_history_rows(tables, "stay_events")
    return compute_recency_flags(
        anchors,
        events,
        ["stay_id"],
        "charttime",
        "success",
        TRIAL_PASS_WINDOWS,
        windows,
        _IS_TRIAL_WITH_OUTCOME,
    )


def ventilation_before(anchors: Anchors, tables: Tables) -> DataFrame:
    """Sum the stay's charted hours of invasive ventilation up to each anchor. Overlaps are double-counted."""
    episodes = get_invasive_episodes(tables)
    return add_episode_duration(
        anchors, episodes, ["stay_id"], "starttime", "endtime", HOUR, "vent_duration"
    )


@job
def breathing_trials(spark: SparkSession, source: str) -> DataFrame:
    """Count passed and failed breathing trials before extubation, and flag a pass within 24, 12 and 4 hours."""
    return trials_before(*load_study_inputs(spark, source)).drop("extubate_time")


@job
def ventilation_hours(spark: SparkSession, source: str) -> DataFrame:
    """Sum the hours of invasive ventilation up to each extubation in the cohort."""
    return ventilation_before(*load_study_inputs(spark, source)).drop("extubate_time")
