"""Drug exposure features for the lookback window before an anchor.

The study counts an episode if it started or ended in the window. An episode that spans the entire window is not
counted; :func:`drug_exposure_overlap` measures the exposure that this rule misses.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import (
    Aggregates,
    distinct_count,
    exists_flag,
    highest,
    keyword_flags,
    with_filter,
)
from anchorline.functions.times import HOUR, micros_to_units, shift_time
from anchorline.functions.values import flag, is_in
from anchorline.operators.anchors import Anchors
from anchorline.operators.episodes import (
    to_disjoint_intervals,
    to_duration_steps,
    endpoints,
    build_cumulative_duration,
)
from anchorline.operators.events import select_distinct_events, union_by_name
from anchorline.operators.sieve import prefilter_intervals
from anchorline.operators.spans import history_span, lookback
from anchorline.operators.summaries import summarize
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import LOOKBACK
from anchorline.sources.tables import SourceFolder, Tables

VASOACTIVE_DRUGS = (
    "dobutamine",
    "dopamine",
    "epinephrine",
    "norepinephrine",
    "phenylephrine",
    "vasopressin",
)
IS_ANTIBIOTIC = "drug = 'antibiotic'"

INFUSIONS = {
    "heparin_use": exists_flag("drug = 'heparin'"),
    "vaso_use": exists_flag(is_in("drug", VASOACTIVE_DRUGS)),
}
ANTIBIOTICS = with_filter(
    {"antibiotic_types": distinct_count("antibiotic")}
    | keyword_flags(
        "antibiotic", {"linezolid": "linezolid", "vancomycin": "vancomycin"}
    ),
    IS_ANTIBIOTIC,
)


def _aggregate_by_episode_bounds(
    anchors: Anchors,
    tables: Tables,
    join_key: str,
    length: timedelta,
    measures: Aggregates,
) -> DataFrame:
    episodes = prefilter_intervals(
        anchors, tables["medications"], "starttime", lookback(length)
    )
    endpoint_events = endpoints(episodes, "starttime", "endtime", "bound")
    return summarize(
        anchors, endpoint_events, [join_key], "bound", {lookback(length): measures}
    )


def infusions_before(
    anchors: Anchors, tables: Tables, length: timedelta = LOOKBACK
) -> DataFrame:
    """Flag the stay's heparin and vasoactive infusions that started or ended in ``[T - length, T)``."""
    return _aggregate_by_episode_bounds(anchors, tables, "stay_id", length, INFUSIONS)


def antibiotics_before(
    anchors: Anchors, tables: Tables, length: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate antibiotics started or stopped in ``[T - length, T)``, by patient because ward orders have no stay."""
    return _aggregate_by_episode_bounds(
        anchors, tables, "subject_id", length, ANTIBIOTICS
    )


@job
def infusion_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Flag heparin and vasoactive infusions that started or ended in the four hours before extubation."""
    return infusions_before(*load_study_inputs(spark, source)).drop("extubate_time")


@job
def antibiotic_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Count antibiotics started or stopped in the four hours before extubation, and flag linezolid and vancomycin."""
    return antibiotics_before(*load_study_inputs(spark, source)).drop("extubate_time")


@job
def vasoactive_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct intervals in which a stay received any of the six vasoactive drugs."""
    medications = SourceFolder(spark, source)["medications"]
    return select_distinct_events(
        medications,
        is_in("drug", VASOACTIVE_DRUGS),
        ["stay_id", "starttime", "endtime"],
    )


def compute_drug_exposure(
    anchors: Anchors, episodes: DataFrame, join_key: str, length: timedelta = LOOKBACK
) -> DataFrame:
    """Return one row per anchor and drug with exposure in ``[T - length, T)`` under the endpoint or overlap rule.

    ``covered_hours`` is the drug's cumulative duration at the window end minus that at the window start.
    """
    interval_args = ([join_key, "drug"], "starttime", "endtime")
    duration_steps = to_duration_steps(
        to_disjoint_intervals(episodes, *interval_args), *interval_args
    )
    events = union_by_name(
        [endpoints(episodes, "starttime", "endtime", "step_time"), duration_steps]
    )

    window_start = shift_time(anchors.time, -length)
    start_aggregates, duration_at_start = build_cumulative_duration(
        "opening", window_start
    )
    anchor_aggregates, duration_at_anchor = build_cumulative_duration(
        "anchor", anchors.time
    )
    windows = {
        history_span(until=-length): start_aggregates,
        history_span(): anchor_aggregates
        | {
            "last_bound": highest("step_time").where("step IS NULL"),
            "reach": highest("endtime").where("step_time = starttime"),
        },
    }
    covered_micros = (
        f"coalesce({duration_at_anchor}, 0) - coalesce({duration_at_start}, 0)"
    )
    return (
        summarize(anchors, events, [join_key], "step_time", windows, by=["drug"])
        .selectExpr(
            *anchors.columns,
            "drug",
            f"{flag(f'last_bound >= {window_start}')} AS endpoint_use",
            f"{flag(f'reach >= {window_start}')} AS overlap_use",
            f"{micros_to_units(covered_micros, HOUR)} AS covered_hours",
        )
        .where("endpoint_use = 1 OR overlap_use = 1")
    )


@job
def drug_exposure_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute each drug's exposure before extubation by the endpoint rule, by interval overlap, and in hours."""
    anchors, tables = load_study_inputs(spark, source)
    antibiotics = compute_drug_exposure(
        anchors, tables["medications"].where(IS_ANTIBIOTIC), "subject_id"
    )
    infusions = compute_drug_exposure(
        anchors, tables["medications"].where(f"NOT {IS_ANTIBIOTIC}"), "stay_id"
    )
    return union_by_name([antibiotics, infusions]).drop("extubate_time")
