"""Jobs that list the source rows behind the features for chart review, or compute features not in the matrix."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features.bedside import VITALS
from anchorline.features.drugs import ANTIBIOTICS, INFUSIONS, VASOACTIVE_DRUGS
from anchorline.features.fluids import FLUIDS
from anchorline.features.labs import IS_ARTERIAL_BLOOD_GAS
from anchorline.features.weaning import judged_trials
from anchorline.functions.aggregates import (
    count,
    distinct_count,
    exists_flag,
    highest,
    lowest,
    select_aggregates,
    build_pushdown_filter,
)
from anchorline.functions.times import DAY, HOUR
from anchorline.functions.values import is_in
from anchorline.models.bedside import compute_model_inputs
from anchorline.operators.asof import nearest_join
from anchorline.operators.episodes import (
    to_disjoint_intervals,
    add_episode_duration,
    episode_join,
)
from anchorline.operators.joins import followup_join, lookback_join
from anchorline.operators.spans import followup_span, history_span, lookback
from anchorline.operators.summaries import (
    history_join,
    compute_recency_flags,
    summarize,
)
from anchorline.operators.sweep import Windows
from anchorline.operators.valid_time import valid_at_join
from anchorline.plans.airway import TRACHEOSTOMIES, decode_airway
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import FAILURE_WINDOW
from anchorline.plans.study import HORIZON, LOOKBACK
from anchorline.sources.dated import PARTITION_COLUMN_EXPRS

_STAY_EPISODE_COLUMNS = (["stay_id"], "starttime", "endtime")


@job
def readings_before_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return all bedside readings in the four hours before each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    joined_df = lookback_join(
        anchors, tables["vital_signs"], ["subject_id"], "charttime", LOOKBACK
    )
    return joined_df.drop(*PARTITION_COLUMN_EXPRS)


@job
def trials_before_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the stay's breathing trial results before each cohort extubation: count, first time and latest trial."""
    anchors, tables = load_study_inputs(spark, source)
    aggregates = {
        "trials": count(),
        "first_trial_time": lowest("charttime"),
        "last": highest("struct(charttime, success)"),
    }
    return history_join(
        anchors, judged_trials(tables), ["stay_id"], "charttime", aggregates
    ).selectExpr(
        "* EXCEPT (last)",
        "last.charttime AS last_trial_time",
        "last.success AS last_success",
    )


@job
def airway_events_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return the admission's airway procedures in the 28 days after each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    events = decode_airway(tables["procedureevents"]).select(
        "hadm_id", "charttime", "procedure"
    )
    return followup_join(anchors, events, ["hadm_id"], "charttime", HORIZON)


@job
def infusions_before_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return heparin and vasoactive infusions that started or ended in the four hours before each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    infusions = (
        tables["medications"]
        .where(build_pushdown_filter(INFUSIONS))
        .select("stay_id", "drug", "starttime", "endtime")
    )
    return episode_join(anchors, infusions, *_STAY_EPISODE_COLUMNS, lookback(LOOKBACK))


@job
def support_at_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return the ventilation episodes active at each cohort extubation. Only invasive ventilation is expected."""
    anchors, tables = load_study_inputs(spark, source)
    return valid_at_join(
        anchors, tables["ventilation_durations"], *_STAY_EPISODE_COLUMNS
    )


@job
def nearest_coma_score(spark: SparkSession, source: str) -> DataFrame:
    """Return the coma score charted nearest each cohort extubation, as a fallback when the four-hour window has none."""
    anchors, tables = load_study_inputs(spark, source)
    return nearest_join(
        anchors,
        tables["vital_signs"].where("gcs IS NOT NULL"),
        ["subject_id"],
        "charttime",
        ["gcs"],
    )


@job
def bedside_model_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Compute the eight input features of the bedside models for each cohort extubation."""
    return compute_model_inputs(*load_study_inputs(spark, source))


@job
def recent_dialysis(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether dialysis was active in the seven days, three days and four hours before each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    dialysis_events = tables["stay_events"].where("kind = 'crrt' AND system_active = 1")
    lookbacks = {"crrt_7d": 7 * DAY, "crrt_3d": 3 * DAY, "crrt_4h": 4 * HOUR}
    return compute_recency_flags(
        anchors, dialysis_events, ["stay_id"], "charttime", "system_active", lookbacks
    )


@job
def vasoactive_hours(spark: SparkSession, source: str) -> DataFrame:
    """Compute the hours spent on at least one vasoactive drug up to each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    disjoint_intervals = to_disjoint_intervals(
        tables["medications"].where(is_in("drug", VASOACTIVE_DRUGS)),
        *_STAY_EPISODE_COLUMNS
    )
    return add_episode_duration(
        anchors, disjoint_intervals, *_STAY_EPISODE_COLUMNS, HOUR, "vasoactive_hours"
    )


def _summarize_source_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    join_key: str,
    time_col: str,
    windows: Windows,
) -> DataFrame:
    anchors, tables = load_study_inputs(spark, source)
    return summarize(anchors, tables[table_name], [join_key], time_col, windows)


@job
def vitals_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean vital signs in the four hours after extubation."""
    aggregates = select_aggregates(VITALS, "heart_rate", "resp_rate", "mbp", "spo2")
    return _summarize_source_table(
        spark,
        source,
        "vital_signs",
        "subject_id",
        "charttime",
        {followup_span(LOOKBACK): aggregates},
    )


@job
def lowest_readings_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the minimum oxygen saturation and coma score in the 48 hours after extubation."""
    aggregates = {"spo2": lowest("spo2"), "gcs": lowest("gcs")}
    return _summarize_source_table(
        spark,
        source,
        "vital_signs",
        "subject_id",
        "charttime",
        {followup_span(FAILURE_WINDOW): aggregates},
    )


@job
def fluids_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Sum urine, colloid and crystalloid volumes (mL) in the 24 hours after extubation."""
    return _summarize_source_table(
        spark,
        source,
        "stay_events",
        "stay_id",
        "charttime",
        {followup_span(DAY): FLUIDS},
    )


@job
def first_gas_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return the time of the first arterial blood gas in the 48 hours after extubation."""
    aggregates = {"gas_time": lowest("charttime").where(IS_ARTERIAL_BLOOD_GAS)}
    return _summarize_source_table(
        spark,
        source,
        "lab_results",
        "subject_id",
        "charttime",
        {followup_span(FAILURE_WINDOW): aggregates},
    )


@job
def tracheostomy_after_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether a tracheostomy followed within 28 days, which indicates late extubation failure."""
    aggregates = {"tracheostomy": exists_flag(is_in("itemid", TRACHEOSTOMIES))}
    return _summarize_source_table(
        spark,
        source,
        "procedureevents",
        "hadm_id",
        "starttime",
        {followup_span(HORIZON): aggregates},
    )


@job
def panels_before_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct laboratory panels run in the 24 hours before extubation, as a proxy for clinical concern."""
    aggregates = {"panel_count": distinct_count("panel")}
    return _summarize_source_table(
        spark,
        source,
        "lab_results",
        "subject_id",
        "charttime",
        {lookback(DAY): aggregates},
    )


@job
def antibiotic_history(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether the patient was started on linezolid or vancomycin at any time before extubation."""
    aggregates = select_aggregates(ANTIBIOTICS, "linezolid", "vancomycin")
    return _summarize_source_table(
        spark,
        source,
        "medications",
        "subject_id",
        "starttime",
        {history_span(): aggregates},
    )
