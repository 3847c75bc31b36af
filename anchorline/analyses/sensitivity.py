"""Sensitivity analyses that recompute the study's features with alternative anchor times and windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from anchorline.catalog import job
from anchorline.features.bedside import (
    SHALLOW_BREATHING_INDEX,
    VENTILATOR,
    VITALS,
    vitals_before,
)
from anchorline.features.fluids import FLUIDS
from anchorline.features.weaning import get_invasive_episodes
from anchorline.functions.aggregates import (
    as_columns,
    count,
    deviation,
    exists_flag,
    highest,
    lowest,
    mean,
    select_aggregates,
)
from anchorline.functions.times import HOUR
from anchorline.functions.values import is_in
from anchorline.operators.assembly import (
    assemble_features,
    attach_attributes,
    derive_ratios,
)
from anchorline.operators.episodes import explode_to_time_grid
from anchorline.operators.events import unpivot_non_null, union_by_name
from anchorline.operators.ordered import rank_events
from anchorline.operators.spans import lookback
from anchorline.operators.summaries import (
    summarize,
    summarize_by_step,
    summarize_on_grid,
)
from anchorline.plans.airway import (
    PLANNED_EXTUBATION,
    UNPLANNED_EXTUBATIONS,
    decode_airway,
)
from anchorline.plans.cohort import as_anchors, load_study_inputs
from anchorline.plans.outcomes import (
    failed_within_expr,
    outcomes_after,
    find_first_reintubation,
)
from anchorline.plans.study import FLUID_LOOKBACK, ID_COLUMNS, LOOKBACK
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import SourceFolder

MONITORED_VITALS = select_aggregates(VITALS, "heart_rate", "resp_rate", "spo2")
MAIN_VITALS = MONITORED_VITALS | select_aggregates(VITALS, "gcs")


@job
def every_extubation_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return prior vital signs and the first subsequent reintubation for every extubation.

    Includes repeat and unplanned extubations, and patients of any age.
    """
    tables = SourceFolder(spark, source)
    extubations = (
        tables["procedureevents"]
        .where(is_in("itemid", [PLANNED_EXTUBATION, *UNPLANNED_EXTUBATIONS]))
        .groupBy(*ID_COLUMNS, col("starttime").alias("extubate_time"))
        .agg(
            *as_columns(
                {"unplanned": exists_flag(is_in("itemid", UNPLANNED_EXTUBATIONS))}
            )
        )
    )
    anchors = as_anchors(
        materialize(
            rank_events(extubations, ["hadm_id"], "extubate_time", "attempt"), "anchors"
        )
    )
    vitals = vitals_before(anchors, tables, MAIN_VITALS)
    reintubations = find_first_reintubation(
        anchors, decode_airway(tables["procedureevents"])
    )
    return assemble_features([vitals, reintubations], anchors.columns)


@job
def hourly_readiness_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute the main bedside features at each clock hour of invasive ventilation, independent of extubation."""
    tables = SourceFolder(spark, source)
    episodes = attach_attributes(
        get_invasive_episodes(tables), tables["icustays"], "stay_id", ["subject_id"]
    )
    hourly_grid = explode_to_time_grid(
        episodes, ["stay_id", "subject_id"], "starttime", "endtime", HOUR, "anchor_time"
    )
    readings = union_by_name([tables["vital_signs"], tables["ventilator_setting"]])
    patient_aggs = MAIN_VITALS | select_aggregates(VENTILATOR, "peep", "tidal_volume")
    stay_aggs = select_aggregates(FLUIDS, "urine_output")
    for events, join_key, lookback_length, aggregates in (
        (tables["stay_events"], "stay_id", FLUID_LOOKBACK, stay_aggs),
        (readings, "subject_id", LOOKBACK, patient_aggs),
    ):
        hourly_grid = summarize_on_grid(
            hourly_grid,
            "anchor_time",
            events,
            [join_key],
            "charttime",
            lookback_length,
            HOUR,
            aggregates,
        )
    features = derive_ratios(hourly_grid, SHALLOW_BREATHING_INDEX)
    return features.select(
        "stay_id", "anchor_time", "subject_id", *patient_aggs, "rsb", *stay_aggs
    )


@job
def lookback_sensitivity(
    spark: SparkSession, source: str, lookback_hours: Sequence[int] = (4, 12, 24)
) -> DataFrame:
    """Compare the count, mean, range and standard deviation of four vital signs across lookback windows."""
    anchors, tables = load_study_inputs(spark, source)
    value_exprs = {
        name: vital.value
        for name, vital in (MONITORED_VITALS | select_aggregates(VITALS, "mbp")).items()
    }
    agg_funcs = {
        "readings": count,
        "mean_value": mean,
        "min_value": lowest,
        "max_value": highest,
        "sd_value": deviation,
    }
    windows, stack_rows = {}, []
    for hours in lookback_hours:
        for measure, value_expr in value_exprs.items():
            aggregates = {
                f"{measure}_{name}_{hours}": agg_func(value_expr)
                for name, agg_func in agg_funcs.items()
            }
            windows.setdefault(lookback(hours * HOUR), {}).update(aggregates)
            stack_rows.append(f"{hours}, '{measure}', {', '.join(aggregates)}")
    return summarize(
        anchors, tables["vital_signs"], ["subject_id"], "charttime", windows
    ).selectExpr(
        *ID_COLUMNS,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (lookback_hours, measure, {', '.join(agg_funcs)})",
    )


@job
def extubation_trajectories(spark: SparkSession, source: str) -> DataFrame:
    """Compute hourly mean vital signs from 24 hours before extubation to 48 hours after, by failure status.

    Readings are averaged per extubation first, so each extubation has equal weight regardless of charting frequency.
    """
    anchors, tables = load_study_inputs(spark, source)
    hourly_vitals = summarize_by_step(
        anchors,
        tables["vital_signs"],
        ["subject_id"],
        "charttime",
        HOUR,
        range(-24, 48),
        MONITORED_VITALS,
        "hour_offset",
    )
    labels = outcomes_after(anchors, tables).selectExpr(
        *ID_COLUMNS, f"{failed_within_expr()} AS failed"
    )
    return (
        unpivot_non_null(
            hourly_vitals.join(labels, ID_COLUMNS),
            ["failed", "hour_offset"],
            list(MONITORED_VITALS),
            "measure",
            "value",
        )
        .groupBy("failed", "hour_offset", "measure")
        .agg(F.count("*").alias("anchor_count"), avg("value").alias("mean_value"))
    )
