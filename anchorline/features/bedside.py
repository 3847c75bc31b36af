"""Lookback aggregates of monitor and ventilator readings, and the respiratory indices derived from them.

Readings are joined on ``subject_id``, so those from the patient's other stays are included.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features.labs import BLOOD_GAS, aggregate_labs_before
from anchorline.functions.aggregates import Aggregates, lowest, mean, select_aggregates
from anchorline.functions.values import mask_range
from anchorline.operators.anchors import Anchors
from anchorline.operators.assembly import assemble_features, derive_ratios
from anchorline.operators.spans import lookback
from anchorline.operators.summaries import summarize
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import ID_COLUMNS, LOOKBACK
from anchorline.sources.tables import Tables

# A missing arterial pressure falls back to the cuff reading of the same row, before averaging.
VITALS = {
    "heart_rate": mean("heart_rate"),
    "resp_rate": mean("resp_rate"),
    "mbp": mean("coalesce(mbp, mbp_ni)"),
    "sbp": mean("coalesce(sbp, sbp_ni)"),
    "dbp": mean("coalesce(dbp, dbp_ni)"),
    "spo2": mean("spo2"),
    "temperature": mean("temperature"),
    "cvp": mean(mask_range("cvp", high=30, closed=False)),
    "gcs": lowest("gcs"),
}
VENTILATOR = {
    "plateau_pressure": mean("plateau_pressure"),
    "tidal_volume": mean(mask_range("tidal_volume_observed", 100, 1000)),
    "peep": mean("peep"),
    "psv_level": mean("psv_level"),
    "mean_airway_pressure": mean("mean_airway_pressure"),
    "mip": mean("mip"),
}
# These indices are ratios of means. The rapid shallow breathing index is in breaths/min/L. Despite its name,
# spo2fio2ratio uses the blood gas saturation. Neither oxygenation index converts percentages to fractions.
SHALLOW_BREATHING_INDEX = {"rsb": ("1000 * resp_rate", "tidal_volume")}
OXYGENATION_INDICES = {
    "spo2fio2ratio": ("so2", "fio2"),
    "rox_index": ("so2", "fio2", "resp_rate"),
}


def vitals_before(
    anchors: Anchors,
    tables: Tables,
    measures: Aggregates = VITALS,
    length: timedelta = LOOKBACK,
) -> DataFrame:
    """Aggregate the patient's vital signs over ``[T - length, T)`` for each anchor time ``T``."""
    return summarize(
        anchors,
        tables["vital_signs"],
        ["subject_id"],
        "charttime",
        {lookback(length): measures},
    )


def ventilator_before(
    anchors: Anchors,
    tables: Tables,
    measures: Aggregates = VENTILATOR,
    length: timedelta = LOOKBACK,
) -> DataFrame:
    """Aggregate the patient's ventilator readings over ``[T - length, T)`` for each anchor time ``T``."""
    return summarize(
        anchors,
        tables["ventilator_setting"],
        ["subject_id"],
        "charttime",
        {lookback(length): measures},
    )


def compute_respiratory_indices(anchors: Anchors, tables: Tables) -> DataFrame:
    """Compute the three respiratory indices, aggregating only the four means they require."""
    mean_dfs = [
        vitals_before(anchors, tables, select_aggregates(VITALS, "resp_rate")),
        ventilator_before(
            anchors, tables, select_aggregates(VENTILATOR, "tidal_volume")
        ),
        aggregate_labs_before(
            anchors, tables, select_aggregates(BLOOD_GAS, "so2", "fio2")
        ),
    ]
    indices = SHALLOW_BREATHING_INDEX | OXYGENATION_INDICES
    return derive_ratios(assemble_features(mean_dfs, anchors.columns), indices).select(
        *anchors.columns, *indices
    )


@job
def bedside_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean vital signs, mean central venous pressure and minimum GCS in the four hours before extubation."""
    return vitals_before(*load_study_inputs(spark, source)).select(*ID_COLUMNS, *VITALS)


@job
def ventilator_means(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean ventilator settings in the four hours before extubation, ignoring implausible tidal volumes."""
    return ventilator_before(*load_study_inputs(spark, source)).select(
        *ID_COLUMNS, *VENTILATOR
    )


@job
def respiratory_indices(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rapid shallow breathing index and two oxygenation indices in the four hours before extubation."""
    return compute_respiratory_indices(*load_study_inputs(spark, source)).drop(
        "extubate_time"
    )
