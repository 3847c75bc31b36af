"""Jobs that compute individual feature blocks, to check or refresh one source without building the whole matrix."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features import baseline, bedside, drugs, fluids, labs
from anchorline.functions.aggregates import select_aggregates
from anchorline.operators.assembly import assemble_features
from anchorline.plans.airway import decode_airway
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import (
    find_first_reintubation,
    with_death_and_discharge,
    with_noninvasive_support,
)
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources.schemas import COMORBIDITIES


@job
def vital_signs(spark: SparkSession, source: str) -> DataFrame:
    """Average the seven monitored vital signs over the four hours before extubation."""
    return bedside.bedside_vitals(spark, source).drop("cvp", "gcs")


@job
def venous_pressure(spark: SparkSession, source: str) -> DataFrame:
    """Average the plausible central venous pressure readings over the four hours before extubation."""
    return bedside.bedside_vitals(spark, source).select(*ID_COLUMNS, "cvp")


@job
def coma_score(spark: SparkSession, source: str) -> DataFrame:
    """Compute the minimum coma score in the four hours before extubation."""
    return bedside.bedside_vitals(spark, source).select(*ID_COLUMNS, "gcs")


@job
def ventilator_settings(spark: SparkSession, source: str) -> DataFrame:
    """Average plateau pressure, tidal volume and PEEP over the four hours before extubation."""
    return bedside.ventilator_means(spark, source).select(
        *ID_COLUMNS, "plateau_pressure", "tidal_volume", "peep"
    )


@job
def ventilator_pressures(spark: SparkSession, source: str) -> DataFrame:
    """Average support, airway and maximal inspiratory pressures over the four hours before extubation."""
    return bedside.ventilator_means(spark, source).select(
        *ID_COLUMNS, "psv_level", "mean_airway_pressure", "mip"
    )


@job
def shallow_breathing_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute respiratory rate divided by tidal volume (breaths/min/L) in the four hours before extubation."""
    return bedside.respiratory_indices(spark, source).select(
        *ID_COLUMNS, *bedside.SHALLOW_BREATHING_INDEX
    )


@job
def oxygenation_indices(spark: SparkSession, source: str) -> DataFrame:
    """Compute SpO2/FiO2 and its ratio to respiratory rate (ROX index) in the four hours before extubation."""
    return bedside.respiratory_indices(spark, source).select(
        *ID_COLUMNS, *bedside.OXYGENATION_INDICES
    )


@job
def chemistry(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the full chemistry panel over the four hours before extubation, with no fallback to blood gas."""
    measures = labs.CHEMISTRY | labs.build_shared_means("chemistry")
    return labs.aggregate_labs_before(*load_study_inputs(spark, source), measures).drop(
        "extubate_time"
    )


@job
def blood_count(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the complete blood count over the four hours before extubation, with no fallback to blood gas."""
    measures = labs.BLOOD_COUNT | labs.build_shared_means("complete_blood_count")
    return labs.aggregate_labs_before(*load_study_inputs(spark, source), measures).drop(
        "extubate_time"
    )


@job
def coagulation(spark: SparkSession, source: str) -> DataFrame:
    """Average coagulation test results over the four hours before extubation."""
    return labs.aggregate_labs_before(
        *load_study_inputs(spark, source), labs.COAGULATION
    ).drop("extubate_time")


@job
def liver_enzymes(spark: SparkSession, source: str) -> DataFrame:
    """Average liver enzymes and bilirubin over the four hours before extubation."""
    return labs.aggregate_labs_before(
        *load_study_inputs(spark, source), labs.LIVER
    ).drop("extubate_time")


@job
def cardiac_marker(spark: SparkSession, source: str) -> DataFrame:
    """Average natriuretic peptide over the four hours before extubation."""
    return labs.aggregate_labs_before(
        *load_study_inputs(spark, source), labs.CARDIAC
    ).drop("extubate_time")


def _compute_fluid_feature(
    spark: SparkSession, source: str, feature_name: str
) -> DataFrame:
    return fluids.stay_events_before(
        *load_study_inputs(spark, source),
        select_aggregates(fluids.FLUIDS, feature_name)
    ).drop("extubate_time")


@job
def urine_output(spark: SparkSession, source: str) -> DataFrame:
    """Sum urine output (mL) in the 24 hours before extubation."""
    return _compute_fluid_feature(spark, source, "urine_output")


@job
def crystalloid_intake(spark: SparkSession, source: str) -> DataFrame:
    """Sum crystalloid bolus volumes (mL) in the 24 hours before extubation."""
    return _compute_fluid_feature(spark, source, "cry_amount")


@job
def colloid_intake(spark: SparkSession, source: str) -> DataFrame:
    """Sum colloid bolus volumes (mL) in the 24 hours before extubation."""
    return _compute_fluid_feature(spark, source, "col_amount")


@job
def heparin_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether a heparin infusion started or ended in the four hours before extubation."""
    return drugs.infusion_exposure(spark, source).drop("vaso_use")


@job
def vasoactive_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether a vasoactive infusion started or ended in the four hours before extubation."""
    return drugs.infusion_exposure(spark, source).drop("heparin_use")


@job
def comorbidities(spark: SparkSession, source: str) -> DataFrame:
    """Return the admission's comorbidity flags and Charlson index for each cohort extubation."""
    return baseline.baseline_attributes(spark, source).select(
        *ID_COLUMNS, *COMORBIDITIES, "charlson"
    )


@job
def demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return the age, gender, period, admission type and ethnicity for each cohort extubation."""
    return baseline.baseline_attributes(spark, source).select(
        *ID_COLUMNS, "age", *baseline.CATEGORICAL_ATTRIBUTES
    )


@job
def severity_score(spark: SparkSession, source: str) -> DataFrame:
    """Return the stay's SAPS II severity score for each cohort extubation."""
    return baseline.baseline_attributes(spark, source).select(*ID_COLUMNS, "sapsii")


@job
def observation_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return how many of the 24 hours before extubation the patient spent in the ICU."""
    return baseline.baseline_attributes(spark, source).select(*ID_COLUMNS, "io_time")


@job
def nearest_height(spark: SparkSession, source: str) -> DataFrame:
    """Return the height charted nearest each cohort extubation."""
    return baseline.height_near(*load_study_inputs(spark, source)).drop("extubate_time")


@job
def weight_at_anchor(spark: SparkSession, source: str) -> DataFrame:
    """Return every weight valid at each cohort extubation, or null if there is none."""
    anchors, tables = load_study_inputs(spark, source)
    weights = assemble_features(
        [anchors.rows, baseline.weights_at(anchors, tables)], anchors.columns
    )
    return weights.drop("extubate_time")


@job
def reintubation(spark: SparkSession, source: str) -> DataFrame:
    """Return the first intubation within 28 days after each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    return find_first_reintubation(
        anchors, decode_airway(tables["procedureevents"])
    ).drop("extubate_time")


@job
def noninvasive_support(spark: SparkSession, source: str) -> DataFrame:
    """Return the start and duration of non-invasive ventilation after each cohort extubation."""
    anchors, tables = load_study_inputs(spark, source)
    return with_noninvasive_support(anchors.rows, anchors, tables).drop("extubate_time")


@job
def death_and_discharge(spark: SparkSession, source: str) -> DataFrame:
    """Compute the time from each cohort extubation to death and to discharge."""
    anchors, tables = load_study_inputs(spark, source)
    return with_death_and_discharge(anchors.rows, tables).drop("extubate_time")
