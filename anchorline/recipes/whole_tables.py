"""Jobs that produce cleaned extracts and small reports from entire source tables."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features.bedside import VENTILATOR
from anchorline.features.fluids import TRANSFUSIONS
from anchorline.features.labs import IS_ARTERIAL_BLOOD_GAS, BLOOD_GAS
from anchorline.features.weaning import TRIAL_COUNTS, judged_trials
from anchorline.functions.aggregates import as_columns, build_pushdown_filter
from anchorline.functions.times import DAY, HOUR
from anchorline.functions.values import alias_expressions
from anchorline.operators.assembly import (
    attach_attributes,
    derive_ratios,
    add_elapsed_time,
    fill_defaults,
    coalesce_columns,
)
from anchorline.operators.events import (
    add_window_bounds,
    decode_codes,
    select_distinct_events,
    flag_exclusions,
    select_events,
    union_distinct,
)
from anchorline.operators.ordered import rank_events, get_top_per_group
from anchorline.plans.airway import INTUBATION, TRACHEOSTOMIES
from anchorline.plans.study import ID_COLUMNS, LOOKBACK
from anchorline.sources.schemas import COMORBIDITIES, TIMESTAMP_TYPE
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder, scan_table

_READING_KEY = ["subject_id", "charttime"]
_PRESSURE_SOURCE_COLUMNS = {
    pressure: [pressure, f"{pressure}_ni"] for pressure in ("mbp", "sbp", "dbp")
}


@job
def stay_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the length of each stay in hours, reading only the three required columns."""
    schema = {"stay_id": "bigint", "intime": TIMESTAMP_TYPE, "outtime": TIMESTAMP_TYPE}
    stays = scan_table(spark, SourceFolder(spark, source).location("icustays"), schema)
    return add_elapsed_time(stays, "intime", {"hours_in_unit": "outtime"}, HOUR)


@job
def admission_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the days from each admission to discharge and to death."""
    end_columns = {"days_to_discharge": "dischtime", "days_to_death": "deathtime"}
    return add_elapsed_time(
        SourceFolder(spark, source)["admissions"], "admittime", end_columns, DAY
    ).select("hadm_id", *end_columns)


@job
def numbered_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Rank each patient's admissions by time, to distinguish readmissions from first admissions."""
    admissions = SourceFolder(spark, source)["admissions"].select(
        "subject_id", "hadm_id", "admittime"
    )
    return rank_events(admissions, ["subject_id"], "admittime", "admission_num")


@job
def coded_comorbidities(spark: SparkSession, source: str) -> DataFrame:
    """Return each admission's comorbidity flags with nulls filled as 0. A missing Charlson index stays null."""
    flags = SourceFolder(spark, source)["admissions"].select(
        "hadm_id", *COMORBIDITIES, "charlson_comorbidity_index"
    )
    return fill_defaults(flags, dict.fromkeys(COMORBIDITIES, 0))


@job
def stay_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Return every stay with gender, age and admission type, to describe the cohort's source population."""
    tables = SourceFolder(spark, source)
    stays = attach_attributes(
        tables["icustays"].select(*ID_COLUMNS),
        tables["patients"],
        "subject_id",
        ["gender"],
    )
    return attach_attributes(
        stays, tables["admissions"], "hadm_id", ["age", "admission_type"]
    )


@job
def admission_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return the first positive weight of each stay, as a baseline before fluids affect it."""
    weights = (
        SourceFolder(spark, source)["weight_durations"]
        .where("weight > 0")
        .drop("endtime")
    )
    return get_top_per_group(weights, ["stay_id"], ["starttime", "weight"])


@job
def distinct_intubations(spark: SparkSession, source: str) -> DataFrame:
    """Return intubation events, deduplicated by IDs and start time."""
    procedures = SourceFolder(spark, source)["procedureevents"]
    return select_distinct_events(
        procedures,
        f"itemid = {INTUBATION}",
        [*ID_COLUMNS, "starttime AS intubate_time"],
    )


@job
def tracheostomies(spark: SparkSession, source: str) -> DataFrame:
    """Return the charted tracheostomies with their technique."""
    decoded_df = decode_codes(
        SourceFolder(spark, source)["procedureevents"],
        "itemid",
        TRACHEOSTOMIES,
        "technique",
    )
    return decoded_df.select(*ID_COLUMNS, "starttime", "technique")


@job
def screened_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return all ventilation episodes, flagging those with a null start, end or status, or a non-positive duration."""
    exclusion_rules = [
        "starttime IS NULL",
        "endtime IS NULL",
        "endtime <= starttime",
        "ventilation_status IS NULL",
    ]
    return flag_exclusions(
        SourceFolder(spark, source)["ventilation_durations"], exclusion_rules
    )


@job
def stored_trials(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the breathing trial results to a separate table, about 5% of the size of their source table."""
    schema = {"stay_id": "bigint", "charttime": TIMESTAMP_TYPE, "success": "int"}
    target = resolve_target_folder(spark, target, "stored_trials", source)
    table = StoredTable(spark, f"{target}/judged_trials", schema)
    return table.replace(judged_trials(SourceFolder(spark, source)))


@job
def trial_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return each breathing trial result with its four-hour lookback window bounds, for use as a trial cohort."""
    return add_window_bounds(
        judged_trials(SourceFolder(spark, source)), "charttime", LOOKBACK
    )


@job
def trial_results_by_stay(spark: SparkSession, source: str) -> DataFrame:
    """Count the passed and failed breathing trials of each stay that has any."""
    return (
        judged_trials(SourceFolder(spark, source))
        .groupBy("stay_id")
        .agg(*as_columns(TRIAL_COUNTS))
    )


@job
def transfusions_by_stay(spark: SparkSession, source: str) -> DataFrame:
    """Sum red cell, plasma and platelet volumes (mL) for each stay with a transfusion."""
    transfusions = SourceFolder(spark, source)["stay_events"].where(
        build_pushdown_filter(TRANSFUSIONS)
    )
    return transfusions.groupBy("stay_id").agg(*as_columns(TRANSFUSIONS))


@job
def arterial_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return all arterial blood gas samples, with the measures aliased to their feature matrix names."""
    measure_exprs = alias_expressions(
        {name: measure.value for name, measure in BLOOD_GAS.items()}
    )
    return select_events(
        SourceFolder(spark, source)["lab_results"],
        IS_ARTERIAL_BLOOD_GAS,
        [*_READING_KEY, *measure_exprs],
    )


@job
def plausible_ventilator_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return all ventilator readings as cleaned for the features, with only implausible tidal volumes set to null."""
    measure_exprs = alias_expressions(
        {name: measure.value for name, measure in VENTILATOR.items()}
    )
    return SourceFolder(spark, source)["ventilator_setting"].selectExpr(
        *_READING_KEY, *measure_exprs
    )


@job
def blood_pressure_readings(spark: SparkSession, source: str) -> DataFrame:
    """Return all blood pressure readings, using the arterial line value and falling back to the cuff value."""
    readings = coalesce_columns(
        SourceFolder(spark, source)["vital_signs"], _PRESSURE_SOURCE_COLUMNS
    )
    return readings.dropna(how="all", subset=list(_PRESSURE_SOURCE_COLUMNS)).select(
        *_READING_KEY, *_PRESSURE_SOURCE_COLUMNS
    )


@job
def shock_index_readings(spark: SparkSession, source: str) -> DataFrame:
    """Compute heart rate / systolic pressure, an early sign of circulatory failure, for every reading that has both."""
    readings = coalesce_columns(
        SourceFolder(spark, source)["vital_signs"], _PRESSURE_SOURCE_COLUMNS
    )
    shock_index_df = derive_ratios(readings, {"shock_index": ("heart_rate", "sbp")})
    return select_events(
        shock_index_df, "shock_index IS NOT NULL", [*_READING_KEY, "shock_index"]
    )


@job
def monitored_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct dates on which each patient has a bedside, ventilator or laboratory reading."""
    tables = SourceFolder(spark, source)
    chart_date_dfs = [
        select_events(
            tables[name],
            "charttime IS NOT NULL",
            ["subject_id", "CAST(charttime AS DATE) AS chart_date"],
        )
        for name in ("vital_signs", "ventilator_setting", "lab_results")
    ]
    return union_distinct(chart_date_dfs, ["subject_id", "chart_date"])
