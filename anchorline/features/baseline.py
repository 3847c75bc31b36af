"""Baseline patient features: demographics, comorbidities, body size and severity of illness."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import highest
from anchorline.functions.times import MAX_TIMESTAMP, HOUR
from anchorline.operators.anchors import Anchors
from anchorline.operators.asof import nearest_join
from anchorline.operators.assembly import (
    assemble_features,
    attach_attributes,
    derive_ratios,
    add_elapsed_time,
    fill_defaults,
)
from anchorline.operators.valid_time import summarize_valid_intervals, valid_at_join
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import FLUID_LOOKBACK, ID_COLUMNS
from anchorline.sources.dated import select_full_history_rows
from anchorline.sources.schemas import COMORBIDITIES, ORGAN_SCORES
from anchorline.sources.tables import Tables

CATEGORICAL_ATTRIBUTES = ("gender", "anchor_year_group", "admission_type", "ethnicity")
ATTRIBUTES = (
    *COMORBIDITIES,
    "charlson",
    "age",
    *CATEGORICAL_ATTRIBUTES,
    "sapsii",
    "io_time",
)
BODY_MASS_INDEX = {"bmi": ("weight", "pow(height / 100, 2)")}
ORGAN_SCORE_DEFAULTS = dict.fromkeys(ORGAN_SCORES, 0)

_STAY_INTERVAL_COLUMNS = (["stay_id"], "starttime", "endtime")


def attributes_of(anchors: Anchors, tables: Tables) -> DataFrame:
    """Join admission, patient and stay attributes to each anchor.

    ``io_time`` is the hours from ICU admission to the anchor, capped at the 24-hour fluid lookback. It defaults to
    24 when ``intime`` is null.
    """
    admission_cols = [
        *COMORBIDITIES,
        "charlson_comorbidity_index AS charlson",
        "age",
        "admission_type",
        "ethnicity",
    ]
    df = attach_attributes(
        anchors.for_join(anchors.rows),
        tables["icustays"],
        "stay_id",
        ["sapsii", "intime"],
    )
    df = attach_attributes(
        anchors.for_join(df),
        tables["patients"],
        "subject_id",
        ["gender", "anchor_year_group"],
    )
    df = attach_attributes(
        anchors.for_join(df), tables["admissions"], "hadm_id", admission_cols
    )
    with_io_time = add_elapsed_time(
        df, "intime", {"io_time": anchors.time}, HOUR, cap=FLUID_LOOKBACK / HOUR
    )
    return with_io_time.selectExpr(*anchors.columns, *ATTRIBUTES)


def in_subgroups(cases: DataFrame) -> DataFrame:
    """Expand each case into (``dimension``, ``category``) rows: one for ``all`` and one per categorical attribute."""
    stack_rows = [
        "'all', 'all'",
        *(
            f"'{name}', coalesce({name}, '(missing)')"
            for name in CATEGORICAL_ATTRIBUTES
        ),
    ]
    return cases.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (dimension, category)",
    )


def height_near(anchors: Anchors, tables: Tables) -> DataFrame:
    """Return the patient's height nearest in time to each anchor. Heights with a null timestamp are a fallback only."""
    heights = select_full_history_rows(tables, "vital_signs")
    timestamped = heights.selectExpr(
        "subject_id", f"coalesce(charttime, {MAX_TIMESTAMP}) AS charttime", "height"
    )
    return nearest_join(
        anchors, timestamped, ["subject_id"], "charttime", ["height"]
    ).drop("charttime")


def weights_at(anchors: Anchors, tables: Tables) -> DataFrame:
    """Return one row per weight valid at each anchor. An anchor may have no rows, or several if intervals overlap."""
    return valid_at_join(
        anchors, tables["weight_durations"], *_STAY_INTERVAL_COLUMNS
    ).select(*anchors.columns, "weight")


def organ_scores_at(anchors: Anchors, tables: Tables) -> DataFrame:
    """Return one row per set of organ failure scores valid at each anchor. An anchor may have zero or more rows."""
    return valid_at_join(anchors, tables["sofa"], *_STAY_INTERVAL_COLUMNS).select(
        *anchors.columns, *ORGAN_SCORES
    )


def highest_weight_at(anchors: Anchors, tables: Tables) -> DataFrame:
    """Return exactly one row per anchor, with the maximum weight valid at the anchor time."""
    return summarize_valid_intervals(
        anchors,
        tables["weight_durations"],
        *_STAY_INTERVAL_COLUMNS,
        {"weight": highest("weight")},
    )


def highest_organ_scores_at(anchors: Anchors, tables: Tables) -> DataFrame:
    """Return exactly one row per anchor, with the maximum of each organ failure score valid at the anchor time."""
    score_aggs = {
        score: highest(f"coalesce({score}, {default})")
        for score, default in ORGAN_SCORE_DEFAULTS.items()
    }
    return summarize_valid_intervals(
        anchors, tables["sofa"], *_STAY_INTERVAL_COLUMNS, score_aggs
    )


@job
def baseline_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return comorbidities, demographics, severity score and observed hours for each included extubation."""
    return attributes_of(*load_study_inputs(spark, source)).select(
        *ID_COLUMNS, *ATTRIBUTES
    )


@job
def body_mass_index(spark: SparkSession, source: str) -> DataFrame:
    """Return weight, height and BMI at each included extubation. Overlapping weight intervals yield multiple rows."""
    anchors, tables = load_study_inputs(spark, source)
    measurements = assemble_features(
        [height_near(anchors, tables), weights_at(anchors, tables)], anchors.columns
    )
    return derive_ratios(measurements, BODY_MASS_INDEX).select(
        *ID_COLUMNS, "weight", "height", "bmi"
    )


@job
def organ_failure_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the organ failure scores valid at each included extubation.

    Missing scores default to 0. Overlapping intervals yield multiple rows.
    """
    anchors, tables = load_study_inputs(spark, source)
    scores = assemble_features(
        [anchors.rows, organ_scores_at(anchors, tables)], anchors.columns
    )
    return fill_defaults(scores, ORGAN_SCORE_DEFAULTS).select(
        *ID_COLUMNS, *ORGAN_SCORES
    )
