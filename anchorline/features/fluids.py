"""Fluid balance, transfusion and dialysis features for the 24 hours before an anchor, within the anchor's stay."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import (
    Aggregates,
    category_totals,
    exists_flag,
    with_filter,
)
from anchorline.operators.anchors import Anchors
from anchorline.operators.spans import lookback
from anchorline.operators.summaries import summarize
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import FLUID_LOOKBACK
from anchorline.sources.tables import Tables

FLUIDS = category_totals(
    "kind",
    "amount",
    {
        "urine_output": "urine_output",
        "col_amount": "colloid_bolus",
        "cry_amount": "crystalloid_bolus",
    },
)
TRANSFUSIONS = with_filter(
    category_totals(
        "blood_products",
        "amount",
        {"trans_rbc": "RBC", "trans_ffp": "FFP", "trans_platelet": "platelet"},
    ),
    "kind = 'blood_products'",
)
DIALYSIS = {"crrt_use": exists_flag("kind = 'crrt' AND system_active = 1")}


def stay_events_before(
    anchors: Anchors, tables: Tables, measures: Aggregates
) -> DataFrame:
    """Aggregate the stay's events over the 24 hours before each anchor."""
    return summarize(
        anchors,
        tables["stay_events"],
        ["stay_id"],
        "charttime",
        {lookback(FLUID_LOOKBACK): measures},
    )


@job
def fluid_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the urine, colloid and crystalloid volumes (mL) in the 24 hours before extubation."""
    return stay_events_before(*load_study_inputs(spark, source), FLUIDS).drop(
        "extubate_time"
    )


@job
def transfusions(spark: SparkSession, source: str) -> DataFrame:
    """Sum the red cell, plasma and platelet volumes (mL) transfused in the 24 hours before extubation."""
    return stay_events_before(*load_study_inputs(spark, source), TRANSFUSIONS).drop(
        "extubate_time"
    )


@job
def renal_replacement(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether continuous dialysis was active in the 24 hours before extubation."""
    return stay_events_before(*load_study_inputs(spark, source), DIALYSIS).drop(
        "extubate_time"
    )
