"""Temporal joins between measurement series, over full tables rather than only at extubation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.features.labs import IS_ARTERIAL_BLOOD_GAS
from anchorline.functions.aggregates import as_columns, count, highest, total
from anchorline.functions.times import HOUR, MINUTE, elapsed
from anchorline.operators.anchors import build_hot_key_anchors
from anchorline.operators.asof import asof_join, nearest_join
from anchorline.operators.events import select_distinct_events, select_events
from anchorline.operators.valid_time import attach_interval_aggregates
from anchorline.sources.tables import SourceFolder

# Hypoxaemia grades under the Berlin definition, each mapped to its maximum PaO2/FiO2 ratio in mmHg.
# They require a positive end-expiratory pressure (PEEP) of at least 5 cmH2O.
HYPOXAEMIA_THRESHOLDS = {"severe": 100, "moderate": 200, "mild": 300}
MIN_PEEP = 5


@job
def gas_oximetry_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Join each arterial saturation to the oximeter reading nearest in time, to assess their agreement."""
    tables = SourceFolder(spark, source)
    samples = select_distinct_events(
        tables["lab_results"],
        f"{IS_ARTERIAL_BLOOD_GAS} AND charttime IS NOT NULL AND so2 IS NOT NULL",
        ["subject_id", "charttime", "so2"],
    )
    readings = select_events(
        tables["vital_signs"],
        "spo2 IS NOT NULL",
        ["subject_id", "charttime AS reading_time", "spo2"],
    )
    pairs = nearest_join(
        build_hot_key_anchors(samples, "charttime"),
        readings,
        ["subject_id"],
        "reading_time",
        ["spo2"],
    )
    gap_minutes = elapsed("charttime", "reading_time", MINUTE)
    return pairs.selectExpr(
        "*", f"{gap_minutes} AS gap_minutes", "spo2 - so2 AS difference"
    )


@job
def hypoxaemia_grades(
    spark: SparkSession, source: str, max_age: timedelta = 6 * HOUR
) -> DataFrame:
    """Grade each arterial PaO2/FiO2 ratio, using the latest PEEP charted at or before the sample.

    PEEP readings older than ``max_age`` are ignored. The grade is null if PEEP is missing or below 5 cmH2O.
    """
    tables = SourceFolder(spark, source)
    is_valid_sample = (
        f"{IS_ARTERIAL_BLOOD_GAS} AND charttime IS NOT NULL AND pao2fio2ratio > 0"
    )
    samples = select_distinct_events(
        tables["lab_results"],
        is_valid_sample,
        ["subject_id", "charttime", "pao2fio2ratio"],
    )
    peep_readings = select_events(
        tables["ventilator_setting"],
        "peep IS NOT NULL",
        ["subject_id", "charttime AS peep_time", "peep"],
    )
    anchors = build_hot_key_anchors(samples, "charttime")
    with_peep = asof_join(
        anchors, peep_readings, ["subject_id"], "peep_time", ["peep"], tolerance=max_age
    )
    when_clauses = " ".join(
        f"WHEN pao2fio2ratio <= {limit} THEN '{grade}'"
        for grade, limit in HYPOXAEMIA_THRESHOLDS.items()
    )
    return with_peep.selectExpr(
        "*",
        f"IF(peep >= {MIN_PEEP}, CASE {when_clauses} ELSE 'none' END, NULL) AS grade",
    )


@job
def daily_urine_per_kg(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily urine output per stay, in mL and in mL/kg using the weight valid at each reading.

    If several weights are valid, the most recent is used. Ties go to the lowest weight.
    """
    tables = SourceFolder(spark, source)
    readings = (
        tables["stay_events"]
        .where("kind = 'urine_output' AND charttime IS NOT NULL AND amount IS NOT NULL")
        .groupBy("stay_id", "charttime")
        .agg(*as_columns({"copies": count(), "amount": total("amount")}))
    )
    weights = tables["weight_durations"].where("weight > 0")
    latest_weight_agg = {"chosen": highest("struct(starttime, -weight AS negated)")}
    with_weight = attach_interval_aggregates(
        readings,
        "charttime",
        weights,
        "stay_id",
        "starttime",
        "endtime",
        latest_weight_agg,
    )
    daily_aggs = {
        "readings": total("copies"),
        "unweighed": total("copies", default=0).where("chosen IS NULL"),
        "urine_ml": total("amount"),
        "ml_per_kg": total("amount / -chosen.negated"),
    }
    with_date = with_weight.selectExpr("*", "CAST(charttime AS DATE) AS chart_date")
    return with_date.groupBy("stay_id", "chart_date").agg(*as_columns(daily_aggs))
