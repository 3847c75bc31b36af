"""Evaluate how well existing bedside scores predict extubation failure, as a baseline for models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from anchorline.analyses.features import TIE_DECIMALS
from anchorline.catalog import job
from anchorline.features.bedside import compute_respiratory_indices
from anchorline.functions.values import flag
from anchorline.operators.assembly import (
    assemble_features,
    attach_attributes,
    derive_ratios,
    add_missing_groups,
)
from anchorline.operators.events import unpivot_non_null
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import failed_within_expr, outcomes_after
from anchorline.sources.scratch import materialize
from anchorline.stats.bootstrap import bootstrap_roc_auc
from anchorline.stats.ranks import compute_roc_curve

SCORES = ("rsb", "rox_index", "sapsii")


def _load_scored_cases(spark: SparkSession, source: str) -> DataFrame:
    anchors, tables = load_study_inputs(spark, source)
    cases = assemble_features(
        [compute_respiratory_indices(anchors, tables), outcomes_after(anchors, tables)],
        anchors.columns,
    )
    return attach_attributes(
        cases, tables["icustays"], "stay_id", ["sapsii"]
    ).selectExpr(
        "subject_id",
        f"{failed_within_expr()} AS failed",
        *(f"round({score}, {TIE_DECIMALS}) AS {score}" for score in SCORES),
    )


@job
def breathing_index_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Compute sensitivity and specificity at each integer cutoff of the rapid shallow breathing index.

    An index at or above the cutoff predicts failure. ``best`` flags the cutoff that maximises sensitivity plus
    specificity, compared in exact arithmetic. Ties go to the lowest cutoff.
    """
    scores = materialize(
        _load_scored_cases(spark, source).selectExpr("failed", "floor(rsb) AS cutoff"),
        "scores",
    )
    confusion_counts = compute_roc_curve(scores, [], "cutoff", "failed").drop(
        "positives", "negatives"
    )
    positives = "(true_pos + false_neg)"
    negatives = "(true_neg + false_pos)"
    rates = {
        "sensitivity": ("true_pos", positives),
        "specificity": ("true_neg", negatives),
    }
    thresholds = materialize(derive_ratios(confusion_counts, rates), "thresholds")
    scaled_sum = expr(
        f"CAST(true_pos AS DECIMAL(17)) * {negatives} + CAST(true_neg AS DECIMAL(17)) * {positives}"
    )
    best_row = (
        thresholds.where("sensitivity + specificity IS NOT NULL")
        .orderBy(scaled_sum.desc(), "cutoff")
        .first()
    )
    return thresholds.withColumn(
        "best", expr(flag(f"cutoff = {best_row.cutoff}" if best_row else "FALSE"))
    )


@job
def discrimination_bootstrap(
    spark: SparkSession, source: str, resamples: int = 1000
) -> DataFrame:
    """Compute the ROC AUC of three bedside scores, with 95% intervals from a patient-level cluster bootstrap."""
    scores = materialize(_load_scored_cases(spark, source), "scores")
    unpivoted = unpivot_non_null(
        scores, ["subject_id", "failed"], SCORES, "feature", "value"
    )
    auc_intervals = bootstrap_roc_auc(
        unpivoted, "feature", "value", "failed", "subject_id", resamples
    )
    return add_missing_groups(auc_intervals, "feature", SCORES, zero=["case_count"])
