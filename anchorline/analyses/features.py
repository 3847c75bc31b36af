"""Descriptive statistics of the 102 numeric features, with one case per included extubation."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import as_columns, count, deviation, mean
from anchorline.functions.values import value_if, ratio
from anchorline.operators.assembly import add_missing_groups
from anchorline.operators.events import unpivot_non_null
from anchorline.plans.matrix import NUMERIC_FEATURES, study_cases
from anchorline.stats.correlation import compute_pairwise_correlations
from anchorline.stats.ranks import compute_exact_quantiles, compute_roc_auc

# Mathematically equal means can differ by floating-point error, so values are rounded before ties are counted.
TIE_DECIMALS = 6


def _unpivot_features(cases: DataFrame) -> DataFrame:
    return unpivot_non_null(cases, ["failed"], NUMERIC_FEATURES, "feature", "value")


@job
def feature_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the null rate, range and exact quartiles of each numeric feature."""
    cases = study_cases(spark, source, target)
    case_count = cases.count()
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median_value": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    quantiles = compute_exact_quantiles(
        _unpivot_features(cases), ["feature"], "value", probabilities
    )
    missing_count_expr = f"{case_count}L - value_count"
    return add_missing_groups(
        quantiles, "feature", NUMERIC_FEATURES, zero=["value_count"]
    ).selectExpr(
        "feature",
        "value_count AS present_count",
        f"{missing_count_expr} AS missing_count",
        f"{ratio(missing_count_expr, f'{case_count}L')} AS missing_share",
        *probabilities,
    )


@job
def baseline_comparison(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each numeric feature between failed and other extubations, with the standardised mean difference."""
    aggregates = {
        f"{group}_{name}": agg_func("value").where(f"failed = {failed}")
        for group, failed in (("failed", 1), ("other", 0))
        for name, agg_func in (("count", count), ("mean", mean), ("sd", deviation))
    }
    group_stats = (
        _unpivot_features(study_cases(spark, source, target))
        .groupBy("feature")
        .agg(*as_columns(aggregates))
    )
    pooled_sd = "sqrt((failed_sd * failed_sd + other_sd * other_sd) / 2)"
    std_difference = value_if(
        f"{pooled_sd} >= 1e-9", ratio("failed_mean - other_mean", pooled_sd)
    )
    all_features = add_missing_groups(
        group_stats, "feature", NUMERIC_FEATURES, zero=["failed_count", "other_count"]
    )
    return all_features.selectExpr("*", f"{std_difference} AS std_difference")


@job
def feature_correlations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Correlate each pair of numeric features over pairwise-complete cases, to identify redundant features."""
    correlations = compute_pairwise_correlations(
        study_cases(spark, source, target), NUMERIC_FEATURES
    )
    return correlations.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )


@job
def feature_discrimination(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature. An AUC below 0.5 means low values predict failure."""
    unpivoted = _unpivot_features(study_cases(spark, source, target))
    rounded = unpivoted.selectExpr(
        "feature", "failed", f"round(value, {TIE_DECIMALS}) AS value"
    )
    aucs = compute_roc_auc(rounded, ["feature"], "value", "failed")
    all_features = add_missing_groups(
        aucs, "feature", NUMERIC_FEATURES, zero=["positives", "negatives"]
    )
    return all_features.withColumnsRenamed(
        {"positives": "failed_count", "negatives": "other_count"}
    )
