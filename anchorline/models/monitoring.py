"""Quarterly model monitoring: feature drift and prospective backtesting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.catalog import job
from anchorline.concurrency import run_in_parallel
from anchorline.features.baseline import CATEGORICAL_ATTRIBUTES
from anchorline.functions.aggregates import as_columns, count
from anchorline.functions.times import shift_time
from anchorline.functions.values import literal, ratio
from anchorline.models.bedside import build_cases, fit_odds_model
from anchorline.models.risk import with_holdout
from anchorline.operators.events import unpivot_non_null
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.matrix import FEATURE_SCHEMA, NUMERIC_FEATURES, study_cases
from anchorline.plans.outcomes import FAILURE_WINDOW
from anchorline.plans.study import ANCHOR_COLUMNS
from anchorline.stats.distances import kolmogorov_distance, total_variation_distance

_QUARTER_EXPR = "trunc(CAST(extubate_time AS DATE), 'quarter')"


@job
def feature_drift(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each feature's quarterly distribution and null rate against the risk model's training data."""
    cases_df = with_holdout(study_cases(spark, source, target))
    cases_df = cases_df.selectExpr(
        "*", f"{_QUARTER_EXPR} AS quarter_start", "held_out = 0 AS in_baseline"
    )
    group_columns = ["quarter_start", "in_baseline"]
    key = ["feature", "quarter_start"]

    numeric_df = unpivot_non_null(
        cases_df, group_columns, NUMERIC_FEATURES, "feature", "value"
    ).withColumn("value", F.round("value", 6))
    categorical_df = unpivot_non_null(
        cases_df, group_columns, CATEGORICAL_ATTRIBUTES, "feature", "value"
    )
    distances_df = kolmogorov_distance(numeric_df, *key).union(
        total_variation_distance(categorical_df, *key)
    )

    null_checks = ", ".join(
        f"{literal(name)}, {name} IS NULL" for name in FEATURE_SCHEMA
    )
    null_flags_df = cases_df.selectExpr(
        *group_columns, f"explode(map({null_checks})) AS (feature, is_null)"
    )
    count_aggs = {"case_count": count(), "missing": count().where("is_null")}
    count_aggs |= {
        f"baseline_{name}": agg.where("in_baseline") for name, agg in count_aggs.items()
    }
    quarterly_df = (
        null_flags_df.groupBy(*key)
        .agg(*as_columns(count_aggs))
        .join(distances_df, key, "left")
    )
    baseline_null_rate = ratio(
        *(
            f"sum(baseline_{name}) OVER (PARTITION BY feature)"
            for name in ("missing", "case_count")
        )
    )
    return quarterly_df.selectExpr(
        *key,
        "case_count",
        "missing / case_count AS missing_share",
        f"{baseline_null_rate} AS baseline_missing_share",
        "distance",
    )


@job
def prospective_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each extubation with point-in-time features and its quarter's odds model.

    Each quarter's model is trained only on cases whose outcome was known before the quarter began.
    """
    cases_df = build_cases(*load_study_inputs(spark, source), live=True)
    quarters = [
        f"DATE'{start}'"
        for (start,) in cases_df.selectExpr(_QUARTER_EXPR).distinct().collect()
    ]

    def fit_quarter(quarter: str) -> str:
        train_df = cases_df.where(
            f"CAST({shift_time('extubate_time', FAILURE_WINDOW)} AS DATE) < {quarter}"
        )
        model = fit_odds_model(train_df)
        return f"WHEN {quarter} THEN {_score_struct_expr(train_df.count(), model.risk if model else 'NULL')}"

    when_clauses = (
        " ".join(run_in_parallel(spark, fit_quarter, quarters))
        or f"WHEN NULL THEN {_score_struct_expr(0, 'NULL')}"
    )
    scored_df = cases_df.selectExpr(
        "*", f"CASE {_QUARTER_EXPR} {when_clauses} END AS scored"
    )
    return scored_df.select(
        *ANCHOR_COLUMNS, "failed", "gcs", "resp_rate", "spo2", "rsb", "peep", "scored.*"
    )


def _score_struct_expr(train_count: int, risk_expr: str) -> str:
    return f"struct({train_count}L AS training_cases, DOUBLE({risk_expr}) AS risk)"
