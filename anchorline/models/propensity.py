"""Propensity score matching to compare extubation failure rates with and without a passed breathing trial."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import stddev_pop

from anchorline.catalog import job
from anchorline.features.weaning import trials_before
from anchorline.functions.aggregates import as_columns, count, deviation, mean
from anchorline.functions.values import flag, ratio
from anchorline.models.bedside import INPUT_FEATURES, build_cases, fit_odds_model
from anchorline.operators.events import unpivot_non_null
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources.schemas import typed_columns
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.stats.matching import match_within_caliper

logger = logging.getLogger(__name__)

CALIPER_DEVIATIONS = 0.2
BALANCE_SCHEMA = (
    typed_columns("string", "cases variable")
    | typed_columns("bigint", "passed_count other_count")
    | typed_columns("double", "passed_mean other_mean standardised_difference")
)


def balance_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the covariate balance table: group means of each input and ``failed``, for ``all`` and ``paired`` cases."""
    return StoredTable(spark, f"{target}/propensity_balance", BALANCE_SCHEMA)


def _compute_covariate_balance(cases_df: DataFrame) -> DataFrame:
    samples_df = cases_df.selectExpr(
        "*",
        "explode(IF(pair_id IS NULL, array('all'), array('all', 'paired'))) AS cases",
    )
    aggregates = {
        f"{group}_{name}": agg_fn("value").where(f"passed = {passed}")
        for group, passed in (("passed", 1), ("other", 0))
        for name, agg_fn in (("count", count), ("mean", mean), ("sd", deviation))
    }
    unpivoted_df = unpivot_non_null(
        samples_df,
        ["cases", "passed"],
        [*INPUT_FEATURES, "failed"],
        "variable",
        "value",
    )
    difference_expr = ratio(
        "passed_mean - other_mean", "sqrt((pow(passed_sd, 2) + pow(other_sd, 2)) / 2)"
    )
    stats_df = unpivoted_df.groupBy("cases", "variable").agg(*as_columns(aggregates))
    return stats_df.selectExpr("*", f"{difference_expr} AS standardised_difference")


@job
def propensity_matched_cohort(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match extubations with and without a passed trial in the last 24 hours on the logit of the propensity score.

    Covariate balance and failure rates before and after matching are logged and saved.
    """
    anchors, tables = load_study_inputs(spark, source)
    trials_df = trials_before(anchors, tables).selectExpr(
        *anchors.columns, f"{flag('sbt_24h = 1')} AS passed"
    )
    cases_df = build_cases(anchors, tables, trials_df)
    if model := fit_odds_model(cases_df, "passed"):
        # Round away numerical noise from the fit, which could otherwise change the matches between runs.
        scored_df = materialize(
            cases_df.selectExpr("*", f"round({model.log_odds}, 4) AS score"), "scores"
        )
        caliper = CALIPER_DEVIATIONS * scored_df.agg(stddev_pop("score")).first()[0]
        matched_df = scored_df.join(
            match_within_caliper(scored_df, ID_COLUMNS, "passed", "score", caliper),
            ID_COLUMNS,
            "left",
        )
    else:
        matched_df = cases_df.selectExpr(
            "*", "DOUBLE(NULL) AS score", "BIGINT(NULL) AS pair_id"
        )
    target = resolve_target_folder(spark, target, "propensity_matched_cohort", source)
    for row in sorted(
        balance_table(spark, target)
        .replace(_compute_covariate_balance(matched_df))
        .collect()
    ):
        logger.info(
            "%s cases, %s: %s if passed, else %s",
            row.cases,
            row.variable,
            row.passed_mean,
            row.other_mean,
        )
    return matched_df.select(*ID_COLUMNS, "passed", "failed", "score", "pair_id")
