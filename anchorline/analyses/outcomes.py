"""Extubation failure rates and time-to-event analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from anchorline.catalog import job
from anchorline.features.baseline import (
    CATEGORICAL_ATTRIBUTES,
    attributes_of,
    in_subgroups,
)
from anchorline.features.weaning import trials_before
from anchorline.functions.aggregates import as_columns, count, total
from anchorline.functions.times import DAY, MICROSECOND, micros_between
from anchorline.functions.values import (
    any_of,
    literal,
    alias_expressions,
    value_if,
    ratio,
)
from anchorline.operators.assembly import assemble_features
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import (
    FAILURE_TIME_COLUMNS,
    outcomes_after,
    with_follow_up,
)
from anchorline.plans.study import HORIZON
from anchorline.stats.survival import kaplan_meier

# Competing events and their timestamp columns. Ties go to the event listed first.
COMPETING_EVENT_COLUMNS = {
    "death": "deathtime",
    "reintubation": "reintubate_time",
    "niv": "niv_time",
    "discharge": "dischtime",
}


def _days_from_extubation(time_col: str) -> str:
    """Return SQL for the days from extubation to ``time_col``, rounded up, or null if it precedes extubation."""
    micros_per_day = DAY // MICROSECOND
    return value_if(
        f"{time_col} >= extubate_time",
        f"({micros_between('extubate_time', time_col)} + {micros_per_day - 1}) DIV {micros_per_day}",
    )


@job
def failure_rates(
    spark: SparkSession, source: str, horizon_days: Sequence[int] = (2, 7, 28)
) -> DataFrame:
    """Report post-extubation reintubation, non-invasive ventilation and death per horizon, overall and by subgroup."""
    anchors, tables = load_study_inputs(spark, source)
    cases = assemble_features(
        [outcomes_after(anchors, tables), attributes_of(anchors, tables)],
        anchors.columns,
    )
    within_horizon = {name: f"{name} <= horizon_days" for name in FAILURE_TIME_COLUMNS}
    count_aggs = {
        f"{name}_count": count().where(condition)
        for name, condition in within_horizon.items()
    }
    return (
        cases.selectExpr(
            *CATEGORICAL_ATTRIBUTES,
            *alias_expressions(
                {
                    name: _days_from_extubation(time_col)
                    for name, time_col in FAILURE_TIME_COLUMNS.items()
                }
            ),
        )
        .transform(in_subgroups)
        .withColumn("horizon_days", explode(lit(list(horizon_days))))
        .groupBy("dimension", "category", "horizon_days")
        .agg(
            *as_columns(
                {
                    "case_count": count(),
                    **count_aggs,
                    "failure_count": count().where(any_of(within_horizon.values())),
                }
            )
        )
        .withColumn("failure_rate", expr("failure_count / case_count"))
    )


@job
def reintubation_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate 28-day Kaplan-Meier freedom from reintubation, stratified by breathing trial.

    The strata are extubations with and without a breathing trial passed in the preceding 24 hours.
    """
    anchors, tables = load_study_inputs(spark, source)
    cases = assemble_features(
        [outcomes_after(anchors, tables), trials_before(anchors, tables)],
        anchors.columns,
    )
    survival_data = with_follow_up(cases)
    return kaplan_meier(
        survival_data,
        ["sbt_24h"],
        "follow_up",
        "reintubated",
        DAY // MICROSECOND,
        HORIZON.days,
        "day_num",
    )


@job
def first_outcome_incidence(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily cumulative incidence of four competing outcomes over 28 days.

    Each extubation counts towards its first outcome, or towards ``none`` until that outcome occurs.
    """
    candidates = [
        value_if(
            f"{time_col} >= extubate_time",
            f"struct({time_col} AS time, {priority} AS place, '{name}' AS outcome)",
        )
        for priority, (name, time_col) in enumerate(COMPETING_EVENT_COLUMNS.items())
    ]
    first_outcome_day = (
        f"least({_days_from_extubation('first.time')}, {HORIZON.days + 1})"
    )
    first_outcome_counts = (
        outcomes_after(*load_study_inputs(spark, source))
        .selectExpr("extubate_time", f"least({', '.join(candidates)}) AS first")
        .selectExpr("first.outcome AS first_outcome", f"{first_outcome_day} AS day")
        .groupBy("first_outcome", "day")
        .count()
    )
    # A zero-count placeholder row keeps every day and outcome in the report when the cohort is empty.
    placeholder = spark.sql("SELECT 0L AS count")
    count_aggs = {
        "anchor_count": total("count", default=0).where(
            "outcome = IF(day <= day_num, first_outcome, 'none')"
        ),
        "anchors": total("count"),
    }
    return (
        first_outcome_counts.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(1, {HORIZON.days})) AS day_num")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(literal, [*COMPETING_EVENT_COLUMNS, 'none']))})) AS outcome",
        )
        .groupBy("day_num", "outcome")
        .agg(*as_columns(count_aggs))
        .selectExpr(
            "day_num",
            "outcome",
            "anchor_count",
            f"{ratio('anchor_count', 'anchors')} AS share",
        )
    )
