"""Streaming jobs that update airway events, the cohort, reintubations and risk scores as procedures are charted.

A late-arriving procedure can change any earlier result for its admission. History is therefore kept in stored tables
rather than in per-key state, and each micro-batch reruns the batch operators on only the affected admissions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from anchorline.catalog import job
from anchorline.functions.times import DAY, time_bucket
from anchorline.functions.values import flag, is_in, sum_of
from anchorline.models.bedside import (
    INPUT_FEATURES,
    failure_odds_model,
    compute_model_inputs,
    odds_model_table,
)
from anchorline.operators.assembly import attach_attributes
from anchorline.operators.changes import AffectedKeys
from anchorline.operators.days import Days
from anchorline.operators.spans import Span
from anchorline.plans.airway import (
    AIRWAY_SCHEMA,
    INTUBATION,
    PLANNED_EXTUBATION,
    decode_airway,
    select_planned_extubations,
)
from anchorline.plans.cohort import (
    as_anchors,
    prune_to_anchor_batch,
    select_included_extubations,
)
from anchorline.plans.outcomes import find_first_reintubation
from anchorline.plans.study import (
    ANCHOR_COLUMNS,
    ANCHOR_SCHEMA,
    ADMISSION_TABLE_OPTIONS,
    HORIZON,
    ID_COLUMNS,
)
from anchorline.sources.schemas import TIMESTAMP_TYPE
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import SourceFolder
from anchorline.stats.logistic import load_model
from anchorline.streaming.jobs import StreamJob, arriving, time_partition_expr, unseen

LIVE_COHORT_SCHEMA = ANCHOR_SCHEMA | {"age": "double", "extubation_count": "bigint"}
REINTUBATION_SCHEMA = {
    "hadm_id": "bigint",
    "extubate_time": TIMESTAMP_TYPE,
    "reintubate_time": TIMESTAMP_TYPE,
    "time_to_reintubation": "double",
}
RISK_SCHEMA = ANCHOR_SCHEMA | {"missing_inputs": "int", "risk": "double"}


def select_charted_extubations(procedures_df: DataFrame) -> DataFrame:
    """Select the planned extubations from a procedure stream, without deduplicating them."""
    return procedures_df.where(col("itemid") == PLANNED_EXTUBATION).selectExpr(
        *ID_COLUMNS, "starttime AS extubate_time"
    )


def airway_events_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Create a job that appends each distinct airway event once, even if it is duplicated or arrives late."""
    table = StoredTable(
        spark,
        f"{target}/stream_airway_events",
        AIRWAY_SCHEMA,
        place=time_partition_expr("charttime"),
    )
    events_df = decode_airway(arriving(spark, source, "procedureevents"))
    return StreamJob(
        events_df,
        table,
        lambda batch_df, batch_id: table.append(unseen(batch_df, table), batch_id),
    )


def cohort_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Create a job that upserts each admission's first planned extubations, replaced if an earlier one arrives late."""
    table = StoredTable(
        spark, f"{target}/stream_cohort", LIVE_COHORT_SCHEMA, **ADMISSION_TABLE_OPTIONS
    )
    history_table = StoredTable(
        spark, f"{table.path}/_history", ANCHOR_SCHEMA, place="hadm_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct(), "arrived", spark)
        history_table.append(unseen(incoming_df, history_table), batch_id)
        affected_keys = AffectedKeys(incoming_df, ["hadm_id"])
        admissions_df = affected_keys.narrow(
            SourceFolder(spark, source)["admissions"], "hadm_id"
        )
        history_df = affected_keys.narrow(
            history_table.read_near(incoming_df), "hadm_id"
        )
        counts_df = history_df.groupBy("hadm_id").agg(
            count_distinct("extubate_time").alias("extubation_count")
        )
        cohort_df = select_included_extubations(history_df, admissions_df).join(
            counts_df, "hadm_id"
        )
        table.upsert(
            attach_attributes(cohort_df, admissions_df, "hadm_id", ["age"]),
            batch_id,
            touched=incoming_df,
        )

    return StreamJob(
        select_charted_extubations(arriving(spark, source, "procedureevents")),
        table,
        process_batch,
    )


def reintubations_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Create a job that upserts each planned extubation followed by an intubation within 28 days.

    The row is updated if an earlier reintubation arrives late.
    """
    key_cols = ["hadm_id", "extubate_time"]
    partition_expr = time_partition_expr("extubate_time")
    table = StoredTable(
        spark,
        f"{target}/stream_reintubations",
        REINTUBATION_SCHEMA,
        key_cols,
        place=partition_expr,
    )
    history_table = StoredTable(
        spark,
        f"{table.path}/_history",
        AIRWAY_SCHEMA,
        place=time_partition_expr("charttime"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct(), "arrived", spark)
        history_table.append(incoming_df, batch_id)
        batch_days = Days.of(incoming_df, "charttime")
        history_df = history_table.read_within(
            batch_days.seconds(Span(-HORIZON, HORIZON))
        ).join(incoming_df, "hadm_id", "left_semi")
        in_lookback = is_in(
            time_bucket("extubate_time", DAY),
            batch_days.slabs(DAY, Span(-HORIZON, timedelta(0))),
        )
        anchors_df = as_anchors(
            materialize(
                select_planned_extubations(history_df)
                .where(in_lookback)
                .select(*key_cols)
                .distinct(),
                "anchors",
            )
        )
        table.upsert(
            find_first_reintubation(anchors_df, history_df).where(
                "reintubate_time IS NOT NULL"
            ),
            batch_id,
        )

    procedures_df = arriving(spark, source, "procedureevents").where(
        col("itemid").isin(INTUBATION, PLANNED_EXTUBATION)
    )
    return StreamJob(decode_airway(procedures_df), table, process_batch)


def risk_scores_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Create a job that scores each planned extubation once, using the odds model stored under ``target``."""
    table = StoredTable(
        spark,
        f"{target}/stream_risk_scores",
        RISK_SCHEMA,
        place=time_partition_expr("extubate_time"),
    )
    model = load_model(odds_model_table(spark, target))
    null_count_expr = sum_of([flag(f"{name} IS NULL") for name in INPUT_FEATURES])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unscored_df = materialize(unseen(batch_df, table), "anchors", spark)
        inputs_df = compute_model_inputs(
            *prune_to_anchor_batch(as_anchors(unscored_df), SourceFolder(spark, source))
        )
        risk_expr = "NULL" if model is None else model.risk
        table.append(
            inputs_df.selectExpr(
                *ANCHOR_COLUMNS,
                f"{null_count_expr} AS missing_inputs",
                f"{risk_expr} AS risk",
            ),
            batch_id,
        )

    return StreamJob(
        select_charted_extubations(arriving(spark, source, "procedureevents")),
        table,
        process_batch,
    )


@job
def stream_airway_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new procedure files and return all distinct airway events so far."""
    target = resolve_target_folder(spark, target, "stream_airway_events", source)
    return airway_events_job(spark, source, target).catch_up()


@job
def stream_cohort(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new procedure files and return the extubations included in the cohort so far."""
    target = resolve_target_folder(spark, target, "stream_cohort", source)
    return cohort_job(spark, source, target).catch_up()


@job
def stream_reintubations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new procedure files and return the extubations that were followed by a reintubation."""
    target = resolve_target_folder(spark, target, "stream_reintubations", source)
    return reintubations_job(spark, source, target).catch_up()


@job
def stream_risk_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new procedure files and return each extubation's risk score. The first run fits and saves the model."""
    target = resolve_target_folder(spark, target, "stream_risk_scores", source)
    if odds_model_table(spark, target).version is None:
        failure_odds_model(spark, source, target)
    return risk_scores_job(spark, source, target).catch_up()
