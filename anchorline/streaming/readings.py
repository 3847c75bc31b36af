"""Streaming jobs that incrementally maintain vital sign and fluid balance aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from anchorline.catalog import job
from anchorline.features.bedside import VITALS, vitals_before
from anchorline.functions.aggregates import (
    as_columns,
    category_totals,
    count,
    decompose,
    select_aggregates,
    build_pushdown_filter,
)
from anchorline.functions.times import (
    DAY,
    HOUR,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from anchorline.functions.values import alias_expressions
from anchorline.operators.changes import merge_partial_aggregates
from anchorline.operators.days import Days
from anchorline.operators.events import union_by_name
from anchorline.operators.spans import Span
from anchorline.plans.cohort import as_anchors, prune_to_anchor_batch
from anchorline.plans.study import ANCHOR_COLUMNS, ANCHOR_SCHEMA, LOOKBACK
from anchorline.sources.schemas import (
    TIMESTAMP_TYPE,
    partial_aggregate_schema,
    typed_columns,
)
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.streaming.jobs import (
    StreamJob,
    arriving,
    time_partition_expr,
    create_upsert_job,
)
from anchorline.streaming.procedures import select_charted_extubations

_MEAN_AGGREGATES = select_aggregates(VITALS, "heart_rate", "resp_rate", "spo2", "mbp")
_MEASUREMENT_SCHEMA = typed_columns("double", [*_MEAN_AGGREGATES, "mbp_ni"])
_SUMMARY_AGGREGATES = {"readings": count()} | _MEAN_AGGREGATES
_SUMMARY_SCHEMA = {"readings": "bigint"} | typed_columns("double", _MEAN_AGGREGATES)
_ROLLING_PARTS, _ROLLING_RESULTS = decompose(
    _SUMMARY_AGGREGATES | select_aggregates(VITALS, "gcs")
)
_VOLUME_AGGREGATES = category_totals(
    "kind",
    "amount",
    {
        "cry_amount": "crystalloid_bolus",
        "col_amount": "colloid_bolus",
        "blood_amount": "blood_products",
        "urine_output": "urine_output",
    },
)


def extubation_vitals_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Build a job that aggregates vital signs over the four hours before each planned extubation.

    Either stream may lag behind the other, and a stream-stream join without a watermark would keep every reading in
    state indefinitely. Both streams are appended to a Parquet history table instead, and each micro-batch recomputes
    only the extubations on the patient-days it affects.
    """
    path = f"{target}/stream_extubation_vitals"
    event_time = "coalesce(charttime, extubate_time)"
    table = StoredTable(
        spark,
        path,
        ANCHOR_SCHEMA | _SUMMARY_SCHEMA,
        ANCHOR_COLUMNS,
        place=time_partition_expr("extubate_time"),
    )
    history_schema = ANCHOR_SCHEMA | {"charttime": TIMESTAMP_TYPE} | _MEASUREMENT_SCHEMA
    history = StoredTable(
        spark, f"{path}/_history", history_schema, place=time_partition_expr(event_time)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id)
        affected_days = materialize(
            batch_df.selectExpr(
                "subject_id", f"{time_bucket(event_time, DAY)} AS day"
            ).distinct(),
            "days",
            spark,
        )
        history_df = history.read_within(
            Days.of(affected_days, time_bucket_start("day", DAY)).seconds(
                Span(-LOOKBACK, LOOKBACK)
            )
        )
        window_days = ", ".join(
            time_bucket(bound, DAY)
            for bound in (shift_time("extubate_time", -LOOKBACK), "extubate_time")
        )
        windows = history_df.where("extubate_time IS NOT NULL").selectExpr(
            "*", f"explode(sequence({window_days})) AS day"
        )
        affected_anchors = materialize(
            windows.join(affected_days, ["subject_id", "day"])
            .select(*ANCHOR_COLUMNS)
            .distinct(),
            "anchors",
        )
        table.upsert(
            vitals_before(
                *prune_to_anchor_batch(
                    as_anchors(affected_anchors), {"vital_signs": history_df}
                ),
                _SUMMARY_AGGREGATES,
            ),
            batch_id,
        )

    readings = arriving(spark, source, "vital_signs").where("charttime IS NOT NULL")
    extubations = select_charted_extubations(arriving(spark, source, "procedureevents"))
    return StreamJob(
        union_by_name(
            [
                extubations,
                readings.select("subject_id", "charttime", *_MEASUREMENT_SCHEMA),
            ]
        ),
        table,
        process_batch,
    )


def rolling_vitals_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Build a job that maintains per-patient sums, counts and minima over four-hour windows that slide hourly.

    There are about as many windows as readings, and none is ever finalized. The partial aggregates are therefore
    stored in the table rather than in streaming state, and each micro-batch reads back only the hours it affects.
    """
    key_schema = {"subject_id": "bigint", "window_end": TIMESTAMP_TYPE}
    schema = key_schema | partial_aggregate_schema(_ROLLING_PARTS)
    table = StoredTable(
        spark,
        f"{target}/stream_rolling_vitals",
        schema,
        list(key_schema),
        place=time_partition_expr("window_end"),
    )
    window_end = window("charttime", f"{LOOKBACK // HOUR} hours", "1 hour").end.alias(
        "window_end"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = batch_df.groupBy("subject_id", window_end).agg(
            *as_columns(_ROLLING_PARTS)
        )
        if table.version is not None:
            new_partials = materialize(partials, "added", spark)
            partials = merge_partial_aggregates(
                table.read_near(new_partials), new_partials, table.key, _ROLLING_PARTS
            )
        table.upsert(partials, batch_id)

    readings = arriving(spark, source, "vital_signs").select(
        "subject_id", "charttime", *_MEASUREMENT_SCHEMA, "gcs"
    )
    return StreamJob(readings, table, process_batch)


def finalize_rolling_vitals(partials: DataFrame) -> DataFrame:
    """Compute the final summaries from the partial aggregates stored by :func:`rolling_vitals_job`."""
    return partials.selectExpr(
        "subject_id", "window_end", *alias_expressions(_ROLLING_RESULTS)
    )


def fluid_balance_job(spark: SparkSession, source: str, target: str) -> StreamJob:
    """Build a job that maintains daily intake, urine output and balance, with one state row per stay and date."""
    schema = {"stay_id": "bigint", "chart_date": "date"} | typed_columns(
        "double", [*_VOLUME_AGGREGATES, "balance"]
    )
    daily_totals = (
        arriving(spark, source, "stay_events")
        .where(
            f"charttime IS NOT NULL AND amount IS NOT NULL AND ({build_pushdown_filter(_VOLUME_AGGREGATES)})"
        )
        .groupBy("stay_id", expr("CAST(charttime AS DATE) AS chart_date"))
        .agg(*as_columns(_VOLUME_AGGREGATES))
        .withColumn(
            "balance", expr("cry_amount + col_amount + blood_amount - urine_output")
        )
    )
    key_columns = ["stay_id", "chart_date"]
    partition_expr = time_bucket("chart_date", DAY)
    return create_upsert_job(
        daily_totals,
        StoredTable(
            spark,
            f"{target}/stream_fluid_balance",
            schema,
            key_columns,
            place=partition_expr,
        ),
    )


@job
def stream_extubation_vitals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new procedures and readings, and return the four-hour vital signs of every planned extubation."""
    target = resolve_target_folder(spark, target, "stream_extubation_vitals", source)
    return extubation_vitals_job(spark, source, target).catch_up()


@job
def stream_rolling_vitals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new readings, and return every patient's four-hour summary at each hour boundary."""
    target = resolve_target_folder(spark, target, "stream_rolling_vitals", source)
    return finalize_rolling_vitals(rolling_vitals_job(spark, source, target).catch_up())


@job
def stream_fluid_balance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process new intake and output events, and return each stay's daily fluid balance."""
    target = resolve_target_folder(spark, target, "stream_fluid_balance", source)
    return fluid_balance_job(spark, source, target).catch_up()
