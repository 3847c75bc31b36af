"""Apply the anchor, lookback and follow-up design to a generic event log with multiple anchors per key."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import count, distinct_count, lowest, mean, total
from anchorline.functions.times import HOUR
from anchorline.functions.values import finite_or_null
from anchorline.operators.anchors import split_anchors
from anchorline.operators.assembly import add_elapsed_time
from anchorline.operators.events import select_distinct_events
from anchorline.operators.ordered import rank_events
from anchorline.operators.spans import followup_span, lookback
from anchorline.operators.summaries import summarize
from anchorline.sources.schemas import EVENT_LOG_SCHEMA
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import scan_table


def analyze_event_log(
    events: DataFrame,
    key_col: str = "user_id",
    time_col: str = "ts",
    anchor_condition: str = "event_type = 'purchase'",
    outcome_condition: str = "event_type = 'error'",
    lookback_length: timedelta = 48 * HOUR,
    horizon: timedelta = 48 * HOUR,
) -> DataFrame:
    """Aggregate the activity before each anchor event and find the first outcome event within the horizon."""
    events = events.where(f"{key_col} IS NOT NULL AND {time_col} IS NOT NULL")
    anchor_events = select_distinct_events(
        events, anchor_condition, [key_col, f"{time_col} AS anchor_time"]
    )
    ranked = rank_events(
        anchor_events, [key_col], "anchor_time", "anchor_num", slab=6 * HOUR
    )
    anchors = split_anchors(materialize(ranked, "anchors"), "anchor_time", [key_col])
    finite_value = finite_or_null("value")
    windows = {
        lookback(lookback_length): {
            "prior_events": count(),
            "prior_types": distinct_count("event_type"),
            "mean_value": mean(finite_value),
            "min_value": lowest(finite_value),
            "total_value": total(finite_value, default=0.0),
        },
        followup_span(horizon): {
            "next_error_time": lowest(time_col).where(outcome_condition)
        },
    }
    summary = summarize(anchors, events, [key_col], time_col, windows)
    return add_elapsed_time(
        summary, "anchor_time", {"hours_to_error": "next_error_time"}, HOUR
    )


@job
def event_log_study(spark: SparkSession, source: str) -> DataFrame:
    """Compute the user's prior 48-hour activity and time to next error for each purchase in the ``events`` table."""
    return analyze_event_log(
        scan_table(spark, f"{source}/events.parquet", EVENT_LOG_SCHEMA)
    )
