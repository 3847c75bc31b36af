"""Stage 1: extract airway events from the charted procedures."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators.events import (
    decode_codes,
    select_distinct_events,
    select_events,
)
from anchorline.plans.study import ADMISSION_TABLE_OPTIONS, ID_COLUMNS
from anchorline.sources.schemas import TIMESTAMP_TYPE, typed_columns
from anchorline.sources.stored import StoredTable

# Codes and labels of the procedures that place or remove a breathing tube.
AIRWAY_PROCEDURES = {
    224385: "Intubation",
    225448: "Percutaneous Tracheostomy",
    225468: "Unplanned Extubation (patient-initiated)",
    225477: "Unplanned Extubation (non-patient initiated)",
    226237: "Open Tracheostomy",
    227194: "Extubation",
}
INTUBATION = 224385
PLANNED_EXTUBATION = 227194
UNPLANNED_EXTUBATIONS = (225468, 225477)
TRACHEOSTOMIES = {225448: "percutaneous", 226237: "open"}

AIRWAY_SCHEMA = typed_columns("bigint", ID_COLUMNS) | {
    "charttime": TIMESTAMP_TYPE,
    "procedure": "string",
}


def decode_airway(procedures: DataFrame) -> DataFrame:
    """Return the airway procedures with their labels. Duplicate rows are preserved."""
    decoded = decode_codes(procedures, "itemid", AIRWAY_PROCEDURES, "procedure")
    return decoded.selectExpr(*ID_COLUMNS, "starttime AS charttime", "procedure")


def select_planned_extubations(airway: DataFrame) -> DataFrame:
    """Return the deduplicated planned extubations with their ``extubate_time``."""
    is_planned = f"procedure = '{AIRWAY_PROCEDURES[PLANNED_EXTUBATION]}'"
    return select_distinct_events(
        airway, is_planned, [*ID_COLUMNS, "charttime AS extubate_time"]
    )


def select_intubations(airway: DataFrame) -> DataFrame:
    """Return the admission ID and ``intubate_time`` of each charted intubation."""
    is_intubation = f"procedure = '{AIRWAY_PROCEDURES[INTUBATION]}'"
    return select_events(
        airway, is_intubation, ["hadm_id", "charttime AS intubate_time"]
    )


def airway_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the stored airway events table."""
    return StoredTable(
        spark, f"{target}/airway_events", AIRWAY_SCHEMA, **ADMISSION_TABLE_OPTIONS
    )
