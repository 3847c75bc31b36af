"""Schema definitions for the source tables."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"


def typed_columns(data_type: str, names: str | Iterable[str]) -> dict[str, str]:
    """Map column names, given as an iterable or a space-separated string, to one type. Combine results with ``|``."""
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


def partial_aggregate_schema(column_names: Iterable[str]) -> dict[str, str]:
    """Return the schema for storing partial aggregates of floating-point measures."""
    return {
        name: "bigint" if name.endswith("_count") else "double" for name in column_names
    }


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def get_measure_columns(schema: Schema) -> list[str]:
    """Return the names of the schema's floating-point columns."""
    return [name for name, data_type in schema.items() if data_type == "double"]


COMORBIDITIES = (
    "hypertension",
    "dm",
    "copd",
    "chf",
    "mi",
    "ckd",
    "leu",
    "st",
    "ca",
    "ld",
)
ORGAN_SCORES = (
    "respiration_24hours",
    "coagulation_24hours",
    "liver_24hours",
    "cardiovascular_24hours",
    "cns_24hours",
    "renal_24hours",
    "sofa_24hours",
)
# The measures that each laboratory panel reports.
PANEL_MEASURES = {
    "chemistry": (
        "albumin globulin total_protein aniongap bicarbonate bun calcium chloride creatinine glucose potassium"
    ),
    "enzyme": "alt ast alp bilirubin_total bilirubin_direct bilirubin_indirect",
    "coagulation": "fibrinogen inr pt ptt",
    "complete_blood_count": "hematocrit hemoglobin mch mchc mcv platelet rbc rdw wbc",
    "lab_other": "nt_pro_bnp",
    "bg": (
        "ph po2 pco2 so2 totalco2 sodium lactate fio2_chartevents fio2 pao2fio2ratio baseexcess aado2_calc"
        " bicarbonate calcium chloride glucose potassium hematocrit hemoglobin"
    ),
}

_READING_SCHEMA = typed_columns("bigint", "subject_id") | typed_columns(
    TIMESTAMP_TYPE, "charttime storetime"
)
_STAY_INTERVAL_SCHEMA = typed_columns("bigint", "stay_id") | typed_columns(
    TIMESTAMP_TYPE, "starttime endtime"
)

SOURCE_SCHEMAS: dict[str, Schema] = {
    "patients": typed_columns("bigint", "subject_id")
    | typed_columns("string", "gender anchor_year_group"),
    "admissions": (
        typed_columns("bigint", "hadm_id subject_id")
        | typed_columns(TIMESTAMP_TYPE, "admittime dischtime deathtime")
        | typed_columns("string", "admission_type ethnicity")
        | typed_columns("double", "age")
        | typed_columns("int", [*COMORBIDITIES, "charlson_comorbidity_index"])
    ),
    "icustays": typed_columns("bigint", "stay_id subject_id hadm_id")
    | typed_columns(TIMESTAMP_TYPE, "intime outtime")
    | typed_columns("int", "sapsii"),
    "procedureevents": (
        typed_columns("bigint", "subject_id hadm_id stay_id")
        | typed_columns(TIMESTAMP_TYPE, "starttime storetime")
        | typed_columns("bigint", "itemid")
    ),
    "vital_signs": (
        _READING_SCHEMA
        | typed_columns(
            "double",
            "heart_rate resp_rate mbp mbp_ni sbp sbp_ni dbp dbp_ni temperature spo2 cvp gcs height",
        )
    ),
    "lab_results": (
        _READING_SCHEMA
        | typed_columns("string", "panel specimen_pred")
        | typed_columns("double", " ".join(PANEL_MEASURES.values()))
        | typed_columns("string", "comments")
    ),
    "ventilator_setting": (
        _READING_SCHEMA
        | typed_columns(
            "double",
            "plateau_pressure tidal_volume_observed peep psv_level mean_airway_pressure mip",
        )
    ),
    "stay_events": (
        typed_columns("bigint", "stay_id")
        | typed_columns(TIMESTAMP_TYPE, "charttime storetime")
        | {"kind": "string", "amount": "double", "blood_products": "string"}
        | typed_columns("int", "success system_active")
    ),
    "medications": (
        typed_columns("bigint", "subject_id stay_id")
        | typed_columns("string", "drug antibiotic")
        | typed_columns(TIMESTAMP_TYPE, "starttime endtime")
    ),
    "ventilation_durations": _STAY_INTERVAL_SCHEMA
    | typed_columns("string", "ventilation_status"),
    "sofa": _STAY_INTERVAL_SCHEMA | typed_columns("int", ORGAN_SCORES),
    "weight_durations": _STAY_INTERVAL_SCHEMA | typed_columns("double", "weight"),
}

# The event-time column of each table that also has a recording time (``storetime``).
CHART_TIME_COLUMNS = {
    "procedureevents": "starttime",
    "vital_signs": "charttime",
    "lab_results": "charttime",
    "ventilator_setting": "charttime",
    "stay_events": "charttime",
}

EVENT_LOG_SCHEMA: Schema = {
    "event_id": "bigint",
    "ts": TIMESTAMP_TYPE,
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
}
