"""Synthetic source tables for tests. Contains no real patient data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from anchorline.operators.anchors import SPAN_FANOUT
from anchorline.sources.schemas import EVENT_LOG_SCHEMA, SOURCE_SCHEMAS

SCHEMAS = SOURCE_SCHEMAS | {"events": EVENT_LOG_SCHEMA}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Two days before daylight saving time starts in New York.
START = datetime(2024, 3, 8)
HOT_KEY = 1


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(source_dir, tables, part=0):
    """Write one Parquet part file per source table. Omitted tables are empty, and omitted columns are null."""
    for table_name in SCHEMAS:
        table_dir = Path(source_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_dir / f"part-{part}.parquet",
        )
    return str(source_dir)


_CATEGORICAL_VALUES = {
    "gender": ["F", "M", "", "(missing)"],
    "anchor_year_group": ["2013 - 2015", "all"],
    "admission_type": ["URGENT", "URGENT ", "it's \\ odd"],
    "ethnicity": ["GROUP A", "NON DÉCLARÉ", "group a"],
    "panel": [
        "bg",
        "bg",
        "bg",
        "chemistry",
        "enzyme",
        "coagulation",
        "complete_blood_count",
        "lab_other",
        "BG",
        "",
    ],
    "specimen_pred": ["ART.", "ART.", "ART", "art", "ART ", "VEN."],
    "comments": ["", 'a "quoted", broken\nline', " padded "],
    "kind": ["urine_output"] * 2
    + ["crystalloid_bolus", "colloid_bolus", "blood_products", "sbt", "crrt", "SBT"],
    "blood_products": ["RBC", "FFP", "platelet", "Platelet", "RBC "],
    "drug": [
        "antibiotic",
        "antibiotic",
        "antibiotic",
        "heparin",
        "dopamine",
        "vasopressin",
        "Heparin",
        "other",
    ],
    "antibiotic": [
        "Vancomycin",
        "oral VANCOMYCIN",
        "VANCOMYCİN",
        "Linezolid",
        "Céfa",
        "Céfa",
        "",
        "vanco",
    ],
    "ventilation_status": [
        "InvasiveVent",
        "InvasiveVent",
        "NonInvasiveVent",
        "HighFlow",
        "invasivevent",
    ],
    "event_type": ["purchase", "purchase", "error", "view", "Purchase", ""],
    "itemid": [
        227194,
        227194,
        227194,
        224385,
        224385,
        225448,
        225468,
        225477,
        226237,
        999999,
    ],
    "age": [17.9, 18.0, 40.0, 55.0, 61.5, 70.0, 91.0],
    "success": [0, 0, 1, 1, 1, 2, -1],
    "system_active": [0, 1, 1, 2],
    "cvp": [-5.0, 10.0, 29.5, 30.0, 200.0],
    "tidal_volume_observed": [0.0, 99.0, 100.0, 420.0, 500.0, 1000.0, 1001.0],
    "value": [0.5, 3.25, -8.0, 100.0, float("nan"), float("inf"), float("-inf")],
}
_REQUIRED_COLUMNS = {
    "subject_id",
    "hadm_id",
    "stay_id",
    "event_id",
    "admittime",
    "itemid",
    "panel",
    "kind",
    "drug",
}
_ROW_COUNTS = {
    "procedureevents": 2400,
    "vital_signs": 4000,
    "lab_results": 3000,
    "ventilator_setting": 2500,
}
_ROW_COUNTS |= {
    "stay_events": 2500,
    "medications": 1500,
    "events": 700,
    "sofa": 300,
    "weight_durations": 300,
}


def generate_edge_case_tables(seed=7, num_ids=300):
    """Generate tables that satisfy only the primary key and not-null constraints.

    Each ID column has a hot key on a third of the rows. IDs ignore the patient/admission/stay hierarchy and may be
    orphaned, rows are duplicated, and intervals overlap or end before they start. Most timestamps fall on the hour or
    within a microsecond of it, to exercise window boundaries.
    """
    rng = random.Random(seed)

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 540_000_000]))
        return (
            START
            + timedelta(
                days=rng.choice([0] * 12 + [28, 29, -400]), hours=rng.randrange(72)
            )
            + jitter
        )

    def random_value(column, dtype, base_id):
        if column not in _REQUIRED_COLUMNS and rng.random() < (
            0.3 if dtype == "double" else 0.06
        ):
            return None
        if column in _CATEGORICAL_VALUES:
            return rng.choice(_CATEGORICAL_VALUES[column])
        if column.endswith("_id"):
            return rng.choices(
                [HOT_KEY, base_id, rng.randrange(num_ids + 5)], [33, 62, 5]
            )[0]
        if dtype == "timestamp_ntz":
            return random_timestamp()
        return (
            rng.randrange(5)
            if dtype == "int"
            else rng.choice([0.0, 96.0, 96.0, -2.5, rng.randrange(800) / 4])
        )

    def random_row(table_name):
        base_id = rng.randrange(num_ids + 5)
        row = {
            column: random_value(column, dtype, base_id)
            for column, dtype in SCHEMAS[table_name].items()
        }
        if table_name == "procedureevents":
            row["starttime"] = random_timestamp()
        if table_name == "medications" and rng.random() < 0.1:
            row["stay_id"] = None
        if table_name == "admissions" and rng.random() < 0.7:
            row |= {
                "deathtime": None,
                "dischtime": random_timestamp() + timedelta(days=rng.randrange(30)),
            }
        if row.get("starttime") and row.get("endtime"):
            row["endtime"] = row["starttime"] + timedelta(
                hours=rng.choice([-3, 0, 0.25, 1, 1, 2, 4, 9, 30, 75])
            )
        return row

    tables = {}
    for table_name, schema in SCHEMAS.items():
        if table_name in ("patients", "admissions", "icustays"):
            tables[table_name] = [
                random_row(table_name) | {next(iter(schema)): key}
                for key in range(num_ids)
            ]
        else:
            rows = [
                random_row(table_name) for _ in range(_ROW_COUNTS.get(table_name, 500))
            ]
            tables[table_name] = rows + rng.choices(rows, k=len(rows) // 10)
    # Give the hot patient and stay enough admissions in one day that even a short window exceeds the join fan-out limit.
    tables["procedureevents"] += [
        {"subject_id": HOT_KEY, "hadm_id": -n, "stay_id": HOT_KEY, "itemid": 227194}
        | {
            "starttime": START + timedelta(days=2, minutes=5 * n),
            "storetime": random_timestamp(),
        }
        for n in range(1, SPAN_FANOUT + 2)
    ]
    return tables
