"""Stage 4: build a wide table with all features and outcomes for each included extubation.

Each source is aggregated to one row per anchor before any join, and features that share a source, key and window are
computed in one scan. A feature block contains only the anchors with matching rows. The blocks and anchors are bucketed
identically and joined in a single stage; defaults for unmatched anchors are filled in only at that point.
"""

import operator
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from anchorline.concurrency import run_in_parallel
from anchorline.features import baseline, bedside, drugs, fluids, labs, weaning
from anchorline.operators.anchors import Anchors
from anchorline.operators.assembly import (
    assemble_features,
    derive_ratios,
    fill_defaults,
)
from anchorline.operators.events import add_window_bounds
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import OUTCOME_SCHEMA, failed_within_expr, outcomes_after
from anchorline.plans.study import (
    ANCHOR_SCHEMA,
    ADMISSION_TABLE_OPTIONS,
    ID_COLUMNS,
    Study,
)
from anchorline.sources.schemas import (
    COMORBIDITIES,
    ORGAN_SCORES,
    TIMESTAMP_TYPE,
    typed_columns,
)
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable
from anchorline.sources.tables import SourceFolder, Tables, conform_to_schema

FeatureBlock = Callable[[Anchors, Tables], DataFrame]

KEY_SCHEMA = typed_columns("bigint", ID_COLUMNS) | typed_columns(
    TIMESTAMP_TYPE, "starttime endtime extubate_time"
)
# The 106 features, in matrix column order.
FEATURE_SCHEMA = (
    typed_columns("int", [*COMORBIDITIES, "charlson"])
    | typed_columns("double", "age")
    | typed_columns("string", baseline.CATEGORICAL_ATTRIBUTES)
    | typed_columns("double", "weight height bmi")
    | typed_columns("int", ["sapsii", *ORGAN_SCORES])
    | typed_columns("double", "gcs")
    | typed_columns("bigint", weaning.TRIAL_COUNTS)
    | typed_columns("int", weaning.TRIAL_PASS_WINDOWS)
    | typed_columns("double", "heart_rate resp_rate mbp sbp dbp spo2 temperature cvp")
    | typed_columns(
        "double",
        "plateau_pressure tidal_volume peep rsb psv_level mean_airway_pressure mip",
    )
    | typed_columns("double", labs.PANEL_MEANS)
    | typed_columns(
        "double",
        "ph pao2 paco2 fio2 pao2fio2ratio so2 baseexcess bicarbonate aado2 totalco2",
    )
    | typed_columns(
        "double",
        "hematocrit hemoglobin chloride calcium potassium sodium lactate clucose",
    )
    | typed_columns(
        "double",
        [*bedside.OXYGENATION_INDICES, "io_time", *fluids.FLUIDS, *fluids.TRANSFUSIONS],
    )
    | {"heparin_use": "int", "antibiotic_types": "bigint"}
    | typed_columns("int", "linezolid vancomycin crrt_use vaso_use")
    | typed_columns("double", "vent_duration")
)
MATRIX_SCHEMA = KEY_SCHEMA | FEATURE_SCHEMA | OUTCOME_SCHEMA
CASE_SCHEMA = ANCHOR_SCHEMA | FEATURE_SCHEMA | {"failed": "int"}
NUMERIC_FEATURES = [
    name for name in FEATURE_SCHEMA if name not in baseline.CATEGORICAL_ATTRIBUTES
]

_LAST_DAY_FEATURES = fluids.FLUIDS | fluids.TRANSFUSIONS | fluids.DIALYSIS
_TRIAL_FEATURES = (*weaning.TRIAL_COUNTS, *weaning.TRIAL_PASS_WINDOWS)
_ZERO_FILLED_FEATURES = (
    *ORGAN_SCORES,
    *_TRIAL_FEATURES,
    *_LAST_DAY_FEATURES,
    *drugs.INFUSIONS,
    *drugs.ANTIBIOTICS,
)


def build_matrix(
    anchors: Anchors,
    tables: Tables,
    outcomes: FeatureBlock | None = None,
    study: Study = Study(),
    one_row_each: bool = False,
) -> DataFrame:
    """Build the 121-column feature matrix. Pass ``outcomes`` to use stored labels instead of computing them.

    Overlapping weight or organ score intervals fan an anchor out to one row per combination. With ``one_row_each``,
    each of those features takes its maximum value instead, leaving one row per anchor.
    """
    feature_blocks = [
        partial(bedside.vitals_before, length=study.lookback),
        partial(bedside.ventilator_before, length=study.lookback),
        partial(drugs.infusions_before, length=study.lookback),
        partial(drugs.antibiotics_before, length=study.lookback),
        partial(fluids.stay_events_before, measures=_LAST_DAY_FEATURES),
        weaning.trials_before,
        weaning.ventilation_before,
        baseline.height_near,
        baseline.highest_weight_at if one_row_each else baseline.weights_at,
        baseline.highest_organ_scores_at if one_row_each else baseline.organ_scores_at,
        baseline.attributes_of,
        partial(
            labs.merged_labs_before,
            others=labs.PANEL_MEANS | labs.BLOOD_GAS,
            length=study.lookback,
        ),
    ]
    anchors = anchors.shared_by(len(feature_blocks))
    matched_anchors = replace(anchors, matched_only=True)
    build_labels = partial(
        outcomes or partial(outcomes_after, study=study), anchors, tables
    )
    tasks = [
        anchors.bucketed,
        build_labels,
        *(partial(block, matched_anchors, tables) for block in feature_blocks),
    ]
    wide_df = assemble_features(
        run_in_parallel(anchors.rows.sparkSession, operator.call, tasks),
        anchors.columns,
    )
    wide_df = derive_ratios(
        wide_df,
        baseline.BODY_MASS_INDEX
        | bedside.SHALLOW_BREATHING_INDEX
        | bedside.OXYGENATION_INDICES,
    )
    wide_df = fill_defaults(wide_df, dict.fromkeys(_ZERO_FILLED_FEATURES, 0))
    return conform_to_schema(
        add_window_bounds(wide_df, anchors.time, study.lookback), MATRIX_SCHEMA
    )


def matrix_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the stored feature matrix table."""
    return StoredTable(
        spark, f"{target}/feature_matrix", MATRIX_SCHEMA, **ADMISSION_TABLE_OPTIONS
    )


def study_cases(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return exactly one row per included extubation, with its 106 features and a 48-hour ``failed`` flag.

    The result is materialized because statistics and models read it several times. If ``target`` is given, it is
    persisted there and reused by later jobs until the source files change.
    """

    def build_cases() -> DataFrame:
        matrix_df = build_matrix(*load_study_inputs(spark, source), one_row_each=True)
        return conform_to_schema(
            matrix_df.selectExpr("*", f"{failed_within_expr()} AS failed"), CASE_SCHEMA
        )

    if target is None:
        return materialize(build_cases(), "cases")
    table = StoredTable(spark, f"{target}/study_cases", CASE_SCHEMA)
    fingerprint = SourceFolder(spark, source).fingerprint()
    return (
        table.read()
        if table.has_applied(fingerprint)
        else table.replace(build_cases(), fingerprint)
    )
