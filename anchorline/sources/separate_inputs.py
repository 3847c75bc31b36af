"""Build the twelve source tables from a warehouse that has one table per measurement, panel and drug."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from anchorline.functions.values import literal, alias_expressions
from anchorline.operators.events import union_by_name
from anchorline.sources.formats import read_options
from anchorline.sources.schemas import COMORBIDITIES, PANEL_MEASURES, SOURCE_SCHEMAS
from anchorline.sources.tables import (
    SourceError,
    SourceFolder,
    Tables,
    conform_to_schema,
)


class InputSpec(NamedTuple):
    """The source table that an input maps to, and the input's required columns."""

    source: str
    columns: str


def _make_input_specs(names: str, source: str, columns: str) -> dict[str, InputSpec]:
    return dict.fromkeys(names.split(), InputSpec(source, columns))


_READING_COLUMNS = "subject_id charttime"
_EPISODE_COLUMNS = "stay_id starttime endtime"
# Inputs that are unioned into their source table.
ROW_INPUTS = {
    "patients": InputSpec("patients", "subject_id gender anchor_year_group"),
    "admissions": InputSpec(
        "admissions", "hadm_id dischtime deathtime admission_type ethnicity"
    ),
    "icustays": InputSpec("icustays", "stay_id intime"),
    "procedureevents": InputSpec(
        "procedureevents", "subject_id hadm_id stay_id starttime itemid"
    ),
    "vital_signs": InputSpec(
        "vital_signs",
        f"{_READING_COLUMNS} heart_rate resp_rate mbp mbp_ni sbp sbp_ni dbp dbp_ni temperature spo2",
    ),
    "vital_other": InputSpec("vital_signs", f"{_READING_COLUMNS} cvp"),
    "gcs": InputSpec("vital_signs", f"{_READING_COLUMNS} gcs"),
    "height": InputSpec("vital_signs", f"{_READING_COLUMNS} height"),
    **{
        panel: InputSpec(
            "lab_results",
            f"{_READING_COLUMNS} {measures} {'specimen_pred' if panel == 'bg' else ''}",
        )
        for panel, measures in PANEL_MEASURES.items()
    },
    "ventilator_setting": InputSpec(
        "ventilator_setting",
        f"{_READING_COLUMNS} plateau_pressure tidal_volume_observed peep",
    ),
    "ventilator_other": InputSpec(
        "ventilator_setting", f"{_READING_COLUMNS} psv_level mean_airway_pressure mip"
    ),
    "urine_output": InputSpec("stay_events", "stay_id charttime urineoutput"),
    **_make_input_specs(
        "crystalloid_bolus colloid_bolus", "stay_events", "stay_id charttime amount"
    ),
    "blood_products": InputSpec(
        "stay_events", "stay_id inputtime blood_products amount"
    ),
    "sbt": InputSpec("stay_events", "stay_id charttime success"),
    "crrt": InputSpec("stay_events", "stay_id charttime system_active"),
    "antibiotic": InputSpec("medications", "subject_id starttime stoptime antibiotic"),
    "heparin": InputSpec("medications", _EPISODE_COLUMNS),
    **_make_input_specs(
        "dobutamine dopamine epinephrine norepinephrine phenylephrine vasopressin",
        "medications",
        _EPISODE_COLUMNS,
    ),
    "ventilation_durations": InputSpec(
        "ventilation_durations", f"{_EPISODE_COLUMNS} ventilation_status"
    ),
    "sofa": InputSpec("sofa", " ".join(SOURCE_SCHEMAS["sofa"])),
    "weight_durations": InputSpec("weight_durations", f"{_EPISODE_COLUMNS} weight"),
}
# Inputs that add columns to their source table. The first column is the join key.
COLUMN_INPUTS = {
    "age_info": InputSpec("admissions", "hadm_id age"),
    "comorbidity": InputSpec("admissions", " ".join(["hadm_id", *COMORBIDITIES])),
    "charlson": InputSpec("admissions", "hadm_id charlson_comorbidity_index"),
    "sapsii": InputSpec("icustays", "stay_id sapsii"),
}
# Discriminator columns that record which input each row of a unioned source table came from.
ORIGIN_COLUMNS = {"lab_results": "panel", "stay_events": "kind", "medications": "drug"}
COLUMN_RENAMES = {
    "urineoutput": "amount",
    "inputtime": "charttime",
    "stoptime": "endtime",
}
# Types that can be upcast losslessly to each declared type.
_SMALL_INT_TYPES = ("tinyint", "smallint")
_UPCASTABLE_TYPES = {
    "int": _SMALL_INT_TYPES,
    "bigint": (*_SMALL_INT_TYPES, "int"),
    "double": (*_SMALL_INT_TYPES, "int", "float"),
}


def _find_missing_inputs(inputs: Tables) -> Iterable[str]:
    for name, spec in (ROW_INPUTS | COLUMN_INPUTS).items():
        if name not in inputs:
            yield f"input {name} is missing"
        else:
            missing_columns = [
                column
                for column in spec.columns.split()
                if column not in inputs[name].columns
            ]
            yield from (f"{name}.{column} is missing" for column in missing_columns)


def load_catalog_inputs(
    spark: SparkSession, table_names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Load the inputs from the given catalog tables, raising on missing tables, missing columns or type mismatches."""
    specs = ROW_INPUTS | COLUMN_INPUTS
    available_inputs = [
        name
        for name in specs
        if name in table_names and spark.catalog.tableExists(table_names[name])
    ]
    inputs = {name: spark.table(table_names[name]) for name in available_inputs}
    errors = list(_find_missing_inputs(inputs))
    for name, df in inputs.items():
        source, columns = specs[name]
        for column, actual_type in df.dtypes:
            expected_type = SOURCE_SCHEMAS[source].get(
                COLUMN_RENAMES.get(column, column)
            )
            if column in columns.split() and actual_type not in (
                expected_type,
                *_UPCASTABLE_TYPES.get(expected_type, ()),
            ):
                errors.append(
                    f"{name}.{column} is {actual_type}, expected {expected_type}"
                )
    if errors:
        raise SourceError("; ".join(errors))
    return inputs


def _to_source_schema(name: str, df: DataFrame) -> DataFrame:
    source = ROW_INPUTS[name].source
    column_exprs = dict.fromkeys(SOURCE_SCHEMAS[source], "NULL")
    column_exprs |= {column: column for column in df.columns if column in column_exprs}
    column_exprs |= {
        COLUMN_RENAMES[column]: column
        for column in ROW_INPUTS[name].columns.split()
        if column in COLUMN_RENAMES
    }
    if source in ORIGIN_COLUMNS:
        column_exprs[ORIGIN_COLUMNS[source]] = literal(name)
    return conform_to_schema(
        df.selectExpr(*alias_expressions(column_exprs)), SOURCE_SCHEMAS[source]
    )


def combine_inputs(inputs: Tables) -> dict[str, DataFrame]:
    """Build the source tables as views over the 37 separate inputs, which may come from files, a catalog or JDBC.

    Optional columns that are missing from an input, such as ``storetime``, are filled with nulls.
    """
    if errors := list(_find_missing_inputs(inputs)):
        raise SourceError("; ".join(errors))
    tables = {
        source: union_by_name(
            _to_source_schema(name, inputs[name])
            for name in ROW_INPUTS
            if ROW_INPUTS[name].source == source
        )
        for source in SOURCE_SCHEMAS
    }
    for name, (source, columns) in COLUMN_INPUTS.items():
        join_key, *added_columns = columns.split()
        attributes_df = conform_to_schema(
            inputs[name],
            {
                column: SOURCE_SCHEMAS[source][column]
                for column in [join_key, *added_columns]
            },
        )
        tables[source] = (
            tables[source]
            .drop(*added_columns)
            .join(attributes_df, join_key, "full")
            .select(*SOURCE_SCHEMAS[source])
        )
    return tables


def import_separate_inputs(
    spark: SparkSession, inputs: str, source: str, file_format: str = "parquet"
) -> None:
    """Combine the ``<input>.<format>`` files under ``inputs`` and write them to a new source folder."""
    reader = spark.read.format(file_format).options(**read_options(file_format))
    input_dfs = {
        name: reader.load(f"{inputs}/{name}.{file_format}")
        for name in ROW_INPUTS | COLUMN_INPUTS
    }
    for name, df in combine_inputs(input_dfs).items():
        df.write.parquet(SourceFolder(spark, source).location(name))
