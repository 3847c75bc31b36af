"""Laboratory features before an anchor. Results are joined by patient, regardless of stay."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from anchorline.catalog import job
from anchorline.functions.aggregates import (
    Aggregate,
    Aggregates,
    highest,
    mean,
    with_filter,
)
from anchorline.functions.times import HOUR, elapsed
from anchorline.functions.values import literal
from anchorline.operators.anchors import Anchors
from anchorline.operators.assembly import coalesce_columns
from anchorline.operators.events import unpivot_non_null
from anchorline.operators.spans import history_span, lookback
from anchorline.operators.summaries import summarize
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.study import ID_COLUMNS, LOOKBACK
from anchorline.sources.schemas import SOURCE_SCHEMAS, get_measure_columns
from anchorline.sources.tables import Tables

IS_ARTERIAL_BLOOD_GAS = "panel = 'bg' AND specimen_pred IN ('ART.', 'ART')"
LAB_MEASURES = get_measure_columns(SOURCE_SCHEMAS["lab_results"])


def _panel_filter(panel: str) -> str:
    return f"panel = {literal(panel)}"


def _build_mean_aggregates(
    condition: str, *columns: str, **aliased: str
) -> dict[str, Aggregate]:
    expressions = {name: name for name in columns} | aliased
    return with_filter(
        {name: mean(expression) for name, expression in expressions.items()}, condition
    )


CHEMISTRY = _build_mean_aggregates(
    _panel_filter("chemistry"),
    "albumin",
    "total_protein",
    "aniongap",
    "bun",
    "creatinine",
    "globulin",
)
COAGULATION = _build_mean_aggregates(
    _panel_filter("coagulation"), "fibrinogen", "inr", "pt", "ptt"
)
BLOOD_COUNT = _build_mean_aggregates(
    _panel_filter("complete_blood_count"),
    "mch",
    "mchc",
    "mcv",
    "platelet",
    "rbc",
    "rdw",
    "wbc",
)
LIVER = _build_mean_aggregates(
    _panel_filter("enzyme"),
    "alt",
    "ast",
    "alp",
    tbil="bilirubin_total",
    dbil="bilirubin_direct",
    ibil="bilirubin_indirect",
)
CARDIAC = _build_mean_aggregates(_panel_filter("lab_other"), "nt_pro_bnp")
PANEL_MEANS = CHEMISTRY | COAGULATION | BLOOD_COUNT | LIVER | CARDIAC

BLOOD_GAS = (
    _build_mean_aggregates(
        IS_ARTERIAL_BLOOD_GAS,
        "ph",
        pao2="po2",
        paco2="pco2",
        fio2="coalesce(fio2_chartevents, fio2)",
    )
    | _build_mean_aggregates(
        IS_ARTERIAL_BLOOD_GAS, "pao2fio2ratio", "so2", "baseexcess", aado2="aado2_calc"
    )
    | _build_mean_aggregates(IS_ARTERIAL_BLOOD_GAS, "totalco2", "sodium", "lactate")
)

# Features that blood gas analysers also report, mapped to (primary panel, measure column). Glucose is spelled
# "clucose" in the feature matrix, and downstream consumers depend on that spelling.
SHARED_WITH_BLOOD_GAS = {
    "bicarbonate": ("chemistry", "bicarbonate"),
    "hematocrit": ("complete_blood_count", "hematocrit"),
    "hemoglobin": ("complete_blood_count", "hemoglobin"),
    "chloride": ("chemistry", "chloride"),
    "calcium": ("chemistry", "calcium"),
    "potassium": ("chemistry", "potassium"),
    "clucose": ("chemistry", "glucose"),
}


def build_shared_means(panel: str) -> dict[str, Aggregate]:
    """Build mean aggregates over ``panel`` for the measures that it shares with blood gas."""
    return _build_mean_aggregates(
        _panel_filter(panel),
        *(
            measure
            for primary, measure in SHARED_WITH_BLOOD_GAS.values()
            if primary == panel
        ),
    )


def aggregate_labs_before(
    anchors: Anchors, tables: Tables, measures: Aggregates, length: timedelta = LOOKBACK
) -> DataFrame:
    """Aggregate the patient's lab results in ``[T - length, T)``, using a single scan for all panels."""
    return summarize(
        anchors,
        tables["lab_results"],
        ["subject_id"],
        "charttime",
        {lookback(length): measures},
    )


def merged_labs_before(
    anchors: Anchors,
    tables: Tables,
    others: Aggregates | None = None,
    length: timedelta = LOOKBACK,
) -> DataFrame:
    """Average the measures that have two sources, and compute any additional aggregates in ``others``.

    The primary panel's mean takes precedence, with arterial blood gas as the fallback. The means are coalesced after
    aggregation, so a value never mixes sources.
    """
    means, source_columns = {}, {}
    for name, (panel, measure) in SHARED_WITH_BLOOD_GAS.items():
        source_means = {
            f"_main_{name}": mean(measure).where(_panel_filter(panel)),
            f"_gas_{name}": mean(measure).where(IS_ARTERIAL_BLOOD_GAS),
        }
        means |= source_means
        source_columns[name] = list(source_means)
    return coalesce_columns(
        aggregate_labs_before(anchors, tables, {**(others or {}), **means}, length),
        source_columns,
    ).drop(*means)


@job
def lab_panel_means(spark: SparkSession, source: str) -> DataFrame:
    """Average chemistry, coagulation, blood count, liver and cardiac results in the four hours before extubation."""
    return aggregate_labs_before(*load_study_inputs(spark, source), PANEL_MEANS).drop(
        "extubate_time"
    )


@job
def arterial_blood_gas(spark: SparkSession, source: str) -> DataFrame:
    """Average arterial blood gas results in the four hours before extubation."""
    return aggregate_labs_before(*load_study_inputs(spark, source), BLOOD_GAS).drop(
        "extubate_time"
    )


@job
def merged_labs(spark: SparkSession, source: str) -> DataFrame:
    """Average seven lab measures in the four hours before extubation, falling back to arterial blood gas."""
    return merged_labs_before(*load_study_inputs(spark, source)).drop("extubate_time")


@job
def latest_labs_before_extubation(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest value and age of each measure as of extubation, since four-hour windows are sparse.

    Timestamp ties are broken by taking the lowest value.
    """
    anchors, tables = load_study_inputs(spark, source)
    lab_results = tables["lab_results"].where(
        f"panel <> 'bg' OR ({IS_ARTERIAL_BLOOD_GAS})"
    )
    unpivoted = unpivot_non_null(
        lab_results,
        ["subject_id", "charttime", "panel"],
        LAB_MEASURES,
        "measure",
        "value",
    )
    windows = {
        history_span(): {"result": highest("struct(charttime, -value AS negated)")}
    }
    return summarize(
        anchors,
        unpivoted,
        ["subject_id"],
        "charttime",
        windows,
        by=["panel", "measure"],
    ).selectExpr(
        *ID_COLUMNS,
        "panel",
        "measure",
        "result.charttime AS result_time",
        "-result.negated AS result_value",
        f"{elapsed('result.charttime', anchors.time, HOUR)} AS age_hours",
    )
