"""Small, interpretable models built on eight features available at the bedside."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from anchorline.catalog import job
from anchorline.features.bedside import SHALLOW_BREATHING_INDEX, VENTILATOR, VITALS
from anchorline.features.weaning import ventilation_before
from anchorline.functions.aggregates import Aggregates, select_aggregates
from anchorline.functions.values import alias_expressions
from anchorline.operators.anchors import Anchors
from anchorline.operators.assembly import (
    assemble_features,
    attach_attributes,
    derive_ratios,
)
from anchorline.operators.spans import lookback
from anchorline.operators.summaries import summarize
from anchorline.operators.valid_time import summarize_point_in_time
from anchorline.plans.cohort import load_study_inputs
from anchorline.plans.outcomes import failed_within_expr, outcomes_after, with_follow_up
from anchorline.plans.study import ID_COLUMNS, LOOKBACK
from anchorline.sources.scratch import materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import Tables, create_small_df
from anchorline.stats.clusters import k_means
from anchorline.stats.logistic import (
    MODEL_SCHEMA,
    LogisticModel,
    fit_numeric_terms,
    save_model,
)
from anchorline.stats.survival import fit_cox_regression

INPUT_FEATURES = (
    "age",
    "sapsii",
    "gcs",
    "resp_rate",
    "spo2",
    "rsb",
    "peep",
    "vent_duration",
)


def compute_model_inputs(
    anchors: Anchors, tables: Tables, live: bool = False
) -> DataFrame:
    """Compute the eight features as in the feature matrix. If ``live``, use only readings stored by the anchor time."""

    def aggregate_readings(table_name: str, aggregates: Aggregates) -> DataFrame:
        if live:
            return summarize_point_in_time(
                anchors,
                tables[table_name],
                ["subject_id"],
                "charttime",
                "storetime",
                LOOKBACK,
                aggregates,
            )
        return summarize(
            anchors,
            tables[table_name],
            ["subject_id"],
            "charttime",
            {lookback(LOOKBACK): aggregates},
        )

    feature_blocks = [
        aggregate_readings(
            "vital_signs", select_aggregates(VITALS, "gcs", "resp_rate", "spo2")
        ),
        aggregate_readings(
            "ventilator_setting", select_aggregates(VENTILATOR, "tidal_volume", "peep")
        ),
        ventilation_before(anchors, tables),
    ]
    features_df = derive_ratios(
        assemble_features(feature_blocks, anchors.columns), SHALLOW_BREATHING_INDEX
    )
    features_df = attach_attributes(
        features_df, tables["icustays"], "stay_id", ["sapsii"]
    )
    return attach_attributes(
        features_df, tables["admissions"], "hadm_id", ["age"]
    ).select(*anchors.columns, *INPUT_FEATURES)


def build_cases(
    anchors: Anchors, tables: Tables, *feature_blocks: DataFrame, live: bool = False
) -> DataFrame:
    """Materialize the anchors with their inputs, outcomes, extra ``feature_blocks`` and the ``failed`` label."""
    feature_blocks = [
        compute_model_inputs(anchors, tables, live),
        outcomes_after(anchors, tables),
        *feature_blocks,
    ]
    cases_df = assemble_features(feature_blocks, anchors.columns)
    return materialize(
        cases_df.selectExpr("*", f"{failed_within_expr()} AS failed"), "bedside-cases"
    )


def bedside_cases(spark: SparkSession, source: str) -> DataFrame:
    """Run :func:`build_cases` on the extubations in a source folder that are included in the study."""
    return build_cases(*load_study_inputs(spark, source))


def _standardise_inputs(
    cases_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    return cases_df.selectExpr(
        *passthrough_columns,
        *alias_expressions(
            {
                term.feature: term.sql
                for term in fit_numeric_terms(cases_df, INPUT_FEATURES)
            }
        ),
    )


def fit_odds_model(
    cases_df: DataFrame, label_column: str = "failed"
) -> LogisticModel | None:
    """Fit a ridge logistic regression of the binary ``label_column`` on the standardised inputs.

    The penalty adds half the sum of squared coefficients to the total log-loss. Return None unless both classes occur.
    """
    row_count, positive_count = cases_df.selectExpr(
        "count(*)", f"count_if({label_column} = 1)"
    ).first()
    if positive_count in (0, row_count):
        return None
    return LogisticModel.fit(
        cases_df,
        fit_numeric_terms(cases_df, INPUT_FEATURES),
        label_column,
        ridge=1 / row_count,
    )


def odds_model_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of odds model coefficients, with each input's mean and standard deviation."""
    return StoredTable(spark, f"{target}/failure_odds_model", MODEL_SCHEMA)


@job
def failure_odds_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit and save a logistic model of failure within 48 hours, and return its odds ratios per standard deviation."""
    model = fit_odds_model(bedside_cases(spark, source))
    target = resolve_target_folder(spark, target, "failure_odds_model", source)
    coefficients_df = save_model(model, odds_model_table(spark, target))
    return coefficients_df.selectExpr(
        "term", "coefficient", "exp(coefficient) AS odds_ratio"
    )


@job
def reintubation_hazard_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate reintubation hazard ratios per standard deviation, censoring at death, discharge and 28 days."""
    survival_df = _standardise_inputs(
        with_follow_up(bedside_cases(spark, source)), ["follow_up", "reintubated"]
    )
    coefficients = fit_cox_regression(
        survival_df, INPUT_FEATURES, "follow_up", "reintubated"
    )
    rows = [
        {"term": term, "coefficient": coef}
        for term, coef in zip(INPUT_FEATURES, coefficients.tolist(), strict=True)
    ]
    coefficients_df = create_small_df(
        spark, rows, {"term": "string", "coefficient": "double"}
    )
    return coefficients_df.withColumn("hazard_ratio", exp("coefficient"))


@job
def extubation_phenotypes(
    spark: SparkSession, source: str, groups: int = 4
) -> DataFrame:
    """Cluster extubations into phenotypes using k-means on the standardised inputs only, to compare failure rates."""
    cases_df = _standardise_inputs(
        bedside_cases(spark, source), [*ID_COLUMNS, "failed"]
    )
    return k_means(cases_df, ID_COLUMNS, INPUT_FEATURES, groups, "phenotype").select(
        *ID_COLUMNS, "failed", "phenotype", "distance"
    )
