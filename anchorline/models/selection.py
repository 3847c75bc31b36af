"""Model and feature selection, always evaluated on patients excluded from training."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from anchorline.catalog import job
from anchorline.concurrency import run_in_parallel
from anchorline.functions.values import alias_expressions
from anchorline.models.risk import fit_risk_model, learn_terms, with_holdout
from anchorline.operators.events import unpivot_non_null, union_by_name
from anchorline.plans.matrix import FEATURE_SCHEMA, study_cases
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources.schemas import typed_columns
from anchorline.sources.scratch import checkpoint_deterministically, materialize
from anchorline.sources.stored import StoredTable, resolve_target_folder
from anchorline.sources.tables import conform_to_schema, create_small_df
from anchorline.stats.logistic import LogisticModel, assemble_feature_vector
from anchorline.stats.ranks import compute_roc_auc

logger = logging.getLogger(__name__)

NUM_FOLDS = 5
CANDIDATE_MODELS = {
    "ridge_logistic": (LogisticRegression, {"regParam": 0.1}),
    "elastic_net_logistic": (
        LogisticRegression,
        {"regParam": 0.03, "elasticNetParam": 0.3},
    ),
    "random_forest": (
        RandomForestClassifier,
        {"numTrees": 60, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 1},
    ),
}
FEATURE_COUNTS = (len(FEATURE_SCHEMA), 60, 36, 22, 14, 9, 6, 4)

SELECTION_SCHEMA = typed_columns("bigint", ID_COLUMNS) | {
    "candidate": "string",
    "failed": "int",
    "fold": "int",
    "risk": "double",
    "chosen": "int",
}
CANDIDATE_SCHEMA = {
    "candidate": "string",
    "settings": "string",
    "auc": "double",
    "chosen": "int",
}
ELIMINATION_SCHEMA = (
    {"feature_count": "int", "feature": "string", "feature_rank": "int"}
    | typed_columns("double", "weight validation_auc held_out_auc")
    | {"chosen": "int"}
)


def assign_folds(cases_df: DataFrame) -> DataFrame:
    """Add a ``fold`` column by hashing the patient ID, so no patient leaks between the training and test sets."""
    return cases_df.withColumn(
        "fold", expr(f"INT(pmod(xxhash64(subject_id), {NUM_FOLDS}))")
    )


def cross_validate(cases_df: DataFrame) -> DataFrame:
    """Return out-of-fold risks in one column per candidate, fitting preprocessing and models on the other folds only."""
    spark = cases_df.sparkSession
    passthrough_columns = [*ID_COLUMNS, "failed", "fold"]
    fold_labels = cases_df.select("fold", "failed").distinct().collect()

    def score_fold(fold: int) -> DataFrame:
        train_labels = {row.failed for row in fold_labels if row.fold != fold}
        if len(train_labels) < 2:
            fallback_risk = lit(float(min(train_labels, default=0.5)))
            return cases_df.where(f"fold = {fold}").select(
                *passthrough_columns,
                *(fallback_risk.alias(name) for name in CANDIDATE_MODELS),
            )
        features_df = checkpoint_deterministically(
            assemble_feature_vector(
                cases_df,
                learn_terms(cases_df.where(f"fold <> {fold}")),
                passthrough_columns,
            ),
            ID_COLUMNS,
        )
        train_df = features_df.where(f"fold <> {fold}")
        test_df = features_df.where(f"fold = {fold}")
        for name, (estimator_cls, params) in CANDIDATE_MODELS.items():
            model = estimator_cls(labelCol="failed", probabilityCol=name, **params).fit(
                train_df
            )
            test_df = model.transform(test_df).drop("prediction", "rawPrediction")
        return test_df.select(
            *passthrough_columns,
            *(vector_to_array(col(name))[1].alias(name) for name in CANDIDATE_MODELS),
        )

    return union_by_name(run_in_parallel(spark, score_fold, range(NUM_FOLDS)))


def candidate_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of hyperparameters and cross-validated ROC AUC for each candidate model."""
    return StoredTable(spark, f"{target}/model_candidates", CANDIDATE_SCHEMA)


@job
def model_selection(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the out-of-fold risk per case and candidate, flagging the candidate with the best ROC AUC as ``chosen``.

    Each candidate's hyperparameters and AUC are logged and saved.
    """
    wide_df = materialize(
        cross_validate(assign_folds(study_cases(spark, source, target))), "out-of-fold"
    )
    risks_df = unpivot_non_null(
        wide_df,
        [*ID_COLUMNS, "failed", "fold"],
        list(CANDIDATE_MODELS),
        "candidate",
        "risk",
    )
    auc_by_candidate = {
        row.candidate: row.auc
        for row in compute_roc_auc(risks_df, ["candidate"], "risk", "failed").collect()
    }
    best_candidate = max(
        CANDIDATE_MODELS, key=lambda name: auc_by_candidate.get(name) or 0.0
    )
    report = [
        {
            "candidate": name,
            "settings": f"{estimator_cls.__name__} {params}",
            "auc": auc_by_candidate.get(name),
            "chosen": int(name == best_candidate),
        }
        for name, (estimator_cls, params) in CANDIDATE_MODELS.items()
    ]
    logger.info("cross-validated candidates: %s", report)
    target = resolve_target_folder(spark, target, "model_selection", source)
    candidate_table(spark, target).replace(
        create_small_df(spark, report, CANDIDATE_SCHEMA)
    )
    return conform_to_schema(
        risks_df.withColumn("chosen", col("candidate") == best_candidate),
        SELECTION_SCHEMA,
    )


def compute_feature_importances(
    model: LogisticModel, features: Sequence[str]
) -> dict[str, float]:
    """Return the L2 norm of each feature's standardised coefficients, in descending order."""
    squared_norms = dict.fromkeys(features, 0.0)
    for term, coef in model.coefficients.items():
        squared_norms[term.feature] += coef**2
    ranked_features = sorted(
        features, key=lambda feature: -round(squared_norms[feature], 12)
    )
    return {feature: squared_norms[feature] ** 0.5 for feature in ranked_features}


@job
def compact_model_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feature_counts: Sequence[int] = FEATURE_COUNTS,
    allowed_loss: float = 0.01,
) -> DataFrame:
    """Run recursive feature elimination to find a small feature set that predicts nearly as well as the full set.

    Return one row per step and remaining feature. The ``chosen`` step has the fewest features among those whose
    validation ROC AUC is within ``allowed_loss`` of the first step's. The holdout set is not used for training or
    selection, so ``held_out_auc`` is an unbiased estimate.
    """
    split_expr = "CASE WHEN held_out = 1 THEN 'held_out' WHEN fold = 0 THEN 'validation' ELSE 'training' END"
    cases_df = assign_folds(
        with_holdout(study_cases(spark, source, target))
    ).withColumn("role", expr(split_expr))
    train_df = cases_df.where("role = 'training'")
    terms = learn_terms(train_df)

    ranked_features = list(FEATURE_SCHEMA)
    models = {}
    importances = {}
    for size in sorted(feature_counts, reverse=True):
        selected_features = ranked_features[:size]
        models[size] = fit_risk_model(
            train_df, [term for term in terms if term.feature in selected_features]
        )
        importances[size] = compute_feature_importances(models[size], selected_features)
        ranked_features = list(importances[size])

    risk_exprs = {f"top_{size}": model.risk for size, model in models.items()}
    scored_df = materialize(
        cases_df.where("role <> 'training'").selectExpr(
            "role", "failed", *alias_expressions(risk_exprs)
        ),
        "risks",
    )
    step_risks_df = unpivot_non_null(
        scored_df, ["role", "failed"], list(risk_exprs), "step", "risk"
    )
    auc_df = compute_roc_auc(step_risks_df, ["step", "role"], "risk", "failed")
    auc = {
        (row.role, int(row.step.removeprefix("top_"))): row.auc
        for row in auc_df.collect()
    }

    baseline_auc = auc.get(("validation", max(models)))
    eligible_sizes = [
        size
        for size in models
        if baseline_auc is not None
        and auc["validation", size] >= baseline_auc - allowed_loss
    ]
    chosen_size = min(eligible_sizes, default=max(models))
    rows = [
        {
            "feature_count": size,
            "feature": feature,
            "feature_rank": rank,
            "weight": importance,
            "validation_auc": auc.get(("validation", size)),
            "held_out_auc": auc.get(("held_out", size)),
            "chosen": int(size == chosen_size),
        }
        for size in models
        for rank, (feature, importance) in enumerate(importances[size].items(), 1)
    ]
    return create_small_df(spark, rows, ELIMINATION_SCHEMA)
