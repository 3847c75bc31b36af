"""Logistic regression models that include their preprocessing, are stored as tables and are scored in plain SQL."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from anchorline.functions.values import flag, literal, value_if, sum_of
from anchorline.operators.events import unpivot_non_null
from anchorline.sources.schemas import typed_columns
from anchorline.sources.scratch import checkpoint
from anchorline.sources.stored import StoredTable
from anchorline.sources.tables import create_small_df

MODEL_SCHEMA = (
    typed_columns("string", "term feature level")
    | {"bucket": "int"}
    | typed_columns("double", "mean deviation clip coefficient")
)
RARE_CATEGORY_BUCKETS = 32


@dataclass(frozen=True)
class Term:
    """A standardised model input: a numeric feature, or an indicator for a category ``level`` or hash ``bucket``."""

    feature: str
    level: str | None
    mean: float
    deviation: float
    clip: float | None = None
    bucket: int | None = None

    @property
    def name(self) -> str:
        """The term's name in reports."""
        if self.bucket is not None:
            return f"{self.feature}#{self.bucket}"
        return self.feature if self.level is None else f"{self.feature}={self.level}"

    @property
    def sql(self) -> str:
        """The SQL expression for the input's z-score, clipped to +/- ``clip``. Nulls and constant inputs give 0."""
        if self.deviation == 0:
            return "0D"
        raw_expr = (
            f"`{self.feature}`"
            if self.level is None
            else flag(f"`{self.feature}` = {literal(self.level)}")
        )
        if self.bucket is not None:
            raw_expr = flag(f"{_hash_bucket_expr(raw_expr)} = {self.bucket}")
        scaled_expr = f"coalesce(({raw_expr} - {literal(self.mean)}) * {literal(1 / self.deviation)}, 0D)"
        if self.clip is None:
            return scaled_expr
        return f"least(greatest({scaled_expr}, {literal(-self.clip)}), {literal(self.clip)})"


def fit_numeric_terms(
    df: DataFrame, features: Sequence[str], clip: float | None = None
) -> list[Term]:
    """Fit one term per feature from the mean and population standard deviation of its non-null values."""
    values_df = unpivot_non_null(df, [], features, "feature", "value")
    moments_df = values_df.groupBy("feature").agg(avg("value"), stddev_pop("value"))
    feature_stats = {
        feature: (mean, stddev) for feature, mean, stddev in moments_df.collect()
    }
    terms = [
        Term(feature, None, *feature_stats.get(feature, (0.0, 0.0)), clip)
        for feature in features
    ]
    # A standard deviation this small is rounding error in a constant feature, which standardising would amplify.
    return [
        (
            replace(term, deviation=0.0)
            if term.deviation <= 1e-12 * abs(term.mean)
            else term
        )
        for term in terms
    ]


def _hash_bucket_expr(expr: str) -> str:
    return value_if(
        f"{expr} IS NOT NULL", f"INT(pmod(xxhash64({expr}), {RARE_CATEGORY_BUCKETS}))"
    )


def fit_category_terms(
    df: DataFrame, features: Sequence[str], min_frequency: float = 0.02
) -> list[Term]:
    """Fit one term per category in at least ``min_frequency`` of the rows, and one per hash bucket with a rarer one.

    This encodes every category while keeping the number of terms bounded regardless of cardinality.
    """
    row_count = df.count()
    counts_df = (
        unpivot_non_null(df, [], features, "feature", "level")
        .groupBy("feature", "level")
        .count()
    )
    is_rare = col("count") < min_frequency * row_count
    buckets_df = counts_df.groupBy("feature", F.expr(_hash_bucket_expr("level"))).agg(
        F.sum("count"), F.max(is_rare).alias("has_rare")
    )

    def compute_moments(match_count: int) -> tuple[float, float]:
        return (
            match_count / row_count,
            math.sqrt(match_count * (row_count - match_count)) / row_count,
        )

    common_levels, rare_buckets = (
        sorted(subset_df.collect())
        for subset_df in (counts_df.where(~is_rare), buckets_df.where("has_rare"))
    )
    level_terms = [
        Term(feature, level, *compute_moments(n)) for feature, level, n in common_levels
    ]
    return level_terms + [
        Term(feature, None, *compute_moments(n), bucket=bucket)
        for feature, bucket, n, _ in rare_buckets
    ]


def assemble_feature_vector(
    df: DataFrame, terms: Sequence[Term], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and assemble the terms into the ``features`` vector that MLlib expects."""
    vector = array_to_vector(F.expr(f"array({', '.join(term.sql for term in terms)})"))
    return df.select(
        *keep_cols,
        vector.alias("features", metadata={"ml_attr": {"num_attrs": len(terms)}}),
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one coefficient per term."""

    intercept: float
    coefficients: dict[Term, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        terms: Sequence[Term],
        label_col: str,
        ridge: float,
        tolerance: float = 1e-12,
    ):
        """Minimise the mean negative log-likelihood plus ``ridge / 2`` times the sum of squared coefficients."""
        estimator = LogisticRegression(
            labelCol=label_col,
            family="binomial",
            regParam=ridge,
            standardization=False,
            maxIter=500,
            tol=tolerance,
        )
        # Checkpoint to truncate the lineage, or every iteration would resend the plan for all terms to its tasks.
        model = estimator.fit(
            checkpoint(assemble_feature_vector(df, terms, [label_col]))
        )
        return cls(
            model.intercept,
            dict(zip(terms, model.coefficients.toArray().tolist(), strict=True)),
        )

    @property
    def contributions(self) -> dict[str, str]:
        """The SQL expression for each feature's log-odds contribution, relative to a case with all-average inputs."""
        exprs_by_feature: dict[str, list[str]] = {}
        for term, coefficient in self.coefficients.items():
            exprs_by_feature.setdefault(term.feature, []).append(
                f"{literal(coefficient)} * {term.sql}"
            )
        return {feature: sum_of(exprs) for feature, exprs in exprs_by_feature.items()}

    @property
    def log_odds(self) -> str:
        """The SQL expression for the predicted log-odds."""
        return sum_of([literal(self.intercept), *self.contributions.values()])

    @property
    def risk(self) -> str:
        """The SQL expression for the predicted probability."""
        return f"1 / (1 + exp(-{self.log_odds}))"


def save_model(
    model: LogisticModel | None, table: StoredTable, *tags: str
) -> DataFrame:
    """Overwrite the table with one row per term plus the intercept, or no rows without a model, and return them."""
    rows = []
    if model is not None:
        rows.append({"term": "intercept", "coefficient": model.intercept})
        for term, coefficient in model.coefficients.items():
            rows.append({"term": term.name, **asdict(term), "coefficient": coefficient})
    return table.replace(create_small_df(table.spark, rows, MODEL_SCHEMA), *tags)


def load_model(table: StoredTable) -> LogisticModel | None:
    """Load a model written by :func:`save_model`, or return None if the table is empty."""
    rows = sorted(
        table.read().collect(), key=lambda row: (row.feature is not None, row.term)
    )
    if not rows:
        return None
    intercept_row, *term_rows = rows
    coefficients = {
        Term(*(row[field.name] for field in fields(Term))): row.coefficient
        for row in term_rows
    }
    return LogisticModel(intercept_row.coefficient, coefficients)
