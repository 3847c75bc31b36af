"""Kaplan-Meier curves and Cox regression on exact integer durations."""

import functools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, xxhash64

from anchorline.functions.aggregates import as_columns, count, exists_flag, total
from anchorline.functions.values import log_bucket
from anchorline.operators.ordered import add_running_aggregates
from anchorline.sources.scratch import checkpoint

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kaplan_meier(
    df: DataFrame,
    group_cols: Sequence[str],
    duration_col: str,
    event_col: str,
    period_length: int,
    num_periods: int,
    period_col: str,
) -> DataFrame:
    """Return each group's life table for periods 1 to ``num_periods``, each ``period_length`` long.

    Each row has ``at_risk`` at the start of the period, its ``event_count`` and ``censored_count``, and ``survival``
    at its end. Durations must be positive. The estimate uses the exact durations; only the output is binned by period.
    """
    exits_df = df.groupBy(*group_cols, duration_col).agg(
        *as_columns({"leaving": count(), "events": total(event_col)})
    )
    risk_sets_df = add_running_aggregates(
        exits_df,
        group_cols,
        [duration_col],
        log_bucket(duration_col),
        backward={"followed": total("leaving")},
    )
    period_aggs = {
        "leaving": total("leaving"),
        "events": total("events"),
        "log_survival": total("log1p(-events / followed)").where("events < followed"),
        "extinct": exists_flag("events = followed"),
    }
    exit_period = expr(
        f"least(({duration_col} - 1) DIV {period_length}, {num_periods}) + 1 AS ends_in"
    )
    life_table_aggs = {
        "at_risk": total("leaving", default=0).where(f"ends_in >= {period_col}"),
        "event_count": total("events", default=0).where(f"ends_in = {period_col}"),
        "censored_count": total("leaving - events", default=0).where(
            f"ends_in = {period_col}"
        ),
        "log_survival": total("log_survival", default=0.0).where(
            f"ends_in <= {period_col}"
        ),
        "extinct": exists_flag(f"extinct = 1 AND ends_in <= {period_col}"),
    }
    return (
        risk_sets_df.groupBy(*group_cols, exit_period)
        .agg(*as_columns(period_aggs))
        .selectExpr("*", f"explode(sequence(1, {num_periods})) AS {period_col}")
        .groupBy(*group_cols, period_col)
        .agg(*as_columns(life_table_aggs))
        .withColumn("survival", expr("IF(extinct = 1, 0D, exp(log_survival))"))
        # Keep survival non-increasing: rounding errors from the summation order could otherwise raise a later estimate.
        .withColumn(
            "survival",
            F.min("survival").over(Window.partitionBy(*group_cols).orderBy(period_col)),
        )
        .drop("log_survival", "extinct")
    )


def fit_cox_regression(
    df: DataFrame,
    feature_cols: Sequence[str],
    duration_col: str,
    event_col: str,
    ridge: float = 1.0,
    tolerance: float = 1e-6,
    max_iter: int = 100,
) -> np.ndarray:
    """Maximise the partial log-likelihood, with Breslow ties, minus ``ridge / 2`` times the squared coefficients.

    The rows are sorted once by descending duration, so that every risk set is a prefix. Each Newton step then takes
    two scans and no shuffle: the first computes partition totals, and the second computes prefix sums within each
    partition starting from those totals. Only a small matrix per partition is collected to the driver.
    """
    num_features = len(feature_cols)
    cases_df = df.selectExpr(
        f"{duration_col} AS duration",
        "0L AS deaths",
        f"INT({event_col}) AS event",
        *feature_cols,
    )
    # One marker row per event time sorts after all cases tied at that time, so ties can span several partitions.
    markers_df = (
        cases_df.where("event = 1")
        .groupBy("duration")
        .agg(F.count("*").alias("deaths"))
    )
    sort_cols = [desc("duration"), "deaths"]
    sorted_df = checkpoint(
        cases_df.unionByName(markers_df, allowMissingColumns=True)
        .fillna(0)
        .repartitionByRange(*sort_cols, xxhash64(*feature_cols))
        .sortWithinPartitions(*sort_cols)
        .drop("duration")
    )

    def scan_partitions(
        coefficients: np.ndarray, carried: np.ndarray | None
    ) -> np.ndarray:
        scan_fn = functools.partial(
            _scan_risk_sets, coefficients=coefficients, carried=carried
        )
        rows = sorted(
            sorted_df.mapInPandas(
                scan_fn, "partition int, sums array<double>"
            ).collect()
        )
        partition_sums = np.zeros(
            (sorted_df.rdd.getNumPartitions(), num_features + 1, num_features + 1)
        )
        for partition_id, values in rows:
            partition_sums[partition_id] = np.reshape(
                values, (num_features + 1, num_features + 1)
            )
        return partition_sums

    best_beta = np.zeros(num_features)
    best_objective = -np.inf
    step = np.zeros(num_features)
    for _ in range(max_iter):
        beta = best_beta + step
        prefix_sums = np.cumsum(scan_partitions(beta, None), axis=0)
        terms = scan_partitions(
            beta, np.concatenate([np.zeros_like(prefix_sums[:1]), prefix_sums[:-1]])
        ).sum(axis=0)
        objective = terms[0, 0] - ridge * beta @ beta / 2
        if not (
            np.isfinite(terms).all()
            and objective >= best_objective - 1e-10 * abs(objective)
        ):
            step /= 2
            continue
        best_beta, best_objective = beta, objective
        step = np.linalg.solve(
            terms[1:, 1:] + ridge * np.eye(num_features),
            terms[0, 1:] - ridge * best_beta,
        )
        if np.abs(step).max() < tolerance:
            return best_beta + step
    raise RuntimeError(f"the Cox model did not converge in {max_iter} steps")


def _scan_risk_sets(
    batches: Iterator[pd.DataFrame],
    coefficients: np.ndarray,
    carried: np.ndarray | None,
) -> Iterator[pd.DataFrame]:
    """Reduce a sorted partition to one square matrix.

    If ``carried`` is None, the matrix is the sum of ``hazard * z z'`` for ``z = (1, features)``. Otherwise ``carried``
    holds those sums over the preceding partitions, and the matrix has the partition's log-likelihood at ``[0, 0]``,
    the gradient at ``[0, 1:]`` and the information matrix at ``[1:, 1:]``.
    """
    partition_id = TaskContext.get().partitionId()
    size = len(coefficients) + 1
    risk_set_sums = np.zeros((size, size)) if carried is None else carried[partition_id]
    terms = np.zeros((size, size))
    for batch in batches:
        values = batch.to_numpy(dtype=float)
        deaths = values[:, 0]
        is_event = values[:, 1] == 1
        x = values[:, 2:]
        z = np.column_stack([np.ones(len(x)), x])
        weighted_z = z * np.where(deaths == 0, np.exp(x @ coefficients), 0.0)[:, None]
        if carried is not None:
            sums = (
                risk_set_sums
                + np.cumsum(weighted_z[:, :, None] * z[:, None, :], axis=0)
            )[deaths > 0]
            event_counts = deaths[deaths > 0]
            moments = sums / sums[:, :1, :1]
            means = moments[:, 0, 1:]
            terms[0, 0] += (x[is_event] @ coefficients).sum() - event_counts @ np.log(
                sums[:, 0, 0]
            )
            terms[0, 1:] += x[is_event].sum(axis=0) - event_counts @ means
            terms[1:, 1:] += (
                np.einsum("t,tij->ij", event_counts, moments[:, 1:, 1:])
                - (means.T * event_counts) @ means
            )
        risk_set_sums = risk_set_sums + weighted_z.T @ z
    yield pd.DataFrame(
        {
            "partition": [partition_id],
            "sums": [(risk_set_sums if carried is None else terms).ravel()],
        }
    )
