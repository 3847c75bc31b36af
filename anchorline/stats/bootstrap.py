"""Cluster bootstrap of the area under the ROC curve, from a single sort.

A resample gives each cluster a Poisson(1) weight, the standard approximation to sampling with replacement that needs
no coordination between tasks. Weights are a hash of the cluster and the resample, so they are the same in every task,
retry and rerun. The resamples exist only as columns of a small matrix inside a task and are never shuffled.
"""

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_BATCH_SIZE = 256
# Inverse CDF table that maps each 16-bit uniform integer to a Poisson(1) variate.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def bootstrap_roc_auc(
    df: DataFrame,
    group_col: str,
    score_col: str,
    label_col: str,
    cluster_col: str,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``case_count``, the exact ``auc`` and its 95% interval (``ci_low``, ``ci_high``) for each group.

    ``group_col`` must be a string column. Each row is duplicated so that one sort yields two orderings: tied negatives
    before the positives, and tied negatives after them. Averaging the two counts a tie as half, and lets a large group
    of ties span many partitions.
    """
    sort_cols = ["group", "ties_win", "score", "place", "cluster"]
    sorted_df = (
        df.where(f"{score_col} IS NOT NULL")
        .selectExpr(
            f"{group_col} AS `group`",
            f"{score_col} AS score",
            f"{label_col} = 1 AS positive",
            f"xxhash64({cluster_col}, {seed}) AS `cluster`",
            "explode(array(TRUE, FALSE)) AS ties_win",
        )
        .withColumn("place", expr("positive = ties_win"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    partition_counts_df = sorted_df.mapInPandas(
        functools.partial(_count_concordant_pairs, resamples=resamples),
        "`group` string, ties_win boolean, score double, place boolean, `cluster` bigint,"
        " resample int, positives double, negatives double, wins double",
    )
    # This window sees only one row per sorted partition, and the final aggregation only one row per resample.
    window = Window.partitionBy("group", "resample", "ties_win")
    preceding_window = window.orderBy("score", "place", "cluster").rowsBetween(
        Window.unboundedPreceding, -1
    )
    auc_df = (
        partition_counts_df.withColumn(
            "negatives_below", F.sum("negatives").over(preceding_window)
        )
        .groupBy("group", "resample")
        .agg(
            expr("BIGINT(sum(positives + negatives) / 2) AS case_count"),
            expr(
                "try_divide(2 * sum(wins + positives * coalesce(negatives_below, 0)), sum(positives) * sum(negatives))"
            ).alias("auc"),
        )
    )
    return auc_df.groupBy(col("group").alias(group_col)).agg(
        expr("max(IF(resample = 0, case_count, NULL)) AS case_count"),
        expr("max(IF(resample = 0, auc, NULL)) AS auc"),
        expr("percentile(IF(resample > 0, auc, NULL), 0.025) AS ci_low"),
        expr("percentile(IF(resample > 0, auc, NULL), 0.975) AS ci_high"),
    )


def _compute_resample_weights(clusters: np.ndarray, resamples: int) -> np.ndarray:
    """Return a cluster-by-resample weight matrix. Column 0 is the original sample, with all weights 1."""
    # SplitMix64 (Steele, Lea and Flood), seeded with the cluster hash. Each 64-bit output yields four weights.
    state = (
        clusters.view(np.uint64)[:, None]
        + np.arange(resamples // 4 + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    weights = _POISSON_LOOKUP.take(
        (state ^ (state >> 31)).view(np.uint16)[:, : resamples + 1]
    )
    weights[:, 0] = 1
    return weights


def _count_concordant_pairs(
    batches: Iterator[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield weighted counts per resample for each group and tie ordering in a partition, with its first sort key."""
    first_rows, totals = {}, {}
    for batch in batches:
        for key, group_pdf in batch.groupby(["group", "ties_win"], sort=False):
            first_rows.setdefault(
                key, group_pdf.drop(columns="positive").iloc[0].to_dict()
            )
            positives, negatives, concordant = totals.setdefault(
                key, np.zeros((3, resamples + 1))
            )
            clusters = group_pdf["cluster"].to_numpy()
            labels = group_pdf["positive"].to_numpy()
            for start in range(0, len(group_pdf), _ROW_BATCH_SIZE):
                weights = _compute_resample_weights(
                    clusters[start : start + _ROW_BATCH_SIZE], resamples
                )
                is_positive = labels[start : start + _ROW_BATCH_SIZE]
                cum_negatives = np.cumsum(
                    weights * ~is_positive[:, None], axis=0, dtype=np.int32
                )
                new_positives = weights[is_positive].sum(axis=0)
                concordant += new_positives * negatives + (
                    weights[is_positive] * cum_negatives[is_positive]
                ).sum(axis=0)
                positives += new_positives
                negatives += cum_negatives[-1]
    for key, (positives, negatives, concordant) in totals.items():
        counts = {
            "resample": range(resamples + 1),
            "positives": positives,
            "negatives": negatives,
            "wins": concordant,
        }
        yield pd.DataFrame(counts | first_rows[key])
