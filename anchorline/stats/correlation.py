"""Pearson correlations between all pairs of columns, using pairwise-complete observations."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from anchorline.functions.aggregates import as_columns, highest, lowest, total
from anchorline.functions.values import literal, value_if, ratio

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double,"
    " min_a double, max_a double, min_b double, max_b double"
)


def compute_pairwise_correlations(
    df: DataFrame, columns: Sequence[str], min_range: float = 1e-9
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``pair_count`` and ``correlation`` for each pair, with the names sorted.

    The correlation is null if either column's range over the pair's rows is below ``min_range``. Each partition is
    reduced to the centred moments of every pair, so the shuffle doesn't grow with the number of rows.
    """
    names = sorted(columns)
    names_array = f"array({', '.join(map(literal, names))})"
    moments_df = df.selectExpr(*(f"DOUBLE(`{name}`)" for name in names)).mapInPandas(
        _compute_partition_moments, _MOMENTS_SCHEMA
    )
    all_pairs_df = df.sparkSession.range(len(names) - 1, numPartitions=1).selectExpr(
        "INT(id) AS a", f"explode(sequence(INT(id) + 1, {len(names) - 1})) AS b"
    )
    offset_exprs = [
        f"mean_{side} - sum(n * mean_{side}) OVER (PARTITION BY a, b) / sum(n) OVER (PARTITION BY a, b) AS off_{side}"
        for side in "ab"
    ]
    aggs = {
        "pair_count": total("n", default=0),
        "products": total("products + n * off_a * off_b"),
    }
    for side in "ab":
        aggs[f"squares_{side}"] = total(f"squares_{side} + n * off_{side} * off_{side}")
        aggs[f"min_{side}"], aggs[f"max_{side}"] = lowest(f"min_{side}"), highest(
            f"max_{side}"
        )
    has_variance = " AND ".join(
        f"max_{side} - min_{side} >= {literal(min_range)}" for side in "ab"
    )
    correlation_expr = f"greatest(-1D, least(1D, {ratio('products', 'sqrt(squares_a)', 'sqrt(squares_b)')}))"
    return (
        moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .selectExpr("*", *offset_exprs)
        .groupBy("a", "b")
        .agg(*as_columns(aggs))
        .select(
            expr(f"{names_array}[a] AS column_a"),
            expr(f"{names_array}[b] AS column_b"),
            "pair_count",
            expr(f"{value_if(has_variance, correlation_expr)} AS correlation"),
        )
    )


def _compute_pairwise_min_max(
    values: np.ndarray, not_null: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of the minimum and maximum of column i over the rows where column j is non-null."""
    num_cols = values.shape[1]
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    for i in np.flatnonzero(not_null.any(axis=0)):
        sort_order = np.argsort(values[:, i])[: not_null[:, i].sum()]
        sorted_values = values[sort_order, i]
        sorted_not_null = not_null[sort_order]
        has_overlap = sorted_not_null.any(axis=0)
        mins[i, has_overlap] = sorted_values[sorted_not_null.argmax(axis=0)][
            has_overlap
        ]
        maxs[i, has_overlap] = sorted_values[::-1][
            sorted_not_null[::-1].argmax(axis=0)
        ][has_overlap]
    return mins, maxs


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Return six stacked matrices: count, mean, centred sum of squares, centred cross-product, minimum and maximum.

    Entry (i, j) describes column i over the rows where column j is also non-null.
    """
    not_null = ~np.isnan(values)
    indicator = not_null.astype(float)
    col_means = np.nansum(values, axis=0) / np.maximum(indicator.sum(axis=0), 1)
    x = np.where(not_null, values - col_means, 0.0)
    n = indicator.T @ indicator
    sums = x.T @ indicator
    raw_squares = (x * x).T @ indicator
    offset = sums / np.maximum(n, 1)
    mean = col_means[:, None] + offset
    squares = raw_squares - sums * offset
    products = x.T @ x - sums * offset.T
    mins, maxs = _compute_pairwise_min_max(values, not_null)

    # The subtractions above suffer catastrophic cancellation when a pair's rows lie far from the column mean.
    # Recompute those few pairs directly.
    is_unstable = squares < 1e-5 * raw_squares
    for i, j in np.argwhere(np.triu(is_unstable | is_unstable.T, 1)):
        both_not_null = not_null[:, i] & not_null[:, j]
        a = values[both_not_null, i]
        b = values[both_not_null, j]
        mean[i, j], mean[j, i] = a.mean(), b.mean()
        a, b = a - mean[i, j], b - mean[j, i]
        squares[i, j], squares[j, i], products[i, j] = a @ a, b @ b, a @ b
    return np.stack([n, mean, squares, products, mins, maxs])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta = right[1] - left[1]
    return np.stack(
        [
            n,
            left[1] + delta * right_weight,
            left[2] + right[2] + delta * delta * left[0] * right_weight,
            left[3] + right[3] + delta * delta.T * left[0] * right_weight,
            np.minimum(left[4], right[4]),
            np.maximum(left[5], right[5]),
        ]
    )


def _compute_partition_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    moments = None
    for batch in batches:
        batch_moments = _compute_batch_moments(
            np.ascontiguousarray(batch.to_numpy(dtype=float))
        )
        moments = (
            batch_moments if moments is None else _merge_moments(moments, batch_moments)
        )
    if moments is None:
        return
    n, mean, squares, products, mins, maxs = moments
    a, b = np.nonzero(np.triu(n, 1))
    columns = {"a": a, "b": b, "n": n[a, b].astype("int64"), "products": products[a, b]}
    for name, matrix in {
        "mean": mean,
        "squares": squares,
        "min": mins,
        "max": maxs,
    }.items():
        columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pd.DataFrame(columns)
