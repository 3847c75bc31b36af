"""Exact rank and order statistics.

Rows are first counted per distinct value, and the counts are then accumulated in log-scale buckets, so no single task
sorts all values of a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from anchorline.functions.aggregates import as_columns, count, highest, lowest, total
from anchorline.functions.values import literal, log_bucket, alias_expressions, ratio
from anchorline.operators.ordered import add_running_aggregates


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``value_count`` and quantiles, interpolated at zero-based ``probability * (count - 1)``."""
    counts_df = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(*as_columns({"copies": count()}))
    )
    cumulative_df = add_running_aggregates(
        counts_df,
        group_cols,
        [value_col],
        log_bucket(value_col),
        {"at_most": total("copies")},
        {"at_least": total("copies")},
    ).selectExpr("*", "at_most + at_least - copies AS value_count")
    aggs = {"value_count": highest("value_count")}
    quantile_exprs = {}
    for name, probability in probabilities.items():
        position = f"({literal(float(probability))} * (value_count - 1))"
        aggs[f"{name}_below"] = lowest(value_col).where(f"at_most > floor({position})")
        aggs[f"{name}_above"] = lowest(value_col).where(f"at_most > ceil({position})")
        quantile_exprs[name] = (
            f"{name}_below + ({position} - floor({position})) * ({name}_above - {name}_below)"
        )
    return (
        cumulative_df.groupBy(*group_cols)
        .agg(*as_columns(aggs))
        .selectExpr(*group_cols, "value_count", *alias_expressions(quantile_exprs))
    )


def compute_roc_curve(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return one row per distinct non-null score, with the confusion matrix at that threshold.

    Scores at or above the threshold are predicted positive. ``positives`` and ``negatives`` count the rows with
    exactly that score; ``label_col`` must be 1 or 0.
    """
    counts_df = (
        df.where(f"{score_col} IS NOT NULL")
        .groupBy(*group_cols, score_col)
        .agg(
            *as_columns(
                {"positives": total(label_col), "negatives": total(f"1 - {label_col}")}
            )
        )
    )
    forward_aggs = {
        "positives_up_to": total("positives"),
        "negatives_up_to": total("negatives"),
    }
    backward_aggs = {"true_pos": total("positives"), "false_pos": total("negatives")}
    return add_running_aggregates(
        counts_df,
        group_cols,
        [score_col],
        log_bucket(score_col),
        forward_aggs,
        backward_aggs,
    ).selectExpr(
        *counts_df.columns,
        *backward_aggs,
        "positives_up_to - positives AS false_neg",
        "negatives_up_to - negatives AS true_neg",
    )


def compute_roc_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return each group's ``positives``, ``negatives`` and ``auc``.

    The AUC is the probability that a positive scores higher than a negative, with ties counted as half. It is null
    unless both classes are present.
    """
    aggs = {
        "positives": total("positives", default=0),
        "negatives": total("negatives", default=0),
        "wins": total("positives * (true_neg + negatives / 2)"),
    }
    auc_expr = ratio("wins", "DOUBLE(positives) * negatives")
    totals_df = (
        compute_roc_curve(df, group_cols, score_col, label_col)
        .groupBy(*group_cols)
        .agg(*as_columns(aggs))
    )
    return totals_df.selectExpr(
        *group_cols, "positives", "negatives", f"{auc_expr} AS auc"
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Add each row's one-based row number within its group as ``place``, and the group's ``row_count``.

    Rows are ordered by ``order_col`` and then by ``tie_breakers``, which must be unique and numeric. Distinct values
    are ranked first, and then the rows within each value, so even a heavily skewed value is split across tasks.
    """
    counts_df = df.groupBy(*group_cols, order_col).agg(
        *as_columns({"_copies": count()})
    )
    running_aggs = {"_up_to": total("_copies")}, {"_from_here": total("_copies")}
    cumulative_df = add_running_aggregates(
        counts_df, group_cols, [order_col], log_bucket(order_col), *running_aggs
    )
    tie_ranks_df = add_running_aggregates(
        df,
        [*group_cols, order_col],
        tie_breakers,
        log_bucket(tie_breakers[0]),
        {"_tied": total("1")},
    )
    return tie_ranks_df.join(cumulative_df, [*group_cols, order_col]).selectExpr(
        *df.columns,
        "_up_to - _copies + _tied AS place",
        "_up_to + _from_here - _copies AS row_count",
    )


def assign_ntiles(
    df: DataFrame,
    order_col: str,
    tie_breakers: Sequence[str],
    num_tiles: int,
    output_col: str,
) -> DataFrame:
    """Assign rows to ``num_tiles`` equal-sized groups numbered from 1, ordered as in :func:`add_row_numbers`."""
    ranked_df = add_row_numbers(df, [], order_col, tie_breakers)
    return ranked_df.selectExpr(
        *df.columns, f"INT({num_tiles} * (place - 1) DIV row_count) + 1 AS {output_col}"
    )
