"""Exact distances between the distribution of a value in each period and in a baseline.

Both functions expect a non-null ``value`` column and a boolean ``in_baseline`` column. It is sufficient to compare a
period only at the values it contains, so the cost isn't multiplied by the number of periods.
"""

from pyspark.sql import DataFrame

from anchorline.functions.aggregates import as_columns, count, highest, total
from anchorline.functions.values import log_bucket, ratio
from anchorline.operators.ordered import add_running_aggregates
from anchorline.sources.scratch import materialize


def kolmogorov_distance(df: DataFrame, variable_col: str, period_col: str) -> DataFrame:
    """Return the maximum absolute difference between the period and baseline CDFs; null without a baseline."""

    def compute_cdf(counts_df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        running_aggs = {"up_to": total("n")}, {"from_here": total("n")}
        cumulative_df = add_running_aggregates(
            counts_df, keys, ["value"], log_bucket("value"), *running_aggs
        )
        size = "up_to + from_here - n"
        left_cdf = ratio("up_to - n", size)
        right_cdf = ratio("up_to", size)
        return cumulative_df.selectExpr(
            *keys,
            "value",
            f"{left_cdf} AS {prefix}_below",
            f"{right_cdf} AS {prefix}_through",
        )

    period_df, baseline_df = _counts(df, variable_col, period_col)
    joined_df = compute_cdf(period_df, [variable_col, period_col], "own").join(
        compute_cdf(baseline_df, [variable_col], "base"), [variable_col, "value"]
    )
    max_diff = highest(
        "greatest(abs(own_below - base_below), abs(own_through - base_through))"
    )
    return joined_df.groupBy(variable_col, period_col).agg(
        *as_columns({"distance": max_diff})
    )


def total_variation_distance(
    df: DataFrame, variable_col: str, period_col: str
) -> DataFrame:
    """Return half the L1 distance between the period and baseline category proportions; null without a baseline."""

    def compute_pmf(
        counts_df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        totals_df = counts_df.groupBy(*keys).agg(*as_columns({"size": total("n")}))
        return counts_df.join(totals_df, keys).selectExpr(
            *keys, "value", f"{ratio('n', 'size')} AS {output_col}"
        )

    period_df, baseline_df = _counts(df, variable_col, period_col)
    joined_df = compute_pmf(period_df, [variable_col, period_col], "own").join(
        compute_pmf(baseline_df, [variable_col], "base"), [variable_col, "value"]
    )
    positive_diff_sum = total("(own - base + abs(own - base)) / 2")
    return joined_df.groupBy(variable_col, period_col).agg(
        *as_columns({"distance": positive_diff_sum})
    )


def _counts(
    df: DataFrame, variable_col: str, period_col: str
) -> tuple[DataFrame, DataFrame]:
    aggs = {"n": count(), "in_baseline": count().where("in_baseline")}
    counts_df = materialize(
        df.groupBy(variable_col, period_col, "value").agg(*as_columns(aggs)),
        "value-counts",
    )
    return counts_df.drop("in_baseline"), counts_df.groupBy(variable_col, "value").agg(
        *as_columns({"n": total("in_baseline")})
    )
