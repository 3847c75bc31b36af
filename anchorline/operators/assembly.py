"""Helpers for joining feature blocks and deriving columns from them."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.functions.times import elapsed
from anchorline.functions.values import Scalar, literal, ratio


def attach_attributes(
    df: DataFrame, attributes_df: DataFrame, join_key: str, select_exprs: Sequence[str]
) -> DataFrame:
    """Left join ``select_exprs`` from ``attributes_df`` on ``join_key``. Unmatched rows get nulls."""
    lookup_df = attributes_df.selectExpr(join_key, *select_exprs)
    return df.join(lookup_df, join_key, "left").selectExpr(
        *df.columns, *lookup_df.columns[1:]
    )


def assemble_features(
    feature_blocks: Sequence[DataFrame], join_key: Sequence[str]
) -> DataFrame:
    """Left join feature blocks on the anchor columns. The first block determines which anchors are returned.

    Blocks aggregated by ``join_key`` are already partitioned by it, so sort-merge joins combine them in a single
    stage, with no shuffle or broadcast.
    """
    return functools.reduce(
        lambda acc, block: acc.join(block.hint("merge"), list(join_key), "left"),
        feature_blocks,
    )


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def coalesce_columns(df: DataFrame, sources: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each named column to the first non-null value among its source columns."""
    return derive_columns(
        df,
        {name: f"coalesce({', '.join(columns)})" for name, columns in sources.items()},
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls in the named columns only. In other columns, null still means that nothing was measured."""
    return coalesce_columns(
        df, {name: [name, literal(default)] for name, default in defaults.items()}
    )


def add_missing_groups(
    report_df: DataFrame,
    column: str,
    values: Iterable[Scalar],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Return a report row for each of ``values``, even those without data, filling nulls in ``zero`` columns with 0."""
    expected_df = report_df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, values))})) AS `{column}`"
    )
    return fill_defaults(
        expected_df.join(report_df, column, "left"), dict.fromkeys(zero, 0)
    )


def derive_ratios(df: DataFrame, ratios: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ratio columns, each given as a numerator followed by its divisors. Division by zero returns null."""
    return derive_columns(
        df, {name: ratio(*operands) for name, operands in ratios.items()}
    )


def add_elapsed_time(
    df: DataFrame,
    start: str,
    ends: Mapping[str, str],
    unit: timedelta,
    decimals: int | None = 4,
    cap: float | None = None,
) -> DataFrame:
    """Add the signed duration from ``start`` to each of ``ends``. If set, ``cap`` replaces larger and null values."""
    duration_exprs = {
        name: elapsed(start, end, unit, decimals) for name, end in ends.items()
    }
    if cap is not None:
        duration_exprs = {
            name: f"least({expr}, {literal(float(cap))})"
            for name, expr in duration_exprs.items()
        }
    return derive_columns(df, duration_exprs)
