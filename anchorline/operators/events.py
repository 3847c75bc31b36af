"""Operators for selecting, decoding and flagging the rows of an event table."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from anchorline.functions.times import shift_time
from anchorline.functions.values import Scalar, any_of, flag, literal, is_in


def select_events(df: DataFrame, condition: str, columns: Sequence[str]) -> DataFrame:
    """Filter by ``condition`` and select the SQL expressions in ``columns``."""
    return df.where(condition).selectExpr(*columns)


def select_distinct_events(
    df: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`select_events`, but deduplicate events that were charted more than once."""
    return select_events(df, condition, columns).distinct()


def decode_codes(
    df: DataFrame, code_col: str, labels: Mapping[Scalar, str], output_col: str
) -> DataFrame:
    """Keep the rows with a known code, and add its label."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {literal(label)}"
        for value, label in labels.items()
    )
    return df.where(is_in(code_col, labels)).withColumn(
        output_col, expr(f"CASE {code_col} {cases} END")
    )


def add_window_bounds(df: DataFrame, time: str, length: timedelta) -> DataFrame:
    """Add ``starttime`` and ``endtime``, the bounds of the window that ends at ``time``."""
    return df.withColumns(
        {"starttime": expr(shift_time(time, -length)), "endtime": col(time)}
    )


def flag_exclusions(
    df: DataFrame, rules: Iterable[str], output_col: str = "excluded"
) -> DataFrame:
    """Add a flag that is 1 where any rule is true, else 0. Null results count as false, and no rows are dropped."""
    return df.withColumn(output_col, expr(flag(any_of(rules))))


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into one (``name_col``, ``value_col``) row per non-null value.

    With a hundred columns this is several times faster than ``unpivot``, which compiles a projection per column.
    """
    values = ", ".join(f"`{column}`" for column in columns)
    names = ", ".join(map(literal, columns))
    return (
        df.selectExpr(*id_cols, f"posexplode(array({values})) AS (_place, {value_col})")
        .where(f"{value_col} IS NOT NULL")
        .selectExpr(*id_cols, f"array({names})[_place] AS {name_col}", value_col)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_distinct(sources: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns`` across all sources, treating nulls as equal."""
    return union_by_name(source.select(*columns) for source in sources).distinct()
