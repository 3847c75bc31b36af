"""Partition source tables by date, so that jobs covering a few days benefit from partition pruning.

Rows are partitioned by event time rather than arrival time. In arrival order, one late row widens the time range of its
file, and eventually any file may contain any date. Here a late row only adds a file to its own date partition.

Intervals of up to a day are partitioned by start date, so they can overlap only that day and the next. Longer, reversed
and unbounded intervals share one partition that every job reads, which suits tables where they are rare.

Heights and breathing trials have an unbounded lookback, so date pruning does not apply to them. They are rare and get
their own subpartition within each date, which lets queries for them skip most of the table.

A partitioned table is read like any other. It also has the partition columns defined in ``PARTITION_COLUMN_EXPRS``, and
the operators filter on those whenever they are present.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from anchorline.concurrency import run_in_parallel
from anchorline.functions.times import (
    short_interval_date,
    short_interval_date_column,
    date_partition_column,
)
from anchorline.functions.values import flag, alias_expressions
from anchorline.sources.schemas import CHART_TIME_COLUMNS, SOURCE_SCHEMAS
from anchorline.sources.tables import SourceFolder, Tables, conform_to_schema


class DatePartitionSpec(NamedTuple):
    """A date partition ``column``, the SQL expression for its ``value``, and the ``time`` column to sort rows by."""

    column: str
    value: str
    time: str


class FlagPartitionSpec(NamedTuple):
    """A partition ``column`` that is 1 for rows that match ``condition`` and 0 otherwise."""

    column: str
    condition: str


DATE_PARTITIONS = {
    name: DatePartitionSpec(
        date_partition_column(time_col), f"CAST({time_col} AS DATE)", time_col
    )
    for name, time_col in CHART_TIME_COLUMNS.items()
} | {
    name: DatePartitionSpec(
        short_interval_date_column("starttime"),
        short_interval_date("starttime", "endtime"),
        "starttime",
    )
    for name in ("sofa", "medications")
}
FULL_HISTORY_PARTITIONS = {
    "vital_signs": FlagPartitionSpec("has_height", "height IS NOT NULL"),
    "stay_events": FlagPartitionSpec("is_trial", "kind = 'sbt'"),
}
PARTITION_COLUMN_EXPRS = {
    spec.column: spec.value for spec in DATE_PARTITIONS.values()
} | {column: flag(condition) for column, condition in FULL_HISTORY_PARTITIONS.values()}


def select_full_history_rows(tables: Tables, table_name: str) -> DataFrame:
    """Return the unbounded-lookback rows of a table in ``FULL_HISTORY_PARTITIONS``, pruning partitions if it has any."""
    df, (flag_col, condition) = tables[table_name], FULL_HISTORY_PARTITIONS[table_name]
    return df.where(
        f"{condition} AND NOT {flag_col} <=> 0" if flag_col in df.columns else condition
    )


def write_date_partitions(
    df: DataFrame, source: SourceFolder, table_name: str, mode: str = "append"
) -> None:
    """Write ``df`` to a table in ``DATE_PARTITIONS``, partitioned by date. Rows with a null date share a partition.

    Large date partitions are split by ID range and each file is sorted by ID, so that a scan for a few patients or
    stays can skip most of the data.
    """
    date_col, _, time_col = DATE_PARTITIONS[table_name]
    partition_cols = (
        [date_col, FULL_HISTORY_PARTITIONS[table_name].column]
        if table_name in FULL_HISTORY_PARTITIONS
        else [date_col]
    )
    output_df = conform_to_schema(df, SOURCE_SCHEMAS[table_name]).selectExpr(
        "*",
        *alias_expressions(
            {column: PARTITION_COLUMN_EXPRS[column] for column in partition_cols}
        ),
    )
    sort_cols = [*partition_cols, output_df.columns[0], time_col]
    num_partitions = int(source.spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = output_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df.write.save(
        source.location(table_name),
        source.file_format,
        mode,
        partitionBy=partition_cols,
    )


def partition_by_date(
    tables: Tables,
    source: SourceFolder,
    partitioned_tables: Collection[str] = DATE_PARTITIONS,
) -> None:
    """Write all twelve ``tables`` to the new folder ``source``, partitioning those in ``partitioned_tables`` by date."""

    def write_table(table_name: str) -> None:
        if table_name in partitioned_tables:
            write_date_partitions(tables[table_name], source, table_name, mode="error")
        else:
            conform_to_schema(
                tables[table_name], SOURCE_SCHEMAS[table_name]
            ).write.save(source.location(table_name), source.file_format)

    run_in_parallel(source.spark, write_table, SOURCE_SCHEMAS)
