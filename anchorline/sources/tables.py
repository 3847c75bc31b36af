"""Read source tables from files or a catalog using their declared schemas."""

import functools
import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from anchorline.concurrency import run_in_parallel
from anchorline.functions.values import literal
from anchorline.sources.formats import read_options
from anchorline.sources.schemas import (
    CHART_TIME_COLUMNS,
    SOURCE_SCHEMAS,
    Schema,
    to_ddl,
)

Tables = Mapping[str, DataFrame]


class SourceError(ValueError):
    """Raised when source tables are missing or don't match their declared schemas."""


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, e.g. model coefficients. Missing columns are null."""
    return spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(json.dumps(list(rows))),
                f"array<struct<{to_ddl(schema)}>>",
                {"mode": "FAILFAST"},
            )
        )
    )


def scan_table(
    spark: SparkSession, location: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``location`` with an explicit schema, skipping schema inference.

    Partitioned tables, such as those written by :mod:`anchorline.sources.dated`, also include their partition columns.
    """
    return spark.read.schema(to_ddl(schema)).load(
        location, file_format, **read_options(file_format)
    )


def load_catalog_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Load the source tables from a namespace in the session's catalog."""
    return {
        name: conform_to_schema(spark.table(f"{namespace}.{name}"), schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of source tables that loads and memoizes each one on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = functools.cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)


class SourceFolder(LazyTables):
    """The source tables in a folder, each stored as a file or directory named ``<table>.<format>``.

    If ``recorded_before`` is set, tables with a ``storetime`` column are filtered to rows recorded before that time.
    Rows with a null ``storetime`` are then excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        recorded_before: datetime | None = None,
    ):
        super().__init__(self._open)
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.recorded_before = recorded_before

    def location(self, name: str) -> str:
        """Return the path to the table's files."""
        return f"{self.folder}/{name}.{self.file_format}"

    def check(self, table_names: Collection[str] = SOURCE_SCHEMAS) -> None:
        """Validate the tables, raising a :class:`SourceError` that lists all missing tables or columns and wrong types.

        Reading with an explicit schema is not enough, because Spark silently fills missing columns with nulls.
        """
        errors = [
            error
            for table_errors in run_in_parallel(self.spark, self._problems, table_names)
            for error in table_errors
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def fingerprint(self, table_names: Collection[str] = SOURCE_SCHEMAS) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only file metadata."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load([self.location(name) for name in table_names])
        file_count, checksum = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{file_count}:{checksum}" + (
            f" before {self.recorded_before}" if self.recorded_before else ""
        )

    def _open(self, name: str) -> DataFrame:
        df = scan_table(
            self.spark, self.location(name), SOURCE_SCHEMAS[name], self.file_format
        )
        has_cutoff = self.recorded_before is not None and name in CHART_TIME_COLUMNS
        return (
            df.where(f"storetime < {literal(self.recorded_before)}")
            if has_cutoff
            else df
        )

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(
                self.spark.read.format(self.file_format)
                .load(self.location(name))
                .dtypes
            )
        except AnalysisException as error:
            return [f"table {name} cannot be read ({error.getCondition()})"]
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in SOURCE_SCHEMAS[name].items()
            if actual_types.get(column) != expected_type
        ]
