"""Find and remove source rows that fail data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from anchorline.concurrency import ThreadSafeCache
from anchorline.functions.values import any_of
from anchorline.operators.anchors import fits_broadcast
from anchorline.operators.bloom import BloomFilter
from anchorline.operators.events import union_by_name, union_distinct
from anchorline.quality.sources import (
    PARENT_TABLES,
    is_reversed_expr,
    is_missing_time_expr,
)
from anchorline.sources.dated import PARTITION_COLUMN_EXPRS
from anchorline.sources.schemas import SOURCE_SCHEMAS
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import Tables, LazyTables

CLEANABLE_TABLES = [
    name for name in SOURCE_SCHEMAS if name not in PARENT_TABLES.values()
]
FAULT_SCHEMA = {"reason": "string", "withdrawn_copies": "bigint"}


def find_faulty_rows(tables: Tables) -> Tables:
    """Return the distinct faulty rows of each table in ``CLEANABLE_TABLES``, with ``reason`` and ``withdrawn_copies``.

    The reason is the first match among ``orphan`` (a foreign key has no parent row), ``untimed``, ``reversed`` and
    ``repeated``. If a row's only fault is being duplicated, ``withdrawn_copies`` excludes the one copy that is kept.
    """
    orphan_id_cache = ThreadSafeCache()

    def find_orphan_ids(key: str) -> DataFrame:
        # Orphan IDs are far fewer than valid ones. Materializing them lets Spark broadcast them if they are small enough.
        referenced_ids = union_distinct(
            (tables[name] for name in CLEANABLE_TABLES if key in SOURCE_SCHEMAS[name]),
            [key],
        )
        return materialize(
            referenced_ids.join(tables[PARENT_TABLES[key]], key, "left_anti"),
            "unknown-ids",
        )

    def find_table_faults(table_name: str) -> DataFrame:
        columns = list(SOURCE_SCHEMAS[table_name])
        df = tables[table_name]
        foreign_keys = [key for key in PARENT_TABLES if key in columns]
        for key in foreign_keys:
            orphan_ids = orphan_id_cache.get(key, lambda key=key: find_orphan_ids(key))
            df = df.join(
                orphan_ids.withColumn(f"unknown_{key}", lit(True)), key, "left"
            )
        reason_expr = f"""
            CASE WHEN {any_of(f"unknown_{key}" for key in foreign_keys)} THEN 'orphan'
                 WHEN {is_missing_time_expr(columns)} THEN 'untimed'
                 WHEN {is_reversed_expr(columns)} THEN 'reversed'
                 ELSE 'repeated' END
        """
        row_counts = df.groupBy(*columns, F.expr(reason_expr).alias("reason")).count()
        removal_counts = row_counts.selectExpr(
            *columns, "reason", "count - INT(reason = 'repeated') AS withdrawn_copies"
        )
        return removal_counts.where("withdrawn_copies > 0")

    return LazyTables(find_table_faults)


def remove_faulty_rows(df: DataFrame, faulty_df: DataFrame) -> DataFrame:
    """Remove the rows reported by :func:`find_faulty_rows` from ``df``, keeping one copy of each ``repeated`` row."""
    columns = [column for column in faulty_df.columns if column not in FAULT_SCHEMA]
    valid_df = _anti_join(df, faulty_df.select(*columns))
    partition_exprs = {
        column: F.expr(expr)
        for column, expr in PARTITION_COLUMN_EXPRS.items()
        if column in df.columns
    }
    return union_by_name(
        [
            valid_df,
            faulty_df.where("reason = 'repeated'")
            .select(*columns)
            .withColumns(partition_exprs),
        ]
    )


def _anti_join(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Null-safe anti join ``df`` against the materialized ``excluded_df``, on all columns of ``excluded_df``.

    The session's broadcast threshold is shared among all cleanable tables. If ``excluded_df`` exceeds its share, only a
    Bloom filter passes through the driver, and only the rows that might match are shuffled and compared.
    """
    # Joining on a struct makes the comparison null-safe.
    row_struct = struct(*excluded_df.columns).alias("_row")
    excluded_count = excluded_df.count()

    def drop_excluded(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", row_struct)
            .join(excluded_df.select(row_struct), "_row", "left_anti")
            .drop("_row")
        )

    if fits_broadcast(excluded_df, excluded_count * len(CLEANABLE_TABLES)):
        return drop_excluded(df)
    hash_expr = f"xxhash64({', '.join(f'CAST({column} AS {dtype})' for column, dtype in excluded_df.dtypes)})"
    bloom_filter = BloomFilter.of(excluded_df, hash_expr, excluded_count)
    return bloom_filter.drop(df, hash_expr).unionByName(
        drop_excluded(bloom_filter.keep(df, hash_expr).hint("merge"))
    )
