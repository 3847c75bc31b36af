"""Run the study in a warehouse, reading catalog tables and publishing tables that are readable without this library."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from anchorline.functions.aggregates import as_columns, count, distinct_count, mean
from anchorline.operators.events import union_by_name
from anchorline.plans.stages import StoredStudy
from anchorline.plans.study import Study
from anchorline.sources.names import ensure_namespace
from anchorline.sources.separate_inputs import combine_inputs, load_catalog_inputs
from anchorline.sources.stored import resolve_target_folder
from anchorline.sources.tables import create_small_df

_COLUMN_SCHEMA = {
    "table_name": "string",
    "column_num": "int",
    "column_name": "string",
    "data_type": "string",
}


def publish_study(
    spark: SparkSession,
    input_tables: Mapping[str, str],
    namespace: str,
    target: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Run the study on catalog tables, publish its four tables in ``namespace``, and return their column profiles.

    ``input_tables`` maps each of the 37 separate inputs to its catalog table name. Outputs are plain Parquet folders
    under ``target``, and their catalog entries point to the current files. Invalid inputs fail before any write.
    """
    sources = combine_inputs(load_catalog_inputs(spark, input_tables))
    target = resolve_target_folder(spark, target, "publish_study", namespace)
    stored_study = StoredStudy(
        spark, sources, target, study, ensure_namespace(spark, namespace, target)
    )
    stored_study.rebuild()
    return union_by_name(
        describe_columns(spark.table(table.name), name)
        for name, table in stored_study.tables.items()
    )


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its row count, null count, distinct count (except for doubles) and mean."""
    struct_exprs = [
        f"struct({position} AS column_num, {name} IS NULL AS is_null,"
        f" STRING({'NULL' if dtype == 'double' else name}) AS text,"
        f" DOUBLE({name if dtype in ('int', 'bigint', 'double') else 'NULL'}) AS number)"
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    count_aggregates = {
        "row_count": count(),
        "null_count": count().where("is_null"),
        "distinct_count": distinct_count("text"),
    }
    stats = df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").groupBy(
        "column_num"
    )
    stats = stats.agg(*as_columns(count_aggregates | {"mean_value": mean("number")}))
    column_metadata = [
        dict(zip(_COLUMN_SCHEMA, (table_name, position, *column)))
        for position, column in enumerate(df.dtypes, 1)
    ]
    profile_df = create_small_df(df.sparkSession, column_metadata, _COLUMN_SCHEMA).join(
        stats, "column_num", "left"
    )
    distinct_count_col = when(col("data_type") != "double", col("distinct_count"))
    profile_df = profile_df.fillna(0, list(count_aggregates)).withColumn(
        "distinct_count", distinct_count_col
    )
    return profile_df.select(*_COLUMN_SCHEMA, *count_aggregates, "mean_value")
