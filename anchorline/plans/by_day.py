"""Daily processing: partition the sources by date, and build features for the extubations on selected days."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from anchorline.catalog import job
from anchorline.functions.aggregates import as_columns, count, highest
from anchorline.functions.times import date_partition_column
from anchorline.operators.events import union_by_name
from anchorline.plans.cohort import as_anchors, prune_to_anchor_batch
from anchorline.plans.late_merges import is_late_expr
from anchorline.plans.matrix import build_matrix
from anchorline.plans.study import ANCHOR_COLUMNS, Study
from anchorline.sources.dated import partition_by_date
from anchorline.sources.schemas import CHART_TIME_COLUMNS, SOURCE_SCHEMAS
from anchorline.sources.scratch import materialize, make_scratch_path
from anchorline.sources.tables import SourceFolder, Tables, scan_table


def build_matrix_for_days(
    cohort: DataFrame, tables: Tables, days: Collection[date], study: Study = Study()
) -> DataFrame:
    """Build the feature matrix rows for the extubations in a stored ``cohort`` that occurred on ``days``.

    With date-partitioned sources, window, drug and organ score features read only the partitions they need. Height
    and breathing trials have no window, so they are looked up by ID in small dedicated files.
    """
    extubations = cohort.where("excluded = 0").where(
        col("extubate_time").cast("date").isin(list(days))
    )
    anchors = as_anchors(materialize(extubations.select(*ANCHOR_COLUMNS), "anchors"))
    return build_matrix(*prune_to_anchor_batch(anchors, tables), study=study)


@job
def sources_by_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dated: Collection[str] = ("vital_signs",),
) -> DataFrame:
    """Copy the sources, partitioning the ``dated`` tables by date, and report late-arriving rows per day.

    The copy is written to the new folder ``target``, which any job can use as its source folder.
    """
    target_folder = SourceFolder(
        spark, target or make_scratch_path(spark, "sources-by-date")
    )
    partition_by_date(SourceFolder(spark, source), target_folder, dated)

    def summarize_daily_arrivals(table_name: str) -> DataFrame:
        date_col = date_partition_column(CHART_TIME_COLUMNS[table_name])
        is_late = is_late_expr(CHART_TIME_COLUMNS[table_name])
        df = scan_table(
            spark,
            target_folder.location(table_name),
            SOURCE_SCHEMAS[table_name] | {date_col: "date"},
        )
        arrival_aggs = {
            "row_count": count(),
            "late_rows": count().where(is_late),
            "last_storetime": highest("storetime"),
        }
        return df.groupBy(
            lit(table_name).alias("table_name"), col(date_col).alias("chart_date")
        ).agg(*as_columns(arrival_aggs))

    return union_by_name(
        summarize_daily_arrivals(table_name)
        for table_name in dated
        if table_name in CHART_TIME_COLUMNS
    )
