"""Approximate profiling of the raw measures, using fixed-size sketches that each task builds independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from anchorline.catalog import job
from anchorline.operators.events import unpivot_non_null, union_by_name
from anchorline.sources.schemas import SOURCE_SCHEMAS, get_measure_columns
from anchorline.sources.tables import SourceFolder

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


@job
def approx_measure_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of every raw bedside and ventilator measure, for choosing plausibility limits.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    tables = SourceFolder(spark, source)
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    # Use four times the requested accuracy to allow for the error introduced by merging sketches.
    accuracy = round(4 / rank_error)

    def estimate_quantiles(table_name: str) -> DataFrame:
        measures = get_measure_columns(SOURCE_SCHEMAS[table_name])
        sketches = tables[table_name].selectExpr(
            *(
                f"struct(count({measure}) AS value_count,"
                f" percentile_approx({measure}, array({quantiles_sql}), {accuracy}) AS estimates) AS {measure}"
                for measure in measures
            )
        )
        return unpivot_non_null(sketches, [], measures, "measure", "sketch")

    return (
        union_by_name(map(estimate_quantiles, ("vital_signs", "ventilator_setting")))
        .selectExpr(
            "measure",
            "sketch.value_count",
            "posexplode(sketch.estimates) AS (place, estimate)",
        )
        .select(
            "measure",
            lit(list(PERCENTILES))[col("place")].alias("pct"),
            "value_count",
            "estimate",
        )
    )


@job
def approx_lab_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count results and estimate distinct patients for each laboratory measure, by year and overall.

    The overall estimate merges the yearly HyperLogLog sketches, which have a standard error of 0.8%.
    """
    measures = get_measure_columns(SOURCE_SCHEMAS["lab_results"])
    labs_df = SourceFolder(spark, source)["lab_results"].where("charttime IS NOT NULL")
    yearly_sketches = (
        unpivot_non_null(
            labs_df.withColumn("year", year("charttime")),
            ["subject_id", "year"],
            measures,
            "measure",
            "value",
        )
        .groupBy("measure", "year")
        .agg(
            count("*").alias("results"),
            hll_sketch_agg("subject_id", 14).alias("patients"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "*", "explode(array(format_string('%04d', year), 'all')) AS period"
        )
        .groupBy("measure", "period")
        .agg(
            F.sum("results").alias("result_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
        )
    )
