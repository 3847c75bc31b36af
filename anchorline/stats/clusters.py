"""Deterministic k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from anchorline.functions.values import literal, sum_of
from anchorline.sources.scratch import checkpoint_deterministically


def k_means(
    df: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    max_attempts: int = 10,
) -> DataFrame:
    """Add each row's zero-based cluster ID as ``output_col``, and its Euclidean ``distance`` to the centroid.

    If a fit leaves a cluster empty although there are enough distinct points, it is retried with the next seed.
    """
    if df.isEmpty():
        return df.selectExpr(
            "*", f"INT(NULL) AS {output_col}", "DOUBLE(NULL) AS distance"
        )
    # Round the inputs so floating-point noise doesn't change the random initialisation.
    vector = array_to_vector(
        array(*(expr(f"rint(`{column}` * 1e9) / 1e9 + 0") for column in feature_cols))
    )
    features_df = checkpoint_deterministically(
        df.withColumn("features", vector), key_cols
    )
    for seed in range(max_attempts):
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=300,
            tol=1e-3,
            predictionCol=output_col,
        )
        clustered_df = estimator.fit(features_df).transform(features_df)
        centroids = {
            row[0]: row[1:]
            for row in clustered_df.groupBy(output_col).avg(*feature_cols).collect()
        }
        if (
            len(centroids) == k
            or len(centroids) == features_df.select("features").distinct().count()
        ):
            break
    else:
        raise RuntimeError(
            f"k-means left a group empty in each of {max_attempts} starts"
        )

    def distance_expr(centroid: Sequence[float]) -> str:
        return f"sqrt({sum_of([f'pow(`{column}` - {literal(mean)}, 2)' for column, mean in zip(feature_cols, centroid)])})"

    when_clauses = " ".join(
        f"WHEN {cluster} THEN {distance_expr(centroid)}"
        for cluster, centroid in centroids.items()
    )
    return clustered_df.selectExpr(
        *df.columns, output_col, f"CASE {output_col} {when_clauses} END AS distance"
    )
