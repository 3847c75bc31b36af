"""Persist intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from anchorline.sources.files import Folder

_SCOPED_SCRATCH_PATHS: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="anchorline-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/anchorline-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
    if (paths := _SCOPED_SCRATCH_PATHS.get()) is not None:
        paths.append(path)
    return path


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that the current thread created inside the block."""
    paths = []
    token = _SCOPED_SCRATCH_PATHS.set(paths)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        for path in paths:
            Folder(spark, path).delete()


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet under the checkpoint directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics, which determine whether a later join can
    broadcast the result. ``spark`` is the session to read it in and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = make_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_buckets(df: DataFrame, key: Sequence[str], prefix: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that joins on it need no shuffle.

    One file is written per shuffle partition. Spark can only get bucketing metadata from a catalog, so the table is
    registered there temporarily.
    """
    spark = df.sparkSession
    table_name = f"anchorline_{uuid.uuid4().hex}"
    num_buckets = spark._jconf.numShufflePartitions()
    writer = (
        df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key).sortBy(*key)
    )
    writer.saveAsTable(table_name, "parquet", path=make_scratch_path(spark, prefix))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and the row order in each partition."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_deterministically(
    df: DataFrame, key: Sequence[str], rows_per_partition: int = 20_000
) -> DataFrame:
    """Checkpoint ``df`` with partitioning and row order that depend only on its unique ``key``, not on its lineage.

    MLlib draws random numbers by partition and row position, so a seed alone doesn't make a fit reproducible.
    """
    num_partitions = df.count() // rows_per_partition + 1
    return checkpoint(df.repartition(num_partitions, *key).sortWithinPartitions(*key))
