"""DataFrame helpers shared by the operators: input cleaning, skew-resistant joins, and broadcasts."""

import contextlib
import pickle
from collections.abc import Callable, Iterator, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from anchorline.sources.scratch import (
    materialize,
    make_scratch_path,
    short_lived_scratch,
)

SALT_BUCKETS = 1024
BROADCAST_FACTS = 250_000

_LOW_FOOTPRINT_SETTINGS = {
    # Shuffle files otherwise remain until the next garbage collection, so disk usage would accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold several batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextlib.contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that use less disk and memory than the defaults. Results are unaffected."""
    original_conf = {
        name: original
        for name, value in _LOW_FOOTPRINT_SETTINGS.items()
        if (original := spark.conf.get(name)) != value
    }
    for name in original_conf:
        spark.conf.set(name, _LOW_FOOTPRINT_SETTINGS[name])
    try:
        yield
    finally:
        for name, original in original_conf.items():
            spark.conf.set(name, original)


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` under :func:`frugally` to shared scratch storage, so they survive executor loss."""
    with frugally(rows.sparkSession):
        return materialize(rows, purpose)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` like :func:`settle`, then delete the intermediate results it wrote."""
    path = make_scratch_path(spark, purpose)
    with short_lived_scratch(spark), frugally(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and return one row per id.

    Among rows that share an id, the one with the greatest ``content`` is kept. The duplicate check reads only the id
    column, so full rows are not shuffled when ids are already unique.
    """
    rows = rows.where(col(id_column).isNotNull())
    if rows.select(id_column).groupBy(id_column).count().where("count > 1").isEmpty():
        return rows
    row_structs = rows.select(col(id_column).alias("id"), struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content], to_json("row")))
    return row_structs.groupBy("id").agg(max_row.alias("row")).select("row.*")


def clean_text(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing null with the empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def prepare_texts(rows: DataFrame) -> DataFrame:
    """Select the id and :func:`clean_text` of each row, then apply :func:`deduplicate_by_id`.

    Every text operator calls this first, so other input columns cannot collide with the operator's own columns.
    """
    return deduplicate_by_id(
        rows.select(col("doc_id").cast("long"), clean_text().alias("text"))
    )


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of a text's SHA-256 hash, for use in place of the text in equality comparisons."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def hash_bucket(count: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket number below ``count``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(count)).cast("int")


def bounded_sample(
    rows: DataFrame, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` rows by a hash of their id. Only about twice that many rows are shuffled."""
    id_hash = xxhash64(id_column, lit(seed))
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, id_column)
        .limit(size)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per ``key``, salting to spread hot keys across tasks.

    The salt is a hash of ``salt_columns``. Each lookup row is replicated only to the salts that occur for its key.
    """
    salted = rows.withColumn("_salt", hash_bucket(SALT_BUCKETS, *salt_columns))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a materialized ``lookup_df`` of narrow rows if its row count is low; else use :func:`salted_join`."""
    if lookup_df.count() <= BROADCAST_FACTS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, salt_columns, how)


def filter_shared_keys(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Keep rows whose ``key`` has more than one distinct ``member``, adding the minimum member as ``least``.

    Keys are pre-aggregated by salt, so a task sees at most ``SALT_BUCKETS`` aggregated rows or one salt bucket per key.
    """
    salted = rows.withColumn("_salt", hash_bucket(SALT_BUCKETS, member))
    by_salt = salted.groupBy(key, "_salt").agg(
        F.min(member).alias("least"), F.max(member).alias("most")
    )
    key_window = Window.partitionBy(key)
    by_key = by_salt.withColumns(
        {
            "least": F.min("least").over(key_window),
            "most": F.max("most").over(key_window),
        }
    )
    return salted.join(by_key.where("least < most").drop("most"), [key, "_salt"]).drop(
        "_salt"
    )


def cogroup_by_key(left: DataFrame, right: DataFrame, *key: str) -> PandasCogroupedOps:
    """Cogroup both sides by ``key``. The right side is re-aliased to avoid ambiguous columns when they share lineage."""
    return left.groupBy(*key).cogroup(right.toDF(*right.columns).groupBy(*key))


class _PickleByValue:
    """Wrapper that unpickles as ``value``, even where this package's classes cannot be imported."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a Python object of bounded size. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextlib.contextmanager
def shared_for_now(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` with :func:`broadcast_object` and destroy the broadcast when the context exits."""
    broadcast = broadcast_object(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
