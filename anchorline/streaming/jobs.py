"""Shared streaming utilities: reading file sources and applying each micro-batch to a stored table exactly once.

Charted data can arrive arbitrarily late, so no job uses a watermark or drops late rows. A job's checkpoint is stored
in its table's directory. On restart Spark replays the unfinished batch, and the table skips it if already applied.

Every table is range-partitioned by time or by admission. A batch reads and overwrites only the affected partitions,
and a partition is split as it grows, so the cost of a batch does not depend on the size of the remaining history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from anchorline.functions.times import SECOND, time_bucket
from anchorline.sources.schemas import SOURCE_SCHEMAS, to_ddl
from anchorline.sources.scratch import short_lived_scratch
from anchorline.sources.stored import StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def time_partition_expr(time_col: str) -> str:
    """Return the partition key expression for a table that is range-partitioned by ``time_col``."""
    return time_bucket(time_col, SECOND)


def arriving(
    spark: SparkSession, source: str, name: str, files_per_batch: int = 2000
) -> DataFrame:
    """Read a source table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files a week older than the newest. The glob pattern lets the table be a single file.
    return reader.options(maxFileAge="36500d", recursiveFileLookup=True).parquet(
        f"{source}/{{{name}.parquet}}"
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table, and the function called with each micro-batch and its batch ID."""

    rows: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, int], object]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 minute"``."""
        spark = self.rows.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(spark):
                self.apply(batch_df, batch_id)

        if (
            self.output_mode == "update"
            and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        ):
            # State is unbounded without a watermark, so keep it on disk with RocksDB.
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        return (
            writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process every file that has arrived since the last run, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read_or_empty()


def create_upsert_job(aggregated_df: DataFrame, table: StoredTable) -> StreamJob:
    """Create a job that upserts a streaming aggregation into a table, writing only the groups each batch changed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.needs(batch_id):
            table.upsert(batch_df, batch_id)
        else:
            # Spark commits its state only when the batch is consumed, so a replayed batch must be consumed too.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(aggregated_df, table, process_batch, output_mode="update")


def unseen(events_df: DataFrame, table: StoredTable) -> DataFrame:
    """Deduplicate the events and return those that are not already in the table."""
    events_df = events_df.distinct()
    if table.version is None:
        return events_df
    return events_df.join(table.read_near(events_df), events_df.columns, "left_anti")
